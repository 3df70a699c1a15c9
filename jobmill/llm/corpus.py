"""Spark helpers shared by the corpus operators: document keys, batch UDFs and span arrays."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    bitmap_construct_agg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    explode,
    get,
    getbit,
    length,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobmill.functions.core import let
from jobmill.llm.arrays import slice_by_budget
from jobmill.operators.keyed import unique_column_name, skew_join
from jobmill.staging import stage

T = TypeVar("T")

# Tasks process text in chunks of this size to bound memory usage and keep arrays in the CPU cache.
CHUNK_BYTES = 1 << 20

# The size of a Spark bitmap. Each bitmap is one block of the Bloom filter.
_BITMAP_BITS = 1 << 15
_MAX_FILTER_BLOCKS = 1 << 13
_FILTER_BITS_PER_KEY = 24


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def text_bytes(text: Column | str = "text") -> Column:
    """Return the result of :func:`sanitize_text` as UTF-8 bytes."""
    return sanitize_text(text).cast("binary")


def document_key() -> Column:
    """Build the ``document`` key, which identifies and orders documents even when ids are null or duplicated."""
    doc_id = col("doc_id")
    text_hash = xxhash64(coalesce(col("text").cast("string"), lit("")))
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, text_hash.alias("text_hash")
    ).alias("document")


def bloom_filter_predicate(results: DataFrame, key: Column) -> Column:
    """Build a Bloom filter predicate that tests ``key`` against the ``document`` keys of the staged ``results``.

    The filter is capped at 32 MB, so its false positive rate rises beyond roughly ten million documents.
    """
    num_blocks = min(
        results.count() * _FILTER_BITS_PER_KEY // _BITMAP_BITS + 1, _MAX_FILTER_BLOCKS
    )

    def hash_to_positions(document: Column) -> tuple[Column, list[Column]]:
        sizes = enumerate([num_blocks, _BITMAP_BITS, _BITMAP_BITS])
        block, *bits = (
            pmod(xxhash64(lit(seed), document), lit(size)) for seed, size in sizes
        )
        return block, bits

    block, bits = hash_to_positions(col("document"))
    set_bits = results.select(block.alias("block"), explode(array(*bits)).alias("bit"))
    all_blocks = results.sparkSession.range(num_blocks, numPartitions=1).withColumn(
        "bit", lit(None)
    )
    bitmaps = (
        set_bits.union(all_blocks)
        .groupBy("block")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    bloom_filter = bitmaps.agg(
        sort_array(collect_list(struct("block", "bitmap")))["bitmap"].alias("bitmaps")
    )

    block, bits = hash_to_positions(key)
    bitmap = get(stage(bloom_filter).scalar(), block.cast("int"))
    byte_values = (
        conv(F.hex(bitmap.substr(shiftright(bit, 3) + 1, lit(1))), 16, 10).cast("int")
        for bit in bits
    )
    first_bit_set, second_bit_set = (
        getbit(byte, bit % 8) == 1 for byte, bit in zip(byte_values, bits)
    )
    return first_bit_set & second_bit_set


def join_affected_rows(
    docs: DataFrame,
    results: DataFrame,
    join_fn: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    """Join the staged ``results`` to the rows of ``docs`` that pass a Bloom filter on the document key.

    ``join_fn`` receives the candidate rows, the results and the join key name. All other rows bypass the join,
    which avoids shuffling their text, and get null in the added columns.
    """
    join_key = unique_column_name(docs, "document")
    keyed_df = docs.withColumn(join_key, document_key())
    might_match = bloom_filter_predicate(results, col(join_key))
    joined_df = join_fn(
        keyed_df.filter(might_match),
        results.withColumnRenamed("document", join_key),
        join_key,
    )
    return joined_df.drop(join_key).unionByName(
        keyed_df.filter(~might_match).drop(join_key), allowMissingColumns=True
    )


def with_span_columns(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns derived from each document's ``spans`` in ``results``, using an empty array if it has no entry."""
    spans_col = unique_column_name(docs, "found_spans")
    spans_df = results.select("document", col("spans").alias(spans_col))
    joined_df = join_affected_rows(
        docs, spans_df, lambda left, right, key: left.join(right, key, "left")
    )
    return joined_df.withColumns(build_columns(coalesce(spans_col, array()))).drop(
        spans_col
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a non-null binary column as an Arrow UDF, in chunks of about ``chunk_bytes``."""

    @arrow_udf(data_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy() + 64
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_by_budget(sizes, chunk_bytes)]
        )

    return apply_in_chunks(text)


def cache_per_worker(
    spark: SparkSession, definition: str, build: Callable[[str], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily evaluates ``build(definition)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_build


def read_tokenizer(file: str | Path) -> str:
    """Read a tokenizer's JSON definition. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), file).read_text(encoding="utf-8")


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once, using map-side aggregation and a skew join for hot keys."""
    return skew_join(
        df, df.groupBy(key).count().filter("count > 1").select(key), [key], "left_semi"
    )


def span(start: Column, end: Column) -> Column:
    """Build a span struct from an inclusive ``start`` and an exclusive ``end``."""
    return struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans.

    Starts and ends are sorted independently; a merged span ends wherever an end is less than the next start.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(end < get(starts, index + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted,
    )


def merge_spans_by_document(
    df: DataFrame, span_col: Column, name: str = "spans"
) -> DataFrame:
    """Group by ``document`` and merge each group's overlapping and adjacent spans."""
    return (
        df.groupBy("document")
        .agg(collect_set(span_col).alias(name))
        .withColumn(name, merge_spans(col(name)))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def extract_spans(data: Column, spans: Column) -> Column:
    """Extract the bytes covered by each span."""

    def slice_spans(buffer: Column) -> Column:
        return transform(
            spans, lambda x: buffer.substr(x["start"] + 1, x["end"] - x["start"])
        )

    return let(data, slice_spans)


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span of ``data`` with ``replacement``. Spans must be sorted and disjoint."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))
    gaps = extract_spans(data, zip_with(starts, ends, span)).cast("array<string>")
    return when(F.size(spans) == 0, data).otherwise(
        array_join(gaps, replacement).cast("binary")
    )
