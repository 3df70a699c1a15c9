"""Split a large JSON document into segments that can be parsed in parallel.

The input arrives as byte chunks. Each chunk's effect on the scanner state (in-string flag and nesting depth) can be
summarized without knowing that state. Prefix sums over these summaries give each chunk's starting state, and the
chunk is split at its first comma between two array elements. Adding the missing brackets to the text between two
split points makes it a standalone document. The input is valid JSON if and only if every segment is.

This module is pickled by value, so executors do not need the library installed.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    posexplode,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from jobmill.functions.core import let

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_KEYS = ["file", "chunk_no"]


def concat_adjacent_pieces(pieces_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate the binary ``piece`` column of consecutive rows with equal ``keys``, within each Arrow batch."""

    def concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = [
                np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
                for key in keys
            ]
            offsets = np.flatnonzero(
                np.r_[True, np.any(key_changed, axis=0), True]
            ).astype(np.int32)
            pieces = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["piece"].cast(pa.binary())), b""
            )
            first_rows = batch.drop_columns("piece").take(offsets[:-1])
            yield first_rows.append_column(
                "piece", pieces.cast(batch["piece"].type)
            ).select(batch.schema.names)

    return pieces_df.mapInArrow(concat_pieces, pieces_df.schema)


def split_into_chunks(text: Column, chunk_size: int) -> Column:
    """Split non-empty text into byte chunks, first rewriting escapes so that every quote is a string delimiter."""
    escaped = replace(
        replace(text, lit("\\\\"), lit("\\u005c")), lit('\\"'), lit("\\u0022")
    )

    def split_bytes(data: Column) -> Column:
        return transform(
            sequence(lit(1), length(data), lit(chunk_size)),
            lambda pos: data.substr(pos, lit(chunk_size)),
        )

    return let(escaped.cast("binary"), split_bytes)


def list_depth(text: Column) -> Column:
    """Return the nesting depth of the array elements to split between: 1 for a top-level array, otherwise 2."""
    return when(text.rlike(r"\A\s*+\["), 1).otherwise(2)


def _scan_chunk(chunk: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk's bytes, the running quote parity, and each byte's depth delta if outside a string."""
    data = np.frombuffer(chunk, np.uint8)
    delta_by_byte = np.zeros(256, np.int8)
    delta_by_byte[list(b"[{")], delta_by_byte[list(b"]}")] = 1, -1
    return data, np.logical_xor.accumulate(data == ord('"')), delta_by_byte[data]


def _quote_parity_and_depth_deltas(chunk: bytes) -> list[int]:
    """Return the chunk's quote parity and its net depth change when starting outside and inside a string."""
    _, quote_parity, depth_deltas = _scan_chunk(chunk)
    return [
        int(quote_parity[-1]),
        int(depth_deltas[~quote_parity].sum()),
        int(depth_deltas[quote_parity].sum()),
    ]


def _find_delimiters(
    chunk: bytes, chunk_no: int, in_string: bool, below_lists: int
) -> list[int | None]:
    """Find the first comma at list depth, and the last bracket opening that depth before the comma and overall.

    Brackets are returned as IDs that increase with their position in the document and are odd for arrays.
    """
    data, quote_parity, depth_deltas = _scan_chunk(chunk)
    outside_string = quote_parity == in_string
    at_list_depth = outside_string & (
        below_lists + np.cumsum(depth_deltas * outside_string) == 0
    )
    open_brackets = np.flatnonzero(at_list_depth & (depth_deltas > 0))
    commas = np.flatnonzero(at_list_depth & (data == ord(",")))

    def last_bracket_id(offsets: np.ndarray) -> int | None:
        return (
            (chunk_no << 32) + 2 * int(offsets[-1]) + (chunk[offsets[-1]] == ord("["))
            if len(offsets)
            else None
        )

    if not len(commas):
        return [None, None, last_bracket_id(open_brackets)]
    return [
        int(commas[0]),
        last_bracket_id(open_brackets[open_brackets < commas[0]]),
        last_bracket_id(open_brackets),
    ]


def _find_split_points(chunks_df: DataFrame) -> DataFrame:
    """Return each chunk's first ``segment``, split offset ``cut`` and ``list`` ID. Only numeric metadata is sorted."""

    @arrow_udf("array<bigint>")
    def summarize_chunks(data: pa.Array) -> pa.Array:
        return pa.array(
            map(_quote_parity_and_depth_deltas, data.to_pylist()), pa.list_(pa.int64())
        )

    @arrow_udf("array<bigint>")
    def locate_delimiters(
        data: pa.Array, chunk_numbers: pa.Array, in_string: pa.Array, depths: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_pylist() for column in (data, chunk_numbers, in_string, depths)
        )
        return pa.array(map(_find_delimiters, *columns), pa.list_(pa.int64()))

    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("chunk_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    quote_parity, delta_if_outside, delta_if_inside = (
        col("balance")[index] for index in range(3)
    )
    depth_delta = when(col("in_string"), delta_if_inside).otherwise(delta_if_outside)
    states_df = (
        chunks_df.select(*_CHUNK_KEYS, summarize_chunks("chunk").alias("balance"))
        .withColumn(
            "in_string", zeroifnull(F.sum(quote_parity).over(preceding_window)) % 2 == 1
        )
        .withColumn("depth", zeroifnull(F.sum(depth_delta).over(preceding_window)))
        .withColumn(
            "balanced",
            (F.sum(depth_delta).over(file_window) == 0)
            & (F.sum(quote_parity).over(file_window) % 2 == 0),
        )
    )
    delimiters = locate_delimiters(
        "chunk", "chunk_no", "in_string", col("depth") - col("list_depth")
    ).alias("found")
    first_comma, bracket_before_comma, last_bracket = (
        col("found")[index] for index in range(3)
    )
    return (
        chunks_df.join(states_df.filter("balanced"), _CHUNK_KEYS)
        .select(*_CHUNK_KEYS, delimiters)
        .withColumn(
            "list",
            coalesce(bracket_before_comma, F.max(last_bracket).over(preceding_window)),
        )
        .withColumn("cut", when(col("list") % 2 == 1, first_comma.cast("int")))
        .select(
            *_CHUNK_KEYS,
            "cut",
            "list",
            count("cut").over(preceding_window).alias("segment"),
        )
    )


def build_segments(chunks_df: DataFrame, sentinel: str) -> DataFrame:
    """Build the ``text`` of each ``segment`` from rows of ``file``, ``list_depth``, ``chunk_no`` and ``chunk``.

    Where an array is split, ``sentinel`` is added as an extra element on both sides; inside an object, the array
    continues under the key ``sentinel``. ``ends_in`` and ``continues`` identify that array in the segments before
    and after the split. A file with unbalanced quotes or brackets is invalid and produces no segments.
    """
    repartitioned_df = chunks_df.repartition(*_CHUNK_KEYS).hint("merge")
    chunk = col("chunk")
    split_offset = col("cut")
    segment = col("segment")
    in_object = col("list_depth") == 2
    suffix = when(in_object, f',"{sentinel}"]}}').otherwise(f',"{sentinel}"]')
    prefix = when(in_object, f'{{"{sentinel}":["{sentinel}",').otherwise(
        f'["{sentinel}",'
    )
    head = concat(chunk.substr(lit(1), split_offset).cast("string"), suffix)
    tail = concat(prefix, substr(chunk, split_offset + 2).cast("string"))
    halves = when(split_offset.isNull(), array(chunk.cast("string"))).otherwise(
        array(head, tail)
    )
    pieces_df = repartitioned_df.join(
        _find_split_points(repartitioned_df), _CHUNK_KEYS
    ).select("*", posexplode(halves).alias("half", "piece"))
    return pieces_df.groupBy("file", (segment + col("half")).alias("segment")).agg(
        array_join(
            sort_array(collect_list(struct("chunk_no", "piece")))["piece"], ""
        ).alias("text"),
        F.max(when(col("half") == 1, col("list"))).alias("continues"),
        F.max(when((col("half") == 0) & split_offset.isNotNull(), col("list"))).alias(
            "ends_in"
        ),
    )
