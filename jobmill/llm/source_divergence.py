"""Measure vocabulary divergence between the sources of each language and find each source's distinctive terms.

One ``CountVectorizer`` per language, with no vocabulary size limit, converts documents to sparse vectors. These
are summed per source, and sources are compared by the triangular discrimination of their smoothed term
probabilities. All arithmetic uses integers. As in MLlib's ``Summarizer``, each task computes partial sums before
they are merged, but here the sums stay sparse: a dense vector would span the whole vocabulary for every source.

A fitted vectorizer holds its language's vocabulary on the driver and broadcasts it; no other data goes there.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    call_function,
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    split,
    unwrap_udt,
    xxhash64,
)

from jobmill.llm import arrays
from jobmill.llm.corpus import text_bytes, sanitize_text
from jobmill.operators.keyed import skew_join, top_n_per_key
from jobmill.staging import Scratch, stage

# Probabilities are in parts per billion, with SMOOTHING added to the count of every vocabulary term.
SCALE = 1_000_000_000
SMOOTHING = 2
# Each language runs as a separate job. A column with more distinct values is not a language column and is rejected.
MAX_LANGUAGES = 10_000

_GROUP_KEYS = ["lang", "source"]
_PAIR_KEYS = ["lang", "source", "item"]
# The index comes first because it resolves nearly every sort comparison.
_TERM_KEYS = ["index", "lang"]
_SPLIT_TERMS_SCHEMA = "source string, terms string, witnesses string, number bigint"
_PARTIAL_SUMS_SCHEMA = "source string, index int, count bigint"
# Lowercases A-Z and maps every non-letter ASCII character to a space.
_TERM_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
).lower()
_MAX_INT32 = 2**31 - 1
_CONCURRENT_FITS = 4
# Each task shuffles every distinct term it sees, so a few large tasks shuffle far less than many small ones.
_TASK_BYTES = 64 << 20
# A task resets its state once it holds more terms or partial sums than this.
_MAX_ENTRIES = 1 << 20
# One language can account for most sources, so the join is salted into this many blocks.
_SOURCE_BLOCKS = 32
# Sources that share a term are self-joined in tiles with about this many sources per side.
_TILE_SOURCES = 256


@dataclass(frozen=True)
class TermCounts:
    """Sparse term counts per source, summed over its document vectors.

    ``groups`` lists every ``lang`` and ``source``, ``vocabulary`` maps each language's ``term`` to its ``index``,
    and ``counts`` holds the nonzero ``count`` of each ``index`` per group.
    """

    groups: DataFrame
    vocabulary: DataFrame
    counts: DataFrame


class _DocumentFrequencyLimiter:
    """Filters each document to its distinct terms that have appeared in fewer than ``min_documents`` earlier ones."""

    def __init__(self, min_documents: int):
        self._min_documents = min_documents
        self.documents: dict[str, int] = {}

    def __call__(self, term_lists: pa.ListArray) -> pa.ListArray:
        offsets, terms = arrays.unpack_list_array(term_lists)
        encoded = terms.dictionary_encode()
        unique_terms = encoded.dictionary.to_numpy(zero_copy_only=False)
        codes = encoded.indices.to_numpy()
        prior_counts = np.fromiter(
            map(self.documents.get, unique_terms, repeat(0)),
            np.int64,
            len(unique_terms),
        )

        below_threshold = (prior_counts < self._min_documents)[codes]
        term_doc_keys = np.sort(
            codes[below_threshold].astype(np.int64) << 32
            | arrays.offsets_to_parent_indices(offsets)[below_threshold]
        )
        term_ids, doc_ids = np.divmod(
            term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0], 1 << 32
        )
        batch_counts = np.bincount(term_ids, minlength=len(unique_terms))
        self.documents.update(
            zip(
                unique_terms[batch_counts > 0],
                (prior_counts + batch_counts)[batch_counts > 0].tolist(),
            )
        )

        keep_mask = (
            arrays.concat_ranges(prior_counts, batch_counts) < self._min_documents
        )
        doc_ids, term_ids = np.divmod(
            np.sort(doc_ids[keep_mask] << 32 | term_ids[keep_mask]), 1 << 32
        )
        return arrays.make_list_array(
            np.searchsorted(doc_ids, np.arange(len(offsets))),
            encoded.dictionary.take(term_ids),
        )


def _tokenize_texts(texts: pa.Array) -> pa.ListArray:
    """Split UTF-8 texts into terms. A text with no terms yields a single empty string."""
    offsets, data = arrays.unpack_string_array(texts)
    normalized = arrays.make_binary_array(
        offsets,
        np.frombuffer(data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8),
    )
    return pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(normalized.view(pa.string()))
    )


def _split_terms(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` with space-separated ``terms`` and ``witnesses``, the subset used to fit the vocabulary.

    Once a task has seen a term in ``min_documents`` documents, further occurrences cannot affect whether it is in
    the vocabulary. ``witnesses`` omits them, so it yields the same vocabulary as ``terms`` from far less data.
    """
    limiters = defaultdict(lambda: _DocumentFrequencyLimiter(min_documents))
    for batch in batches:
        if sum(len(limiter.documents) for limiter in limiters.values()) > _MAX_ENTRIES:
            limiters.clear()
        for lang_id in batch["number"].unique():
            lang_batch = batch.filter(pc.equal(batch["number"], lang_id))
            terms = _tokenize_texts(lang_batch["text"])
            joined_terms = (
                pc.binary_join(term_lists, " ")
                for term_lists in (terms, limiters[lang_id.as_py()](terms))
            )
            yield pa.record_batch(
                [lang_batch["source"], *joined_terms, lang_batch["number"]],
                ["source", "terms", "witnesses", "number"],
            )


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a task's vectors by source. Each key packs the source ID (high 32 bits) and term index (low 32 bits)."""
    source_to_id, keys, counts = {}, [], []

    def aggregate() -> None:
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        keys[:], counts[:] = [unique_keys], [
            np.bincount(inverse, np.concatenate(counts))
        ]

    def flush() -> list[pa.RecordBatch]:
        source_names, (source_ids, indices) = pa.array(
            list(source_to_id), pa.string()
        ), np.divmod(keys.pop(), 1 << 32)
        source_to_id.clear()
        columns = [
            source_names.take(source_ids),
            indices.astype(np.int32),
            counts.pop().astype(np.int64),
        ]
        return pa.table(columns, ["source", "index", "count"]).to_batches(1 << 16)

    for batch in batches:
        source_ids = np.array(
            [
                source_to_id.setdefault(name, len(source_to_id))
                for name in batch["source"].to_pylist()
            ],
            np.int64,
        )
        offsets, indices = arrays.unpack_list_array(batch["indices"])
        keys.append(np.repeat(source_ids << 32, np.diff(offsets)) | indices.to_numpy())
        counts.append(batch["values"].flatten().to_numpy())
        if sum(map(len, keys)) > 2 * _MAX_ENTRIES:
            aggregate()
            if len(keys[0]) > _MAX_ENTRIES:
                yield from flush()
    if keys:
        aggregate()
        yield from flush()


def _coalesce_by_size(df: DataFrame, total_bytes: int) -> DataFrame:
    return df.coalesce(total_bytes // _TASK_BYTES + 1)


def _vectorize(tokenized: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary and per-source term counts for one language's tokenized texts."""

    def select_terms(col_name: str) -> DataFrame:
        return tokenized.filter(col(col_name) != "").select(
            "source", split(col_name, " ").alias("terms")
        )

    vectorizer = CountVectorizer(
        minDF=min_documents, vocabSize=_MAX_INT32, inputCol="terms", outputCol="v"
    )
    model = vectorizer.fit(select_terms("witnesses"))
    vectors = model.transform(select_terms("terms")).withColumn("v", unwrap_udt("v"))
    partial_counts = vectors.select("source", "v.indices", "v.values").mapInArrow(
        _partial_sums, _PARTIAL_SUMS_SCHEMA
    )
    counts = partial_counts.groupBy("source", "index").agg(
        F.sum("count").alias("count")
    )
    vocab_terms = pa.array(model.vocabulary, pa.string())
    vocabulary = pa.table(
        {"index": np.arange(len(vocab_terms), dtype=np.int32), "term": vocab_terms}
    )
    return tokenized.sparkSession.createDataFrame(vocabulary).coalesce(1), counts


def count_terms(docs: DataFrame, min_documents: int = 10) -> TermCounts:
    """Count, per ``lang`` and ``source``, the terms that occur in at least ``min_documents`` rows of the language.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A null text, language or
    source is treated as ``''``. Duplicate rows are each counted.
    """
    if min_documents < 1:
        raise ValueError("A kept term occurs in at least one document.")
    spark = docs.sparkSession
    output_dir = Scratch(docs.sparkSession).path
    texts = docs.select(
        *(sanitize_text(name).alias(name) for name in _GROUP_KEYS),
        col("text").cast("string"),
    )
    groups = stage(
        texts.groupBy(*_GROUP_KEYS).agg(
            F.count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
        )
    )
    lang_sizes = (
        groups.groupBy("lang")
        .agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
        .fillna(0)
    )
    eligible_langs = lang_sizes.filter(col("rows") >= min_documents).take(
        MAX_LANGUAGES + 1
    )
    languages = [row.lang for row in eligible_langs]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    with Scratch(spark) as scratch, ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        # Partition by language so that the number of corpus scans does not grow with the number of languages.
        with_lang_id = texts.withColumn(
            "number", array_position(lit(languages).cast("array<string>"), col("lang"))
        )
        eligible_texts = _coalesce_by_size(
            with_lang_id.filter("number > 0"), sum(row.bytes for row in eligible_langs)
        )
        raw_texts = eligible_texts.select(
            "source", text_bytes().alias("text"), "number"
        )
        tokenized = scratch.stage(
            raw_texts.mapInArrow(
                partial(_split_terms, min_documents), _SPLIT_TERMS_SCHEMA
            ),
            ["number"],
        )

        def write_language_counts(lang_id: int, lang_stats: Row) -> None:
            lang_df = _coalesce_by_size(
                tokenized.filter(col("number") == lang_id), lang_stats.bytes
            )
            for name, df in zip(
                ("vocabulary", "counts"),
                _vectorize(lang_df, min_documents),
                strict=True,
            ):
                df.withColumn("lang", lit(lang_stats.lang)).write.parquet(
                    f"{output_dir}/{name}/{lang_id}"
                )

        lang_ids = range(1, len(languages) + 1)
        list(
            pool.map(
                inheritable_thread_target(spark)(write_language_counts),
                lang_ids,
                eligible_langs,
            )
        )

    def read_output(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(
            *(f"{output_dir}/{name}/{lang_id}" for lang_id in lang_ids)
        )

    return TermCounts(
        groups.select(*_GROUP_KEYS),
        read_output("vocabulary", "lang string, index int, term string"),
        read_output("counts", f"lang string, {_PARTIAL_SUMS_SCHEMA}"),
    )


def _smoothed_probability(count: Column) -> Column:
    """Return the smoothed, scaled probability of ``count`` out of ``total``.

    Uses a decimal because the product overflows 64 bits at about nine billion occurrences.
    """
    scaled = (count + SMOOTHING).cast("decimal(20, 0)") * SCALE
    return 1 + call_function(
        "div", scaled, greatest(col("total") + SMOOTHING * col("n_terms"), lit(1))
    )


def _divergence_term(p_col: str, q_col: str) -> Column:
    p, q = col(p_col), col(q_col)
    return call_function("div", (p - q) * (p - q), p + q)


def _with_totals(keys_df: DataFrame, term_counts: TermCounts) -> DataFrame:
    """Add ``total``, ``n_terms`` and ``p0``, the probability of an unseen term, to each group or language."""
    totals = term_counts.counts.groupBy(*keys_df.columns).agg(
        F.sum("count").alias("total")
    )
    vocab_sizes = term_counts.vocabulary.groupBy("lang").agg(
        F.count("*").alias("n_terms")
    )
    joined = skew_join(
        keys_df.join(totals, keys_df.columns, "left"), vocab_sizes, ["lang"]
    ).fillna(0)
    return joined.withColumn("p0", _smoothed_probability(lit(0)))


def _term_probabilities(
    counts: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return skew_join(counts, totals, keys, "inner").select(
        *keys, "index", _smoothed_probability(col("count")).alias("p"), "p0"
    )


def _repartition_for_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition before a high-fan-out join, whose small inputs Spark would otherwise process in a single task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


class _SourcePairPartitioner:
    """Pairs the sources within each language. With many sources, each language and term is split across tasks."""

    def __init__(self, groups: DataFrame):
        self._groups = groups
        self._crowded = (
            not groups.groupBy("lang")
            .count()
            .filter(col("count") > _TILE_SOURCES)
            .isEmpty()
        )

    def against_others(self, df: DataFrame) -> DataFrame:
        """Join each row to every other source in its language, adding that source as ``item`` with its ``q0``."""
        join_keys = ["lang", "block"]
        blocks = explode(sequence(lit(0), lit(_SOURCE_BLOCKS - 1))).alias("block")
        other_sources = self._groups.select(
            "lang", col("source").alias("item"), col("p0").alias("q0"), blocks
        )
        salted = df.withColumn("block", pmod(F.hash("source"), lit(_SOURCE_BLOCKS)))
        return (
            (_repartition_for_join(salted, join_keys) if self._crowded else salted)
            .join(other_sources, join_keys)
            .filter("source != item")
        )

    def by_shared_term(self, probs: DataFrame) -> DataFrame:
        """Self-join on term, pairing each source with every later one as ``item`` with its ``q`` and ``q0``.

        A term's sources are hashed into bands, and each pair of bands is joined separately. A term with few
        sources has a single band, so its rows are not replicated.
        """
        join_keys = _TERM_KEYS
        right_exprs = [*_TERM_KEYS, "source AS item", "p AS q", "p0 AS q0"]
        if self._crowded:
            join_keys = [*join_keys, "band", "other_band"]
            right_exprs = [*right_exprs, "other_band AS band", "band AS other_band"]
            band_counts = probs.groupBy(*_TERM_KEYS).agg(
                ceil(F.count("*") / _TILE_SOURCES).alias("bands")
            )
            banded = skew_join(
                probs, stage(band_counts.filter("bands > 1")), _TERM_KEYS
            ).fillna({"bands": 1})
            source_band = pmod(xxhash64("source"), "bands")
            all_bands = sequence(lit(0), col("bands") - 1)
            probs = _repartition_for_join(
                banded.withColumn("band", source_band).withColumn(
                    "other_band", explode(all_bands)
                ),
                join_keys,
            )
        return probs.join(
            probs.selectExpr(*right_exprs).hint("merge"), join_keys
        ).filter("source < item")


def _pairwise_divergences(probs: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum the per-term divergence over the vocabulary for each source pair, without enumerating terms both lack.

    The baseline assumes that both sources lack every term. Each source's terms are then corrected as if the other
    lacked them, which only needs a histogram of its probabilities. Only shared terms are joined individually.
    """
    partitioner = _SourcePairPartitioner(groups)
    both_absent = _divergence_term("p0", "q0")
    baseline = partitioner.against_others(groups).select(
        *_PAIR_KEYS, (col("n_terms") * both_absent).alias("value")
    )

    histograms = probs.groupBy(*_GROUP_KEYS, "p", "p0").count()
    one_sided_delta = col("count") * (_divergence_term("p", "q0") - both_absent)
    one_sided_corrections = partitioner.against_others(histograms).select(
        *_PAIR_KEYS, one_sided_delta.alias("value")
    )

    shared_delta = (
        _divergence_term("p", "q")
        - _divergence_term("p", "q0")
        - _divergence_term("p0", "q")
        + both_absent
    )
    shared_corrections = partitioner.by_shared_term(probs).select(
        *_PAIR_KEYS, shared_delta
    )
    corrections = (
        one_sided_corrections.union(shared_corrections)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("value").alias("value"))
    )

    directions = array(array("source", "item"), array("item", "source"))
    symmetric_corrections = corrections.withColumn(
        "ends", explode(directions)
    ).selectExpr("lang", "ends[0]", "ends[1]", "value")
    return (
        baseline.union(symmetric_corrections)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("value").alias("value"))
    )


def _term_divergences(probs: DataFrame, term_counts: TermCounts) -> DataFrame:
    """Compute the divergence between a source and its language for each term overrepresented in the source."""
    lang_counts = term_counts.counts.groupBy("lang", "index").agg(
        F.sum("count").alias("count")
    )
    lang_probs = _term_probabilities(
        lang_counts,
        _with_totals(term_counts.groups.select("lang").distinct(), term_counts),
        ["lang"],
    )
    lang_terms = lang_probs.join(term_counts.vocabulary, _TERM_KEYS).selectExpr(
        "lang", "index", "term AS item", "p AS q"
    )
    overrepresented = probs.join(lang_terms.hint("merge"), _TERM_KEYS).filter("p > q")
    return overrepresented.select(
        *_PAIR_KEYS, _divergence_term("p", "q").alias("value")
    )


def source_divergence(term_counts: TermCounts, top_terms: int = 10) -> DataFrame:
    """Compute each source's divergence from the other sources of its language, and its most distinctive terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. With ``V`` vocabulary terms and ``N``
    occurrences of them, a term's scaled probability is ``1 + 10^9 (count + 2) // (N + 2 V)``, and the per-term
    divergence between two probabilities is ``(p - q)^2 // (p + q)``.

    - Where ``part`` is ``pair``, the item is another source of the language, and the value is the divergence summed
      over the vocabulary. Sources with no terms are included, and a language with an empty vocabulary has value 0.
    - Where ``part`` is ``term``, the items are the ``top_terms`` terms most overrepresented in the source relative
      to its language, measured by per-term divergence.

    Rows are ranked by descending value, with ties broken by the item's byte order. Empty input yields no rows.
    """
    groups = stage(_with_totals(term_counts.groups, term_counts))
    probs = stage(_term_probabilities(term_counts.counts, groups, _GROUP_KEYS))
    order = [desc("value"), asc("item")]
    rank = row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy(*order))
    ranked_pairs = _pairwise_divergences(probs, groups).withColumns(
        {"rank": rank, "part": lit("pair")}
    )
    ranked_terms = top_n_per_key(
        _term_divergences(probs, term_counts), _GROUP_KEYS, order, top_terms
    ).withColumn("part", lit("term"))
    return ranked_pairs.unionByName(ranked_terms).select(
        *_GROUP_KEYS, "part", "item", "value", "rank"
    )
