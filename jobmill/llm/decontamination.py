"""Benchmark decontamination using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of words, the k-gram with the lowest hash is selected as a fingerprint. Identical windows
select the same k-gram, so joining on fingerprints finds every window that a document shares with a benchmark
item. Each fingerprint stores enough surrounding words to cover any window containing it. A candidate match is
expanded into the few windows in that context, which are then verified with an exact join. As a result, hashes
only generate candidates, full texts are never shuffled, and a phrase shared by many items is joined to each
document only once.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
)

from jobmill.llm import arrays
from jobmill.llm.corpus import (
    total_span_length,
    document_key,
    map_texts,
    join_affected_rows,
    span,
    merge_spans_by_document,
    text_bytes,
)
from jobmill.operators.keyed import skew_join
from jobmill.staging import stage

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = re.sub(rb"[0-9A-Za-z]", b"", bytes(range(128)))
# Cap the broadcast Bloom filter at 32 MB. Saturating it only lets more false positives through to the join.
_MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_KEY = 256

_FINGERPRINT_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "window": pa.int32(),
        "start": pa.int64(),
        "context": pa.string(),
    }
)
_WINNOWED_SCHEMA = """struct<
    n_words: bigint, fingerprints: array<struct<hash: bigint, window: int, start: bigint, context: string>>
>"""


def _winnow(
    gram_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each window of ``width`` k-grams."""
    n_windows = max(len(gram_hashes) - width + 1, 0)
    min_hashes = gram_hashes[:n_windows].copy()
    min_shifts = np.zeros(n_windows, np.int16)
    for shift in range(1, width):
        min_shifts[gram_hashes[shift : shift + n_windows] <= min_hashes] = shift
        np.minimum(min_hashes, gram_hashes[shift : shift + n_windows], out=min_hashes)
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[window_starts + min_shifts[window_starts]] = True
    return np.flatnonzero(is_selected)


def _might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low, high = (
        half & np.uint64(64 * len(bloom) - 1) for half in (hashes, hashes >> 32)
    )
    return (
        (bloom[low >> 6] >> (low & 63)) & (bloom[high >> 6] >> (high & 63)) & 1
    ).astype(bool)


def _compute_fingerprints(
    texts: pa.Array,
    window_sizes: Sequence[int],
    gram_words: int,
    bloom: np.ndarray | None,
) -> pa.Array:
    """Compute the winnowing fingerprints of ``texts`` for each window size.

    For documents, pass the benchmark's Bloom filter as ``bloom``. For benchmark items, pass None; each item
    then uses only the largest window that fits it.
    """
    words = arrays.split_words(
        texts, arrays.non_separator_predicate(_SEPARATORS), lower_ascii=True
    )
    word_hashes = words.hashes()
    word_counts = np.diff(words.offsets)
    data = words.data.tobytes()

    def join_words(first: int, stop: int) -> bytes:
        return b" ".join(
            [
                data[start:end]
                for start, end in zip(words.starts[first:stop], words.ends[first:stop])
            ]
        )

    fingerprints: list[list[tuple]] = [[] for _ in word_counts]
    for window in window_sizes:
        gram_size = min(gram_words, window)
        max_shift = window - gram_size
        gram_hashes = arrays.ngram_hashes(word_hashes, gram_size)
        is_eligible = (
            (np.minimum(word_counts, max(window_sizes)) == window)
            if bloom is None
            else (word_counts >= window)
        )
        positions = _winnow(
            gram_hashes,
            arrays.concat_ranges(
                words.offsets[:-1][is_eligible], word_counts[is_eligible] - window + 1
            ),
            max_shift + 1,
        )
        if bloom is not None:
            positions = positions[_might_contain(bloom, gram_hashes[positions])]
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        for text_idx, pos, gram_hash in zip(
            text_indices.tolist(),
            positions.tolist(),
            gram_hashes[positions].view(np.int64).tolist(),
        ):
            text_start, text_end = words.offsets[text_idx : text_idx + 2].tolist()
            start = max(pos - max_shift, text_start)
            fingerprints[text_idx].append(
                (
                    gram_hash,
                    window,
                    start - text_start,
                    join_words(start, min(pos + window, text_end)),
                )
            )
    return arrays.make_struct_array(
        n_words=word_counts,
        fingerprints=pa.array(fingerprints, pa.list_(_FINGERPRINT_TYPE)),
    )


def _build_bloom_filter(fingerprints: DataFrame, n_keys: int) -> np.ndarray:
    n_bits = min(
        1 << (_FILTER_BITS_PER_KEY * (n_keys + 1)).bit_length(), _MAX_FILTER_BITS
    )
    hash_halves = fingerprints.select(
        explode(array("hash", shiftrightunsigned("hash", 32))).alias("half")
    )
    bit_positions = hash_halves.select(col("half").bitwiseAND(n_bits - 1).alias("bit"))
    bitmasks = (
        bit_positions.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bloom.view(np.uint64)


def _expand_to_windows(fingerprints: DataFrame, id_col: str) -> DataFrame:
    """Explode each fingerprint's context into one row per window, with ``id_col``, ``words`` and its ``span`` in the text."""
    context = col("context")
    size = col("window")
    start = col("start") + col("shift")
    window_starts = sequence(lit(1), F.size(context) - size + 1)
    windows = posexplode(
        transform(
            window_starts, lambda pos: array_join(F.slice(context, pos, size), " ")
        )
    )
    exploded = fingerprints.withColumn("context", split(context, " ")).select(
        "*", windows.alias("shift", "words")
    )
    return exploded.select(id_col, "words", span(start, start + size).alias("span"))


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, gram_words: int
) -> tuple[DataFrame, ...]:
    """Return document word counts, the document windows found in the benchmark, and a window-to-item mapping."""
    if min(window, gram_words) < 1:
        raise ValueError("A window and a k-gram need at least one word.")

    def fingerprint_column(
        window_sizes: Sequence[int], bloom: Broadcast | None = None
    ) -> Column:
        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return _compute_fingerprints(
                texts, window_sizes, gram_words, bloom and bloom.value
            )

        return map_texts(text_bytes(), fingerprint_batch, _WINNOWED_SCHEMA).alias(
            "winnowed"
        )

    item_fingerprints = stage(
        benchmark.select(
            "item_id", inline(fingerprint_column(range(1, window + 1))["fingerprints"])
        )
    )
    counts_by_window = dict(item_fingerprints.groupBy("window").count().collect())
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, sum(counts_by_window.values()))
    )
    doc_fingerprints = stage(
        docs.select(
            document_key(), fingerprint_column(list(counts_by_window), bloom)
        ).select("document", "winnowed.*")
    )

    item_keys = item_fingerprints.select("hash", "window").distinct()
    candidates = skew_join(
        doc_fingerprints.select("document", inline("fingerprints")),
        item_keys,
        item_keys.columns,
        "inner",
    )
    item_windows = (
        _expand_to_windows(item_fingerprints, "item_id")
        .select("words", "item_id")
        .distinct()
    )
    matches = skew_join(
        _expand_to_windows(candidates, "document"),
        item_windows.select("words").distinct(),
        ["words"],
        "inner",
    )
    return doc_fingerprints.select("document", "n_words"), stage(matches), item_windows


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram_words: int = 7
) -> DataFrame:
    """Report the word overlap between each row of ``docs`` and the ``benchmark`` (``item_id``, ``text``).

    A word is contaminated if it is part of a match of ``window`` consecutive words of an item, or of an entire
    shorter item. Words are runs of letters, digits and non-ASCII characters; matching ignores ASCII case.
    ``gram_words`` does not affect the result: a lower value yields fewer fingerprints but more false candidates.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` in word positions, and the sorted distinct
    ``item_ids``. A text with no words matches nothing. An item with a null id still matches but is not listed.
    """
    word_counts, matches, item_windows = _match_windows(
        docs, benchmark, window, gram_words
    )
    spans = merge_spans_by_document(matches, col("span"))
    matched_items = skew_join(
        matches.select("document", "words").distinct(), item_windows, ["words"], "inner"
    )
    matched_items = matched_items.groupBy("document").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    report = skew_join(word_counts, spans.join(matched_items, "document"), ["document"])
    report = report.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    return report.select(
        "document.doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram_words: int = 7
) -> DataFrame:
    """Return the rows of ``docs`` with no contaminated words, as defined by :func:`find_contamination`."""
    _, matches, _ = _match_windows(docs, benchmark, window, gram_words)
    contaminated = stage(matches.select("document").distinct())
    return join_affected_rows(
        docs, contaminated, lambda left, right, key: left.join(right, key, "left_anti")
    )
