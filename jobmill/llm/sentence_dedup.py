"""Substring deduplication using sliding windows of sentences.

Each window ("run") of consecutive sentences is hashed, the hashes are joined across the corpus, and every
occurrence except the first is removed. Only hashes and offsets take part in the join, and duplicates within a
document are resolved before it.

A long passage may contain too few complete sentences to match, so word windows are deduplicated too. These are far
more numerous, so they are first joined as segments ("stretches"): consecutive windows with the same anchor, which
is the window's minimum n-gram hash (minimizer). Identical windows have the same anchor, so individual windows are
only compared when different segments share an anchor.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, concat, inline, struct, when

from jobmill.llm import arrays, corpus
from jobmill.llm.corpus import (
    document_key,
    map_texts,
    filter_duplicate_keys,
    text_bytes,
)
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.staging import Scratch, stage

_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_CLOSING_PUNCTUATION = np.frombuffer(b"\"')]", np.uint8)
_FULL_WIDTH_TERMINATOR = re.compile("。|！|？".encode())
_RUN_FIELDS = "hash: bigint, check: bigint, start: int, end: int"
_REPEATS_FIELD = "again: array<struct<start: int, end: int>>"
_RUNS_SCHEMA = f"struct<new: array<struct<{_RUN_FIELDS}>>, {_REPEATS_FIELD}>"
_SPANS_SCHEMA = f"struct<sentences: {_RUNS_SCHEMA}, stretches: struct<new: array<struct<anchor: bigint, {_RUN_FIELDS}>>, {_REPEATS_FIELD}>>"


def _find_sentence_starts(words: arrays.WordSpans) -> np.ndarray:
    """Return buffer offsets of sentence starts: after a newline, a terminator plus whitespace, or a full-width terminator."""
    last_positions = words.ends - 1
    ends_sentence = np.isin(
        words.data[
            last_positions - np.isin(words.data[last_positions], _CLOSING_PUNCTUATION)
        ],
        _SENTENCE_TERMINATORS,
    )
    full_width_ends = np.array(
        [match.end() for match in _FULL_WIDTH_TERMINATOR.finditer(words.data)], int
    )
    boundaries = np.concatenate(
        [
            words.ends[ends_sentence],
            np.flatnonzero(words.data == ord("\n")),
            full_width_ends,
        ]
    )
    next_word_indices = np.searchsorted(words.ends, boundaries, "right")
    in_bounds = next_word_indices < len(words.starts)
    return np.unique(
        np.maximum(words.starts[next_word_indices[in_bounds]], boundaries[in_bounds])
    )


def _squeezed(
    words: arrays.WordSpans, positions: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Normalize whitespace to one space after each word, and return the bytes with the remapped positions and end offset."""
    offsets = arrays.counts_to_offsets(words.ends - words.starts + 1)
    keep_mask = arrays.non_separator_predicate(arrays.WHITESPACE_BYTES)(
        words.data
    ).copy()
    keep_mask[words.ends] = True
    normalized = words.data[keep_mask]
    normalized[offsets[1:] - 1] = ord(" ")
    word_indices = np.searchsorted(words.starts, positions, "right") - 1
    return normalized.tobytes(), np.append(
        offsets[word_indices] + positions - words.starts[word_indices], len(normalized)
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class _TextUnits:
    """The sentences or words in a batch of texts, defined by their start offsets. Each includes its trailing whitespace."""

    def __init__(self, words: arrays.WordSpans, starts: np.ndarray):
        self._squeezed, self.edges = _squeezed(words, starts)
        self._by_text = np.searchsorted(starts, words.text_starts)
        self.owners = text_indices = arrays.offsets_to_parent_indices(self._by_text)
        ends = np.minimum(
            np.append(starts, len(words.data))[1:],
            words.text_starts[text_indices + 1] - 1,
        )
        self._starts, self._ends = (
            (positions - words.text_starts[text_indices]).astype(np.int32)
            for positions in (starts, ends)
        )

    def _listed(
        self, start_indices: np.ndarray, end_indices: np.ndarray, **fields: np.ndarray
    ) -> pa.ListArray:
        spans = arrays.make_struct_array(
            **fields, start=self._starts[start_indices], end=self._ends[end_indices - 1]
        )
        return arrays.make_list_array(
            np.searchsorted(start_indices, self._by_text), spans
        )

    def hashed(
        self, start_indices: np.ndarray, end_indices: np.ndarray, **fields: np.ndarray
    ) -> pa.StructArray:
        """Return the 128-bit hash and byte span of each window that is ``new`` in its text, and the spans of repeats."""
        bounds = zip(
            self.edges[start_indices].tolist(), self.edges[end_indices].tolist()
        )
        num_boundaries = len(self.edges)
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(self._squeezed[start:end].rstrip())
                for start, end in bounds
            ]
        )
        hashes, check_hashes = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        is_first = np.zeros(len(start_indices), bool)
        is_first[
            np.unique(
                np.column_stack(
                    [hashes, check_hashes, self.owners[start_indices]]
                ).view("S24"),
                return_index=True,
            )[1]
        ] = True
        coverage_deltas = np.bincount(
            start_indices[~is_first], minlength=num_boundaries
        ) - np.bincount(end_indices[~is_first], minlength=num_boundaries)
        fields = {
            name: values[is_first]
            for name, values in {
                **fields,
                "hash": hashes,
                "check": check_hashes,
            }.items()
        }
        return arrays.make_struct_array(
            new=self._listed(start_indices[is_first], end_indices[is_first], **fields),
            again=self._listed(
                *arrays.find_true_runs(
                    np.cumsum(coverage_deltas)[:-1] > 0, self._by_text
                )
            ),
        )


@dataclass(frozen=True)
class SpanRule:
    """Defines which windows are eligible for deduplication.

    Any window of ``sentences`` consecutive sentences qualifies, however short they are. In a large corpus, three
    short sentences often recur by chance, while four rarely do.
    Any window of ``words`` consecutive words also qualifies, regardless of sentence boundaries.
    Two thresholds are optional: ``min_bytes`` excludes shorter sentence windows, such as stock phrases that recur
    by chance, and a window of at least ``long_bytes`` qualifies with fewer sentences. Whitespace counts as one byte
    after each word.
    """

    sentences: int = 4
    min_bytes: int = 0
    long_bytes: float = math.inf
    words: int = 50

    def __post_init__(self):
        if min(self.sentences, self.words, self.long_bytes) < 1:
            raise ValueError("A run has at least one sentence, one word and one byte.")

    def _lengths(self, boundaries: np.ndarray) -> np.ndarray:
        """Return the sentence count of the shortest qualifying window starting at each of the sorted boundaries."""
        min_bytes_ends, long_bytes_ends = (
            np.searchsorted(boundaries, boundaries + size)
            for size in (self.min_bytes, self.long_bytes)
        )
        indices = np.arange(len(boundaries))
        return (
            np.minimum(
                np.maximum(min_bytes_ends, indices + self.sentences), long_bytes_ends
            )
            - indices
        )

    def _runs(
        self, boundaries: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end indices of the shortest windows starting and ending at each sentence.

        Together, these windows fully cover any qualifying repeated passage.
        """
        indices = np.arange(len(boundaries))
        forward_lengths = self._lengths(boundaries)
        backward_lengths = self._lengths(-boundaries[::-1])[::-1]
        start_indices = np.concatenate([indices, indices - backward_lengths])
        end_indices = np.concatenate([indices + forward_lengths, indices])
        in_bounds = (start_indices >= 0) & (end_indices < len(boundaries))
        start_indices, end_indices = np.divmod(
            np.unique(
                start_indices[in_bounds] * len(boundaries) + end_indices[in_bounds]
            ),
            len(boundaries),
        )
        in_same_text = text_indices[start_indices] == text_indices[end_indices - 1]
        return start_indices[in_same_text], end_indices[in_same_text]

    def _first_words(self, words: arrays.WordSpans) -> np.ndarray:
        """Return the index of the first word of each word window."""
        return arrays.concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - self.words + 1, 0)
        )

    def _stretches(self, words: arrays.WordSpans) -> pa.StructArray:
        """Return the hashed segments. A segment ends where its anchor changes or recurs, so its windows are all distinct."""
        ngram_size = self.words // 3 + 1
        start_indices = self._first_words(words)
        ngram_hashes = arrays.ngram_hashes(words.hashes(), ngram_size)
        anchors = _sliding_minima(ngram_hashes, self.words - ngram_size + 1)[
            start_indices
        ]
        last_ngram_hashes = ngram_hashes[start_indices + self.words - ngram_size]
        is_boundary = np.ones(len(start_indices) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(start_indices) > 1)
            | (anchors[1:] != anchors[:-1])
            | (anchors == last_ngram_hashes)[1:]
        )
        is_segment_start = is_boundary[:-1]
        end_indices = start_indices[is_boundary[1:]] + self.words
        return _TextUnits(words, words.starts).hashed(
            start_indices[is_segment_start],
            end_indices,
            anchor=anchors[is_segment_start].view(np.int64),
        )

    def spans(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's hashed sentence windows (``sentences``) and segments of word windows (``stretches``)."""
        words = arrays.split_words(
            texts, arrays.non_separator_predicate(arrays.WHITESPACE_BYTES)
        )
        sentences = _TextUnits(words, _find_sentence_starts(words))
        windows = sentences.hashed(*self._runs(sentences.edges, sentences.owners))
        return arrays.make_struct_array(
            sentences=windows, stretches=self._stretches(words)
        )

    def word_runs(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's hashed word windows."""
        words = arrays.split_words(
            texts, arrays.non_separator_predicate(arrays.WHITESPACE_BYTES)
        )
        start_indices = self._first_words(words)
        return _TextUnits(words, words.starts).hashed(
            start_indices, start_indices + self.words
        )


def _first_occurrences(windows: DataFrame) -> DataFrame:
    return first_per_key(windows, ["hash", "check"], ["document", "start"])


def _later_occurrences(windows: DataFrame) -> DataFrame:
    """Return the span of every occurrence of a window except the first."""
    position = struct("document", "start")
    joined_df = skew_join(
        windows,
        _first_occurrences(windows).select("hash", "check", position.alias("first")),
        ["hash", "check"],
        "inner",
    )
    return joined_df.filter(position != col("first")).select("document", "start", "end")


def _find_repeated_word_runs(
    docs: DataFrame, segments: DataFrame, rule: SpanRule, scratch: Scratch
) -> DataFrame:
    """Return the spans of word windows in ``segments`` that also occur earlier in any of those segments."""
    spans = scratch.stage(
        corpus.merge_spans_by_document(segments, corpus.span(col("start"), col("end")))
    )
    texts = docs.select(document_key(), text_bytes().alias("data")).filter(
        corpus.bloom_filter_predicate(spans, col("document"))
    )
    parts = arrays_zip(
        col("spans.start").alias("at"),
        corpus.extract_spans(col("data"), col("spans")).alias("part"),
    )
    excerpts = texts.join(spans, "document").select("document", inline(parts))
    hashed_df = scratch.stage(
        excerpts.select(
            "document",
            "at",
            map_texts("part", rule.word_runs, _RUNS_SCHEMA).alias("runs"),
        )
    )
    document_offsets = {
        col_name: col(col_name) + col("at") for col_name in ("start", "end")
    }
    distinct_windows, local_duplicates = (
        hashed_df.select("document", "at", inline(col_name))
        .withColumns(document_offsets)
        .drop("at")
        for col_name in ("runs.new", "runs.again")
    )
    return _later_occurrences(
        scratch.stage(filter_duplicate_keys(distinct_windows, "hash"))
    ).union(local_duplicates)


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove from ``text`` every sentence or word window that also occurs earlier in any document.

    Windows are matched exactly against the original input, after whitespace normalization. Sentences and words are
    removed with their trailing whitespace. ``removed_spans`` lists the removed byte ranges of the input. No rows are
    dropped: null text stays null, and a later copy of a document becomes empty unless it is shorter than one window.
    """
    with Scratch(docs.sparkSession) as scratch:
        hashed_df = docs.select(
            document_key(),
            map_texts(text_bytes(), rule.spans, _SPANS_SCHEMA).alias("spans"),
        )
        hashed_df = hashed_df.select(
            "document", "spans.sentences.*", "spans.stretches.*"
        )
        hashed_df = scratch.stage(
            hashed_df.toDF(
                "document", "sentences", "own_sentences", "stretches", "own_stretches"
            )
        )
        sentences = scratch.stage(
            filter_duplicate_keys(
                hashed_df.select("document", inline("sentences")), "hash"
            )
        )
        segments = scratch.stage(
            filter_duplicate_keys(
                hashed_df.select("document", inline("stretches")), "anchor"
            )
        )
        local_duplicates = hashed_df.select(
            "document", inline(concat("own_sentences", "own_stretches"))
        )
        # Duplicate segments are removed entirely, so only first occurrences need to be split into windows.
        partial_duplicates = _find_repeated_word_runs(
            docs,
            filter_duplicate_keys(_first_occurrences(segments), "anchor"),
            rule,
            scratch,
        )
        duplicates = (
            _later_occurrences(sentences.union(segments.drop("anchor")))
            .union(local_duplicates)
            .union(partial_duplicates)
        )
        removed_spans = stage(
            corpus.merge_spans_by_document(
                duplicates, corpus.span(col("start"), col("end"))
            )
        )

    def remove_spans(spans: Column) -> dict[str, Column]:
        deduplicated_text = corpus.replace_spans(text_bytes(), spans).cast("string")
        return {
            "text": when(F.size(spans) > 0, deduplicated_text).otherwise(col("text")),
            "removed_spans": spans,
        }

    return corpus.with_span_columns(docs, removed_spans, remove_spans)
