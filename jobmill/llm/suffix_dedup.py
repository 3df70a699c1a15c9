"""Exact substring deduplication using a distributed suffix array.

Only the first ``length`` bytes of a suffix, its window, determine whether it is a duplicate. Suffixes are
partitioned by their window's anchor (minimizer), the minimum hash over its short substrings. Equal windows have
the same anchor, as do most adjacent windows, which are therefore shuffled together as one piece of text.

1. Count anchors without shuffling any text. Windows with a unique anchor cannot be duplicates and are skipped.
2. Split the remaining text into pieces and shuffle only the first of any identical pieces. The pieces of a skewed
   anchor are split again using longer substrings, up to the whole window, to keep group sizes bounded.
3. Sort the suffixes of each group (:mod:`jobmill.llm.suffix_sort`) and emit the first occurrences.
   Every other candidate window is a duplicate.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    shiftright,
    sort_array,
    struct,
    transform,
    zip_with,
)

from jobmill.llm import arrays, corpus
from jobmill.llm.corpus import (
    map_texts,
    merge_spans,
    span,
    merge_spans_by_document,
    text_bytes,
)
from jobmill.llm.suffix_sort import PrefixHashes, find_repeated_suffixes
from jobmill.operators.keyed import first_per_key
from jobmill.staging import Scratch, stage

# Hashing uses about 50 bytes of memory per byte of text, so long texts are hashed in chunks of this size.
_SLAB_BYTES = 1 << 16


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _anchor_runs(
    offsets: np.ndarray, data: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start, end and anchor occurrence count of each run of windows that share an anchor.

    An anchor occurs more than once in a run only in periodic text, whose runs are split to bound their size.
    """
    width = length - anchor_bytes + 1
    is_window_start = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    is_window_start[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = (
        False
    )
    runs = [np.empty((4, 0), np.int64)]
    for chunk_start in range(0, len(data) - length + 1, _SLAB_BYTES):
        hashes = (
            PrefixHashes(data[chunk_start : chunk_start + _SLAB_BYTES + length - 1])
            .sliding(anchor_bytes)
            .view(np.int64)
        )
        anchors = _sliding_minima(hashes, width)
        valid = is_window_start[chunk_start : chunk_start + len(anchors)]
        is_boundary = np.concatenate(
            [[True], (anchors[1:] != anchors[:-1]) | (valid[1:] != valid[:-1]), [True]]
        )
        boundaries = np.flatnonzero(is_boundary)
        for run in np.flatnonzero(np.diff(boundaries) > length):
            is_boundary[boundaries[run] : boundaries[run + 1] : length] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        occurrences = np.add.reduceat(
            is_boundary[:-1] | (hashes[width - 1 :] == anchors), starts, dtype=np.int64
        )
        runs.append(
            np.stack(
                [
                    anchors[starts],
                    chunk_start + starts,
                    chunk_start + boundaries[1:],
                    occurrences,
                ]
            )[:, valid[starts]]
        )
    return tuple(np.concatenate(runs, axis=1))


def _runs(texts: pa.Array, length: int, anchor_bytes: int) -> pa.ListArray:
    """Return each run's anchor, with its start and size packed into one integer.

    A run that may contain duplicates of its own windows is emitted twice, so that its anchor is not unique.
    """
    offsets, data = arrays.unpack_string_array(texts)
    *runs, occurrences = _anchor_runs(offsets, data, length, anchor_bytes)
    anchors, starts, ends = (
        np.repeat(values, np.minimum(occurrences, 2)) for values in runs
    )
    list_offsets = np.searchsorted(starts, offsets)
    packed_spans = (
        starts - offsets[arrays.offsets_to_parent_indices(list_offsets)]
    ) << 32 | (ends - starts)
    return arrays.make_list_array(
        list_offsets, arrays.make_struct_array(anchor=anchors, place=packed_spans)
    )


def _split_into_pieces(texts: pa.Array, length: int, anchor_bytes: int) -> pa.ListArray:
    offsets, data = arrays.unpack_string_array(texts)
    anchors, starts, ends, _ = _anchor_runs(offsets, data, length, anchor_bytes)
    list_offsets = np.searchsorted(starts, offsets)
    raw_bytes = data.tobytes()
    pieces = [
        raw_bytes[start : end + length - 1]
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    shifts = starts - offsets[arrays.offsets_to_parent_indices(list_offsets)]
    return arrays.make_list_array(
        list_offsets,
        arrays.make_struct_array(
            anchor=anchors, shift=shifts, piece=pa.array(pieces, pa.binary())
        ),
    )


def _first_occurrences(groups: pa.ListArray, length: int) -> pa.ListArray:
    """Return the runs of windows that are first occurrences within their group. Pieces must be in corpus order."""
    group_offsets, pieces = arrays.unpack_list_array(groups)
    offsets, data = arrays.unpack_string_array(pieces)
    window_counts = np.diff(offsets) - length + 1
    suffixes = arrays.concat_ranges(offsets[:-1], window_counts)
    is_first = np.zeros(len(data), bool)
    is_first[suffixes] = True
    group_ids = np.repeat(
        arrays.offsets_to_parent_indices(group_offsets), window_counts
    )
    is_first[
        find_repeated_suffixes(PrefixHashes(data), suffixes, group_ids, length)
    ] = False

    starts, ends = arrays.find_true_runs(is_first, offsets)
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    list_offsets = np.searchsorted(piece_indices, group_offsets)
    member_indices = (
        piece_indices - group_offsets[arrays.offsets_to_parent_indices(list_offsets)]
    )
    return arrays.make_list_array(
        list_offsets,
        arrays.make_struct_array(
            member=member_indices,
            shift=starts - offsets[piece_indices],
            windows=ends - starts,
        ),
    )


def _find_candidate_windows(
    texts: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Find, for each document, the windows whose anchor occurs more than once in the corpus."""
    schema = "array<struct<anchor: bigint, place: bigint>>"
    runs = map_texts(
        "text", partial(_runs, length=length, anchor_bytes=anchor_bytes), schema
    )
    with Scratch(texts.sparkSession) as scratch:
        runs_df = scratch.stage(texts.select("document", runs.alias("runs"))).select(
            "document", inline("runs")
        )
        start = shiftright("place", 32)
        windows = span(start, start + col("place").bitwiseAND(0xFFFFFFFF))
        return stage(
            merge_spans_by_document(
                corpus.filter_duplicate_keys(runs_df, "anchor"), windows, "suspects"
            )
        )


def _split_by_anchor(
    passages: DataFrame,
    length: int,
    anchor_bytes: int,
    max_group: int,
    scratch: Scratch,
) -> DataFrame:
    """Split passages (``document``, ``start``, ``piece``) into distinct pieces, re-splitting skewed anchors."""
    schema = "array<struct<anchor: bigint, shift: bigint, piece: binary>>"
    unskewed_dfs = []
    for anchor_size in sorted(
        {anchor_bytes, length - (length - anchor_bytes) // 4, length}
    ):
        pieces_col = map_texts(
            "piece",
            partial(_split_into_pieces, length=length, anchor_bytes=anchor_size),
            schema,
        )
        pieces = passages.select("document", "start", inline(pieces_col))
        pieces = pieces.withColumn("start", col("start") + col("shift")).drop("shift")
        pieces = scratch.stage(
            first_per_key(pieces, ["anchor", "piece"], ["document", "start"])
        )
        skewed_anchors = scratch.stage(
            pieces.groupBy("anchor")
            .count()
            .filter(col("count") > max_group)
            .select("anchor")
        )
        if anchor_size == length or skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, unskewed_dfs, pieces)
        unskewed_dfs.append(pieces.join(skewed_anchors, "anchor", "left_anti"))
        passages = pieces.join(skewed_anchors, "anchor", "left_semi")


def _first_windows_by_document(pieces: DataFrame, length: int) -> DataFrame:
    """Find, for each document, the windows in its pieces that are first occurrences."""

    @arrow_udf("array<struct<member: bigint, shift: bigint, windows: bigint>>")
    def sort_suffixes(groups: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_budget(
            np.diff(arrays.unpack_list_array(groups)[0]) * length, 2 * _SLAB_BYTES
        )
        return pa.concat_arrays(
            [_first_occurrences(groups[chunk], length) for chunk in chunks]
        )

    members = sort_array(collect_list(struct("document", "start", "piece"))).alias(
        "members"
    )
    groups = (
        pieces.groupBy("anchor")
        .agg(members)
        .select("members", sort_suffixes("members.piece").alias("runs"))
    )

    def to_document_span(run: Column) -> Column:
        piece = get("members", run["member"].cast("int"))
        start = piece["start"] + run["shift"]
        return struct(
            piece["document"].alias("document"),
            span(start, start + run["windows"]).alias("windows"),
        )

    return merge_spans_by_document(
        groups.select(inline(transform("runs", to_document_span))),
        col("windows"),
        "firsts",
    )


def _windows_to_byte_spans(windows: Column, length: int) -> Column:
    return transform(windows, lambda run: span(run["start"], run["end"] + length - 1))


def _removed_byte_spans(
    candidates: Column, first_windows: Column, length: int
) -> Column:
    """Return the byte spans covered by ``candidates`` minus ``first_windows``, which must be a subset of them."""
    starts = sort_array(concat(candidates["start"], first_windows["end"]))
    ends = sort_array(concat(first_windows["start"], candidates["end"]))
    duplicates = F.filter(
        zip_with(starts, ends, span), lambda run: run["start"] < run["end"]
    )
    return merge_spans(_windows_to_byte_spans(duplicates, length))


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, anchor_bytes: int = 32, max_group: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Texts are UTF-8. Matches never cross documents, may overlap, and are evaluated against the original input.
    Adds the maximal ``removed_spans`` and the ``kept`` bytes, which may begin or end inside a multi-byte character.
    Nothing is removed from null or short texts. ``anchor_bytes`` and ``max_group``, the maximum number of pieces
    sorted together, only affect performance.
    """
    if not 1 <= anchor_bytes <= length or length < 2:
        raise ValueError(
            "A string has at least two bytes, and an anchor lies inside it."
        )
    texts = docs.select(corpus.document_key(), text_bytes().alias("text"))
    candidates = _find_candidate_windows(texts, length, anchor_bytes)
    excerpts = corpus.extract_spans(
        col("text"), _windows_to_byte_spans(col("suspects"), length)
    )
    passages = arrays_zip(col("suspects.start").alias("start"), excerpts.alias("piece"))
    with Scratch(docs.sparkSession) as scratch:
        candidate_passages = texts.join(candidates, "document").select(
            "document", inline(passages)
        )
        distinct_passages = scratch.stage(
            first_per_key(candidate_passages, ["piece"], ["document", "start"])
        )
        first_windows = _first_windows_by_document(
            _split_by_anchor(
                distinct_passages, length, anchor_bytes, max_group, scratch
            ),
            length,
        )
        spans = _removed_byte_spans(
            col("suspects"), coalesce("firsts", array()), length
        )
        removed = stage(
            candidates.join(first_windows, "document", "left").select(
                "document", spans.alias("spans")
            )
        )
    return corpus.with_span_columns(
        docs,
        removed,
        lambda spans: {
            "kept": corpus.replace_spans(text_bytes(), spans),
            "removed_spans": spans,
        },
    )
