"""Vectorized helpers for text batches stored as flat NumPy arrays: bytes, words, hashes and ragged lists."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each exceeding ``budget`` by at most the size of one row."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // budget)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flat values of an Arrow list array, treating null lists as empty."""
    return (
        counts_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )


def make_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets and a byte buffer."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_string_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and byte buffer of an Arrow string array, which must not contain nulls."""
    texts = texts.cast(pa.binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def classify_characters(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each byte of valid UTF-8 with the class of the character it belongs to."""
    lookup_table = bytes(classify(chr(code)) for code in range(128)) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_codes, inverse = np.unique(code_points, return_inverse=True)
    code_classes = np.array(
        [classify(chr(code)) for code in unique_codes.tolist()], np.uint8
    )
    classes[non_ascii] = np.repeat(
        code_classes[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    block_counts = (ends - starts + 7) >> 3
    block_offsets = counts_to_offsets(block_counts)
    positions = 8 * np.arange(block_offsets[-1]) + np.repeat(
        starts - 8 * block_offsets[:-1], block_counts
    )
    remaining_bytes = (np.repeat(ends, block_counts) - positions).astype(np.uint64)
    blocks = uint64_view[positions] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix64(blocks + remaining_bytes * GOLDEN_RATIO_64), block_offsets[:-1]
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    combined = np.zeros(num_ngrams, np.uint64)
    for shift in range(size):
        combined = combined * GOLDEN_RATIO_64 + hashes[shift : shift + num_ngrams]
    return mix64(combined)


class WordSpans(NamedTuple):
    """The words of a text batch, as spans into a single buffer with a newline before and after each text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def values(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return make_binary_array(boundaries, self.data).take(
            np.arange(0, len(boundaries) - 1, 2)
        )


def non_separator_predicate(separators: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """Return a vectorized predicate that is true for bytes not in ``separators``."""
    lookup_table = bytes(code not in separators for code in range(256))
    return lambda data: np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(
    texts: pa.Array,
    is_word_byte: Callable[[np.ndarray], np.ndarray],
    lower_ascii: bool = False,
) -> WordSpans:
    """Split texts into maximal runs of bytes matching ``is_word_byte``, which must be false for newlines."""
    joined = b"\n".join([b"", *texts.to_pylist(), b""])
    data = np.frombuffer(joined.lower() if lower_ascii else joined, np.uint8)
    word_mask = is_word_byte(data)
    starts, ends = (
        (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
    return WordSpans(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


class CachingWordEncoder:
    """Encodes word sequences as id sequences, calling ``encode`` only for cache misses.

    The cache stops growing once it reaches ``capacity`` bytes. Frequent words tend to appear early enough to be cached.
    """

    def __init__(
        self, encode: Callable[[pa.BinaryArray], pa.ListArray], capacity: int = 64 << 20
    ):
        self._encode = encode
        self._capacity = capacity
        self._known = pa.schema(
            {"word": pa.binary(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def __call__(self, offsets: np.ndarray, words: pa.BinaryArray) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        matches = pc.index_in(self._known["word"], value_set=dict_encoded.dictionary)
        hit_indices = matches.drop_null().to_numpy()
        miss_mask = np.ones(len(dict_encoded.dictionary), bool)
        miss_mask[hit_indices] = False
        new_words = dict_encoded.dictionary.filter(miss_mask)
        new_ids = self._encode(new_words)
        word_ids = pa.concat_arrays(
            [*self._known["ids"].filter(matches.is_valid()).chunks, new_ids]
        )
        if len(new_words) and self._known.get_total_buffer_size() < self._capacity:
            self._known = pa.concat_tables(
                [self._known, pa.table([new_words, new_ids], schema=self._known.schema)]
            )

        permutation = np.empty(len(word_ids), np.int32)
        permutation[np.concatenate([hit_indices, np.flatnonzero(miss_mask)])] = (
            np.arange(len(word_ids))
        )
        id_offsets, ids = unpack_list_array(
            word_ids.take(permutation).take(dict_encoded.indices)
        )
        return make_list_array(id_offsets[offsets], ids)
