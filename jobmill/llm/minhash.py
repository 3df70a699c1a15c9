"""One-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017)."""

import numpy as np
import pyarrow as pa

from jobmill.llm import arrays

_EMPTY_BIN = np.iinfo(np.uint64).max
# When few empty bins remain, each runs several probes per iteration, up to this many in total.
_PROBES_PER_STEP = 1 << 14


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of each text's shingles of ``shingle_words`` words, including duplicates.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text shorter than a shingle yields one
    shingle, and a text with no words yields none.
    """
    words = arrays.split_words(
        texts, arrays.non_separator_predicate(arrays.WHITESPACE_BYTES), lower_ascii=True
    )
    n_words = np.diff(words.offsets)
    padded_offsets = arrays.counts_to_offsets(np.maximum(n_words, shingle_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    return (
        arrays.counts_to_offsets(n_shingles),
        arrays.ngram_hashes(padded, shingle_words)[
            arrays.concat_ranges(padded_offsets[:-1], n_shingles)
        ],
    )


def compute_signatures(
    offsets: np.ndarray, hashes: np.ndarray, bins: int
) -> np.ndarray:
    """Compute a MinHash signature of ``bins`` values for each set.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets.

    The hash range is divided into bins, and each bin stores its minimum hash. An empty bin is densified by probing
    other bins and copying the first that was originally non-empty. The probe order is pseudo-random per bin and
    identical across sets.
    """
    signatures = np.full((len(offsets) - 1) * bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        signatures,
        arrays.offsets_to_parent_indices(offsets) * bins
        + ((hashes >> 32) * bins >> 32).view(np.int64),
        hashes,
    )
    is_filled = signatures != _EMPTY_BIN
    pending = np.flatnonzero(
        ~is_filled & np.repeat(is_filled.reshape(-1, bins).any(axis=1), bins)
    )
    attempt = 0
    while len(pending):
        attempts = np.arange(
            attempt, attempt + np.clip(_PROBES_PER_STEP // len(pending), 1, bins)
        )
        bin_indices = pending % bins
        probes = arrays.mix64(
            ((bin_indices[:, None] + 1) << 32 | attempts).view(np.uint64)
        )
        source_bins = (pending - bin_indices)[:, None] + (
            (probes >> 32) * bins >> 32
        ).view(np.int64)
        source_bins = source_bins[
            np.arange(len(pending)), is_filled[source_bins].argmax(axis=1)
        ]
        signatures[pending] = np.where(
            is_filled[source_bins], signatures[source_bins], _EMPTY_BIN
        )
        pending = pending[~is_filled[source_bins]]
        attempt = attempt + len(attempts)
    return signatures.reshape(-1, bins)
