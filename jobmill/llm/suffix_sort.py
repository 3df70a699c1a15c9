"""Suffix sorting within a single task, using a mergesort that compares polynomial prefix hashes."""

from functools import reduce

import numpy as np

from jobmill.llm import arrays


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


class PrefixHashes:
    """Polynomial hashes, modulo 2 ** 64, of every prefix of a byte array.

    The hash of any substring can be derived from two prefix hashes.
    """

    def __init__(self, data: np.ndarray, base: int = int(arrays.GOLDEN_RATIO_64)):
        self.data = data
        self._inverse_powers = _powers(pow(base, -1, 1 << 64), len(data) + 1)
        self._sums = _powers(base, len(data) + 1)
        self._sums[1:] *= data
        np.cumsum(self._sums, out=self._sums)

    def sliding(self, size: int) -> np.ndarray:
        """Return the rolling hash of every substring of ``size`` bytes."""
        return (self._sums[size:] - self._sums[:-size]) * self._inverse_powers[:-size]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return each suffix pair's longest common prefix (LCP) length, up to ``limit``, by binary search on hashes."""
        operands = [
            (starts, self._sums[starts], self._inverse_powers[starts])
            for starts in (left, right)
        ]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(limit.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), limit)
            left_hashes, right_hashes = (
                (self._sums[starts + candidate_lcp] - start_sums) * scale
                for starts, start_sums, scale in operands
            )
            lcp += (candidate_lcp - lcp) * (left_hashes == right_hashes)
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each left suffix sorts at or before the right one, comparing the first ``depth`` bytes."""
        lcp = self.common_extension(left, right, depth - 1)
        return self.data[left + lcp] <= self.data[right + lcp]


def mergesort(
    hashes: PrefixHashes, suffixes: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffixes within each bucket given by ``bucket_offsets``, vectorized across all buckets and runs.

    To merge two runs, each suffix of the right run finds its insertion point in the left run by binary search.
    The left run then fills the remaining slots.
    """
    sizes, suffixes, width = np.diff(bucket_offsets), suffixes.copy(), 1
    while (unsorted := sizes > width).any():
        slots = arrays.concat_ranges(bucket_offsets[:-1][unsorted], sizes[unsorted])
        index_in_pair = arrays.concat_ranges(
            np.zeros(unsorted.sum(), int), sizes[unsorted]
        ) & (2 * width - 1)
        runs = suffixes[slots]
        right_indices = np.flatnonzero(index_in_pair >= width)
        left_start = right_indices - index_in_pair[right_indices]
        insert_pos = np.zeros(len(right_indices), np.int64)
        for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            insert_pos += step * hashes.in_order(
                runs[left_start + insert_pos + step - 1], runs[right_indices], depth
            )
        # Only a hash collision can put insertion points out of order. Keep them monotonic so no suffix is lost.
        insert_pos = np.maximum.accumulate(left_start + insert_pos) - left_start
        from_right = np.zeros(len(slots), bool)
        from_right[right_indices - width + insert_pos] = True
        suffixes[slots[from_right]], suffixes[slots[~from_right]] = (
            runs[right_indices],
            runs[index_in_pair < width],
        )
        width *= 2
    return suffixes


def find_repeated_suffixes(
    hashes: PrefixHashes, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first ``depth`` bytes match those of an earlier suffix in the same group.

    A radix pass on the leading bytes followed by the mergesort builds each group's suffix array, in which
    duplicates are adjacent. Adjacent suffixes are then compared byte by byte. If this reveals that a hash
    collision misplaced a suffix, the function falls back to sorting the raw bytes.
    """
    leading_bytes = (hashes.data[suffixes + shift] for shift in range(min(depth, 4)))
    radix_keys = reduce(lambda key, byte: key << 8 | byte, leading_bytes, group_ids)
    order = np.argsort(radix_keys)
    radix_keys, suffixes = radix_keys[order], suffixes[order]
    matches_previous = np.concatenate([[False], radix_keys[1:] == radix_keys[:-1]])
    suffixes = mergesort(
        hashes,
        suffixes,
        np.append(np.flatnonzero(~matches_previous), len(radix_keys)),
        depth,
    )

    prefixes = np.ndarray(
        len(hashes.data) - depth + 1, f"S{depth}", hashes.data, strides=(1,)
    )
    candidate_indices = np.flatnonzero(matches_previous)
    previous = prefixes[suffixes[candidate_indices - 1]]
    current = prefixes[suffixes[candidate_indices]]
    if (previous > current).any():
        suffixes = suffixes[np.lexsort((prefixes[suffixes], radix_keys))]
        previous = prefixes[suffixes[candidate_indices - 1]]
        current = prefixes[suffixes[candidate_indices]]
    matches_previous[candidate_indices] = previous == current
    run_offsets = np.append(np.flatnonzero(~matches_previous), len(suffixes))
    return suffixes[
        suffixes
        != np.repeat(
            np.minimum.reduceat(suffixes, run_offsets[:-1]), np.diff(run_offsets)
        )
    ]
