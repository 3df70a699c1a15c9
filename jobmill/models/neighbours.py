"""Exact search for each sparse vector's nearest higher-ranked neighbour, without materializing all pairs.

The number of similar pairs can grow quadratically when vectors share common terms. Vectors are therefore hashed
into blocks of bounded size, each pair of blocks is compared in one task, and only each vector's best match is emitted.
The module is pickled by value, so executors do not need the library installed.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from jobmill.operators.keyed import first_per_key
from jobmill.staging import Scratch, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate block size in terms, including a fixed overhead per vector.
BLOCK_TERMS = 1 << 19
_VECTOR_TERMS = 16
# Ring distances processed per pass, which bounds the number of block replicas on disk.
_DISTANCES_PER_PASS = 2
# Batch sizes: vectors and terms per dense multiplication, and products per sparse batch.
_SIDE, _PRODUCTS = 128, 1 << 19
# Approximate cost of one sparse product relative to one product in a dense matrix multiplication.
_LIST_COST = 400
# Products of values quantized to this step sum exactly, so equal vectors tie regardless of summation order.
_GRID = 2.0**-25
# Fixed-point scale for similarities: each product is rounded to billionths before summing.
_UNITS = 10**9


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays pairing each ``i`` with the ``counts[i]`` integers starting at ``starts[i]``."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )


def _expand_ranges_in_batches(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    boundaries = np.flatnonzero(np.diff(np.cumsum(counts) // _PRODUCTS)) + 1
    for start, end in pairwise([0, *boundaries, len(counts)]):
        range_ids, positions = _expand_ranges(starts[start:end], counts[start:end])
        yield range_ids + start, positions


def _round_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _GRID) * _GRID


class _Entries(NamedTuple):
    """Sparse vectors in coordinate (COO) format: parallel arrays of vector index, term and value."""

    owners: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "_Entries":
        return self._make(array[indices] for array in self)


def _flatten_vectors(vectors: pa.Table) -> _Entries:
    vector_ids = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["terms"]).to_numpy()
    )
    return _Entries(
        vector_ids,
        *(pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "values")),
    )


class _InvertedIndex:
    """Index from each term to the vectors of a block that contain it."""

    def __init__(self, vectors: pa.Table):
        entries = _flatten_vectors(vectors)
        self.ranks = vectors["place"].to_numpy()
        self.terms, term_ids, self.counts = np.unique(
            entries.terms, return_inverse=True, return_counts=True
        )
        self.starts = np.cumsum(self.counts) - self.counts
        self.entries = entries._replace(terms=term_ids).take(
            np.argsort(term_ids, kind="stable")
        )
        self.keys = self.entries.terms * len(vectors) + self.entries.owners
        self.longest = np.sqrt(np.bincount(entries.owners, entries.values**2).max())

    def shared(self, queries: _Entries) -> _Entries:
        """Return the query entries whose terms are in the index, with terms mapped to the index's term IDs."""
        term_ids = np.searchsorted(self.terms, queries.terms) % len(self.terms)
        return queries._replace(terms=term_ids).take(
            self.terms[term_ids] == queries.terms
        )

    def _candidates(
        self, queries: _Entries, rank: int, min_similarity: float
    ) -> np.ndarray:
        """Return vectors above ``rank``, pruning those sharing only common terms that cannot reach the threshold."""
        queries = queries.take(
            np.lexsort([-self.counts[queries.terms], queries.owners])
        )
        cum_squares = np.append(0, np.cumsum(queries.values**2))
        prefix_norms = np.sqrt(
            cum_squares[1:]
            - cum_squares[np.searchsorted(queries.owners, queries.owners)]
        )
        probe_terms = np.unique(
            queries.terms[prefix_norms * self.longest >= min_similarity]
        )
        matched = np.zeros(len(self.ranks), bool)
        matched[
            self.entries.owners[
                _expand_ranges(self.starts[probe_terms], self.counts[probe_terms])[1]
            ]
        ] = True
        return np.flatnonzero(matched & (self.ranks > rank))

    def _estimates(
        self, queries: _Entries, num_queries: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Compute quantized similarities, using dense products for common terms and sparse ones for rare terms."""
        scores = np.zeros((num_queries, len(candidates) + 1))
        # Non-candidates map to an extra last column, which is dropped on return.
        column_map = np.full(len(self.ranks), len(candidates))
        column_map[candidates] = np.arange(len(candidates))
        terms, term_counts = np.unique(queries.terms, return_counts=True)
        common_terms = terms[
            term_counts * self.counts[terms] * _LIST_COST >= scores.size
        ]
        for offset in range(0, len(common_terms), _SIDE):
            batch_terms = common_terms[offset : offset + _SIDE]
            left = np.zeros((num_queries, len(batch_terms)))
            right = np.zeros((len(batch_terms), scores.shape[1]))
            range_ids, positions = _expand_ranges(
                self.starts[batch_terms], self.counts[batch_terms]
            )
            query_batch = queries.take(np.isin(queries.terms, batch_terms))
            left[
                query_batch.owners, np.searchsorted(batch_terms, query_batch.terms)
            ] = _round_to_grid(query_batch.values)
            right[range_ids, column_map[self.entries.owners[positions]]] = (
                _round_to_grid(self.entries.values[positions])
            )
            scores += left @ right
        rare_entries = queries.take(~np.isin(queries.terms, common_terms))
        for range_ids, positions in _expand_ranges_in_batches(
            self.starts[rare_entries.terms], self.counts[rare_entries.terms]
        ):
            query_batch = rare_entries.take(range_ids)
            index_batch = self.entries.take(positions)
            flat_indices = (
                query_batch.owners * scores.shape[1] + column_map[index_batch.owners]
            )
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                _round_to_grid(query_batch.values) * _round_to_grid(index_batch.values),
            )
        return scores[:, :-1]

    def _similarities(
        self, queries: _Entries, query_ids: np.ndarray, candidate_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the similarity of each query-candidate pair, in billionths."""
        starts, ends = (
            np.searchsorted(queries.owners, query_ids, side)
            for side in ("left", "right")
        )
        sums = np.zeros(len(query_ids), np.int64)
        for pair_ids, positions in _expand_ranges_in_batches(starts, ends - starts):
            keys = queries.terms[positions] * len(self.ranks) + candidate_ids[pair_ids]
            key_positions = np.searchsorted(self.keys, keys) % len(self.keys)
            products = (
                queries.values[positions]
                * self.entries.values[key_positions]
                * (self.keys[key_positions] == keys)
            )
            np.add.at(
                sums, pair_ids, np.floor(products * _UNITS + 0.5).astype(np.int64)
            )
        return sums

    def nearest(
        self, queries: _Entries, ranks: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Return rows of (query, most similar higher-ranked vector, similarity). Ties go to the lowest index."""
        tolerance = 3 * _GRID * np.bincount(queries.owners, minlength=len(ranks))
        candidates = self._candidates(
            queries, ranks.min(), min_similarity - tolerance.max()
        )
        if not len(candidates):
            return np.zeros((0, 3), np.int64)
        scores = self._estimates(queries, len(ranks), candidates)
        scores[ranks[:, None] >= self.ranks[candidates]] = -1
        best = np.arange(len(ranks)), scores.argmax(1)
        rescore_mask = (
            scores >= (np.maximum(scores[best], min_similarity) - tolerance)[:, None]
        ) & (scores < scores[best][:, None])
        rescore_mask[best] = scores[best] >= min_similarity - tolerance
        rows, columns = np.nonzero(rescore_mask)
        matches = np.column_stack(
            [
                rows,
                candidates[columns],
                self._similarities(queries, rows, candidates[columns]),
            ]
        )
        matches = matches[np.lexsort([columns, -matches[:, 2], rows])][
            np.unique(rows, return_index=True)[1]
        ]
        return matches[matches[:, 2] >= round(min_similarity * _UNITS)]


def _search_nearest_neighbours(
    queries: pa.Table, corpus: pa.Table, min_similarity: float
) -> Iterator[np.ndarray]:
    """Yield batches of (query node, nearest higher-ranked node in ``corpus``, similarity) rows."""
    # Batch queries by their highest-weighted term, since those share most of their candidates.
    queries = queries.sort_by([("heaviest", "ascending"), ("place", "ascending")])
    corpus = corpus.sort_by("node")
    index = _InvertedIndex(corpus)
    entries = _flatten_vectors(queries)
    corpus_nodes = corpus["node"].to_numpy()
    entries = index.shared(
        entries._replace(
            values=pc.list_flatten(queries["weights"]).to_numpy() * entries.values
        )
    )
    query_nodes = queries["node"].to_numpy()
    ranks = queries["place"].to_numpy()
    for offset in range(0, len(query_nodes), _SIDE):
        batch = entries.take(
            slice(*np.searchsorted(entries.owners, [offset, offset + _SIDE]))
        )
        matches = index.nearest(
            batch._replace(owners=batch.owners - offset),
            ranks[offset : offset + _SIDE],
            min_similarity,
        )
        yield np.column_stack(
            [
                query_nodes[offset + matches[:, 0]],
                corpus_nodes[matches[:, 1]],
                matches[:, 2],
            ]
        )


def _find_block_matches(
    vectors: DataFrame, num_blocks: int, distances: range, min_similarity: float
) -> DataFrame:
    """Find each vector's best match in every block at one of the given ring ``distances`` from its own block."""

    def search_block_pair(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        block_a, block_b = (block.as_py() for block in key)
        sort_keys = [
            (f"rank.{field.name}", "ascending") for field in group["rank"].type
        ]
        group = group.append_column(
            "place",
            pa.array(
                np.argsort(pc.sort_indices(group.flatten(), sort_keys).to_numpy())
            ),
        )
        by_block = {
            block: group.filter(pc.equal(group["block"], block))
            for block in {block_a, block_b}
        }
        directions = (
            {(block_a, block_b), (block_b, block_a)}
            if all(map(len, by_block.values()))
            else ()
        )
        matches = (
            batch
            for src, dst in directions
            for batch in _search_nearest_neighbours(
                by_block[src], by_block[dst], min_similarity
            )
        )
        return pa.table(
            [*np.vstack([np.zeros((0, 3), np.int64), *matches]).T],
            ["node", "parent", "similarity"],
        )

    def block_pair_key(*offsets: int) -> Column:
        return struct(
            *(
                pmod(col("block") + offset, num_blocks).alias(side)
                for side, offset in zip("ab", offsets)
            )
        )

    offset_pairs = sorted(
        {pair for distance in distances for pair in ((0, distance), (-distance, 0))}
    )
    replicated = vectors.select(
        "*", inline(F.array(*(block_pair_key(*pair) for pair in offset_pairs)))
    )
    # Block pairs are compute-heavy for their size, so fix the partition count to stop AQE from coalescing them.
    block_pairs = replicated.repartition(
        4 * num_blocks * len(distances), "a", "b"
    ).groupBy("a", "b")
    return block_pairs.applyInArrow(
        search_block_pair, "node long, parent long, similarity long"
    )


def find_nearest_higher_ranked(entries: DataFrame, min_similarity: float) -> DataFrame:
    """Find each ``node``'s ``parent``: the most similar node of higher ``rank`` that reaches ``min_similarity``.

    ``entries`` has one row per ``node`` and ``term``, with a ``value`` and a ``weight`` between 0 and 1; ``rank`` is a
    struct. A node's similarity to another is the sum, over their shared terms, of its own weight times both values.
    Ties go to the lowest node ID.
    """
    term = xxhash64("term")
    value = col("value")
    weight = col("weight")
    entry = struct(term.alias("terms"), value.alias("values"), weight.alias("weights"))
    top_term = max_by(term, value * weight).alias("heaviest")
    by_node = entries.groupBy("node", "rank").agg(
        top_term, sort_array(collect_list(entry)).alias("all")
    )
    with Scratch(entries.sparkSession) as scratch:
        vectors = scratch.stage(
            by_node.select(
                "node", "rank", "heaviest", "all.terms", "all.values", "all.weights"
            )
        )
        (total_terms,) = vectors.agg(F.sum(size("terms") + _VECTOR_TERMS)).first()
        # Use an odd block count so that any two blocks have a unique shortest path around the ring.
        num_blocks = ((total_terms or 0) // BLOCK_TERMS + 1) | 1
        vectors, distances = vectors.withColumn(
            "block", pmod(xxhash64("node"), num_blocks)
        ), range(num_blocks // 2 + 1)
        best_matches = None
        for start in distances[::_DISTANCES_PER_PASS]:
            matches = _find_block_matches(
                vectors,
                num_blocks,
                distances[start : start + _DISTANCES_PER_PASS],
                min_similarity,
            )
            matches = matches if best_matches is None else matches.union(best_matches)
            best_matches = scratch.stage(
                first_per_key(matches, ["node"], [desc("similarity"), "parent"])
            )
        return stage(best_matches.drop("similarity"))
