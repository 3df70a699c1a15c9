"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidate edges.

1. Collapse exact duplicates into a single node.
2. Hash each band of a node's signature to a bucket. A bucket of n nodes yields n - 1 candidate edges to its hub.
3. Verify the candidate edges against the full shingle sets and compute connected components.
4. Star edges miss pairs that are similar to each other but not to the hub. For buckets whose members still span
   several components, apply exact prefix and parity filters that only pair nodes from different components.

Bucket sizes are not capped, and no bucket is collected into a single task.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    unhex,
    when,
)

from jobmill.llm import arrays, minhash
from jobmill.llm.corpus import (
    document_key,
    map_texts,
    bloom_filter_predicate,
    join_affected_rows,
    text_bytes,
)
from jobmill.operators.graph import connected_components
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.staging import Scratch, stage

# Each shingle flips one bit of a set's parity bitmap, so the Hamming distance between two bitmaps is a lower bound
# on the size of the sets' symmetric difference.
_PARITY_WORDS = 16
# Shingle sets take about 40x the memory of their texts, so pairs above this size are compared as integer arrays.
_LONG_PAIR_BYTES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent`` percent.

    With the default bands, the probability that a pair shares no bucket is about 1 in 80,000 at exactly 80%
    similarity, and 1 in 100 million at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 7

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Shingles and bands need a positive size, and percent lies between 1 and 100."
            )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingle hashes of each text."""
        offsets, hashes = minhash.shingle_hashes(texts, self.shingle_words)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_distinct = np.ones(len(hashes) + 1, bool)
        is_distinct[1:-1] = hashes[1:] != hashes[:-1]
        is_distinct[offsets] = True
        distinct_indices = np.flatnonzero(is_distinct)
        return arrays.make_list_array(
            np.searchsorted(distinct_indices, offsets),
            hashes[distinct_indices[:-1]].view(np.int64),
        )

    def sets_with_parity(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's distinct shingle hashes and their parity bitmap."""
        sets = self.shingle_sets(texts)
        n_bits = 64 * _PARITY_WORDS
        offsets, hashes = arrays.unpack_list_array(sets)
        flip_counts = np.bincount(
            arrays.offsets_to_parent_indices(offsets) * n_bits
            + hashes.to_numpy() % n_bits,
            minlength=len(texts) * n_bits,
        )
        parity = arrays.make_list_array(
            np.arange(len(texts) + 1) * _PARITY_WORDS,
            np.packbits(flip_counts & 1).view(np.int64),
        )
        return arrays.make_struct_array(shingles=sets, parity=parity)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's distinct shingle count and its LSH bucket in each band."""
        offsets, hashes = arrays.unpack_list_array(self.shingle_sets(texts))
        signatures = minhash.compute_signatures(
            offsets, hashes.to_numpy().view(np.uint64), self.bands * self.band_rows
        )
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), len(texts))
        for row in signatures.reshape(-1, self.band_rows).T:
            buckets = arrays.mix64(buckets * arrays.GOLDEN_RATIO_64 + row)
        buckets_per_text = arrays.make_list_array(
            np.arange(len(texts) + 1) * self.bands, buckets.view(np.int64)
        )
        return arrays.make_struct_array(
            n_shingles=np.diff(offsets), buckets=buckets_per_text
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def _numbered_shingles(self, *texts: bytes) -> list[np.ndarray]:
        """Encode each text's distinct shingles as collision-free integer ids shared across ``texts``."""
        size = self.shingle_words
        words = pc.ascii_split_whitespace(
            pa.array([text.lower().strip() for text in texts], pa.string())
        )
        word_ids = np.split(
            words.values.dictionary_encode().indices.to_numpy() + 1,
            words.offsets.to_numpy()[1:-1],
        )
        padded = [np.pad(ids, (0, max(size - len(ids), 0))) for ids in word_ids]
        counts = [len(ids) - size + 1 for ids in padded]
        shingle_ids = np.zeros(sum(counts), np.int64)
        for shift in range(size):
            shingle_ids = shingle_ids << 32 | np.concatenate(
                [ids[shift:][:count] for ids, count in zip(padded, counts)]
            )
            shingle_ids = np.sort(shingle_ids).searchsorted(shingle_ids)
        return [
            np.flatnonzero(np.bincount(ids))
            for ids in np.split(shingle_ids, np.cumsum(counts)[:-1])
        ]

    def confirm(self, texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        """Check whether each pair meets the Jaccard threshold, comparing words, not hashes. Texts must contain words."""
        results = []
        cached_shingles = lru_cache(maxsize=1)(self._shingles)
        for text, other_text in zip(texts.to_pylist(), other_texts.to_pylist()):
            if len(text) + len(other_text) > _LONG_PAIR_BYTES:
                shingles_a, shingles_b = self._numbered_shingles(text, other_text)
                n_shared = int(np.isin(shingles_a, shingles_b).sum())
            else:
                shingles_a = self._shingles(text)
                shingles_b = cached_shingles(other_text)
                n_shared = len(shingles_a & shingles_b)
            results.append(
                100 * n_shared
                >= self.percent * (len(shingles_a) + len(shingles_b) - n_shared)
            )
        return pa.array(results, pa.bool_())


def _star_edges(nodes: DataFrame) -> DataFrame:
    """Pair the ``hub`` of each ``bucket``, which is its smallest node id, with every other ``node`` in the bucket."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    return skew_join(
        members, hubs.filter("size > 1").drop("size"), ["bucket"], "inner"
    ).filter("node != hub")


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate node pairs (``a``, ``b``) whose full shingle sets meet the similarity threshold."""
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            texts.selectExpr(f"node AS {side}", f"text AS text_{side}"),
            [side],
            "inner",
        )

    @arrow_udf("boolean")
    def is_similar(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return similarity.confirm(texts, other_texts)

    return pairs.filter(is_similar("text_a", "text_b")).drop("text_a", "text_b")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return skew_join(df, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _find_unresolved_nodes(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes, with their components, that share a bucket with a different component, ignoring hubs."""
    members = _with_component(star_edges.select("bucket", "node"), components)
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("mixed")
    )
    return (
        skew_join(members, bucket_stats.filter("mixed"), ["bucket"], "left_semi")
        .select("node", "component")
        .distinct()
    )


def _build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Build a prefix-filter index of each set's rarest shingles.

    Any similar set from another component contains at least one of them. Given the rarest shingle that two sets
    share, their overlap is limited to that shingle and those after it in frequency order. This gives an upper
    bound on the size of the other set, stored as the shingle's ``reach``.
    """
    shingles = shingle_sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    cross_component = skew_join(
        shingles, shingle_stats.filter("mixed").drop("mixed"), ["shingle"], "inner"
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("frequency"), "shingle"))
        .cast("bigint")
    )
    with_size_bound = cross_component.withColumn(
        "reach", floor(max_overlap * (100 + percent) / percent) - col("size")
    )
    prefixes = with_size_bound.filter(
        100 * col("reach") >= percent * col("size").cast("bigint")
    ).drop("frequency")
    return prefixes.join(shingle_sets.select("node", "parity"), "node")


def _cross_component_candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return node pairs from different components that share a prefix shingle and pass the size and parity filters.

    Nodes are first joined to per-component summaries, which avoids a quadratic self-join within large components.
    """
    smaller_side = prefixes.filter("reach >= size").withColumnsRenamed(
        {name: f"{name}_b" for name in prefixes.columns if name != "shingle"}
    )
    summaries = smaller_side.groupBy("shingle", "component_b").agg(
        F.min("size_b").alias("size_b"),
        F.max("reach_b").alias("reach_b"),
        when(F.count("*") == 1, first("parity_b")).alias("parity_b"),
    )
    hamming_distance = " + ".join(
        f"bit_count(parity[{word}] ^ parity_b[{word}])" for word in range(_PARITY_WORDS)
    )
    is_candidate = f"""component != component_b AND size_b <= least(size, reach) AND size <= reach_b
        AND {100 + percent}L * coalesce({hamming_distance}, 0) <= {100 - percent}L * (size + size_b)"""
    probes = (
        skew_join(prefixes, summaries, ["shingle"], "inner")
        .filter(is_candidate)
        .drop("size_b", "reach_b", "parity_b")
    )
    pairs = skew_join(probes, smaller_side, ["shingle", "component_b"], "inner").filter(
        is_candidate
    )
    canonical_pairs = pairs.filter("size_b < size OR node_b < node")
    return canonical_pairs.selectExpr(
        "node AS a", "node_b AS b", "component", "component_b"
    ).distinct()


def _compute_components(
    star_edges: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Map each connected ``node`` to its ``component``, omitting the smallest node of each component."""
    edges = star_edges.selectExpr("node AS a", "hub AS b").distinct()
    components = connected_components(_confirmed(edges, texts, similarity))

    shingle_set_col = map_texts(
        "text",
        similarity.sets_with_parity,
        "struct<shingles: array<bigint>, parity: array<bigint>>",
    )
    unresolved = texts.join(
        _find_unresolved_nodes(star_edges, components), "node"
    ).withColumn("set", shingle_set_col)
    shingle_sets = scratch.stage(unresolved.select("node", "component", "set.*"))
    pairs = _cross_component_candidates(
        scratch.stage(_build_prefix_index(shingle_sets, similarity.percent)),
        similarity.percent,
    )
    merges = connected_components(
        _confirmed(pairs, texts, similarity).selectExpr(
            "component AS a", "component_b AS b"
        )
    )
    relabelled = _with_component(
        components.selectExpr("node AS member", "component AS node"), merges
    )
    return relabelled.selectExpr("member AS node", "component").unionByName(merges)


def _compute_equivalence_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and the ``first`` document in its equivalence class."""
    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select(document_key(), text_bytes().alias("text"))
        sketch = map_texts(
            "text",
            similarity.sketch,
            "struct<n_shingles: bigint, buckets: array<bigint>>",
        )
        sketches = texts.select(
            "document", unhex(sha2("text", 256)).alias("digest"), sketch.alias("sketch")
        )
        sketches = scratch.stage(sketches.select("document", "digest", "sketch.*"))
        deduplicated = first_per_key(
            sketches.filter("n_shingles > 0"), ["digest"], ["document"]
        )
        # The generated ids are non-deterministic, so materialize them before anything references them.
        nodes = scratch.stage(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )

        star_edges = scratch.stage(_star_edges(nodes))
        endpoints = star_edges.select(
            explode(array("node", "hub")).alias("node")
        ).distinct()
        candidates = scratch.stage(
            nodes.join(endpoints, "node", "left_semi").select("document", "node")
        )
        prefiltered = texts.filter(bloom_filter_predicate(candidates, col("document")))
        candidate_texts = first_per_key(prefiltered, ["document"], [lit(0)]).join(
            candidates, "document"
        )
        components = _compute_components(
            star_edges,
            scratch.stage(candidate_texts.select("node", "text")),
            similarity,
            scratch,
        )

        members = scratch.stage(
            _with_component(nodes.select("node", "digest", "document"), components)
        )
        representatives = first_per_key(
            members, ["component"], ["document"]
        ).selectExpr("component", "document AS first")
        representative_by_digest = skew_join(
            members.select("digest", "component"), representatives, ["component"]
        ).drop("component")
        classes = skew_join(
            sketches.drop("buckets"), representative_by_digest, ["digest"]
        )
        return stage(
            classes.select(
                "document", "n_shingles", coalesce("first", "document").alias("first")
            )
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag of each row.

    Documents are grouped into connected components of near-duplicate pairs. ``component_id`` is the id of the
    component's first document, which is the one kept. A null text or one with no words has no shingles and
    matches nothing.
    """
    return _compute_equivalence_classes(docs, similarity).selectExpr(
        "document.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "document = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first document of each component, with all its columns. If its row is duplicated, keep one copy."""
    kept_counts = (
        _compute_equivalence_classes(docs, similarity)
        .groupBy("document")
        .agg(count_if(expr("document = first")).alias("kept"))
    )
    duplicates = stage(kept_counts.filter("kept != 1"))

    def deduplicate(
        affected_rows: DataFrame, duplicate_keys: DataFrame, key: str
    ) -> DataFrame:
        return first_per_key(affected_rows, [key], [lit(0)]).join(
            duplicate_keys.filter("kept = 0").select(key), key, "left_anti"
        )

    return join_affected_rows(docs, duplicates, deduplicate)
