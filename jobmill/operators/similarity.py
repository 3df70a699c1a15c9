"""Near-duplicate detection for the job adverts of each employer.

Texts are compared by the Jaccard similarity of their three-word shingle sets, after deduplicating identical
sets. MinHash LSH (Broder 1997; Indyk and Motwani 1998) assigns the texts to buckets. An employer's boilerplate
can fill a bucket with texts below the similarity threshold, so oversized buckets are split by prefix
filtering (Xiao et al. 2008), which adds no false negatives. Every remaining candidate is verified exactly.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    lower,
    md5,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    unhex,
    xxhash64,
)

from jobmill.functions.core import with_column_evaluated_once
from jobmill.functions.text import SPACE
from jobmill.operators.graph import connected_components
from jobmill.operators.keyed import skew_join
from jobmill.operators.postings import get_latest_described_postings
from jobmill.staging import stage

MIN_SIMILARITY = 0.8
SHINGLE_SIZE = 3

# Use the longest band for which a pair at the threshold still collides with at least this probability.
_BAND_HIT_RATE = 0.16
_MAX_HASHES_PER_BAND = 16
# False negative rate for a pair at the threshold; the rate is far lower for more similar pairs.
_MISS_RATE = 0.005
# Stricter false negative rate for clustering, where one missed edge can split a cluster.
_LINK_MISS_RATE = 0.00001
# Groups above this size count as oversized and are joined in blocks of about this size.
_BLOCK_SIZE = 200


class AdvertTexts(NamedTuple):
    """``adverts`` maps each (cif, url) to a ``text`` ID; ``texts`` holds each ID's shingles and copy count."""

    adverts: DataFrame
    texts: DataFrame


def shingle_advert_texts(postings: DataFrame) -> AdvertTexts:
    """Convert each advert's latest text to a set of hashed shingles, dropping texts shorter than one shingle."""
    words = array_remove(F.split(lower("description"), SPACE), "")
    tokenized = with_column_evaluated_once(
        get_latest_described_postings(postings, "cif", "url"), "words", words
    )
    shingles = transform(
        sequence(lit(0), size("words") - SHINGLE_SIZE),
        lambda start: xxhash64(
            *(col("words")[start + offset] for offset in range(SHINGLE_SIZE))
        ),
    )
    shingled = tokenized.filter(size("words") >= SHINGLE_SIZE).select(
        "cif", "url", sort_array(array_distinct(shingles)).alias("shingles")
    )
    adverts = stage(
        shingled.withColumn(
            "text", unhex(md5(concat("cif", col("shingles").cast("string"))))
        )
    )
    texts = adverts.groupBy("cif", "text").agg(
        first("shingles").alias("shingles"),
        count("*").alias("copies"),
        F.min("url").alias("first_url"),
    )
    return AdvertTexts(adverts.drop("shingles"), stage(texts))


def _band_hashes(shingles: Column, threshold: float, miss_rate: float) -> Column:
    """Compute one hash per band of each shingle set's MinHash signature."""
    band_size = min(
        max(int(math.log(_BAND_HIT_RATE, threshold)), 1), _MAX_HASHES_PER_BAND
    )
    num_bands = math.ceil(math.log(miss_rate, 1 - threshold**band_size))
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (num_bands, band_size), dtype=np.uint64
    ) | np.uint64(1)

    @arrow_udf("array<bigint>")
    def band_hashes(sets: pa.Array) -> pa.Array:
        values = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        # The values are uniform hashes, so multiplying by an odd number is a good random permutation.
        hashes = [
            sum(np.minimum.reduceat(values * factor, starts) for factor in band)
            for band in multipliers
        ]
        hashes_by_set = np.stack(hashes, axis=1).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1, dtype=np.int32) * num_bands, hashes_by_set.ravel()
        )

    return band_hashes(shingles)


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets with a ``host`` row and at least one other row, and add each bucket's ``hosts`` count."""
    sizes = members.groupBy("bucket").agg(
        count("*").alias("size"), count_if("host").alias("hosts")
    )
    return stage(
        skew_join(
            members,
            sizes.filter("size > 1 AND hosts > 0").drop("size"),
            ["bucket"],
            "inner",
        )
    )


def _select_rarest_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """Select each text's probe prefix: enough of its rarest shingles that any similar text shares one.

    The smaller of two similar texts needs only the shorter index prefix, whose shingles are flagged as ``host``.
    """
    exploded = texts.select(
        "cif",
        "text",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    counted = skew_join(
        exploded, exploded.groupBy("cif", "shingle").count(), ["cif", "shingle"]
    )
    ranked = counted.withColumn(
        "rank",
        row_number().over(Window.partitionBy("text").orderBy("count", "shingle")),
    )

    def in_prefix(overlap: float) -> Column:
        return col("rank") <= col("size") - floor(col("size") * overlap) + 1

    is_indexed = in_prefix(2 * threshold / (1 + threshold)).alias("host")
    return ranked.filter(in_prefix(threshold) & (col("count") > 1)).select(
        "text", "shingle", is_indexed
    )


def _build_lsh_buckets(
    texts: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    if not 0 < threshold < 1:
        raise ValueError("The similarity threshold has to lie between 0 and 1.")
    bands = _band_hashes(col("shingles"), threshold, miss_rate)
    banded = texts.select("cif", "text", explode(bands).alias("band"))
    members = banded.select(
        xxhash64("cif", "band").alias("bucket"), "text", lit(True).alias("host")
    )
    return _filter_shared_buckets(stage(members))


def _split_large_buckets(
    buckets: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Split oversized buckets by prefix filtering. Each text must be compared with its buckets' ``host`` rows."""
    is_oversized = col("hosts") > _BLOCK_SIZE
    oversized = buckets.filter(is_oversized).select("bucket", "text")
    if oversized.isEmpty():
        return buckets
    prefixes = _select_rarest_shingles(
        texts.join(oversized, "text", "left_semi"), threshold
    )
    split = oversized.join(prefixes, "text").select(
        xxhash64("bucket", "shingle").alias("bucket"), "text", "host"
    )
    return buckets.filter(~is_oversized).unionByName(
        _filter_shared_buckets(stage(split))
    )


def _assign_block(member: str, size_col: str) -> Column:
    return pmod(xxhash64(member), ceil(col(size_col) / _BLOCK_SIZE)).alias("block")


def _explode_blocks(size_col: str) -> Column:
    return explode(
        sequence(lit(0).cast("bigint"), ceil(col(size_col) / _BLOCK_SIZE) - 1)
    ).alias("block")


def generate_candidate_pairs(
    texts: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the distinct candidate pairs (``text_a``, ``text_b``) within each employer."""
    buckets = _split_large_buckets(
        _build_lsh_buckets(texts, threshold, _MISS_RATE), texts, threshold
    )
    probe_side = buckets.select(
        "bucket", _explode_blocks("hosts"), col("text").alias("one")
    )
    index_side = buckets.filter("host").select(
        "bucket", _assign_block("text", "hosts"), col("text").alias("other")
    )
    pairs = skew_join(probe_side, index_side, ["bucket", "block"], "inner").filter(
        "one != other"
    )
    return pairs.select(
        least("one", "other").alias("text_a"), greatest("one", "other").alias("text_b")
    ).distinct()


def find_similar_texts(
    texts: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return pairs of distinct texts that meet the threshold, with each side's columns suffixed ``_a`` or ``_b``."""
    return _confirmed(generate_candidate_pairs(texts, threshold), texts, threshold)


def _confirmed(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            texts.toDF(*(f"{name}_{side}" for name in texts.columns)),
            [f"text_{side}"],
            "inner",
        )
    with_overlap = with_column_evaluated_once(
        pairs, "common", size(array_intersect("shingles_a", "shingles_b"))
    )
    similarity = col("common") / (
        size("shingles_a") + size("shingles_b") - col("common")
    )
    scored = with_overlap.withColumn("similarity", similarity).drop(
        "shingles_a", "shingles_b", "common"
    )
    return scored.filter(col("similarity") >= threshold)


def find_near_duplicate_adverts(
    postings: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return same-employer URL pairs whose texts meet the threshold, with their exact Jaccard similarity.

    Identical texts are expanded into URL pairs only in this final step, where the output requires it.
    For heavily duplicated texts, use ``cluster_near_duplicate_texts`` to get clusters instead of pairs.
    """
    adverts, texts = shingle_advert_texts(postings)
    exact_matches = texts.filter("copies > 1").selectExpr(
        "text AS text_a", "text AS text_b", "copies AS copies_b", "1D AS similarity"
    )
    text_pairs = (
        find_similar_texts(texts, threshold)
        .select(*exact_matches.columns)
        .unionByName(exact_matches)
    )

    urls = adverts.select("cif", col("text").alias("text_a"), col("url").alias("one"))
    probe_side = skew_join(urls, text_pairs, ["text_a"], "inner").select(
        "*", _explode_blocks("copies_b")
    )
    index_side = skew_join(
        adverts, texts.select("text", "copies"), ["text"], "inner"
    ).select(
        col("text").alias("text_b"),
        _assign_block("url", "copies"),
        col("url").alias("other"),
    )
    pairs = skew_join(probe_side, index_side, ["text_b", "block"], "inner").filter(
        "text_a != text_b OR one < other"
    )
    return pairs.select(
        "cif",
        least("one", "other").alias("url_a"),
        greatest("one", "other").alias("url_b"),
        "similarity",
    )


def generate_star_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each text with the minimum text ID in each of its buckets."""
    hubs = buckets.groupBy("bucket").agg(F.min("text").alias("text_a"))
    pairs = skew_join(
        buckets.select("bucket", col("text").alias("text_b")), hubs, ["bucket"], "inner"
    )
    return pairs.filter("text_a != text_b").select("text_a", "text_b").distinct()


def _assign_groups(df: DataFrame, links: DataFrame) -> DataFrame:
    groups = links.select(col("node").alias("text"), col("component").alias("group"))
    return skew_join(df, groups, ["text"]).withColumn(
        "group", coalesce("group", "text")
    )


def _generate_cross_group_pairs(buckets: DataFrame) -> DataFrame:
    """Return each bucket's unconnected pairs. Joining on groups first avoids generating same-group pairs."""
    index_side = buckets.filter("host").selectExpr(
        "bucket", "group AS other", "text AS text_b"
    )
    probe_side = skew_join(
        buckets, index_side.drop("text_b").distinct(), ["bucket"], "inner"
    ).filter("group != other")
    pairs = skew_join(probe_side, index_side, ["bucket", "other"], "inner")
    return pairs.selectExpr(
        "least(text, text_b) AS text_a", "greatest(text, text_b) AS text_b"
    ).distinct()


def cluster_near_duplicate_texts(
    postings: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Label each advert with the ``representative`` (minimum URL) of its near-duplicate cluster.

    The first pass compares each text with only one text per bucket, which connects a cluster of edited
    copies in linear time. Only buckets that still span multiple clusters are searched exhaustively.
    The false negative rate is about 1 in 100,000 for an edge at the threshold, and far lower above it.
    """
    adverts, texts = shingle_advert_texts(postings)
    buckets = _build_lsh_buckets(texts, threshold, _LINK_MISS_RATE)
    links = connected_components(
        _confirmed(generate_star_pairs(buckets), texts, threshold).selectExpr(
            "text_a a", "text_b b"
        )
    )

    grouped = _assign_groups(buckets, links)
    multi_group = (
        grouped.groupBy("bucket")
        .agg((F.min("group") != F.max("group")).alias("spans"))
        .filter("spans")
    )
    unresolved = stage(skew_join(buckets, multi_group, ["bucket"], "left_semi"))
    pairs = _generate_cross_group_pairs(
        _assign_groups(_split_large_buckets(unresolved, texts, threshold), links)
    )
    cross_group_links = _confirmed(pairs, texts, threshold).selectExpr(
        "text_a a", "text_b b"
    )
    members = _assign_groups(
        adverts, connected_components(cross_group_links.union(links))
    )
    groups = members.groupBy("group").agg(
        F.min("url").alias("representative"), count("*").alias("adverts")
    )
    return skew_join(members, groups, ["group"]).select(
        "cif", "url", "representative", "adverts"
    )
