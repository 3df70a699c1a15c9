"""Test rendezvous hashing against a Python reference, and check its balance and minimal-movement guarantees."""

import math
import re
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, expr, spark_partition_id, when

from jobmill.llm.queries import document_shards
from jobmill.llm.sharding import Shards, assign_shards, find_moved_rows, write_shards
from tests.llm.corpora import make_edge_case_documents, table
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings


def key_hash(key):
    seed = xxhash.xxh64_intdigest(bytes(8), 42)
    return seed if key is None else xxhash.xxh64_intdigest(str(key).encode(), seed)


def shard_of(key, num_shards):
    def score_shard(shard):
        seed = xxhash.xxh64_intdigest(struct.pack("<Q", key_hash(key)), 42)
        return math.log(
            ((xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 12) + 0.5)
            / 2**52
        )

    return max(range(num_shards), key=score_shard)


def expected_shard_assignments(docs):
    records = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    shard_sizes = Counter()
    for key, data in sorted(
        records,
        key=lambda item: (key_hash(item[0]) ^ 2**63, len(item[1]), zlib.crc32(item[1])),
    ):
        shard = shard_of(key, 24)
        record = {
            "doc_id": key,
            "size": len(data) + 8,
            "text_crc32": zlib.crc32(data),
            "law": "key",
        }
        yield {
            **record,
            "shard": shard,
            "slot": shard_sizes[shard],
            "grown_shard": shard_of(key, 25),
        }
        shard_sizes[shard] += 1


def test_assigns_shards_and_slots_without_python_udfs(spark, corpus):
    sharded_df = document_shards(spark, corpus.folder)
    assert_same_rows(
        collect_rows(sharded_df), expected_shard_assignments(corpus["documents"])
    )
    assert sharded_df.where("grown_shard NOT IN (shard, 24)").isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(sharded_df),
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = Shards({3: 1, 10: 2.5, 11: 0.5, 40: 4})
    shard_sizes = dict(
        spark.range(80_000).groupBy(shards.shard_of(col("id"))).count().collect()
    )
    assert shard_sizes == pytest.approx(
        {shard: 10_000 * weight for shard, weight in shards.weights.items()}, rel=0.05
    )


@pytest.mark.parametrize(
    ("after", "only", "share"),
    [
        (Shards.equal(9).grown(), "to_shard = 9", 1 / 10),
        (Shards.equal(9).without(4), "from_shard = 4", 1 / 9),
        (Shards({**Shards.equal(9).weights, 2: 2}), "to_shard = 2", 2 / 10 - 1 / 9),
    ],
)
def test_changing_one_shard_minimizes_data_movement(spark, after, only, share):
    moved_df = find_moved_rows(spark.range(50_000), Shards.equal(9), after, "id")
    assert dict(moved_df.groupBy(expr(only)).count().collect()) == {
        True: pytest.approx(50_000 * share, rel=0.06)
    }


def test_slot_assignment_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = assign_shards(
            skewed_df, Shards.equal(4), max_block_rows=100
        ).withColumn("task", spark_partition_id())
        result = collect_rows(result)
    shard_sizes = Counter(row["shard"] for row in result)
    assert {(row["shard"], row["slot"]) for row in result} == {
        (s, n) for s in shard_sizes for n in range(shard_sizes[s])
    }
    hot_key_counts = Counter(
        (row["shard"], row["task"]) for row in result if row["doc_id"] is None
    )
    assert (
        len(result) == 30_000
        and len({shard for shard, _ in hot_key_counts}) == 1
        and max(hot_key_counts.values()) < 2500
    )


def test_write_shards_preserves_rows_and_columns(spark, tmp_path):
    docs_df = table(spark, make_edge_case_documents())
    write_shards(docs_df, Shards.equal(3), str(tmp_path / "shards"), ties=["text"])
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        collect_rows(written_df.drop("shard", "slot")),
        collect_rows(docs_df.drop("shard", "slot")),
    )
    for shard in range(3):
        rows = pq.read_table(tmp_path / "shards" / f"shard={shard}").to_pylist()
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        assert {shard_of(row["doc_id"], 3) for row in rows} == {shard}
