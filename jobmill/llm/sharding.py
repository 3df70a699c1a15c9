"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998), using only built-in Spark functions.

Each shard gets a score from the hash of the record key and the shard id, scaled by its weight, and the record is
assigned to the highest-scoring shard. Scores are independent across shards, so adding a shard or increasing its
weight only moves records to that shard, and removing a shard only moves its own records.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from jobmill.functions.core import let
from jobmill.operators.keyed import unique_column_name
from jobmill.staging import stage

# Approximate number of blocks (hash ranges) across all shards. Slots are numbered per block.
_NUM_BLOCKS = 1 << 16
# Salts per skewed block. Only blocks with over 1/_NUM_SALTS of all rows are salted, so salted buckets number at most _NUM_BLOCKS.
_NUM_SALTS = 1 << 8


@dataclass(frozen=True)
class Shards:
    """Shard ids and their weights. Each shard's expected share of the distinct keys is proportional to its weight."""

    weights: Mapping[int, float]
    seed: int = 0

    def __post_init__(self):
        if not 0 < len(self.weights) <= _NUM_BLOCKS or not all(
            0 < weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError(
                f"There have to be 1 to {_NUM_BLOCKS} shards, each with a positive weight."
            )

    @classmethod
    def equal(cls, count: int, seed: int = 0) -> "Shards":
        """Create ``count`` equally weighted shards, numbered from 0."""
        return cls(dict.fromkeys(range(count), 1.0), seed)

    def grown(self, weight: float = 1.0) -> "Shards":
        """Return a copy with one additional shard, using the next id."""
        return Shards({**self.weights, max(self.weights) + 1: weight}, self.seed)

    def without(self, shard: int) -> "Shards":
        """Return a copy with the given shard removed."""
        return Shards(
            {
                shard_id: weight
                for shard_id, weight in self.weights.items()
                if shard_id != shard
            },
            self.seed,
        )

    def key_hash(self, key: Column) -> Column:
        """Hash the key as a string, so that changing the column type does not reassign rows."""
        return xxhash64(lit(self.seed).cast("bigint"), key.cast("string"))

    def shard_of(self, key: Column) -> Column:
        """Return the shard id for a key. Null is treated like any other key."""
        ids = lit(list(self.weights))
        weights = lit([float(weight) for weight in self.weights.values()])

        def select_shard(key_hash: Column) -> Column:
            def score_shard(shard: Column, weight: Column) -> Column:
                uniform = (
                    shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5
                ) / 2.0**52
                return struct(
                    (ln(uniform) / weight).alias("draw"), shard.alias("shard")
                )

            return array_max(zip_with(ids, weights, score_shard))["shard"]

        return let(self.key_hash(key), select_shard)


def _salt_skewed_blocks(
    bucketed_df: DataFrame, bucket_col: str, skewed_blocks: DataFrame
) -> DataFrame:
    """Salt the rows in ``skewed_blocks``. The salt is nondeterministic, so the result is staged before it is counted."""
    is_skewed_col = unique_column_name(bucketed_df, "crowded")
    flagged_df = bucketed_df.join(
        broadcast(skewed_blocks.select(bucket_col, lit(True).alias(is_skewed_col))),
        bucket_col,
        "left",
    )
    salt = when(
        col(is_skewed_col), pmod(F.hash(monotonically_increasing_id()), lit(_NUM_SALTS))
    ).otherwise(0)
    return stage(
        flagged_df.withColumn(bucket_col, col(bucket_col).withField("lane", salt)).drop(
            is_skewed_col
        )
    )


def assign_shards(
    df: DataFrame,
    shards: Shards,
    key: str = "doc_id",
    ties: Sequence[str] = (),
    max_block_rows: int = 1_000_000,
) -> DataFrame:
    """Add each row's ``shard``, determined only by its key, and its ``slot``, a contiguous 0-based index in the shard.

    Slots are ordered by key hash, which shuffles each shard reproducibly. No single task numbers an entire shard:
    rows are first counted per hash range, then each range is numbered from its own offset.

    Rows with the same key, including null, share a shard and are ordered by the tie-breaker columns ``ties``. If a
    hot key gives its range more than ``max_block_rows`` rows and more than 1/256 of the table, the range is salted
    across tasks and its slot order is nondeterministic. Empty input produces empty output.
    """
    bucket_col = unique_column_name(df, "place")
    offset_col = unique_column_name(df, "offset")
    key_hash = shards.key_hash(col(key))
    block_bits = max((_NUM_BLOCKS // len(shards.weights)).bit_length() - 1, 1)
    shard = shards.shard_of(col(key)).alias("shard")
    block = shiftright(key_hash, 64 - block_bits).alias("block")
    bucketed_df = df.withColumn(bucket_col, struct(shard, block, lit(0).alias("lane")))

    bucket_sizes = stage(bucketed_df.groupBy(bucket_col).count())
    total_rows, max_bucket_size = (
        bucket_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_bucket_size > (
        skew_threshold := max(max_block_rows, total_rows // _NUM_SALTS)
    ):
        bucketed_df = _salt_skewed_blocks(
            bucketed_df, bucket_col, bucket_sizes.filter(col("count") > skew_threshold)
        )
        bucket_sizes = bucketed_df.groupBy(bucket_col).count()

    # At most 2 * _NUM_BLOCKS blocks and _NUM_SALTS * _NUM_SALTS salted buckets are broadcast, regardless of table size.
    running_total = F.sum("count").over(
        Window.partitionBy(f"{bucket_col}.shard").orderBy(bucket_col)
    )
    offsets = broadcast(
        bucket_sizes.select(
            bucket_col, (running_total - col("count")).alias(offset_col)
        )
    )
    numbered_df = bucketed_df.join(offsets, bucket_col).withColumn(
        "slot",
        col(offset_col)
        + row_number().over(
            Window.partitionBy(bucket_col).orderBy(key_hash, key, *ties)
        )
        - 1,
    )
    return numbered_df.withColumn("shard", col(f"{bucket_col}.shard")).drop(
        bucket_col, offset_col
    )


def write_shards(
    df: DataFrame,
    shards: Shards,
    path: str,
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> None:
    """Write the rows and their slots to a new Parquet directory, partitioned as ``shard=<id>``.

    Large shards are split into multiple files, each sorted by slot.
    """
    rebalanced_df = assign_shards(df, shards, key, ties).hint("rebalance", "shard")
    rebalanced_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def find_moved_rows(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return rows whose shard differs between two layouts, with ``from_shard`` and ``to_shard``. Requires no shuffle."""
    shard_cols = {
        "from_shard": old_shards.shard_of(col(key)),
        "to_shard": new_shards.shard_of(col(key)),
    }
    return df.withColumns(shard_cols).filter("from_shard != to_shard")
