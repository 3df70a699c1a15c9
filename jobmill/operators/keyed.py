"""Skew-tolerant deduplication, ranking, join and upsert operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from jobmill.buckets import repartition_by_bucket, join_by_bucket
from jobmill.functions.core import let


def unique_column_name(df: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it collides with no column in ``df`` or ``other_dfs``."""
    existing_names = {
        column.lower() for frame in (df, *other_dfs) for column in frame.columns
    }
    while name in existing_names:
        name += "_"
    return name


def drop_duplicate_deliveries(df: DataFrame, *id_cols: str) -> DataFrame:
    """Deduplicate identical rows that a log delivered more than once.

    Call this after extracting the required fields from large text columns: parsing a few duplicates
    is far cheaper than shuffling all of the text.
    """
    return df.dropDuplicates(list(id_cols))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Rows that tie on ``order_by`` must be exact duplicates."""
    rank_col = unique_column_name(df, "_rank")
    return top_n_per_key(df, keys, order_by, 1, rank_col).drop(rank_col)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    A side that was just grouped by the join keys would skip its shuffle, leaving the hot key in a single
    task. Adding the hash of the keys as an extra join key forces a shuffle on both sides. If ``lookup_df``
    turns out to be small, Spark broadcasts it instead.
    """
    hash_col = unique_column_name(df, "_key_hash", lookup_df)
    left, right = (
        side.withColumn(hash_col, xxhash64(*keys)) for side in (df, lookup_df)
    )
    joined = left.join(right, [hash_col, *keys], how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*df.columns)
    return joined.select(
        *df.columns, *(name for name in lookup_df.columns if name not in keys)
    )


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace entire rows by key and insert new ones. Both inputs must have one row per key."""
    unchanged = existing.join(incoming.select(*keys), list(keys), "left_anti")
    return incoming.select(*existing.columns).unionByName(unchanged)


def replace_rows(
    existing: DataFrame, delete_keys: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Delete the rows matching ``delete_keys`` and insert the ``incoming`` rows, bucket by bucket.

    Incoming rows are repartitioned by bucket, so a table that was published bucketed by those key columns is
    not shuffled here or when the result is published.
    """
    # Hide the key columns' lineage from the optimizer. If Spark saw that the incoming rows were just shuffled by these
    # keys, it would reuse that shuffle and coalesce its small partitions, which would no longer match the buckets.
    with_opaque_keys = incoming.withColumns(
        {name: let(col(name), lambda key: key) for name in delete_keys.columns}
    )
    unchanged = join_by_bucket(existing, delete_keys, delete_keys.columns, "left_anti")
    return repartition_by_bucket(
        with_opaque_keys.select(*existing.columns), delete_keys.columns
    ).unionByName(unchanged)
