"""Read and write bucketed Parquet tables, so that joining on the bucket key never shuffles the table.

The files work with any Parquet reader. Spark only reads bucket specs from its catalog, so each directory stores
its own spec in a marker file and is temporarily registered as an external table while it is written or opened.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobmill.folders import Folder

BUCKETS_SETTING = "spark.jobmill.buckets"
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Directory with an empty marker file whose name encodes the bucket count and keys, e.g. `200-url`.
_BUCKET_SPEC_FILE = "_buckets"


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for new tables: ``spark.jobmill.buckets`` if set, else the shuffle partition count."""
    return int(
        spark.conf.get(BUCKETS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def repartition_by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
    return df.repartition(get_bucket_count(df.sparkSession), *keys)


def join_by_bucket(
    table_df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join to a table that is about to be written bucketed by ``keys``.

    A broadcast join would save nothing, since the table is either already bucketed or must be shuffled anyway.
    If Spark switched to one after the shuffle, each task would get rows from every bucket and write a file for each.
    """
    return table_df.join(other_df.hint("merge"), list(keys), how)


@contextmanager
def _external_table(
    spark: SparkSession, path: str, schema: StructType, layout: str
) -> Iterator[str]:
    """Temporarily register ``path`` as an external table and yield its name. Dropping the table keeps the files."""
    table_name, (num_buckets, *keys) = f"jobmill_{uuid.uuid4().hex}", layout.split("-")
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet OPTIONS ('{SUCCESS_MARKER_SETTING}' = 'false') "
        f"CLUSTERED BY ({', '.join(keys)}) SORTED BY ({', '.join(keys)}) INTO {int(num_buckets)} BUCKETS LOCATION :path",
        {"path": Folder(spark, path).address()},
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write to a new directory, bucketed and sorted by ``keys``. The caller must write the success marker."""
    spark = df.sparkSession
    folder = Folder(df.sparkSession, path)
    layout = "-".join([str(get_bucket_count(spark)), *keys])
    if not folder.touch(f"{_BUCKET_SPEC_FILE}/{layout}"):
        raise FileExistsError(f"Another job is writing {path}")
    with _external_table(spark, path, df.schema, layout) as table_name:
        repartition_by_bucket(df, keys).write.insertInto(table_name)
    if not folder.size():
        # Empty buckets produce no files, but other readers need at least one to infer the schema.
        df.limit(0).write.option(SUCCESS_MARKER_SETTING, False).parquet(path, "append")
        folder.touch(f"{_BUCKET_SPEC_FILE}/0")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory, exposing its bucket spec (if any) to the optimizer."""
    layout = min(Folder(spark, f"{path}/{_BUCKET_SPEC_FILE}").names(), default="0")
    if layout == "0":
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    with _external_table(
        spark, path, schema or spark.read.parquet(path).schema, layout
    ) as table_name:
        return spark.table(table_name)
