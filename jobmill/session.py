"""Spark session configuration."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# JSON allows duplicate keys (the last value wins), but Spark rejects them by default. Jobs always
# apply this setting, including to sessions created by the caller.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Performance tuning only; results do not depend on these. Jobs apply them unless they are already set.
DEFAULT_SETTINGS = {
    # The legacy INT96 timestamp encoding has no statistics, so time filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Page bodies can be hundreds of kilobytes, so a default-sized batch could use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Page bodies compress tenfold and are expensive to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # AQE measures skew in bytes, which understates it because rows with the same hot key compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Read each bucket in one task, so it is rewritten as one file and sort-merge joins can skip the sort.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # The streams never drop late data, so their state is unbounded and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # JSON parsing requires UTF-8 as the JVM's default charset.
    "spark.executorEnv.LC_ALL": "C.UTF-8",
    # A job can have more stages than the default 100 cache entries, forcing recompilation on repeated passes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "jobmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration take precedence over the default settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_settings_if_unset(spark, {"spark.sql.session.timeZone": "UTC"})
    return configure_session(spark)


def apply_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply settings to a running session."""
    for name, value in settings.items():
        spark.conf.set(name, value)


def apply_settings_if_unset(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their names."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    apply_settings(spark, missing_settings)
    return list(missing_settings)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus any default settings that are not already set."""
    apply_settings_if_unset(spark, DEFAULT_SETTINGS)
    apply_settings(spark, REQUIRED_SETTINGS)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that none waits on another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
