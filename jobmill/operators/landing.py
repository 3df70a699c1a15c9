"""Prepare delivered captures for a landing table partitioned by run day and kind."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, lag, lit, pmod, xxhash64

from jobmill.functions.times import utc_day
from jobmill.operators.keyed import drop_duplicate_deliveries, skew_join
from jobmill.sources.captures import request_failed, request_succeeded
from jobmill.staging import stage

PARTITION_COLUMNS = ["run_day", "kind"]
CAPTURES_PER_FILE = 100_000


def with_landing_columns(captures: DataFrame) -> DataFrame:
    """Add ``usable`` (true for a 2xx status) and ``run_day`` (the UTC date of the run)."""
    return captures.withColumns(
        {"usable": request_succeeded(), "run_day": utc_day(col("run_ts"))}
    )


def count_deliveries(captures: DataFrame) -> DataFrame:
    """Return one row per distinct capture, without its body, with the number of ``copies`` delivered."""
    grouped = with_landing_columns(captures).groupBy(
        *PARTITION_COLUMNS, "cif", "capture_id", "http_status"
    )
    return grouped.agg(count("*").alias("copies"))


def summarize_fetch_health(delivery_counts: DataFrame) -> DataFrame:
    """Count fetch outcomes and employers without data per run day and kind, from ``count_deliveries`` output."""
    metrics = {
        "landed": count("*"),
        "repeats": F.sum(col("copies") - 1),
        "usable": count_if(request_succeeded()),
        "failed_requests": count_if(request_failed()),
        "http_errors": count_if(~request_succeeded() & ~request_failed()),
    }
    employer_metrics = delivery_counts.groupBy(*PARTITION_COLUMNS, "cif").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return employer_metrics.groupBy(*PARTITION_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in metrics),
        count("*").alias("employers"),
        count_if(employer_metrics["usable"] == 0).alias("employers_without_data"),
    )


def get_captures_to_land(
    captures: DataFrame,
    delivery_counts: DataFrame,
    landed: DataFrame,
    captures_per_file: int = CAPTURES_PER_FILE,
) -> DataFrame:
    """Deduplicate captures, exclude those already ``landed``, and split each partition into roughly file-sized groups.

    A single shuffle of the bodies handles all three steps: landed IDs sort ahead of the new rows in their
    group, and only the first row per ID is kept, provided it is new. A separate deduplication shuffle runs
    first only if the duplicates of a single capture would exceed the group size.
    """
    if not delivery_counts.filter(col("copies") > captures_per_file).isEmpty():
        captures = drop_duplicate_deliveries(captures, "capture_id")
    incoming = with_landing_columns(captures)
    # An empty kind is read back from its partition directory as null.
    landed_ids = landed.select(
        *PARTITION_COLUMNS, "capture_id", lit(False).alias("is_new")
    ).fillna("", "kind")
    combined = incoming.withColumn("is_new", lit(True)).unionByName(
        landed_ids, allowMissingColumns=True
    )

    # Stage this table so that Spark knows how small it is before planning a shuffle for the join.
    file_counts = stage(
        delivery_counts.groupBy(*PARTITION_COLUMNS).agg(
            ceil(count("*") / captures_per_file).alias("files")
        )
    )
    file_index = pmod(xxhash64("capture_id"), col("files"))
    previous_id = lag("capture_id").over(
        Window.partitionBy(*PARTITION_COLUMNS, file_index).orderBy(
            "capture_id", "is_new"
        )
    )
    with_previous_id = skew_join(
        combined, file_counts, PARTITION_COLUMNS, "inner"
    ).withColumn("previous", previous_id)
    return with_previous_id.filter(
        "is_new AND capture_id IS DISTINCT FROM previous"
    ).select(*incoming.columns)
