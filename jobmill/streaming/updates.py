"""Streams that process job table write requests from other systems.

Requests are applied in event-time order (when they were sent), however late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, lit, struct

from jobmill.operators import changes
from jobmill.schemas import JOB_TYPES, LONG, TEXT, TIME, table
from jobmill.session import run_concurrently
from jobmill.streaming.job_table import JobTable, get_latest_changes
from jobmill.streaming.runner import MicroBatch, QuerySpec, StreamRunner, StreamOptions
from jobmill.warehouse import open_source_and_sink

_REJECTED_SCHEMA = table(
    update_id=LONG, sent_at=TIME, op=TEXT, **JOB_TYPES, reason=TEXT
)
_UNCOUNTED_COLUMNS = [
    name for name in JOB_TYPES if name not in ("url", "cif", "status")
]


def stream_job_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Apply incoming upserts and deletes to the job table, and return it once the stream ends.

    Every micro-batch publishes the table and quarantines requests with a missing key or an unknown operation.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    runner = StreamRunner("job_updates", sink, options)
    job_table = JobTable(runner, source.read("jobs"))
    quarantine_table = runner.table(
        "quarantine/updates", _REJECTED_SCHEMA, ["update_id"], bucketed=False
    )

    def publish_batch(batch: MicroBatch) -> None:
        rejected_requests = batch.rows.filter(col("refused_id").isNotNull()).select(
            "request.*"
        )
        run_concurrently(
            spark,
            lambda: job_table.apply(batch),
            lambda: quarantine_table.upsert(batch, rejected_requests),
        )

    updates = source.read_stream("job_updates", options.files_per_batch)
    invalid_updates = updates.withColumn(
        "reason", changes.update_rejection_reason()
    ).filter(col("reason").isNotNull())
    rejections = invalid_updates.select(
        col("update_id").alias("refused_id"),
        struct(*_REJECTED_SCHEMA.names).alias("request"),
    )
    requests = changes.build_update_changes(updates).unionByName(
        rejections, allowMissingColumns=True
    )
    runner.run(
        QuerySpec(
            get_latest_changes(requests, "refused_id", request=first("request")),
            publish_batch,
        )
    )
    return job_table.rows.read()


def _recompute_job_counts(jobs: DataFrame, employers: DataFrame) -> DataFrame:
    """Compute job counts per employer. Summing ``at_start`` in ``employers`` gives the baseline for ``net_change``."""
    job_rows = jobs.select("cif", "status", lit(True).alias("stored"))
    combined = job_rows.unionByName(employers, allowMissingColumns=True).filter(
        col("cif") != ""
    )
    return combined.groupBy("cif").agg(
        count("stored").alias("total_jobs"),
        count_if(col("status") == "verified").alias("verified_jobs"),
        (count("stored") - F.sum("at_start")).alias("net_change"),
    )


def stream_dashboard_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain total and verified job counts per employer as jobs are written, reassigned and deleted.

    Every micro-batch publishes them as ``job_counts``. An employer with no jobs left keeps a row with zero counts.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    runner = StreamRunner("job_counts", sink, options)
    initial_jobs = source.read("jobs").drop(*_UNCOUNTED_COLUMNS)
    job_table = JobTable(runner, initial_jobs, runner.own("jobs"))
    counts_table = runner.table(
        "job_counts",
        _recompute_job_counts(
            initial_jobs, initial_jobs.selectExpr("cif", "1 AS at_start")
        ),
        ["cif"],
        False,
    )

    def publish_batch(batch: MicroBatch) -> None:
        baseline_counts = counts_table.before(batch).selectExpr(
            "cif", "total_jobs - net_change AS at_start"
        )
        job_table.apply(batch)
        counts_table.publish(
            _recompute_job_counts(
                job_table.rows.read(),
                baseline_counts.union(batch.rows.select("named_cif", lit(0))),
            )
        )

    updates = changes.build_update_changes(
        source.read_stream("job_updates", options.files_per_batch)
    ).drop(*_UNCOUNTED_COLUMNS)
    # An upsert adds its employer to the counts even if a later upsert supersedes it.
    upserted_employers = updates.filter(col("op") == changes.UPSERT).select(
        col("cif").alias("named_cif")
    )
    runner.run(
        QuerySpec(
            get_latest_changes(
                updates.unionByName(upserted_employers, allowMissingColumns=True),
                "named_cif",
            ),
            publish_batch,
        )
    )
    return counts_table.read()
