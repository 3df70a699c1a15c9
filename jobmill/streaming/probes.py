"""Streaming aggregations over link checks. They set no watermark, so late checks are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from jobmill.functions.times import utc_hour
from jobmill.functions.urls import host
from jobmill.operators.keyed import replace_rows, upsert
from jobmill.operators.link_history import (
    LINK_STATE_SCHEMA,
    SUMMARY_SCHEMA,
    group_checks_by_minute,
    link_states,
    summarize_minutes,
)
from jobmill.operators.liveness import classify_probes
from jobmill.session import run_concurrently
from jobmill.streaming.runner import MicroBatch, QuerySpec, StreamRunner, StreamOptions
from jobmill.warehouse import open_source_and_sink

# No response, forbidden and rate-limited. Any status of 500 or above also counts as a failure.
BLOCKED_STATUSES = (0, 403, 429)
MIN_CHECKS_FOR_OUTAGE = 5


def stream_link_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track each link's verdict and current streak, so that a single bad check need not delete a job.

    A late check can split any past streak, so all verdicts must be retained. Spark's state is keyed by link and
    minute, so no state value grows with a link's history. Each micro-batch summarizes the minutes it updated and
    merges them with the other minutes of the same links. Returns the link states once the stream ends.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    runner = StreamRunner("link_states", sink, options)
    summaries_table = runner.own_table("minutes", SUMMARY_SCHEMA, ["url"])
    states_table = runner.table("link_states", LINK_STATE_SCHEMA, ["url"])

    def publish_batch(batch: MicroBatch) -> None:
        changed_urls = batch.rows.select("url").distinct()
        previous_summaries = summaries_table.before(batch)
        updated_summaries = upsert(
            previous_summaries.join(changed_urls, "url", "left_semi"),
            summarize_minutes(batch.rows),
            ["url", "minute"],
        )
        updated_summaries = batch.scratch.stage(updated_summaries)
        run_concurrently(
            spark,
            lambda: summaries_table.publish(
                replace_rows(previous_summaries, changed_urls, updated_summaries)
            ),
            lambda: states_table.upsert(batch, link_states(updated_summaries)),
        )

    checks = classify_probes(source.read_stream("probes", options.files_per_batch))
    runner.run(QuerySpec(group_checks_by_minute(checks), publish_batch))
    return states_table.read()


def host_health(probes: DataFrame) -> DataFrame:
    """Count checks and failures per host and UTC hour in a batch or streaming DataFrame of probes.

    An hour is flagged as an ``outage`` if it has at least five checks and at least half of them failed.
    """
    is_failure = col("http_status").isin(*BLOCKED_STATUSES) | (
        col("http_status") >= 500
    )
    checks = probes.select(
        "probe_id",
        host(col("url")).alias("host"),
        utc_hour(col("probed_at")).alias("window_start"),
        is_failure.alias("failed"),
    )
    hourly_counts = (
        checks.dropDuplicates(["probe_id"])
        .groupBy("host", "window_start")
        .agg(count("*").alias("checks"), count_if("failed").alias("failures"))
    )
    is_outage = (col("checks") >= MIN_CHECKS_FOR_OUTAGE) & (
        2 * col("failures") >= col("checks")
    )
    return hourly_counts.withColumn("outage", is_outage)


def stream_host_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Detect hours in which a host fails or blocks checks, so that outages are not mistaken for expired jobs."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    health = host_health(source.read_stream("probes", options.files_per_batch))
    return StreamRunner("host_health", sink, options).mirror(
        health, ["host", "window_start"]
    )
