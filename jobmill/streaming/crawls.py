"""Streaming ingest of completed crawl runs, optionally combined with deletion of expired jobs.

A listing and its detail pages must be processed together, so the first query reads one marker per completed
run, parses that run's captures and appends the resulting job and company changes to a change log. The second
query aggregates that log in Spark's keyed state, which resolves out-of-order runs, and publishes the tables.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, unix_micros
from pyspark.sql.types import StructType

from jobmill.folders import Folder
from jobmill.functions.times import utc_day
from jobmill.operators import employers, liveness
from jobmill.operators.changes import CHANGE_SCHEMA, is_purge, get_latest_writes
from jobmill.operators.keyed import skew_join
from jobmill.operators.lookups import select_jobs
from jobmill.operators.reports import compute_dashboard_counts, build_employer_dashboard
from jobmill.operators.store import delete_jobs_by_url, insert_or_replace_jobs
from jobmill.plans.ingest import IngestBatch, build_ingest_batch, build_ingest_readers
from jobmill.schemas import COMPANY_COLUMNS, COMPANY_TYPES, RUN_KEY, TEXT, TIME, table
from jobmill.session import run_concurrently
from jobmill.sources.captures import (
    BodyReader,
    digest,
    filter_by_time_ranges,
    get_distinct_runs,
)
from jobmill.sources.vocabulary import load_vocabulary
from jobmill.staging import Scratch, stage
from jobmill.streaming.job_table import JobTable, SweepFunction, get_latest_changes
from jobmill.streaming.runner import MicroBatch, QuerySpec, StreamRunner, StreamOptions
from jobmill.warehouse import Warehouse, open_source_and_sink

MAX_BROADCAST_RUNS = 500_000

# A change log record: either a job table change or a company row, along with its ordering columns.
_EFFECT_SCHEMA = StructType(
    [*CHANGE_SCHEMA, *table(company_id=TEXT, document=table(**COMPANY_TYPES))]
)
_EXPIRED_JOB_SCHEMA = table(url=TEXT, cif=TEXT, scraped_at=TIME, expired_at=TIME)


def digest_runs(
    captures: DataFrame,
    runs: DataFrame,
    readers: dict[str, BodyReader],
    max_broadcast: int = MAX_BROADCAST_RUNS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Parse the captures of the given distinct runs without shuffling response bodies.

    The scan is limited to the time range between each day's first and last run. A small set of runs is
    broadcast for a semi join, so only their bodies are parsed. For a backlog too large to broadcast, the other
    runs in those ranges are broadcast for an anti join. The parsed captures are shuffled for a join only if
    both sets exceed ``max_broadcast``.
    """
    run_micros = unix_micros("run_ts")
    daily_ranges = (
        runs.groupBy(utc_day(col("run_ts")))
        .agg(F.min(run_micros), F.max(run_micros), F.count("*"))
        .collect()
    )
    candidates = filter_by_time_ranges(
        captures, [(day, start, end) for day, start, end, _ in daily_ranges]
    ).dropna(subset=RUN_KEY)
    if sum(count for *_, count in daily_ranges) <= max_broadcast:
        return digest(candidates.join(broadcast(runs), RUN_KEY, "left_semi"), readers)
    excluded_runs = (scratch.stage if scratch else stage)(
        get_distinct_runs(candidates).join(runs, RUN_KEY, "left_anti")
    )
    if excluded_runs.count() <= max_broadcast:
        return digest(
            candidates.join(broadcast(excluded_runs), RUN_KEY, "left_anti"), readers
        )
    return skew_join(digest(candidates, readers), runs, RUN_KEY, "inner")


class _StreamingIngest:
    """The two queries of a streaming ingest and the tables they maintain."""

    def __init__(self, runner: StreamRunner, source: Warehouse):
        self._stream, self._source = runner, source
        self._log = Folder(
            source.spark, f"{runner.sink.folder}/{runner.own('effects')}"
        )
        self._log.create()
        self._companies = runner.table(
            "companies", source.read("companies"), ["id"], bucketed=False
        )
        self._unresolved = runner.table(
            "quarantine/runs", table(cif=TEXT, run_ts=TIME, reason=TEXT), RUN_KEY, False
        )
        self.jobs = JobTable(runner, source.read("jobs"))

    def _first_scrapes(self) -> DataFrame:
        """Return the initial jobs' scrape times as ``stored_at``. Writes from older runs are always ignored."""
        sink = self._stream.sink
        table_name = self._stream.own("starting_jobs")
        if sink.published_path(table_name):
            return sink.read(table_name)
        return sink.publish(
            table_name,
            self.jobs.rows.starting.selectExpr("url", "scraped_at AS stored_at"),
            ["url"],
        )

    def _log_effects(
        self, ingest_batch: IngestBatch, initial_scrape_times: DataFrame
    ) -> None:
        writes = get_latest_writes(ingest_batch.changes()).join(
            initial_scrape_times, "url", "left"
        )
        fresh_writes = writes.filter("stored_at IS NULL OR stored_at <= applied_at")
        documents = employers.get_latest_company_documents(
            employers.build_company_documents(
                ingest_batch.runs, self._source.read("targets")
            )
        )
        companies = documents.select(
            col("id").alias("company_id"),
            struct(*COMPANY_COLUMNS).alias("document"),
            col("run_ts").alias("applied_at"),
            col("cif").alias("writer"),
        )
        log_records = (
            fresh_writes.to(_EFFECT_SCHEMA)
            .union(ingest_batch.changes().filter(is_purge()).to(_EFFECT_SCHEMA))
            .union(companies.to(_EFFECT_SCHEMA))
        )
        # Spark ignores directories that start with an underscore, so the rename commits the batch atomically.
        batch_dir = uuid.uuid4().hex
        log_records.write.parquet(f"{self._log.path}/_{batch_dir}")
        self._log.rename(f"_{batch_dir}", batch_dir)

    def harvesting(self, markers_dir: str | None, cif: str | None) -> QuerySpec:
        """Build the query that writes completed runs to the change log. Each ``cif`` filter has its own checkpoint."""
        source = self._source
        initial_scrape_times = self._first_scrapes()

        def process_runs(batch: MicroBatch) -> None:
            vocabulary = load_vocabulary(source.read("vocabulary"))
            completed_runs = get_distinct_runs(batch.rows)
            captures = select_jobs(source.read("captures"), cif)
            parsed_captures = digest_runs(
                captures,
                completed_runs,
                build_ingest_readers(vocabulary),
                scratch=batch.scratch,
            )
            ingest_batch = build_ingest_batch(
                source, parsed_captures, vocabulary, batch.scratch
            )
            still_unresolved = self._unresolved.read().join(
                completed_runs, RUN_KEY, "left_anti"
            )
            run_concurrently(
                source.spark,
                lambda: self._log_effects(ingest_batch, initial_scrape_times),
                lambda: self._unresolved.publish(
                    still_unresolved.union(
                        employers.get_unresolved_runs(
                            ingest_batch.runs, ingest_batch.captures
                        )
                    )
                ),
            )

        marker_source = Warehouse(source.spark, markers_dir or source.folder)
        markers = select_jobs(
            marker_source.read_stream(
                "crawl_runs", self._stream.options.files_per_batch
            ),
            cif,
        )
        return QuerySpec(
            markers,
            process_runs,
            "runs" if cif is None else f"runs-{cif.encode().hex()}",
        )

    def effects(self) -> DataFrame:
        """Read the change log as a stream."""
        return self._source.spark.readStream.schema(_EFFECT_SCHEMA).parquet(
            self._log.path, recursiveFileLookup=True
        )

    def publish(self, batch: MicroBatch, sweep: SweepFunction | None = None) -> None:
        """Apply a micro-batch from ``get_latest_changes`` and publish the jobs, companies and dashboard."""
        documents = batch.rows.filter("is_new AND company_id IS NOT NULL").select(
            "document.*"
        )
        spark = self._source.spark
        run_concurrently(
            spark,
            lambda: self.jobs.apply(batch, sweep),
            lambda: self._companies.upsert(batch, documents),
        )
        self.refresh_dashboard()

    def refresh_dashboard(self) -> None:
        """Rebuild and publish the dashboard from the current tables."""
        counts = compute_dashboard_counts(self.jobs.rows.read())
        self._stream.sink.publish(
            "dashboard", build_employer_dashboard(self._companies.read(), counts)
        )


def stream_ingest_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    markers_dir: str | None = None,
    cif: str | None = None,
) -> DataFrame:
    """Ingest each crawl run when its completion marker arrives, and return the job table once the stream ends.

    Markers are read from the ``crawl_runs`` table in ``markers_dir``, which defaults to the input directory.
    They may be late, duplicated or out of order: an old run never overwrites a newer row or undoes a later
    purge. Every micro-batch publishes the jobs, companies and dashboard on top of any versions that other
    writers have published in the meantime. With ``cif``, only that employer's runs are ingested, and the
    rest remain available to a later call.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    runner = StreamRunner("ingest", sink, options)
    ingest = _StreamingIngest(runner, source)
    publish_query = QuerySpec(
        get_latest_changes(ingest.effects(), "company_id"), ingest.publish, "tables"
    )
    runner.run(ingest.harvesting(markers_dir, cif), publish_query)
    return ingest.jobs.rows.read()


def stream_ingest_and_check(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    markers_dir: str | None = None,
    probes_dir: str | None = None,
    cif: str | None = None,
    delete: bool = False,
) -> DataFrame:
    """Apply completed runs and incoming link checks to one job table, and return it once the stream ends.

    A job is expired if a check at or after its scrape time found the advert closed, regardless of arrival order.
    Only a run later than all such checks restores it. Expired jobs are published as ``dead_urls``; with
    ``delete`` they are instead removed from the table and added to ``swept_urls``.

    The latest expiry of every URL is retained, so checks seen in a dry run or a single-``cif`` call still apply
    to later calls. Checks are read from the ``probes`` table in ``probes_dir``. All other behavior matches
    ``stream_ingest_jobs``.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    runner = StreamRunner("lifecycle", sink, options)
    ingest = _StreamingIngest(runner, source)
    expiries_table = runner.own_table(
        "expiries", table(url=TEXT, expired_at=TIME), ["url"]
    )
    deleted_urls_table = runner.table("swept_urls", _EXPIRED_JOB_SCHEMA, ["url"])

    def find_expired_jobs(jobs: DataFrame) -> DataFrame:
        return liveness.find_jobs_expired_since_scrape(
            select_jobs(jobs, cif), expiries_table.read()
        )

    def sweep_expired_jobs(jobs: DataFrame, scratch: Scratch) -> DataFrame:
        if not delete:
            return sink.publish("dead_urls", find_expired_jobs(jobs)).limit(0)
        expired_jobs = scratch.stage(find_expired_jobs(jobs))
        deleted_urls_table.publish(
            insert_or_replace_jobs(deleted_urls_table.read(), expired_jobs)
        )
        return expired_jobs

    def publish_batch(batch: MicroBatch) -> None:
        expiries_table.upsert(batch, batch.rows.filter(col("expired_at").isNotNull()))
        ingest.publish(batch, sweep_expired_jobs)

    # Delete expired jobs that earlier calls only reported, even if no new data arrives.
    existing_jobs = ingest.jobs.rows.read()
    if (
        delete
        and sink.published_path("jobs")
        and not find_expired_jobs(existing_jobs).isEmpty()
    ):
        with Scratch(spark) as cleanup_scratch:
            ingest.jobs.rows.publish(
                delete_jobs_by_url(
                    existing_jobs, sweep_expired_jobs(existing_jobs, cleanup_scratch)
                )
            )
        ingest.refresh_dashboard()

    checks = liveness.classify_probes(
        Warehouse(spark, probes_dir or input_dir).read_stream(
            "probes", options.files_per_batch
        )
    )
    expiry_events = checks.filter(col("verdict") == liveness.EXPIRED).select(
        "url", col("probed_at").alias("expired_at")
    )
    events = ingest.effects().unionByName(expiry_events, allowMissingColumns=True)
    publish_query = QuerySpec(
        get_latest_changes(events, "company_id", expired_at=F.max("expired_at")),
        publish_batch,
        "tables",
    )
    runner.run(ingest.harvesting(markers_dir, cif), publish_query)
    return ingest.jobs.rows.read()


def stream_job_lifecycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    markers_dir: str | None = None,
    probes_dir: str | None = None,
    cif: str | None = None,
) -> DataFrame:
    """Continuously ingest completed crawls and delete expired jobs, then return the remaining jobs."""
    return stream_ingest_and_check(
        spark, input_dir, output_dir, options, markers_dir, probes_dir, cif, delete=True
    )
