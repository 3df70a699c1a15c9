"""Daily ingest pipeline: validate each employer, then collect, normalize and store its postings.

Each ingest processes all employers, or only the one crawled under the tax id ``cif``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobmill.functions.times import in_date_range, utc_day
from jobmill.operators import collectors, employers, handed_in
from jobmill.operators.changes import (
    apply_changes,
    get_effective_expiries,
    build_run_changes,
    build_sweep_changes,
)
from jobmill.operators.liveness import get_daily_expiries, find_404_jobs
from jobmill.operators.lookups import select_jobs
from jobmill.operators.postings import build_active_run_jobs
from jobmill.operators.quality import validate_jobs
from jobmill.operators.reports import run_summary
from jobmill.operators.store import insert_or_replace_jobs
from jobmill.plans.employers import (
    load_cached_snapshots,
    publish_companies,
    publish_snapshots,
)
from jobmill.plans.sweeps import publish_sweep
from jobmill.restart import Run
from jobmill.schemas import JOB_COLUMNS
from jobmill.session import run_concurrently
from jobmill.sinks.envelopes import JOB_BATCHES, compute_batch_totals, job_batches
from jobmill.sources import ats, directory, registry
from jobmill.sources.captures import (
    BodyReader,
    digest,
    filter_by_period,
    get_distinct_runs,
)
from jobmill.sources.files import filter_accepted, select_rejected
from jobmill.sources.vocabulary import Vocabulary, load_vocabulary
from jobmill.staging import Scratch, stage
from jobmill.warehouse import Warehouse, open_source_and_sink

_FINISHED_DAYS_TABLE = "finished_days"


@dataclass(frozen=True)
class IngestBatch:
    """The parsed captures, resolved runs, merged postings and jobs from a set of crawl runs."""

    captures: DataFrame
    runs: DataFrame
    postings: DataFrame
    jobs: DataFrame

    def changes(self) -> DataFrame:
        """Return the change records that these runs produce for the job table."""
        return build_run_changes(self.runs, self.jobs)


def build_ingest_readers(vocabulary: Vocabulary) -> dict[str, BodyReader]:
    """Return a reader for each capture kind that ``build_ingest_batch`` needs."""
    return {**collectors.readers(vocabulary), **registry.readers()}


def build_ingest_batch(
    source: Warehouse, parsed: DataFrame, vocabulary: Vocabulary, scratch: Scratch
) -> IngestBatch:
    """Resolve the employers and collect the postings of all runs in the parsed captures.

    All four DataFrames are staged because every ingest output depends on them.
    """
    targets = source.read("targets")
    snapshots = load_cached_snapshots(source)
    captures = scratch.stage(parsed, partition_by=["kind"])
    runs, postings = run_concurrently(
        source.spark,
        lambda: scratch.stage(
            employers.resolve_companies(
                get_distinct_runs(captures), targets, captures, snapshots
            )
        ),
        lambda: scratch.stage(
            collectors.collect_postings(captures, targets, vocabulary)
        ),
    )
    return IngestBatch(
        captures,
        runs,
        postings,
        scratch.stage(build_active_run_jobs(postings, runs, vocabulary.cities)),
    )


def _build_batch_for_period(
    source: Warehouse,
    first_day: date | None,
    last_day: date | None,
    cif: str | None,
    **extra_readers: BodyReader,
) -> IngestBatch:
    vocabulary = load_vocabulary(source.read("vocabulary"))
    captures = filter_by_period(
        select_jobs(source.read("captures"), cif), first_day, last_day
    )
    parsed = digest(captures, {**build_ingest_readers(vocabulary), **extra_readers})
    return build_ingest_batch(source, parsed, vocabulary, Scratch(source.spark))


def _publish_job_batches(
    sink: Warehouse, batch: IngestBatch, targets: DataFrame
) -> DataFrame:
    return sink.publish_json(JOB_BATCHES, job_batches(batch.runs, batch.jobs, targets))


def _build_side_output_actions(
    sink: Warehouse, batch: IngestBatch, targets: DataFrame, companies: DataFrame
) -> list[Callable]:
    """Return callables that publish the job batches, the company table and the quarantined records."""
    requisitions = ats.parse_requisitions(batch.captures, targets)
    return [
        lambda: _publish_job_batches(sink, batch, targets),
        lambda: publish_companies(sink, companies, batch.runs, targets),
        lambda: sink.quarantine(
            "runs", employers.get_unresolved_runs(batch.runs, batch.captures)
        ),
        lambda: sink.quarantine(
            "requisitions", ats.find_untitled_requisitions(requisitions)
        ),
    ]


def _ingest(
    source: Warehouse,
    sink: Warehouse,
    first_day: date | None,
    last_day: date | None,
    cif: str | None,
) -> DataFrame:
    stored_jobs = source.read("jobs")
    targets = source.read("targets")
    batch = _build_batch_for_period(
        source, first_day, last_day, cif, **directory.readers()
    )
    with sink.draft(
        "jobs", apply_changes(stored_jobs, batch.changes())
    ) as updated_jobs:
        run_concurrently(
            source.spark,
            *_build_side_output_actions(sink, batch, targets, source.read("companies")),
            lambda: sink.publish(
                "run_summary",
                run_summary(batch.runs, batch.postings, stored_jobs, updated_jobs),
            ),
            lambda: publish_snapshots(sink, batch.runs, batch.captures, targets),
        )
        return updated_jobs


def ingest_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    cif: str | None = None,
) -> DataFrame:
    """Apply crawl runs to the job table in order, optionally within a UTC date range, and return the new table.

    An inactive employer's jobs are purged. An active employer's postings replace the stored rows with the
    same URL; postings that are no longer listed remain until a sweep finds their links dead.

    Also publishes the company table, the snapshots, the JSON job batches, the run summary and the
    quarantined runs and requisitions. The job table is committed last, so a new version of it means that the
    whole ingest has finished. Rerunning after an interruption produces the same tables.
    """
    with Run(spark, "ingest_jobs", output_dir) as run:
        return _ingest(*run.folders(input_dir), first_day, last_day, cif)


def ingest_run_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cif: str | None = None,
) -> DataFrame:
    """Publish the ingest summary for each active run without modifying the job table."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    stored_jobs = source.read("jobs")
    batch = _build_batch_for_period(source, None, None, cif)
    updated_jobs = apply_changes(stored_jobs, batch.changes())
    return sink.publish(
        "run_summary",
        run_summary(batch.runs, batch.postings, stored_jobs, updated_jobs),
    )


def export_job_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    cif: str | None = None,
) -> DataFrame:
    """Publish each active run's jobs as a JSON batch and return totals read back from the files for those days."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    batch = _build_batch_for_period(source, first_day, last_day, cif)
    return compute_batch_totals(
        _publish_job_batches(sink, batch, source.read("targets"))
    )


def daily_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delete: bool = False,
    first_day: date | None = None,
    last_day: date | None = None,
    cif: str | None = None,
) -> DataFrame:
    """Ingest the runs, then find the jobs whose URL returns 404 and delete them if ``delete`` is set.

    The sweep reads the published ingest output, so a restart after the ingest resumes at the sweep.
    """
    with Run(spark, "daily_cycle", output_dir) as run:
        step = f"ingest-{first_day}-{last_day}-{cif and cif.encode().hex()}"
        if not run.has_finished(step):
            _ingest(*run.folders(input_dir, step), first_day, last_day, cif)
            run.finish(step)
        ingest_output, sink = run.folders(run.output_dir, "sweep")
        jobs = ingest_output.read("jobs")
        probes = Warehouse(spark, input_dir).read("probes")
        return publish_sweep(
            sink, jobs, find_404_jobs(select_jobs(jobs, cif), probes), delete
        )


def ingest_and_sweep(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily cycle with deletion enabled and return the remaining jobs."""
    return daily_cycle(spark, input_dir, output_dir, delete=True)


def _find_days_with_data(
    source: Warehouse, first_day: date | None, last_day: date | None
) -> DataFrame:
    run_times = filter_by_period(source.read("captures"), first_day, last_day).select(
        col("run_ts").alias("time")
    )
    probe_times = (
        source.read("probes")
        .filter(in_date_range(col("probed_at"), first_day, last_day))
        .select("probed_at")
    )
    return (
        run_times.union(probe_times)
        .select(utc_day(col("time")).alias("day"))
        .distinct()
    )


def _find_first_pending_day(
    finished_days: DataFrame, cif: str | None, delete: bool
) -> date | None:
    """Return the day after the last one finished for all employers or ``cif``; with ``delete``, count only swept days."""
    matching_days = finished_days.filter(
        col("cif").isNull() | col("cif").eqNullSafe(cif)
    )
    (last_finished,) = (
        (matching_days.filter("swept") if delete else matching_days)
        .agg(F.max("day"))
        .first()
    )
    return last_finished and last_finished + timedelta(days=1)


def apply_new_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_day: date | None = None,
    delete: bool = False,
    cif: str | None = None,
) -> DataFrame:
    """Incrementally apply each pending day's runs, then its content checks, and return the job table.

    A swept job is reinserted only if a later run collects it. The first call reads the input tables; later calls
    read the published ones. All pending days are applied as one ordered change log, so the job table is written
    once and response bodies from other days are not read.

    The checks delete jobs only if ``delete`` is set. Days processed in a dry run remain pending for the next call
    that deletes, and days processed for one ``cif`` remain pending for the other employers: such a call
    reprocesses them in full.
    """
    with Run(spark, "apply_new_days", output_dir) as run:
        (source, sink), (published, _) = run.folders(input_dir), run.folders(
            run.output_dir
        )
        is_resuming = published.published_path(_FINISHED_DAYS_TABLE) is not None
        finished_days = published.read(_FINISHED_DAYS_TABLE) if is_resuming else None
        first_day = (
            _find_first_pending_day(finished_days, cif, delete) if is_resuming else None
        )
        base_tables = published if is_resuming else source
        pending_days = stage(_find_days_with_data(source, first_day, last_day))
        if (last_day := pending_days.agg(F.max("day")).first()[0]) is None:
            return base_tables.read("jobs")

        probes = source.read("probes").filter(
            in_date_range(col("probed_at"), first_day, last_day)
        )
        batch, expiries = run_concurrently(
            spark,
            lambda: _build_batch_for_period(source, first_day, last_day, cif),
            lambda: stage(get_daily_expiries(probes)),
        )
        stored_jobs = base_tables.read("jobs")
        expired_jobs = select_jobs(
            get_effective_expiries(stored_jobs, batch.changes(), expiries), cif
        )
        deletions = build_sweep_changes(expiries if cif is None else expired_jobs)
        changes = batch.changes().unionByName(deletions) if delete else batch.changes()
        with sink.draft("jobs", apply_changes(stored_jobs, changes)) as jobs:
            run_concurrently(
                spark,
                *_build_side_output_actions(
                    sink, batch, source.read("targets"), base_tables.read("companies")
                ),
                lambda: sink.publish(
                    "deleted_urls" if delete else "dead_urls", expired_jobs
                ),
            )
        applied_days = pending_days.withColumns(
            {"cif": lit(cif).cast("string"), "swept": lit(delete)}
        )
        sink.publish(
            _FINISHED_DAYS_TABLE,
            finished_days.union(applied_days) if is_resuming else applied_days,
        )
        return jobs


def ingest_day_by_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_day: date | None = None,
    cif: str | None = None,
) -> DataFrame:
    """Apply each pending day's crawl runs and link checks with deletion enabled, and return the job table."""
    return apply_new_days(spark, input_dir, output_dir, last_day, delete=True, cif=cif)


def ingest_raw_postings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cif: str | None = None,
) -> DataFrame:
    """Load raw postings from collectors that do not capture pages into the job table, and return the new table.

    Also publishes the rejected postings, any job model violations that remain in the loaded jobs, and
    per-employer counts.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    vocabulary = load_vocabulary(source.read("vocabulary"))
    postings = select_jobs(source.read("raw_postings"), cif)
    validated = stage(
        handed_in.normalize_and_validate_postings(
            postings, source.read("companies"), vocabulary
        )
    )
    loaded_jobs = stage(
        handed_in.deduplicate_jobs(filter_accepted(validated)).select(*JOB_COLUMNS)
    )
    run_concurrently(
        spark,
        lambda: sink.quarantine(
            "raw_postings", select_rejected(validated, "posting_id", "cif", "url")
        ),
        lambda: sink.publish("loaded_job_defects", validate_jobs(loaded_jobs)),
        lambda: sink.publish(
            "load_summary", handed_in.load_summary(validated, loaded_jobs)
        ),
    )
    return sink.publish(
        "jobs", insert_or_replace_jobs(source.read("jobs"), loaded_jobs)
    )
