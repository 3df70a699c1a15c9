"""Jobs that resolve employers and maintain the company table and its snapshots."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from jobmill.operators import employers, store
from jobmill.operators.keyed import drop_duplicate_deliveries, upsert
from jobmill.plans.extraction import stage_parsed_captures
from jobmill.restart import Run
from jobmill.schemas import COMPANY_COLUMNS
from jobmill.session import run_concurrently
from jobmill.sinks.snapshots import (
    SNAPSHOTS,
    build_company_snapshots,
    flatten_snapshot_summaries,
)
from jobmill.sources import directory, registry
from jobmill.sources.captures import get_distinct_runs
from jobmill.sources.company_docs import parse_submissions
from jobmill.sources.files import filter_accepted, select_rejected
from jobmill.sources.snapshots import (
    parse_snapshots,
    read_published_snapshots,
    read_snapshot_folder,
)
from jobmill.staging import stage
from jobmill.warehouse import Warehouse, open_source_and_sink


class _ResolutionResult(NamedTuple):
    captures: DataFrame
    runs: DataFrame


def load_cached_snapshots(source: Warehouse) -> DataFrame:
    """Load the valid snapshots from the cache."""
    return filter_accepted(parse_snapshots(source.read("snapshot_files")))


def _resolve_employers(
    source: Warehouse, with_directory: bool = False
) -> _ResolutionResult:
    readers = {**registry.readers(), **(directory.readers() if with_directory else {})}
    crawl_runs = get_distinct_runs(source.read("captures"))
    captures = stage_parsed_captures(source, readers)
    runs = employers.resolve_companies(
        crawl_runs, source.read("targets"), captures, load_cached_snapshots(source)
    )
    return _ResolutionResult(captures, runs)


def publish_snapshots(
    sink: Warehouse, runs: DataFrame, captures: DataFrame, targets: DataFrame
) -> DataFrame:
    """Publish a snapshot for each resolved employer, leaving other employers' snapshots unchanged."""
    checks = employers.get_latest_employer_checks(
        runs, directory.parse_directory_entries(captures)
    )
    return sink.publish_json(SNAPSHOTS, build_company_snapshots(checks, targets))


def publish_companies(
    sink: Warehouse, companies: DataFrame, runs: DataFrame, targets: DataFrame
) -> DataFrame:
    """Upsert the latest row for each resolved employer and publish the company table."""
    documents = employers.get_latest_company_documents(
        employers.build_company_documents(runs, targets)
    )
    return sink.publish("companies", upsert(companies, documents, ["id"]))


def best_brand_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the registered company that best matches each run's brand search."""
    source = Warehouse(spark, input_dir)
    return employers.find_best_brand_match(
        source.read("targets"), registry.parse_searches(source.read("captures"))
    )


def resolve_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the legal identity and activity status of each run's employer, or the reason resolution failed."""
    return _resolve_employers(Warehouse(spark, input_dir)).runs.drop("record")


def refresh_companies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a row for every resolved employer into the company table."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    runs = stage(_resolve_employers(source).runs.drop("record"))
    return publish_companies(
        sink, source.read("companies"), runs, source.read("targets")
    )


def snapshot_companies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot each resolved employer's registry and directory records, and return the saved summaries."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    captures, runs = _resolve_employers(source, with_directory=True)
    return flatten_snapshot_summaries(
        publish_snapshots(sink, runs, captures, source.read("targets"))
    )


def cache_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Publish new snapshots, or read those in ``published_dir``, and upsert them into the cache.

    Returns one row per file read back from the updated cache; invalid files are also quarantined. A cached
    employer is never looked up again, so caching is a separate step: jobs that publish snapshots can be
    rerun without their own output affecting employer resolution.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    if published_dir is None:
        snapshot_companies(spark, source.folder, sink.folder)
    updates = read_published_snapshots(
        spark,
        Warehouse(spark, published_dir or sink.folder).current_path(SNAPSHOTS.name),
    )
    files = sink.publish(
        "snapshot_files", upsert(source.read("snapshot_files"), updates, ["cif"])
    )
    cache = stage(parse_snapshots(files))
    sink.quarantine("snapshots", select_rejected(cache, "cif"))

    is_usable = col("reason").isNull()
    fields = (
        "validated_at",
        "record.cui",
        "record.name",
        "record.inactive",
        "summary_cif",
    )
    return cache.join(
        updates.select("cif", lit(True).alias("refreshed")), "cif", "left"
    ).select(
        "cif",
        "saved_at",
        col("refreshed").isNotNull().alias("refreshed"),
        is_usable.alias("usable"),
        *(
            when(is_usable, col(field)).alias(field.rpartition(".")[2])
            for field in fields
        ),
    )


def check_employers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every target without ingesting postings: publish snapshots and delete inactive employers' jobs.

    Unresolved employers are quarantined and their jobs are retained. The job table is published last,
    and rerunning after an interruption produces the same tables.
    """
    with Run(spark, "check_employers", output_dir) as run:
        source, sink = run.folders(input_dir)
        targets = source.read("targets")
        jobs = source.read("jobs")
        captures, runs = _resolve_employers(source, with_directory=True)
        runs = stage(runs)
        checks = employers.get_latest_employer_checks(
            runs, directory.parse_directory_entries(captures)
        )
        statuses, *_ = run_concurrently(
            spark,
            lambda: sink.publish(
                "employer_checks",
                employers.get_employer_statuses(targets, checks, jobs),
            ),
            lambda: publish_snapshots(sink, runs, captures, targets),
            lambda: sink.quarantine(
                "employers", employers.get_unresolved_employers(targets, runs)
            ),
        )
        inactive_cifs = statuses.filter(col("status") == "inactive").select(
            col("resolved_cif").alias("cif")
        )
        sink.publish("jobs", store.delete_jobs_by_company(jobs, inactive_cifs))
        return statuses


def read_company_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshots_dir: str | None = None,
) -> DataFrame:
    """Read valid snapshots from the cache, or from ``snapshots_dir`` if given, and quarantine rejected files."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    files = (
        read_snapshot_folder(spark, snapshots_dir)
        if snapshots_dir
        else source.read("snapshot_files")
    )
    snapshots = parse_snapshots(files)
    sink.quarantine("snapshots", select_rejected(snapshots, "cif"))
    return filter_accepted(snapshots).select(
        "cif",
        "validated_at",
        "record.cui",
        "record.name",
        "record.inactive",
        "summary_cif",
    )


def restore_companies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore missing companies from cached snapshots, and quarantine corrupt snapshots."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    snapshots = parse_snapshots(source.read("snapshot_files"))
    sink.quarantine("snapshots", select_rejected(snapshots, "cif"))
    recovered = employers.companies_from_snapshots(filter_accepted(snapshots))
    merged = stage(store.fill_missing_companies(source.read("companies"), recovered))
    sink.publish("companies", merged.select(*COMPANY_COLUMNS))
    return merged


def stale_snapshots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cached snapshots that no longer match the registry. Cache entries never expire automatically."""
    source = Warehouse(spark, input_dir)
    return employers.find_stale_snapshots(
        load_cached_snapshots(source), registry.parse_lookups(source.read("captures"))
    )


def upsert_companies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert submitted documents into the company table, and quarantine those that fail validation."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    submissions = stage(parse_submissions(source.read("company_docs")))
    invalid = submissions.filter(~col("valid")).select(
        "submission_id", "sent_at", "errors"
    )
    sink.quarantine("company_docs", drop_duplicate_deliveries(invalid, "submission_id"))
    return sink.publish(
        "companies", store.upsert_companies(source.read("companies"), submissions)
    )
