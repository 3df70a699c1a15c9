"""Maintenance jobs that update, back up and restore the job table."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from jobmill.functions.text import is_non_empty
from jobmill.operators import postings, store
from jobmill.operators.changes import (
    DELETE_CIF,
    DELETE_URL,
    UPSERT,
    get_rejected_updates,
)
from jobmill.operators.employers import count_by_company
from jobmill.operators.lookups import select_jobs
from jobmill.schemas import JOB_COLUMNS
from jobmill.session import run_concurrently
from jobmill.sinks.envelopes import (
    BACKUPS,
    KEPT_BACKUPS,
    explode_backup_jobs,
    build_job_backups,
)
from jobmill.sources.backups import (
    extract_backup_headers,
    build_backup_reader,
    get_latest_backups,
    read_published_backups,
)
from jobmill.sources.files import filter_accepted, select_rejected
from jobmill.sources.long_lists import ParsedLists
from jobmill.sources.vocabulary import load_vocabulary
from jobmill.staging import stage
from jobmill.warehouse import Warehouse, open_source_and_sink

ROUND_TRIP_TIME = datetime(2026, 1, 15, 6, tzinfo=UTC)


def _apply_requests(
    sink: Warehouse, jobs: DataFrame, name: str, requests: DataFrame
) -> DataFrame:
    published, _ = run_concurrently(
        sink.spark,
        lambda: sink.publish("jobs", jobs),
        lambda: sink.quarantine(name, get_rejected_updates(requests)),
    )
    return published


def upsert_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert jobs from other writers into the table by URL; records without a URL are quarantined."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    upserts = source.read("job_updates").filter(col("op") == UPSERT)
    return _apply_requests(
        sink, store.upsert_jobs(source.read("jobs"), upserts), "upserts", upserts
    )


def delete_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply delete requests by URL and by employer; requests without a key are quarantined."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    requests = source.read("job_updates").filter(col("op").isin(DELETE_URL, DELETE_CIF))
    return _apply_requests(
        sink,
        store.delete_requested_jobs(source.read("jobs"), requests),
        "deletes",
        requests,
    )


def purge_inactive_companies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the jobs of suspended, inactive and deregistered companies, and publish deletion counts per company."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    jobs = source.read("jobs")
    closed_companies = store.select_closed_companies(source.read("companies"))
    sink.publish(
        "purged_companies",
        count_by_company(closed_companies, jobs, "cif", "deleted_jobs"),
    )
    return sink.publish("jobs", store.delete_jobs_by_company(jobs, closed_companies))


def normalize_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the stored employer names, locations and work modes to the portal's format and return them."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    normalized = postings.normalize_jobs(
        source.read("jobs"), load_vocabulary(source.read("vocabulary")).cities
    )
    return sink.publish("jobs", normalized).select(
        "url", "company", "location", "workmode"
    )


def clean_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each stored job's tags normalized to the job model, with a flag for whether they changed."""
    return postings.clean_tags(Warehouse(spark, input_dir).read("jobs")).select(
        "url", "tags", "changed"
    )


def publish_backups(
    sink: Warehouse, jobs: DataFrame, extracted_at: datetime, cif: str | None
) -> DataFrame:
    """Overwrite all backups, or only that of employer ``cif``, and return the new ones as read back."""
    dataset = BACKUPS if cif is None else BACKUPS._replace(key=("cif",))
    return select_jobs(
        sink.publish_json(
            dataset, build_job_backups(select_jobs(jobs, cif), extracted_at)
        ),
        cif,
    )


def backup_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    extracted_at: datetime | None = None,
    cif: str | None = None,
) -> DataFrame:
    """Back up every employer's jobs, or those of ``cif``, as JSON and return them as read back.

    The backups are timestamped with ``extracted_at``, which defaults to the current time.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    return explode_backup_jobs(
        publish_backups(
            sink, source.read("jobs"), extracted_at or datetime.now(UTC), cif
        )
    )


def backup_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and read back backups to check for data loss, using a fixed timestamp so that runs are comparable."""
    return backup_jobs(spark, input_dir, output_dir, ROUND_TRIP_TIME)


def _read_backup_files(source: Warehouse, backups_dir: str | None) -> DataFrame:
    """Read operator-saved backup files, or the ``backups`` and ``kept_backups`` published in ``backups_dir``."""
    if not backups_dir:
        return source.read("job_files").filter(col("kind") == "backup")
    warehouse = Warehouse(source.spark, backups_dir)
    names = [
        dataset.name
        for dataset in (BACKUPS, KEPT_BACKUPS)
        if warehouse.published_path(dataset.name)
    ]
    if not names:
        raise FileNotFoundError(f"No backups are published in {warehouse.folder}")
    backup_dfs = (
        read_published_backups(source.spark, name, warehouse.json_paths(name))
        for name in names
    )
    return reduce(DataFrame.union, backup_dfs)


def load_backups(
    source: Warehouse,
    backups_dir: str | None,
    files_dir: str | None,
    columns: Sequence[str] = JOB_COLUMNS,
) -> ParsedLists:
    """Load operator-saved backups, those published in ``backups_dir``, or the JSON files under ``files_dir``."""
    reader = build_backup_reader(columns)
    if not files_dir:
        return reader.read(
            _read_backup_files(source, backups_dir).select(
                "file_path", "saved_at", "file_text"
            )
        )
    if backups_dir:
        raise ValueError("Backups come either from backups_dir or from files_dir.")
    backups = reader.read_folder(source.spark, files_dir)
    # Fail fast so that a wrong directory cannot produce an empty job table.
    if filter_accepted(extract_backup_headers(backups)).isEmpty():
        raise FileNotFoundError(f"There is no readable backup below {files_dir}")
    return backups


def restore_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    backups_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Rebuild the job table from each employer's latest backup; ``file_path`` identifies each job's source file.

    Reads operator-saved backups, JSON files of any size under ``files_dir``, or the backups published in
    ``backups_dir``. With ``backups_dir``, every backup retained by a sweep is also included, since it is the only
    record of the jobs that the sweep deleted. Corrupt files and entries without a URL are quarantined.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    backups = load_backups(source, backups_dir, files_dir)
    headers = extract_backup_headers(backups)
    is_kept = lit(bool(backups_dir)) & col("file_path").startswith(
        f"{KEPT_BACKUPS.name}/"
    )
    selected_headers = get_latest_backups(
        filter_accepted(headers).filter(~is_kept)
    ).unionByName(filter_accepted(headers).filter(is_kept))
    entries = backups.entries(stage(selected_headers))
    validated_entries = entries.withColumn(
        "reason", when(~is_non_empty(col("entry.url")), "no_url")
    )
    restored_jobs = store.jobs_from_backups(entries)
    run_concurrently(
        spark,
        lambda: sink.publish("jobs", restored_jobs.select(*JOB_COLUMNS)),
        lambda: sink.quarantine("backups", select_rejected(headers, "file_path")),
        lambda: sink.quarantine(
            "backup_entries", select_rejected(validated_entries, "file_path", "pos")
        ),
    )
    return restored_jobs
