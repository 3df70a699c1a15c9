"""JSON documents that group rows by employer.

A single employer can account for a third of the table, so large documents are split into numbered chunks of
about ``CHUNK_SIZE`` rows. Every chunk repeats the document's header.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from jobmill.functions.times import timestamp_literal
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.operators.liveness import ERROR, EXPIRED
from jobmill.schemas import (
    JOB_COLUMNS,
    JOB_TYPES,
    LONG,
    TEXT,
    TEXTS,
    TIME,
    json_name,
    table,
)
from jobmill.warehouse import DocumentSpec

CHUNK_SIZE = 1000

_CHUNK_TYPES = {"piece": LONG, "pieces": LONG}
_JOB_ARRAY_TYPE = ArrayType(
    table(**{json_name(name): data_type for name, data_type in JOB_TYPES.items()})
)

JOB_BATCHES = DocumentSpec(
    "job_batches",
    table(
        source=TEXT,
        scrapedAt=TIME,
        company=TEXT,
        cif=TEXT,
        runCif=TEXT,
        **_CHUNK_TYPES,
        jobs=_JOB_ARRAY_TYPE,
    ),
    key=("runCif", "scrapedAt"),
    dated_by="scrapedAt",
)
BACKUPS = DocumentSpec(
    "backups",
    table(extractedAt=TIME, cif=TEXT, count=LONG, **_CHUNK_TYPES, jobs=_JOB_ARRAY_TYPE),
)
KEPT_BACKUPS = DocumentSpec(
    "kept_backups",
    table(
        extractedAt=TIME,
        run=TEXT,
        cif=TEXT,
        count=LONG,
        **_CHUNK_TYPES,
        deletedUrls=TEXTS,
        jobs=_JOB_ARRAY_TYPE,
    ),
    key=("cif", "extractedAt", "run"),
    dated_by="extractedAt",
)
DELISTED_LINKS = DocumentSpec(
    "delisted_links", table(cif=TEXT, **_CHUNK_TYPES, urls=TEXTS)
)
EXPIRY_REPORTS = DocumentSpec(
    "expiry_reports",
    table(
        timestamp=TIME,
        cif=TEXT,
        summary=table(total=LONG, active=LONG, expired=LONG, error=LONG),
        **_CHUNK_TYPES,
        expiredJobs=ArrayType(table(url=TEXT, title=TEXT)),
        errorJobs=ArrayType(table(url=TEXT, error=TEXT)),
    ),
    writes_nulls=True,
)


def _job_document() -> Column:
    return struct(*(col(name).alias(json_name(name)) for name in JOB_COLUMNS))


def _chunk_columns(row_count: Column, chunk_size: int) -> list[Column]:
    """Return the chunk number (``piece``) and count (``pieces``). Hashing the URL avoids sorting the whole group."""
    num_chunks = ceil(row_count / chunk_size)
    return [
        (pmod(xxhash64("url"), num_chunks) + 1).alias("piece"),
        num_chunks.alias("pieces"),
    ]


def _group_into_chunks(
    jobs: DataFrame, keys: Sequence[str], chunk_size: int
) -> GroupedData:
    jobs_with_counts = skew_join(jobs, jobs.groupBy(*keys).count(), keys, "inner")
    return jobs_with_counts.groupBy(
        *keys, "count", *_chunk_columns(col("count"), chunk_size)
    )


def _collect_job_chunks(
    jobs: DataFrame, keys: Sequence[str], chunk_size: int
) -> DataFrame:
    return _group_into_chunks(jobs, keys, chunk_size).agg(
        sort_array(collect_list(_job_document())).alias("jobs")
    )


def build_link_lists(jobs: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Collect each employer's job URLs into a chunked URL list."""
    return _group_into_chunks(jobs, ["cif"], chunk_size).agg(
        sort_array(collect_list("url")).alias("urls")
    )


def job_batches(
    runs: DataFrame,
    run_jobs: DataFrame,
    targets: DataFrame,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Build a ``JOB_BATCHES`` document for each active run, including runs with no jobs."""
    join_keys = ["run_cif", "run_ts"]
    headers = (
        runs.filter("active")
        .join(targets.select("cif", "website"), "cif")
        .withColumnRenamed("cif", "run_cif")
    )
    chunks = _collect_job_chunks(run_jobs, join_keys, chunk_size)
    empty_runs = headers.join(
        run_jobs.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return (
        skew_join(chunks, headers, join_keys, "inner")
        .unionByName(empty_runs, allowMissingColumns=True)
        .select(
            col("website").alias("source"),
            col("run_ts").alias("scrapedAt"),
            "company",
            col("resolved_cif").alias("cif"),
            col("run_cif").alias("runCif"),
            *(coalesce(name, lit(1)).alias(name) for name in ("piece", "pieces")),
            coalesce("jobs", array()).alias("jobs"),
        )
    )


def compute_batch_totals(batches: DataFrame) -> DataFrame:
    """Aggregate job counts per run across all chunks of each batch."""
    entries = batches.withColumn("job", explode_outer("jobs"))
    return entries.groupBy(
        col("runCif").alias("cif"),
        col("scrapedAt").alias("run_ts"),
        "source",
        "company",
        entries["cif"].alias("resolved_cif"),
    ).agg(
        count("job.url").alias("job_count"),
        count("job.tags").alias("with_tags"),
        count("job.salary").alias("with_salary"),
        F.min("job.url").alias("first_url"),
    )


def build_job_backups(
    jobs: DataFrame, extracted_at: datetime, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Build a ``BACKUPS`` document for each employer that has jobs."""
    chunks = _collect_job_chunks(jobs.filter(col("cif") != ""), ["cif"], chunk_size)
    return chunks.select(timestamp_literal(extracted_at).alias("extractedAt"), "*")


def explode_backup_jobs(backups: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode ``BACKUPS`` documents into one row per job, with the backup's ``extracted_at`` and ``job_count``."""
    return backups.withColumn("job", explode("jobs")).select(
        *(col("job")[json_name(name)].alias(name) for name in JOB_COLUMNS),
        col("extractedAt").alias("extracted_at"),
        col("count").alias("job_count"),
        *extra_columns,
    )


def explode_backup_links(backups: DataFrame) -> DataFrame:
    """Explode ``BACKUPS`` documents into one row per ``url``, with its ``cif`` and chunk number (``piece``)."""
    return backups.select("cif", "piece", explode("jobs.url").alias("url"))


def kept_backups(
    backups: DataFrame, deleted_links: DataFrame, run_name: str
) -> DataFrame:
    """Return the full backups of employers with deletions in this run, annotating each chunk with its deleted URLs."""
    deleted_urls = deleted_links.groupBy("cif", "piece").agg(
        sort_array(collect_list("url")).alias("deletedUrls")
    )
    chunks = backups.select("cif", "piece").join(deleted_urls, ["cif", "piece"], "left")
    retained_chunks = skew_join(
        chunks, deleted_links.select("cif").distinct(), ["cif"], "left_semi"
    )
    return backups.join(retained_chunks, ["cif", "piece"]).withColumn(
        "run", lit(run_name)
    )


def extract_swept_jobs(kept_backups: DataFrame) -> DataFrame:
    """Return the jobs marked as deleted in the latest ``KEPT_BACKUPS`` document that contains them."""
    jobs = explode_backup_jobs(
        kept_backups,
        "run",
        array_contains("deletedUrls", col("job.url")).alias("deleted"),
    )
    sweep_keys = ["extracted_at", "run"]
    latest_sweeps = first_per_key(
        jobs.select("url", *sweep_keys), ["url"], [desc(name) for name in sweep_keys]
    )
    return (
        jobs.filter("deleted")
        .join(latest_sweeps, ["url", *sweep_keys], "left_semi")
        .drop("run", "deleted")
    )


def build_expiry_reports(
    findings: DataFrame, reported_at: datetime, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Build an ``EXPIRY_REPORTS`` document for each employer with an expired job."""

    def collect_by_verdict(verdict: str, detail_column: str) -> Column:
        return sort_array(
            collect_list(when(col("verdict") == verdict, struct("url", detail_column)))
        )

    summary = struct("total", "active", "expired", col("errors").alias("error")).alias(
        "summary"
    )
    chunks = findings.groupBy(
        "cif", summary, *_chunk_columns(col("expired") + col("errors"), chunk_size)
    )
    reports = chunks.agg(
        collect_by_verdict(EXPIRED, "title").alias("expiredJobs"),
        collect_by_verdict(ERROR, "error").alias("errorJobs"),
    )
    return reports.select(timestamp_literal(reported_at).alias("timestamp"), "*")
