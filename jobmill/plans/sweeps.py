"""Jobs that validate job posting URLs and delete expired postings.

The ``check_*`` jobs are dry runs unless ``delete`` is set. Each job with that flag has a wrapper that enables it.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from jobmill.operators import history, liveness
from jobmill.operators.keyed import drop_duplicate_deliveries, skew_join
from jobmill.operators.lookups import select_jobs
from jobmill.operators.store import delete_jobs_by_url
from jobmill.plans.extraction import merge_sources, stage_result_pages
from jobmill.plans.maintenance import load_backups
from jobmill.schemas import JOB_COLUMNS
from jobmill.session import run_concurrently
from jobmill.sinks import envelopes
from jobmill.sources import portal
from jobmill.sources.backups import (
    NO_JOBS_REASON,
    extract_backup_headers,
    get_latest_backups,
)
from jobmill.sources.files import select_rejected
from jobmill.sources.url_lists import (
    URL_LIST_READER,
    create_explicit_list,
    extract_listed_urls,
)
from jobmill.staging import stage
from jobmill.warehouse import Warehouse, open_source_and_sink


def publish_sweep(
    sink: Warehouse, jobs: DataFrame, dead_urls: DataFrame, delete: bool
) -> DataFrame:
    """Publish ``dead_urls``, delete the matching jobs if ``delete`` is set, and return the remaining jobs."""
    if not delete:
        sink.publish("dead_urls", dead_urls)
        return jobs
    return sink.publish(
        "jobs", delete_jobs_by_url(jobs, sink.publish("deleted_urls", dead_urls))
    )


def classify_by_content(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each fetched posting page as active, expired or failed, and extract its title."""
    return liveness.classify_probes(
        Warehouse(spark, input_dir).read("probes")
    ).distinct()


def classify_by_reachability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each HEAD probe as active (any 2xx status) or expired."""
    checks = liveness.classify_probes(
        Warehouse(spark, input_dir).read("probes"), liveness.REACHABILITY_POLICY
    )
    return checks.drop("title").distinct()


def classify_by_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each HEAD probe as active (200), expired (404 or no response) or an error."""
    return (
        liveness.classify_probes(
            Warehouse(spark, input_dir).read("probes"), liveness.STATUS_POLICY
        )
        .drop("title")
        .distinct()
    )


def check_stored_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cif: str | None = None,
    policy: str = "content",
    delete: bool = False,
) -> DataFrame:
    """Find the stored jobs that ``policy`` classifies as expired, optionally filtered to employer ``cif``."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    jobs = source.read("jobs")
    dead_urls = liveness.find_expired_jobs(
        select_jobs(jobs, cif=cif), source.read("probes"), liveness.POLICIES[policy]
    )
    return publish_sweep(sink, jobs, dead_urls, delete)


def sweep_expired_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete jobs whose page content marks the posting as closed, and return the remaining jobs."""
    return check_stored_jobs(spark, input_dir, output_dir, delete=True)


def liveness_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each employer's stored jobs that are active, expired, uncheckable or not yet checked."""
    source = Warehouse(spark, input_dir)
    links = liveness.select_employer_links(source.read("jobs"))
    return liveness.summarize_liveness(
        liveness.classify_links(links, source.read("probes"), liveness.CONTENT_POLICY),
        "cif",
    )


def expiry_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reported_at: datetime | None = None,
    cif: str | None = None,
) -> DataFrame:
    """Report per employer, or for ``cif``, which jobs the content sweep would delete and which could not be checked.

    The JSON reports are timestamped with ``reported_at``, which defaults to the current time. Nothing is deleted.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    jobs = select_jobs(source.read("jobs"), cif)
    findings = liveness.build_expiry_findings(
        stage(liveness.join_content_checks(jobs, source.read("probes")))
    )
    sink.publish_json(
        envelopes.EXPIRY_REPORTS,
        envelopes.build_expiry_reports(findings, reported_at or datetime.now(UTC)),
    )
    return findings


def _load_url_lists(
    source: Warehouse, sink: Warehouse, lists_dir: str | None, urls: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the URL list files and their entries, quarantining unreadable files."""
    if urls:
        parsed = URL_LIST_READER.read(create_explicit_list(source.spark, urls))
    elif lists_dir:
        parsed = URL_LIST_READER.read_folder(source.spark, lists_dir)
    else:
        files = source.read("job_files").filter(col("kind") == "url_list")
        parsed = URL_LIST_READER.read(files.select("file_path", "file_text"))
    url_lists, entries = extract_listed_urls(parsed)
    sink.quarantine("url_lists", select_rejected(url_lists, "file_path"))
    return url_lists, entries


def read_url_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Return the entries of the URL lists saved by operators, or of the JSON files in ``lists_dir``."""
    _, entries = _load_url_lists(
        *open_source_and_sink(spark, input_dir, output_dir), lists_dir, urls=()
    )
    return entries


def check_url_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lists_dir: str | None = None,
    urls: Sequence[str] = (),
) -> DataFrame:
    """Count the links in each URL list by verdict. Nothing is deleted.

    Reads ``urls`` if given, otherwise the JSON files in ``lists_dir``, otherwise the lists saved by operators.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    url_lists, entries = _load_url_lists(source, sink, lists_dir, urls)
    classified_links = liveness.classify_links(
        entries, source.read("probes"), liveness.CONTENT_POLICY
    )
    files = url_lists.select("file_path", col("reason").isNull().alias("readable"))
    return files.join(
        liveness.summarize_liveness(classified_links, "file_path"), "file_path", "left"
    ).fillna(0)


def check_listed_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lists_dir: str | None = None,
    urls: Sequence[str] = (),
) -> DataFrame:
    """Return the verdict, HTTP status, page title and error for each listed link. Nothing is deleted.

    Reads ``urls`` if given, otherwise the JSON files in ``lists_dir``, otherwise the lists saved by operators.
    ``lists_dir`` may also be a published folder such as ``job_batches``, ``backups`` or ``delisted_links``.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    _, entries = _load_url_lists(source, sink, lists_dir, urls)
    detail_columns = ("probed_at", "http_status", "title", "error")
    classified_links = liveness.classify_links(
        entries, source.read("probes"), liveness.CONTENT_POLICY, detail_columns
    )
    return classified_links.select(
        "file_path", "pos", "url", "verdict", *detail_columns
    )


def find_delisted_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find stored jobs that no longer appear in completed crawls, and publish them as URL lists.

    Neither ingestion nor this job deletes them: a link check must first confirm that they have expired.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    crawled_postings = merge_sources(spark, input_dir)
    delisted = stage(
        history.delisted_jobs(
            source.read("jobs"), crawled_postings, source.read("crawl_runs")
        )
    )
    sink.publish_json(envelopes.DELISTED_LINKS, envelopes.build_link_lists(delisted))
    return delisted


def _sweep_links(
    source: Warehouse,
    sink: Warehouse,
    name: str,
    classified_links: DataFrame,
    delete: bool,
) -> DataFrame:
    """Publish classified links as ``name`` with per-employer counts, and sweep the stored jobs that have expired."""
    jobs = source.read("jobs")
    flagged_links = skew_join(
        classified_links, jobs.select("url", lit(True).alias("stored")), ["url"]
    ).fillna(False, "stored")
    is_deletable = col("stored") & (col("verdict") == liveness.EXPIRED)
    links = sink.publish(
        name, flagged_links.withColumn("deleted", is_deletable & lit(delete))
    )
    run_concurrently(
        source.spark,
        lambda: sink.publish(
            f"{name}_summary", liveness.summarize_liveness(links, "cif")
        ),
        lambda: publish_sweep(
            sink,
            jobs,
            drop_duplicate_deliveries(
                links.filter(is_deletable).select("url", "http_status"), "url"
            ),
            delete,
        ),
    )
    return links


def check_backed_up_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delete: bool = False,
    backups_dir: str | None = None,
    cif: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Check whether each link in the latest backup of every employer, or of ``cif``, is reachable.

    Reads the backups saved by operators, those published in ``backups_dir``, or the JSON files
    under ``files_dir``. Corrupt files are quarantined.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    backups = load_backups(source, backups_dir, files_dir, ["url"])
    headers = extract_backup_headers(backups)
    sink.quarantine("backups", select_rejected(headers, "file_path"))
    # A backup without a jobs array still supersedes the employer's older backups.
    eligible_headers = select_jobs(
        headers.filter(coalesce("reason", lit(NO_JOBS_REASON)) == NO_JOBS_REASON), cif
    )
    links = (
        backups.entries(get_latest_backups(eligible_headers))
        .select("cif", "entry.url")
        .filter(col("url") != "")
        .distinct()
    )
    classified_links = liveness.classify_links(
        links, source.read("probes"), liveness.REACHABILITY_POLICY
    )
    is_valid = when(
        col("http_status").isNotNull(), col("verdict") == liveness.ACTIVE
    ).alias("valid")
    return _sweep_links(source, sink, "backup_checks", classified_links, delete).select(
        "cif", "url", "http_status", is_valid, "deleted"
    )


def verify_backed_up_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete backed-up jobs whose link is unreachable, and return all checked links."""
    return check_backed_up_jobs(spark, input_dir, output_dir, delete=True)


def check_published_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delete: bool = False,
) -> DataFrame:
    """Classify the jobs in each employer's latest portal listing by HTTP status."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    published_jobs = portal.get_published_jobs(stage_result_pages(source))
    classified_links = liveness.classify_links(
        published_jobs, source.read("probes"), liveness.STATUS_POLICY
    )
    return _sweep_links(source, sink, "portal_checks", classified_links, delete).drop(
        "stored"
    )


def sweep_published_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete published jobs whose link is dead, and return all checked links."""
    return check_published_jobs(spark, input_dir, output_dir, delete=True)


def compare_liveness_policies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report what each liveness policy would delete per employer, and how often another policy disagrees."""
    source = Warehouse(spark, input_dir)
    return liveness.compare_policies(source.read("jobs"), source.read("probes"))


def promote_job_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote scraped jobs whose page is live, and return each job's old and new status."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    promoted = liveness.promote_jobs(
        source.read("jobs"), stage(liveness.find_live_pages(source.read("probes")))
    )
    sink.publish("jobs", promoted.select(*JOB_COLUMNS))
    return promoted.select("url", "old_status", "status", "vdate")
