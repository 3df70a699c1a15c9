"""Bulk upserts and deletes for the job and company tables. Each operator returns the table's new contents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, lit

from jobmill.buckets import join_by_bucket
from jobmill.operators.changes import DELETE_CIF, DELETE_URL, UPSERT, drop_employer_jobs
from jobmill.operators.keyed import first_per_key, replace_rows, upsert
from jobmill.sources.company_docs import CLOSED_STATUSES


def insert_or_replace_jobs(jobs: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the ``incoming`` jobs, which must be unique by URL. A published job table is not shuffled."""
    return replace_rows(jobs, incoming.select("url"), incoming)


def upsert_jobs(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the upserts in ``updates`` as one batch, replacing each URL's row with its latest scrape."""
    upserts = updates.filter((col("op") == UPSERT) & (col("url") != ""))
    order_by = [desc_nulls_last("scraped_at"), asc_nulls_last("cif"), desc("update_id")]
    return replace_rows(
        jobs,
        upserts.select("url").distinct(),
        first_per_key(upserts, ["url"], order_by),
    )


def upsert_companies(companies: DataFrame, submissions: DataFrame) -> DataFrame:
    """Upsert the latest valid submission for each company ID."""
    valid = submissions.filter("valid").select("sent_at", "submission_id", "fields.*")
    return upsert(
        companies,
        first_per_key(valid, ["id"], [desc("sent_at"), desc("submission_id")]),
        ["id"],
    )


def delete_jobs_by_url(jobs: DataFrame, urls: DataFrame) -> DataFrame:
    """Delete jobs whose URL is in the ``url`` column of ``urls``. A published job table is not shuffled."""
    return join_by_bucket(jobs, urls.select("url").distinct(), ["url"], "left_anti")


def delete_jobs_by_company(jobs: DataFrame, cifs: DataFrame) -> DataFrame:
    """Delete jobs whose tax ID is in the ``cif`` column of ``cifs``."""
    return drop_employer_jobs(jobs, cifs.select("cif").distinct())


def delete_requested_jobs(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the delete requests in ``updates``, ignoring those with a null or empty key."""

    def filter_ops(op: str, key: str) -> DataFrame:
        return updates.filter((col("op") == op) & (col(key) != ""))

    return delete_jobs_by_url(
        delete_jobs_by_company(jobs, filter_ops(DELETE_CIF, "cif")),
        filter_ops(DELETE_URL, "url"),
    )


def select_closed_companies(companies: DataFrame) -> DataFrame:
    """Return the ``cif`` and ``status`` of closed companies. An unrecognized status is not treated as closed."""
    return companies.filter(col("status").isin(*CLOSED_STATUSES)).select(
        col("id").alias("cif"), "status"
    )


def fill_missing_companies(companies: DataFrame, recovered: DataFrame) -> DataFrame:
    """Insert the ``recovered`` rows whose ID is missing, flagged as ``restored``. Existing rows take precedence."""
    flagged = recovered.withColumn("restored", lit(True))
    return upsert(flagged, companies.withColumn("restored", lit(False)), ["id"])


def jobs_from_backups(entries: DataFrame) -> DataFrame:
    """Deduplicate the backup ``entries`` by URL, keeping the last entry in the newest file."""
    with_url = entries.select("entry.*", "file_path", "saved_at", "pos").filter(
        col("url") != ""
    )
    order_by = [desc("saved_at"), desc("file_path"), desc("pos")]
    return first_per_key(with_url, ["url"], order_by).drop("saved_at", "pos")
