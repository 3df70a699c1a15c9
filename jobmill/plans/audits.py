"""Data quality and reconciliation jobs. They do not modify the data they check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from jobmill.functions.core import with_column_evaluated_once
from jobmill.operators import integrity, quality
from jobmill.operators.keyed import drop_duplicate_deliveries
from jobmill.plans.extraction import stage_result_pages
from jobmill.schemas import RUN_KEY
from jobmill.sources import portal
from jobmill.sources.company_docs import (
    validation_columns,
    validate_company,
    parse_submissions,
    parse_company_document,
)
from jobmill.sources.directory import parse_directory_entries
from jobmill.warehouse import Warehouse, open_source_and_sink


def validate_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate stored jobs against the job model and publish one row per job and violated rule."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    return sink.publish("job_violations", quality.validate_jobs(source.read("jobs")))


def audit_store_integrity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per integrity violation for each stored company, job or target.

    Companies must conform to the company model, jobs must reference a stored company with a matching name, and
    every target must exist in the store.
    """
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    violations = integrity.store_violations(
        source.read("companies"), source.read("jobs"), source.read("targets")
    )
    return sink.publish("store_violations", violations)


def validate_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each submitted company document against the company model."""
    submissions = parse_submissions(Warehouse(spark, input_dir).read("company_docs"))
    return drop_duplicate_deliveries(
        submissions.drop("sent_at", "fields"), "submission_id"
    )


def audit_directory_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each run's employer is in the public directory and its entry conforms to the company model."""
    entries = parse_directory_entries(Warehouse(spark, input_dir).read("captures"))
    parsed = with_column_evaluated_once(
        entries, "parsed", parse_company_document(col("entry"))
    )
    audited = parsed.withColumn(
        "audit", when(col("entry").isNotNull(), validate_company(col("parsed")))
    )
    return audited.select(
        *RUN_KEY, "outcome", "parsed.fields.company", *validation_columns(col("audit"))
    )


def audit_duplicate_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each published listing has no duplicate URLs and matches its declared job count."""
    pages = stage_result_pages(Warehouse(spark, input_dir))
    return quality.audit_duplicate_urls(portal.flatten_result_pages(pages))


def reconcile_published_jobs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find jobs that exist only in the store, exist only on the portal, or have mismatched titles."""
    source = Warehouse(spark, input_dir)
    pages = stage_result_pages(source)
    employers = portal.get_latest_listings(pages)
    return quality.reconcile_published_jobs(
        source.read("jobs"), portal.get_published_jobs(pages), employers
    )


def response_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the top-level fields of JSON API responses to detect added or removed fields and type changes."""
    return quality.detect_response_schema_drift(
        Warehouse(spark, input_dir).read("captures")
    )


def unknown_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the location spellings that the city filter drops, each with a suggested city."""
    source = Warehouse(spark, input_dir)
    return quality.find_unknown_locations(
        source.read("raw_postings"), source.read("vocabulary")
    )
