"""Reporting jobs: lookups, dashboards, posting history and job market statistics."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import employers, history, liveness, lookups, reports, sketches
from jobmill.sources.vocabulary import load_vocabulary
from jobmill.warehouse import Warehouse, open_source_and_sink


def count_by_source_and_workmode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the deduplicated, normalized postings of active employers by source and work mode."""
    source = Warehouse(spark, input_dir)
    return reports.count_by_source_and_workmode(
        source.read("raw_postings"), source.read("companies")
    )


def count_by_company(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the stored jobs for each target's tax id, including targets with no jobs."""
    source = Warehouse(spark, input_dir)
    return employers.count_by_company(
        source.read("targets").select("cif"), source.read("jobs"), "cif", "stored_jobs"
    )


def employer_dashboard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the status page metrics for each company."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    counts = reports.compute_dashboard_counts(source.read("jobs"))
    return sink.publish(
        "dashboard", reports.build_employer_dashboard(source.read("companies"), counts)
    )


def find_jobs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up each target's stored jobs by tax id and by employer name, and its verified jobs by name."""
    source = Warehouse(spark, input_dir)
    return lookups.find_jobs(source.read("targets"), source.read("jobs"))


def find_companies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up each target in the company table by exact id and by name prefix."""
    source = Warehouse(spark, input_dir)
    return lookups.find_companies(source.read("targets"), source.read("companies"))


def search_jobs(
    spark: SparkSession,
    input_dir: str,
    cif: str | None = None,
    company: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Return the stored jobs that exactly match the given tax id, employer name and status."""
    return lookups.select_jobs(
        Warehouse(spark, input_dir).read("jobs"), cif, company, status
    )


def search_companies(
    spark: SparkSession,
    input_dir: str,
    field: str = "company",
    value: str = "",
    exact: bool = False,
) -> DataFrame:
    """Return the companies whose ``field`` starts with ``value`` or, if ``exact`` is set, equals it."""
    return lookups.select_companies(
        Warehouse(spark, input_dir).read("companies"), field, value, prefix=not exact
    )


def preview_jobs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each employer's first five stored jobs along with its total job count."""
    return lookups.preview_jobs(Warehouse(spark, input_dir).read("jobs"))


def posting_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the postings added, removed or changed in each run."""
    return history.detect_posting_changes(
        Warehouse(spark, input_dir).read("raw_postings")
    )


def posting_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of each posting with the period in which it was listed (SCD Type 2)."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    return sink.publish(
        "posting_history", history.build_posting_history(source.read("raw_postings"))
    )


def source_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the overlap between sources and each source's unique contribution."""
    return reports.compute_source_overlap(
        Warehouse(spark, input_dir).read("raw_postings")
    )


def skill_demand_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five most in-demand skills for each known city."""
    source = Warehouse(spark, input_dir)
    return reports.compute_skill_demand_by_city(
        source.read("jobs"), load_vocabulary(source.read("vocabulary")).cities
    )


def salary_benchmarks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute salary benchmarks by skill and currency from the stored salary ranges."""
    return reports.compute_salary_benchmarks(Warehouse(spark, input_dir).read("jobs"))


def posting_survival(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate posting survival curves per source, as a basis for expiry dates and recheck intervals."""
    source = Warehouse(spark, input_dir)
    return liveness.estimate_survival_curves(source.read("jobs"), source.read("probes"))


def approx_distinct_postings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct posting counts per source, daily and over the trailing week."""
    return sketches.approx_distinct_postings(
        Warehouse(spark, input_dir).read("raw_postings")
    )


def approx_salary_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of the salaries mentioned in posting text, by currency and work mode."""
    return sketches.approx_salary_quantiles(
        Warehouse(spark, input_dir).read("raw_postings")
    )


def frequent_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the most frequent job titles in the raw postings."""
    return sketches.find_frequent_titles(
        Warehouse(spark, input_dir).read("raw_postings")
    )
