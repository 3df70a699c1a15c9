"""Duplicate detection and entity resolution jobs for postings, vacancies, employers and company groups."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import groups, names, quality, similarity
from jobmill.operators.url_filter import build_url_filter, query_url_filter
from jobmill.warehouse import Warehouse, open_source_and_sink


def tracking_url_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored jobs whose URLs differ only in their tracking parameters."""
    return quality.find_tracking_url_duplicates(
        Warehouse(spark, input_dir).read("jobs")
    )


def match_employer_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fuzzy-match each employer name in the postings to a registered company, tolerating a typo."""
    source = Warehouse(spark, input_dir)
    return names.match_employer_names(
        source.read("raw_postings"), source.read("companies")
    )


def vacancy_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster the URLs under which the same vacancy was posted and reposted."""
    return groups.cluster_vacancies(Warehouse(spark, input_dir).read("raw_postings"))


def company_group_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each company's ultimate parent group, with the group's company and job counts."""
    source = Warehouse(spark, input_dir)
    return groups.roll_up_company_groups(source.read("companies"), source.read("jobs"))


def near_duplicate_adverts(
    spark: SparkSession, input_dir: str, threshold: float = similarity.MIN_SIMILARITY
) -> DataFrame:
    """Find pairs of postings from the same employer with near-duplicate text."""
    return similarity.find_near_duplicate_adverts(
        Warehouse(spark, input_dir).read("raw_postings"), threshold
    )


def near_duplicate_texts(
    spark: SparkSession, input_dir: str, threshold: float = similarity.MIN_SIMILARITY
) -> DataFrame:
    """Assign each posting to a near-duplicate cluster, for texts with too many copies to list as pairs."""
    return similarity.cluster_near_duplicate_texts(
        Warehouse(spark, input_dir).read("raw_postings"), threshold
    )


def known_url_filter(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a compact membership filter of the stored URLs and test each raw posting's URL against it."""
    source, sink = open_source_and_sink(spark, input_dir, output_dir)
    url_filter = sink.publish("known_urls", build_url_filter(source.read("jobs")))
    return query_url_filter(url_filter, source.read("raw_postings"))
