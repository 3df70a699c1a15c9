"""Aggregations for operational and job market reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    get,
    lit,
    sort_array,
    transform,
)

from jobmill.functions.core import with_column_evaluated_once
from jobmill.functions.places import place_key
from jobmill.functions.salary import salary_range
from jobmill.functions.tags import distinct_skills
from jobmill.functions.text import null_if_empty, or_default
from jobmill.functions.workmode import normalized_workmode
from jobmill.operators.collectors import SOURCES
from jobmill.operators.employers import count_by_company
from jobmill.operators.keyed import skew_join, top_n_per_key
from jobmill.operators.postings import UNKNOWN, dedupe_across_sources
from jobmill.schemas import RUN_KEY
from jobmill.sources.company_docs import ACTIVE
from jobmill.staging import stage

TOP_SKILLS_LIMIT = 5
DASHBOARD_KEYS = ("cif", "company")

# Salary midpoints have at most nine digits and are multiples of 0.5, so there are at most 50,000 buckets
# and at most 50,000 distinct values per bucket.
_SALARY_BUCKET_WIDTH = 20_000


def count_by_source_and_workmode(
    postings: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count active employers and their deduplicated postings per source and work mode."""
    source = or_default(col("source"), UNKNOWN).alias("source")
    workmode = coalesce(normalized_workmode(col("workmode")), lit(UNKNOWN)).alias(
        "workmode"
    )
    employer_counts = (
        dedupe_across_sources(postings).groupBy("cif", source, workmode).count()
    )
    active_employers = companies.filter(col("status") == ACTIVE).select(
        col("id").alias("cif")
    )
    return (
        employer_counts.join(active_employers, "cif")
        .groupBy("source", "workmode")
        .agg(F.sum("count").alias("postings"), count("*").alias("employers"))
    )


def count_by_source(merged_postings: DataFrame) -> DataFrame:
    """Count collected, duplicate and unique postings per run, with unique postings broken down by source."""
    return merged_postings.groupBy(*RUN_KEY).agg(
        F.sum("copies").alias("collected"),
        F.sum(col("copies") - 1).alias("duplicates_removed"),
        count("*").alias("unique_postings"),
        *(
            count_if(col("source") == source).alias(f"from_{source}")
            for source in SOURCES
        ),
    )


def run_summary(
    runs: DataFrame,
    merged_postings: DataFrame,
    jobs_before: DataFrame,
    jobs_after: DataFrame,
) -> DataFrame:
    """Summarize each active run, including its employer's stored job counts before and after ingestion."""
    source_counts = count_by_source(merged_postings)
    active_runs = runs.filter("active").select(*RUN_KEY, "resolved_cif")
    counts_before = count_by_company(
        active_runs, jobs_before, "resolved_cif", "stored_before"
    )
    run_stats = counts_before.join(source_counts, RUN_KEY, "left").fillna(0)
    return count_by_company(run_stats, jobs_after, "resolved_cif", "stored_after")


def compute_dashboard_counts(jobs: DataFrame) -> DataFrame:
    """Compute ``total_jobs`` and ``verified_jobs`` per tax ID and employer name."""
    verified_count = count_if(col("status") == "verified")
    return jobs.groupBy(*DASHBOARD_KEYS).agg(
        count("*").alias("total_jobs"), verified_count.alias("verified_jobs")
    )


def build_employer_dashboard(companies: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each company's details to the ``compute_dashboard_counts`` output, summed by exact name and by tax ID."""
    by_name = counts.groupBy("company").agg(
        *(F.sum(column).alias(column) for column in ("total_jobs", "verified_jobs"))
    )
    by_cif = counts.groupBy(col("cif").alias("id")).agg(
        F.sum("total_jobs").alias("jobs_by_cif")
    )
    companies_with_counts = (
        skew_join(companies, by_name, ["company"]).join(by_cif, "id", "left").fillna(0)
    )
    return companies_with_counts.select(
        "id",
        "company",
        "brand",
        "status",
        "total_jobs",
        "verified_jobs",
        "jobs_by_cif",
        array_join("location", ", ").alias("cities"),
        get("website", 0).alias("website"),
        get("career", 0).alias("career"),
        "last_scraped",
    )


def compute_source_overlap(postings: DataFrame) -> DataFrame:
    """Count unique postings by the exact combination of sources they appear in."""
    posting_sources = postings.groupBy("cif", "url").agg(
        sort_array(collect_set("source_rank")).alias("ranks")
    )
    source_ranks = array_join(col("ranks").cast("array<string>"), ",").alias(
        "source_ranks"
    )
    overlap_counts = stage(
        posting_sources.groupBy(source_ranks).agg(
            count("*").alias("adverts"), count_distinct("cif").alias("employers")
        )
    )
    return overlap_counts.withColumn(
        "share", col("adverts") / overlap_counts.agg(F.sum("adverts")).scalar()
    )


def compute_skill_demand_by_city(
    jobs: DataFrame, cities: Sequence[str], limit: int = TOP_SKILLS_LIMIT
) -> DataFrame:
    """Return the top ``limit`` skills by job count in each known city, with their share of the city's jobs."""
    known_cities = array_distinct(
        F.filter(transform("location", place_key), lambda key: key.isin(*cities))
    )
    city_jobs = jobs.select(
        explode(known_cities).alias("city"),
        distinct_skills(col("tags")).alias("skills"),
        null_if_empty(col("cif")).alias("cif"),
    )
    skill_counts = (
        city_jobs.select("city", explode("skills").alias("skill"), "cif")
        .groupBy("city", "skill")
        .agg(count("*").alias("job_count"), count_distinct("cif").alias("employers"))
    )
    top_skills = top_n_per_key(
        skill_counts, ["city"], [desc("job_count"), "skill"], limit
    )
    return top_skills.join(city_jobs.groupBy("city").count(), "city").select(
        "city",
        "rank",
        "skill",
        "job_count",
        "employers",
        (col("job_count") / col("count")).alias("share"),
    )


def _filter_median_buckets(
    histogram: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the buckets that contain a median position; ``below`` is the cumulative job count before each bucket."""
    jobs_below = (
        col("below")
        + F.sum("jobs").over(Window.partitionBy(*partition_by).orderBy(order_by))
        - col("jobs")
    )
    return histogram.withColumn("below", jobs_below).filter(
        "2 * below <= job_count AND job_count <= 2 * (below + jobs)"
    )


def compute_salary_benchmarks(jobs: DataFrame) -> DataFrame:
    """Compute salary statistics per skill and currency, including the exact median.

    The median is computed from a histogram in two steps: find the salary bucket that contains the median
    position, then the value within that bucket. This bounds the number of rows each task processes per group.
    """
    group_keys = ["skill", "currency"]
    salary_ranges = with_column_evaluated_once(
        jobs, "range", salary_range(col("salary"))
    ).filter("range.low <= range.high")
    skill_salaries = salary_ranges.select(
        explode(distinct_skills(col("tags"))).alias("skill"), "range.*"
    )
    histogram = stage(
        skill_salaries.groupBy(
            *group_keys,
            floor(col("midpoint") / _SALARY_BUCKET_WIDTH).alias("band"),
            "midpoint",
        ).agg(
            count("*").alias("jobs"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    buckets = histogram.groupBy(*group_keys, "band").agg(
        F.sum("jobs").alias("jobs"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum(col("midpoint") * histogram["jobs"]).alias("pay"),
    )
    group_window = Window.partitionBy(*group_keys)
    group_stats = {
        "job_count": F.sum("jobs").over(group_window),
        "lowest": F.min("low").over(group_window),
        "highest": F.max("high").over(group_window),
        "mean_pay": F.sum("pay").over(group_window) / F.sum("jobs").over(group_window),
    }
    median_buckets = _filter_median_buckets(
        buckets.withColumns({**group_stats, "below": lit(0)}), group_keys, "band"
    )
    median_candidates = histogram.join(
        median_buckets.select(*group_keys, "band", "below", *group_stats),
        [*group_keys, "band"],
    )
    median_values = _filter_median_buckets(
        median_candidates, [*group_keys, "band"], "midpoint"
    )
    return median_values.groupBy(*group_keys, *group_stats).agg(
        avg("midpoint").alias("median_pay")
    )
