"""Enrichment, deduplication and normalization of postings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    lower,
    size,
    struct,
    substring,
    upper,
    when,
)

from jobmill.functions import tags
from jobmill.functions.core import let, null_if_no_elements
from jobmill.functions.places import known_locations
from jobmill.functions.salary import advertised_salary
from jobmill.functions.text import null_if_empty, or_default, trim
from jobmill.functions.workmode import normalized_workmode, workmode_from_title
from jobmill.operators.collectors import SOURCES
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.schemas import JOB_COLUMNS, RUN_KEY

MAX_TITLE_LENGTH = 200
UNKNOWN = "unknown"

_PRIORITY_ORDER = ["source_rank", "posting_id"]


def tag_skills(postings: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Add a ``skills`` column with the terms found in the title or description."""
    return postings.withColumn(
        "skills", tags.find_mentioned_terms(terms, col("title"), col("description"))
    )


def tag_experience(postings: DataFrame) -> DataFrame:
    """Add an ``experience`` column with the required years of experience extracted from the description."""
    return postings.withColumn(
        "experience", let(lower("description"), tags.experience_tags)
    )


def assemble_tags(postings: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Set ``tags`` to the skills, experience and flags extracted from the posting text."""
    skills = tags.find_mentioned_terms(terms, col("title"), col("description"))
    requirements = let(lower("description"), tags.requirement_tags)
    return postings.withColumn("tags", tags.assembled_tags(skills, requirements))


def tag_descriptions(postings: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Set ``tags`` using the job board collector's tagging rules."""
    return postings.withColumn(
        "tags", tags.board_tags(terms, col("title"), col("description"))
    )


def extract_salary(postings: DataFrame) -> DataFrame:
    """Set ``salary`` to the first salary range in the description."""
    return postings.withColumn("salary", advertised_salary(lower("description")))


def infer_workmode(postings: DataFrame) -> DataFrame:
    """Infer ``workmode`` from the title using source-specific rules; null for an unknown ``source_rank``."""
    source_workmodes = (
        when(col("source_rank") == rank, workmode_from_title(source, col("title")))
        for rank, source in enumerate(SOURCES)
    )
    return postings.withColumn("workmode", coalesce(*source_workmodes))


def dedupe_within_source(postings: DataFrame) -> DataFrame:
    """Deduplicate by run, source and exact URL, keeping the first posting."""
    return first_per_key(postings, [*RUN_KEY, "source_rank", "url"], ["posting_id"])


def dedupe_across_sources(postings: DataFrame) -> DataFrame:
    """Deduplicate by run and exact URL, keeping the highest-priority source's posting. Fields are never merged."""
    return first_per_key(postings, [*RUN_KEY, "url"], _PRIORITY_ORDER)


def get_latest_described_postings(postings: DataFrame, *keys: str) -> DataFrame:
    """Return the latest posting with a non-empty description for each key."""
    return first_per_key(
        postings.filter(col("description") != ""), keys, [desc("posting_id")]
    )


def count_duplicates(postings: DataFrame) -> DataFrame:
    """Return the retained posting per run and URL, with counts of duplicates dropped within and across sources."""
    dedupe_keys = [*RUN_KEY, "url"]
    distinct_postings = postings.select(
        *dedupe_keys, *_PRIORITY_ORDER, "title"
    ).distinct()
    groups = distinct_postings.groupBy(*dedupe_keys).agg(
        F.min(struct(*_PRIORITY_ORDER, "title")).alias("winner"),
        count("*").alias("postings"),
        size(collect_set("source_rank")).cast("bigint").alias("sources"),
    )
    return groups.select(
        *dedupe_keys,
        "winner.posting_id",
        "winner.source_rank",
        "winner.title",
        (col("postings") - col("sources")).alias("dropped_within"),
        (col("sources") - 1).alias("dropped_across"),
    )


def attach_company(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Replace the scraped employer name with the registered name, dropping postings from unknown employers."""
    company_names = companies.select(
        col("id").alias("cif"), upper("company").alias("company")
    )
    return skew_join(postings.drop("company"), company_names, ["cif"], "inner")


def get_unknown_employer_postings(
    postings: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the postings with no matching company, which ``attach_company`` drops."""
    return skew_join(
        postings, companies.select(col("id").alias("cif")), ["cif"], "left_anti"
    )


def to_job_model(postings: DataFrame) -> DataFrame:
    """Apply the job model's columns, limits and defaults to postings, setting ``scraped_at`` to the run timestamp."""
    null_timestamp = lit(None).cast("timestamp")
    return postings.withColumns(
        {
            "title": substring(trim(coalesce("title", lit(""))), 1, MAX_TITLE_LENGTH),
            "location": null_if_no_elements(col("location")),
            "tags": null_if_no_elements(col("tags")),
            "workmode": null_if_empty(col("workmode")),
            "salary": null_if_empty(col("salary")),
            "scraped_at": col("run_ts"),
            "status": or_default(col("status"), "scraped"),
            "vdate": null_timestamp,
            "expirationdate": null_timestamp,
            "source": or_default(col("source"), UNKNOWN),
        }
    )


def normalize_jobs(jobs: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Normalize employer names, locations and work modes to the portal's format. No rows are dropped."""
    return jobs.withColumns(
        {
            "company": upper("company"),
            "location": known_locations(col("location"), cities),
            "workmode": normalized_workmode(col("workmode")),
        }
    )


def build_active_run_jobs(
    postings: DataFrame, runs: DataFrame, cities: Sequence[str]
) -> DataFrame:
    """Convert active runs' postings to normalized jobs of the resolved employer, with ``run_cif`` and ``run_ts``."""
    employers = runs.filter("active").select(*RUN_KEY, "resolved_cif", "company")
    resolved_postings = skew_join(postings, employers, RUN_KEY, "inner").withColumns(
        {"run_cif": col("cif"), "cif": col("resolved_cif")}
    )
    return normalize_jobs(to_job_model(resolved_postings), cities).select(
        *JOB_COLUMNS, "run_cif", "run_ts"
    )


def clean_tags(jobs: DataFrame) -> DataFrame:
    """Clean ``tags`` to conform to the job model and add a ``changed`` flag marking modified rows."""
    cleaned_jobs = jobs.withColumn("cleaned", tags.cleaned_tags(col("tags")))
    is_changed = ~col("cleaned").eqNullSafe(col("tags"))
    return cleaned_jobs.withColumns(
        {"changed": is_changed, "tags": col("cleaned")}
    ).drop("cleaned")
