"""Data quality checks for the job table, published listings and crawler responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    length,
    lit,
    lower,
    map_entries,
    min_by,
    size,
    struct,
    transform,
    unix_micros,
    upper,
    when,
)

from jobmill.functions import documents
from jobmill.functions.core import matching_labels
from jobmill.functions.places import normalize_place, is_known_place, place_key
from jobmill.functions.tags import MAX_TAGS
from jobmill.functions.text import (
    COMBINING_MARK,
    HTML_TAG,
    NOT_SPACE,
    normalize_nfd,
    is_non_empty,
    trim,
    anchor_pattern,
)
from jobmill.functions.urls import canonical_url
from jobmill.functions.workmode import WORKMODES
from jobmill.operators.keyed import skew_join
from jobmill.operators.postings import MAX_TITLE_LENGTH
from jobmill.schemas import RUN_KEY
from jobmill.sources.captures import request_succeeded
from jobmill.sources.vocabulary import load_vocabulary
from jobmill.staging import stage

JOB_STATUSES = ("scraped", "tested", "verified", "published")
JSON_KINDS = (
    "ats_search",
    "registry_record",
    "registry_search",
    "directory",
    "job_search",
)
URL_PATTERN = anchor_pattern(f"https?://(?!/){NOT_SPACE}++")
TAX_ID_PATTERN = anchor_pattern(r"\d{6,9}")


def job_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each job model rule.

    A null condition is not a violation, so optional fields may be null but not ``''``.
    """
    title = col("title")
    company = col("company")
    status = col("status")
    return {
        "url": ~col("url").rlike(URL_PATTERN),
        "title_missing": ~is_non_empty(title),
        "title_untrimmed": title != trim(title),
        "title_html": title.rlike(HTML_TAG),
        "title_long": length(title) > MAX_TITLE_LENGTH,
        "company_case": company != upper(company),
        "cif": ~col("cif").rlike(TAX_ID_PATTERN),
        "tags_count": size("tags") > MAX_TAGS,
        "tags_case": exists("tags", lambda tag: tag != lower(tag)),
        "tags_diacritics": normalize_nfd(array_join("tags", " ")).rlike(COMBINING_MARK),
        "workmode": ~col("workmode").isin(*WORKMODES),
        "status": ~status.isin(*JOB_STATUSES),
        "vdate": col("vdate").isNotNull() & ~status.eqNullSafe("verified"),
        "salary": ~col("salary").rlike(anchor_pattern(r"\d+-\d+ [A-Z]{3}")),
    }


def validate_jobs(jobs: DataFrame) -> DataFrame:
    """Validate jobs against the job model, returning one row per job and violated ``rule``."""
    return jobs.select(
        "url", explode(matching_labels(job_violation_conditions())).alias("rule")
    )


def audit_duplicate_urls(listed_jobs: DataFrame) -> DataFrame:
    """Check that each run's published listing has unique URLs and that their count matches ``num_found``."""
    url_counts = listed_jobs.groupBy(*RUN_KEY, "url").agg(
        count("*").alias("entries"),
        F.min(struct("page_no", "num_found")).alias("first_page"),
    )
    has_url = is_non_empty(col("url"))
    run_stats = url_counts.groupBy(*RUN_KEY).agg(
        F.sum("entries").alias("listed"),
        F.sum(when(has_url, 0).otherwise(col("entries"))).alias("without_url"),
        count_if(has_url).alias("distinct_urls"),
        F.sum(when(has_url, col("entries") - 1).otherwise(0)).alias("duplicates"),
        F.min("first_page")["num_found"].alias("num_found"),
    )
    is_complete = col("distinct_urls").eqNullSafe(col("num_found"))
    return run_stats.withColumn("consistent", (col("duplicates") == 0) & is_complete)


def reconcile_published_jobs(
    jobs: DataFrame, published_jobs: DataFrame, employers: DataFrame
) -> DataFrame:
    """Return discrepancies between the stored and published jobs of the given ``employers``."""

    def prepare_join_side(df: DataFrame, label: str) -> DataFrame:
        return df.select(
            "cif", "url", col("title").alias(f"{label}_title"), lit(True).alias(label)
        )

    stored_jobs = skew_join(
        prepare_join_side(jobs, "stored"), employers, ["cif"], "left_semi"
    )
    finding = (
        when(col("published").isNull(), "store_only")
        .when(col("stored").isNull(), "portal_only")
        .when(~col("stored_title").eqNullSafe(col("published_title")), "title_differs")
    )
    joined = stored_jobs.join(
        prepare_join_side(published_jobs, "published"), ["cif", "url"], "full"
    )
    findings = joined.select(
        "cif", "url", finding.alias("finding"), "stored_title", "published_title"
    )
    return findings.filter(col("finding").isNotNull())


def find_tracking_url_duplicates(jobs: DataFrame) -> DataFrame:
    """Find jobs with duplicate URLs, ignoring tracking parameters; ``keep`` marks the most recently scraped."""
    job_urls = jobs.select(
        "url", canonical_url(col("url")).alias("canonical_url"), "scraped_at"
    )
    latest_first = struct(col("scraped_at").isNull(), -unix_micros("scraped_at"), "url")
    groups = job_urls.groupBy("canonical_url").agg(
        count("*").alias("copies"), F.min(latest_first)["url"].alias("kept_url")
    )
    duplicates = skew_join(
        job_urls, groups.filter(col("copies") > 1), ["canonical_url"], "inner"
    )
    return duplicates.select(
        "url", "canonical_url", "copies", (col("url") == col("kept_url")).alias("keep")
    )


def find_unknown_locations(
    postings: DataFrame, vocabulary_entries: DataFrame
) -> DataFrame:
    """Return the place names rejected by the city filter, each with a suggested known city if one matches."""
    cities = load_vocabulary(vocabulary_entries).cities
    unknown_places = F.filter(
        transform("location", place_key),
        lambda key: (key != "") & ~is_known_place(key, cities),
    )
    mentions = postings.select(
        "posting_id", "cif", explode(unknown_places).alias("place")
    ).distinct()
    place_counts = mentions.groupBy("place").agg(
        count("*").alias("postings"), count_distinct("cif").alias("employers")
    )

    city_entries = vocabulary_entries.filter(col("list_name") == "cities").withColumn(
        "folded", normalize_place(col("term"))
    )
    suggestions = city_entries.groupBy("folded").agg(
        min_by("term", "entry_id").alias("suggestion")
    )
    return skew_join(
        place_counts.withColumn("folded", normalize_place(col("place"))),
        suggestions,
        ["folded"],
    ).drop("folded")


def detect_response_schema_drift(captures: DataFrame) -> DataFrame:
    """Report the frequency and the first and last run of each top-level field and type in JSON API responses."""
    field_types = map_entries(documents.read(col("body"), documents.member_types))
    fields = field_types.cast("array<struct<field: string, json_type: string>>")
    responses = captures.filter(col("kind").isin(*JSON_KINDS) & request_succeeded())
    response_schemas = responses.select(
        "capture_id", "kind", "run_ts", fields.alias("fields")
    ).distinct()
    # Append a null sentinel to each response so the same aggregation also counts total responses per kind.
    occurrences = response_schemas.select(
        "kind", "run_ts", explode(concat("fields", array(lit(None)))).alias("seen")
    )
    counts = occurrences.groupBy("kind", "seen").agg(
        count("*").alias("responses"),
        F.min("run_ts").alias("first_run"),
        F.max("run_ts").alias("last_run"),
    )
    counts = stage(counts)
    totals = counts.filter(col("seen").isNull()).select(
        "kind", col("responses").alias("total")
    )
    return skew_join(counts.filter(col("seen").isNotNull()), totals, ["kind"]).select(
        "kind",
        "seen.*",
        "responses",
        (col("responses") / col("total")).alias("share"),
        "first_run",
        "last_run",
    )
