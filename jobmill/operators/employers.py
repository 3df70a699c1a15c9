"""Resolve employers to legal entities and determine whether they are still active."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    desc,
    desc_nulls_last,
    get,
    lit,
    max_by,
    struct,
    upper,
    when,
)

from jobmill.functions import documents
from jobmill.functions.times import utc_day
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.schemas import COMPANY_COLUMNS, RUN_KEY
from jobmill.sources import registry
from jobmill.sources.captures import get_distinct_runs
from jobmill.sources.company_docs import company_fields, to_company_status
from jobmill.staging import stage

# The registry's status label for an operating company.
OPERATING_STATUS = "Funcțiune"


def extract_company_identity(record: Column) -> dict[str, Column]:
    """``resolved_cif``, ``company`` and ``active`` from a registry record; all null without one."""
    return {
        "resolved_cif": record["cui"].cast("string"),
        "company": upper(record["name"]),
        "active": when(record.isNotNull(), registry.is_active(record)),
    }


def _contains_brand(candidate: Column) -> Column:
    name = concat(lit(" "), upper(candidate["name"]))
    return coalesce(
        name.contains(concat(lit(" "), upper("brand"), lit(" "))), lit(False)
    )


def find_best_brand_match(targets: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the best match from each run's latest brand search, or an ``error`` if there is none.

    Prefer the first operating candidate whose name contains the brand as a whole word followed by a
    space. Otherwise, fall back to the first operating candidate.
    """
    latest_searches = first_per_key(searches, RUN_KEY, [desc("capture_id")])
    operating_candidates = F.filter(
        "candidates", lambda candidate: candidate["status_label"] == OPERATING_STATUS
    )
    best_matches = latest_searches.join(
        targets.select("cif", "brand"), "cif"
    ).withColumn(
        "choice",
        get(
            concat(
                F.filter(operating_candidates, _contains_brand), operating_candidates
            ),
            0,
        ),
    )
    error = (
        when(col("failure").isNotNull(), "search_failed")
        .when(get("candidates", 0).isNull(), "no_candidates")
        .when(coalesce("choice.cui", lit(0)) == 0, "no_active")
    )
    has_match = col("error").isNull()
    return best_matches.withColumn("error", error).select(
        *RUN_KEY,
        when(has_match, col("choice.cui")).alias("cui"),
        when(has_match, col("choice.name")).alias("name"),
        when(has_match, _contains_brand(col("choice"))).alias("name_matches"),
        "error",
    )


def _filter_own_cif_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.filter(col("requested_id") == col("cif"))


def _resolution_struct(resolved_by: str, record_col: str) -> Column:
    return struct(
        lit(resolved_by).alias("resolved_by"), col(record_col).alias("record")
    )


def lookup_with_fallback(
    runs: DataFrame, lookups: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add ``pick``: the result of each run's lookup of its own tax ID, falling back to the cached record.

    The cache is used only when the lookup failed or is missing, never when it found no company.
    ``pick`` is null if there is neither a lookup result nor a cached record.
    """
    completed_lookups = _filter_own_cif_lookups(lookups).filter(
        col("outcome") != "failed"
    )
    cached_records = snapshots.select(
        "cif", "summary_cif", col("record").alias("cached")
    )
    joined = runs.join(
        completed_lookups.select(
            *RUN_KEY, _resolution_struct("tax_id", "record").alias("pick")
        ),
        RUN_KEY,
        "left",
    )
    fallback = when(col("cached").isNotNull(), _resolution_struct("fallback", "cached"))
    return joined.join(cached_records, "cif", "left").withColumn(
        "pick", coalesce("pick", fallback)
    )


def _lookup_by_brand(brand_matches: DataFrame, lookups: DataFrame) -> DataFrame:
    join_keys = [*RUN_KEY, "requested_id"]
    completed_lookups = lookups.filter(col("outcome") != "failed").select(
        *join_keys, _resolution_struct("brand", "record").alias("by_brand")
    )
    requests = brand_matches.withColumn("requested_id", col("cui").cast("string"))
    brand_error = coalesce("error", lit("lookup_failed")).alias("brand_error")
    return requests.join(completed_lookups, join_keys, "left").select(
        *RUN_KEY, "by_brand", brand_error
    )


def resolve_companies(
    runs: DataFrame, targets: DataFrame, captures: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Resolve the employer for each run of a target, trying a complete snapshot, then tax ID, then brand.

    A resolved run has ``resolved_by``, ``resolved_cif``, ``company``, ``active`` and the source registry
    ``record``. An unresolved run has only an ``error``. The resolved tax ID can differ from the
    target's, so both are kept.
    """
    lookups = stage(registry.parse_lookups(captures))
    by_brand = _lookup_by_brand(
        find_best_brand_match(targets, registry.parse_searches(captures)), lookups
    )
    by_tax_id = lookup_with_fallback(
        runs.join(targets, "cif", "left_semi"), lookups, snapshots
    )

    cached_resolution = when(
        col("summary_cif").isNotNull(), _resolution_struct("cache", "cached")
    )
    resolutions = by_tax_id.join(by_brand, RUN_KEY, "left").withColumn(
        "pick", coalesce(cached_resolution, "pick", "by_brand")
    )
    error = when(
        col("pick").isNull(), coalesce("brand_error", lit("search_failed"))
    ).otherwise(registry.record_rejection_reason(col("pick.record")))
    validated = resolutions.withColumn("error", error).withColumn(
        "pick", when(col("error").isNull(), col("pick"))
    )
    return validated.withColumns(extract_company_identity(col("pick.record"))).select(
        *RUN_KEY,
        "pick.resolved_by",
        "resolved_cif",
        "company",
        "active",
        "error",
        "pick.record",
    )


def filter_resolved_runs(runs: DataFrame) -> DataFrame:
    """Return the runs whose employer was resolved."""
    return runs.filter(col("error").isNull())


def get_unresolved_runs(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the runs in ``captures`` that failed resolution or do not belong to a target, with a ``reason``."""
    outcomes = runs.select(*RUN_KEY, "error", lit(True).alias("is_target"))
    reason = when(col("is_target"), col("error")).otherwise("not_a_target")
    with_reason = (
        get_distinct_runs(captures)
        .join(outcomes, RUN_KEY, "left")
        .select(*RUN_KEY, reason.alias("reason"))
    )
    return with_reason.filter(col("reason").isNotNull())


def get_unresolved_employers(targets: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the targets with no resolved run; ``reason`` is the latest run's error, or ``no_runs``."""
    run_history = runs.groupBy("cif").agg(
        bool_and(col("error").isNotNull()).alias("always_failed"),
        max_by("error", "run_ts").alias("reason"),
    )
    unresolved = targets.join(run_history, "cif", "left").filter(
        ~col("always_failed").eqNullSafe(False)
    )
    return unresolved.select("cif", "reason").fillna("no_runs", "reason")


def get_latest_employer_checks(
    runs: DataFrame, directory_entries: DataFrame
) -> DataFrame:
    """Return each employer's latest resolved run, with that run's directory ``entry``, if any."""
    latest_runs = first_per_key(filter_resolved_runs(runs), ["cif"], [desc("run_ts")])
    return latest_runs.join(
        directory_entries.select(*RUN_KEY, "entry"), RUN_KEY, "left"
    )


def count_by_company(
    employers: DataFrame, jobs: DataFrame, cif_col: str, count_col: str
) -> DataFrame:
    """Add ``count_col`` with the number of ``jobs`` stored under the tax ID in ``cif_col``."""
    job_counts = jobs.groupBy(col("cif").alias(cif_col)).agg(
        count("*").alias(count_col)
    )
    return skew_join(employers, job_counts, [cif_col]).fillna(0, count_col)


def get_employer_statuses(
    targets: DataFrame, checks: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Classify each target as ``active``, ``inactive`` or ``unresolved``, with existing and deleted job counts.

    The directory lookup is informational only and never affects the status.
    """
    with_job_counts = count_by_company(checks, jobs, "resolved_cif", "existing_jobs")
    is_resolved = col("active").isNotNull()
    return (
        targets.select("cif")
        .join(with_job_counts, "cif", "left")
        .select(
            *RUN_KEY,
            "resolved_cif",
            "company",
            when(~is_resolved, "unresolved")
            .when(col("active"), "active")
            .otherwise("inactive")
            .alias("status"),
            "existing_jobs",
            when(~col("active"), col("existing_jobs"))
            .otherwise(0)
            .alias("deleted_jobs"),
            when(is_resolved, col("entry").isNotNull()).alias("in_directory"),
        )
    )


def build_company_documents(runs: DataFrame, targets: DataFrame) -> DataFrame:
    """Build one company row per resolved run, including the run's ``cif`` and ``run_ts``."""

    def to_array_or_null(col_name: str) -> Column:
        return when(col(col_name) != "", array(col_name))

    return (
        filter_resolved_runs(runs)
        .join(targets, "cif")
        .select(
            col("resolved_cif").alias("id"),
            "company",
            "brand",
            lit(None).cast("string").alias("group_name"),
            to_company_status(col("active")).alias("status"),
            to_array_or_null("default_location").alias("location"),
            to_array_or_null("website").alias("website"),
            to_array_or_null("career_url").alias("career"),
            utc_day(col("run_ts")).cast("string").alias("last_scraped"),
            "scraper_file",
            *RUN_KEY,
        )
    )


def get_latest_company_documents(company_rows: DataFrame) -> DataFrame:
    """Return the row from the latest run for each company, breaking ties by lowest ``cif``."""
    return first_per_key(company_rows, ["id"], [desc_nulls_last("run_ts"), "cif"])


def companies_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build one company row per registry ID from its most recently saved snapshot."""
    with_identity = snapshots.withColumns(extract_company_identity(col("record")))
    latest_snapshots = first_per_key(
        with_identity, ["resolved_cif"], [desc("saved_at"), "cif"]
    )
    registry_columns = {
        "id": col("resolved_cif"),
        "company": col("company"),
        "brand": col("brand"),
        "status": to_company_status(col("active")),
    }
    parsed = latest_snapshots.withColumn(
        "listed", documents.read(col("entry"), company_fields)
    )
    return parsed.select(
        *(
            registry_columns.get(name, col(f"listed.{name}")).alias(name)
            for name in COMPANY_COLUMNS
        )
    )


def find_stale_snapshots(snapshots: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the snapshots whose tax ID, name or active flag differs from the latest complete registry record."""
    valid_lookups = _filter_own_cif_lookups(lookups).filter(
        registry.record_rejection_reason(col("record")).isNull()
    )
    latest_lookups = first_per_key(valid_lookups, ["cif"], [desc("run_ts")])
    cached, fresh = col("record"), col("fresh")
    compared = snapshots.join(
        latest_lookups.select(*RUN_KEY, col("record").alias("fresh")), "cif"
    ).select(
        "cif",
        col("run_ts").alias("checked_at"),
        (cached["cui"] != fresh["cui"]).alias("id_changed"),
        (upper(cached["name"]) != upper(fresh["name"])).alias("name_changed"),
        registry.is_active(cached).alias("was_active"),
        registry.is_active(fresh).alias("is_active"),
    )
    return compared.filter("id_changed OR name_changed OR was_active != is_active")
