"""Validate stored companies against the company model and check referential integrity across tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, explode, lit, upper

from jobmill.functions.core import matching_labels
from jobmill.functions.text import is_non_empty, null_if_empty, anchor_pattern
from jobmill.operators.keyed import skew_join
from jobmill.operators.quality import URL_PATTERN, TAX_ID_PATTERN
from jobmill.sources.company_docs import ACTIVE, CLOSED_STATUSES

_DATE_PATTERN = anchor_pattern(r"(?!0000)\d{4}-\d\d-\d\d")


def company_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each company validation rule.

    A condition that evaluates to null is not a violation, so optional values may be null but not ``''``.
    """
    company = col("company")
    last_scraped = col("last_scraped")

    def is_invalid_site_url(url: Column) -> Column:
        return ~url.rlike(URL_PATTERN) | url.endswith("/")

    return {
        "id": ~col("id").rlike(TAX_ID_PATTERN),
        "company_missing": ~is_non_empty(company),
        "company_case": company != upper(company),
        "status": ~col("status").isin(ACTIVE, *CLOSED_STATUSES),
        "website": exists("website", is_invalid_site_url),
        "career": exists("career", is_invalid_site_url),
        "scraper_file": ~col("scraper_file").rlike(URL_PATTERN),
        "last_scraped": last_scraped.isNotNull()
        & (~last_scraped.rlike(_DATE_PATTERN) | last_scraped.try_cast("date").isNull()),
    }


def _find_violations(
    table_name: str, df: DataFrame, key_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rule = explode(matching_labels(rules)).alias("rule")
    return df.select(
        lit(table_name).alias("table_name"),
        col(key_col).alias("record_key"),
        violated_rule,
    )


def store_violations(
    companies: DataFrame, jobs: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return ``table_name``, ``record_key`` and ``rule`` for each rule violation. Values are not trimmed.

    Companies are validated against ``company_violation_conditions``. A job with a tax ID violates
    ``unknown_company`` if no company has that ID, and ``company_name`` if both have names and they differ
    other than by case. A target with no matching company violates ``not_stored``.
    """
    normalized_name = upper(null_if_empty(col("company")))
    employers = companies.select(
        col("id").alias("cif"), "id", normalized_name.alias("legal_name")
    )
    joined_jobs = skew_join(
        jobs.filter(col("cif") != "").select(
            "url", "cif", normalized_name.alias("name")
        ),
        employers,
        ["cif"],
    )
    joined_targets = targets.select("cif").join(employers, "cif", "left")
    is_unmatched = col("id").isNull()
    job_rules = {
        "unknown_company": is_unmatched,
        "company_name": col("name") != col("legal_name"),
    }
    return (
        _find_violations("companies", companies, "id", company_violation_conditions())
        .union(_find_violations("jobs", joined_jobs, "url", job_rules))
        .union(
            _find_violations(
                "targets", joined_targets, "cif", {"not_stored": is_unmatched}
            )
        )
    )
