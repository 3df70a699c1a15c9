"""Single-value and batch lookups in the job and company tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    left,
    lit,
    sort_array,
    upper,
)

from jobmill.functions.core import matching_labels
from jobmill.operators.keyed import skew_join, top_n_per_key
from jobmill.staging import stage

JOB_PREVIEW_LIMIT = 5
COMPANY_PREVIEW_LIMIT = 10


def select_jobs(
    jobs: DataFrame,
    cif: str | None = None,
    company: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Filter jobs by exact match on the given values. The predicates are pushed down to the scan."""
    for column, value in {"cif": cif, "company": company, "status": status}.items():
        if value is not None:
            jobs = jobs.filter(col(column) == value)
    return jobs


def select_companies(
    companies: DataFrame, field: str, value: str, prefix: bool = False
) -> DataFrame:
    """Return companies whose ``field`` equals ``value``, or starts with it if ``prefix`` is true."""
    return companies.filter(
        col(field).startswith(value) if prefix else col(field) == value
    )


def find_jobs(targets: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each target's matching jobs for the ``cif``, ``company`` and ``company_verified`` lookups."""
    target_cif = col("cif").alias("target_cif")
    by_cif = skew_join(
        jobs, targets.select("cif", target_cif), ["cif"], "inner"
    ).withColumn("lookup", lit("cif"))

    target_names = targets.filter(col("legal_name") != "").select(
        upper("legal_name").alias("company"), target_cif
    )
    lookups = matching_labels(
        {"company": lit(True), "company_verified": col("status") == "verified"}
    )
    by_name = skew_join(jobs, target_names, ["company"], "inner").withColumn(
        "lookup", explode(lookups)
    )
    return by_cif.unionByName(by_name).select(
        "target_cif", "lookup", "url", "title", "status"
    )


def preview_rows(df: DataFrame, key: str, order_by: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per key, with their ``rank`` and the key's total row count as ``num_found``."""
    totals = df.groupBy(key).agg(count("*").alias("num_found"))
    return top_n_per_key(df, [key], [order_by], limit).join(totals, key)


def preview_jobs(jobs: DataFrame, limit: int = JOB_PREVIEW_LIMIT) -> DataFrame:
    """Return the first ``limit`` jobs per employer, ordered by URL."""
    return preview_rows(jobs.filter(col("cif") != ""), "cif", "url", limit).select(
        "cif",
        "rank",
        "url",
        "title",
        array_join("location", ", ").alias("places"),
        "workmode",
        "num_found",
    )


def _find_prefix_matches(companies: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``prefix`` and ``id`` for each company whose name starts with one of the non-empty ``prefixes``.

    Each name is truncated to each of the few distinct prefix lengths, which turns the match into an equi-join.
    """
    prefix_lengths = prefixes.agg(collect_set(F.length("prefix"))).scalar()
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("company"))
    exploded = companies.withColumn("lengths", prefix_lengths).select(
        "id", "company", explode(valid_lengths).alias("length")
    )
    name_prefixes = exploded.select(
        left(col("company"), col("length")).alias("prefix"), "id"
    )
    return skew_join(name_prefixes, prefixes, ["prefix"], "left_semi")


def find_companies(
    targets: DataFrame, companies: DataFrame, limit: int = COMPANY_PREVIEW_LIMIT
) -> DataFrame:
    """Look up each target by ``id`` and by brand ``prefix``.

    Returns one row per target and lookup, with the match count and the first ``limit`` company IDs.
    """
    lookup_keys = targets.select(
        col("cif").alias("target_cif"), upper("brand").alias("prefix")
    )
    by_id = companies.select(
        col("id").alias("target_cif"),
        lit(1).cast("bigint").alias("num_found"),
        array("id").alias("ids"),
    )
    prefix_matches = stage(
        _find_prefix_matches(
            companies,
            lookup_keys.select("prefix").filter(col("prefix") != "").distinct(),
        )
    )
    by_prefix = (
        preview_rows(prefix_matches, "prefix", "id", limit)
        .groupBy("prefix", "num_found")
        .agg(sort_array(collect_list("id")).alias("ids"))
    )

    def build_results(lookup_name: str, matches: DataFrame, join_key: str) -> DataFrame:
        return skew_join(lookup_keys, matches, [join_key]).select(
            "target_cif",
            lit(lookup_name).alias("lookup"),
            coalesce("num_found", lit(0)).alias("num_found"),
            coalesce("ids", array()).alias("ids"),
        )

    return build_results("id", by_id, "target_cif").unionByName(
        build_results("prefix", by_prefix, "prefix")
    )
