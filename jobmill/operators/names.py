"""Fuzzy matching of scraped employer names to registered companies, within an edit distance of 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    concat,
    count_distinct,
    exists,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_replace,
    sequence,
    transform,
    upper,
    when,
    xxhash64,
)

from jobmill.functions.core import with_column_evaluated_once
from jobmill.functions.text import normalize_nfd
from jobmill.operators.keyed import skew_join
from jobmill.session import run_concurrently
from jobmill.staging import stage

# Matches any single character; never occurs in normalized names.
_WILDCARD = "?"


def _add_folded_name(df: DataFrame, name_column: str) -> DataFrame:
    """Add ``folded``, the name normalized to uppercase ASCII letters and digits, and drop rows where it is empty."""
    normalized_name = regexp_replace(
        normalize_nfd(upper(name_column)), "[^A-Z0-9]+", ""
    )
    return with_column_evaluated_once(df, "folded", normalized_name).filter(
        col("folded") != ""
    )


def _hash_edit_variants(name: Column, replace_length: int, replacement: str) -> Column:
    """Hash each variant of ``name`` formed by replacing ``replace_length`` adjacent characters with ``replacement``."""
    positions = sequence(lit(1), length(name) + 1 - replace_length)
    return transform(
        positions,
        lambda pos: xxhash64(overlay(name, lit(replacement), pos, lit(replace_length))),
    )


def _match_at_edit_distance_one(
    query_names: DataFrame, reference_names: DataFrame
) -> DataFrame:
    """Return the lowest ``id`` among the reference names at edit distance 1 from each query name.

    Each reference name is indexed as is and with a wildcard at each position. Each query name is expanded
    into its single-edit patterns, which serve as join keys. The join finds every match with no false
    positives, and has no hot keys because at most 36 reference names share a pattern.
    """
    name = col("folded")
    index = reference_names.select(
        explode(
            array_append(_hash_edit_variants(name, 1, _WILDCARD), xxhash64(name))
        ).alias("pattern"),
        name.alias("offered"),
        "id",
    )
    edit_patterns = concat(
        _hash_edit_variants(name, 1, _WILDCARD),
        _hash_edit_variants(name, 0, _WILDCARD),
        _hash_edit_variants(name, 1, ""),
    )
    # Force a sort-merge join: Spark uses the pre-explode size estimate and could broadcast a far larger table.
    candidates = query_names.select(explode(edit_patterns).alias("pattern"), name).join(
        index.hint("merge"), "pattern"
    )
    # This filter only removes false positives caused by hash collisions.
    matches = candidates.filter(levenshtein(name, "offered", 1) >= 0)
    return matches.groupBy("folded").agg(F.min("id").alias("id"))


def match_employer_names(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Match each scraped name to the company with the closest name or brand, within an edit distance of 1.

    Ties are broken in favor of the employer that was searched for, then by lowest ID. A posting is
    ``mislabeled`` if it matches a different company.
    """
    name_counts = postings.groupBy("cif", col("company").alias("scraped_name")).agg(
        count_distinct("posting_id").alias("postings")
    )
    company_names = companies.select(
        "id", explode(array("company", "brand")).alias("name")
    )
    scraped_names, registered_names = run_concurrently(
        postings.sparkSession,
        lambda: stage(_add_folded_name(name_counts, "scraped_name")),
        lambda: stage(_add_folded_name(company_names, "name").drop("name")),
    )

    reference_names = registered_names.groupBy("folded").agg(F.min("id").alias("id"))
    unmatched_names = (
        scraped_names.select("folded")
        .distinct()
        .join(reference_names, "folded", "left_anti")
    )
    best_matches = reference_names.withColumn("distance", lit(0)).unionByName(
        _match_at_edit_distance_one(unmatched_names, reference_names).withColumn(
            "distance", lit(1)
        )
    )
    names_by_cif = registered_names.groupBy(col("id").alias("cif")).agg(
        collect_set("folded").alias("own_names")
    )
    matched = skew_join(
        skew_join(scraped_names, best_matches, ["folded"]), names_by_cif, ["cif"]
    )

    is_own_name_closest = exists(
        "own_names",
        lambda own_name: levenshtein(own_name, "folded", 1) == col("distance"),
    )
    matched_id = when(is_own_name_closest, col("cif")).otherwise(col("id"))
    return matched.select(
        "cif",
        "scraped_name",
        "postings",
        matched_id.alias("matched_id"),
        "distance",
        (matched_id != col("cif")).alias("mislabeled"),
    )
