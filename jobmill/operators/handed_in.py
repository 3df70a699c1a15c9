"""Transform raw postings, submitted by collectors without page captures, into job table rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, struct, when

from jobmill.functions.core import null_if_no_elements
from jobmill.functions.text import null_if_empty
from jobmill.operators import postings
from jobmill.operators.keyed import drop_duplicate_deliveries, first_per_key, skew_join
from jobmill.operators.quality import job_violation_conditions
from jobmill.schemas import JOB_COLUMNS
from jobmill.sources.company_docs import ACTIVE
from jobmill.sources.vocabulary import Vocabulary

# A posting that violates any of these job validation rules is unusable and is rejected.
REJECTING_RULES = ("url", "title_missing")


def fill_missing_fields(raw_postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Derive ``tags``, ``salary`` and ``workmode`` from the posting text when the source did not provide them."""
    source_values = {
        "tags": null_if_no_elements(col("tags")),
        "salary": null_if_empty(col("salary")),
        "workmode": null_if_empty(col("workmode")),
    }
    with_source_values = raw_postings.withColumn(
        "own", struct(*(value.alias(name) for name, value in source_values.items()))
    )
    derived = postings.infer_workmode(
        postings.extract_salary(
            postings.assemble_tags(with_source_values, vocabulary.skills_long)
        )
    )
    return derived.withColumns(
        {name: coalesce(f"own.{name}", name) for name in source_values}
    ).drop("own")


def normalize_and_validate_postings(
    raw_postings: DataFrame, companies: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Deduplicate postings and normalize them into jobs, setting ``reason`` on rejected rows."""
    deduplicated = drop_duplicate_deliveries(
        fill_missing_fields(raw_postings, vocabulary).drop("description", "company"),
        "posting_id",
    )
    employers = companies.select(
        col("id").alias("cif"),
        "company",
        col("status").eqNullSafe(ACTIVE).alias("active"),
    )
    raw_jobs = postings.to_job_model(skew_join(deduplicated, employers, ["cif"]))
    jobs = postings.clean_tags(postings.normalize_jobs(raw_jobs, vocabulary.cities))
    rules = job_violation_conditions()
    reason = coalesce(
        when(col("active").isNull(), "unknown_employer").when(
            ~col("active"), "employer_not_active"
        ),
        *(when(rules[rule], rule) for rule in REJECTING_RULES),
    )
    return jobs.select(
        *JOB_COLUMNS, "posting_id", "source_rank", reason.alias("reason")
    )


def deduplicate_jobs(jobs: DataFrame) -> DataFrame:
    """Keep the most recently scraped row per URL, breaking ties by employer, source rank and posting ID."""
    return first_per_key(
        jobs, ["url"], [desc("scraped_at"), "cif", "source_rank", "posting_id"]
    )


def load_summary(validated: DataFrame, loaded: DataFrame) -> DataFrame:
    """Count the postings ``read``, ``rejected``, dropped as ``duplicates`` and ``loaded`` per employer."""
    input_counts = validated.groupBy("cif").agg(
        count("*").alias("read"), count("reason").alias("rejected")
    )
    counts = input_counts.join(
        loaded.groupBy("cif").agg(count("*").alias("loaded")), "cif", "left"
    ).fillna(0)
    return counts.selectExpr(
        "cif", "read", "rejected", "read - rejected - loaded AS duplicates", "loaded"
    )
