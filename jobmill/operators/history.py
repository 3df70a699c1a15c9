"""Track changes to an employer's postings across runs.

Postings are first deduplicated by run and URL. Each window partition below therefore holds at most one row
per crawl of the employer, regardless of how many postings the employer has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    size,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from jobmill.functions.core import matching_labels, empty_string_array
from jobmill.operators.keyed import skew_join
from jobmill.operators.postings import dedupe_across_sources
from jobmill.schemas import RUN_KEY
from jobmill.staging import stage

COMPARED_FIELDS = ("location", "salary", "title", "workmode")
VERSIONED_FIELDS = ("title", "salary", "workmode")


def _advert_history_window() -> WindowSpec:
    return Window.partitionBy("cif", "url").orderBy("run_ts")


def _get_run_observations(postings: DataFrame) -> DataFrame:
    """Return one posting per run and URL, with the employer's previous and next run timestamps.

    ``continued`` is true if the URL was also present in the previous run.
    """
    run_window = Window.partitionBy("cif").orderBy("run_ts")
    runs = (
        postings.select(*RUN_KEY)
        .distinct()
        .withColumns(
            {
                "previous_run_ts": lag("run_ts").over(run_window),
                "next_run_ts": lead("run_ts").over(run_window),
            }
        )
    )
    observations = skew_join(dedupe_across_sources(postings), runs, RUN_KEY, "inner")
    in_previous_run = lag("run_ts").over(_advert_history_window()) == col(
        "previous_run_ts"
    )
    return observations.withColumn("continued", coalesce(in_previous_run, lit(False)))


def detect_posting_changes(postings: DataFrame) -> DataFrame:
    """Return the postings ``added``, ``removed`` or ``changed`` in each run since the employer's previous run."""
    history_window = _advert_history_window()
    observations = _get_run_observations(postings).withColumns(
        {
            "before": lag(struct(*COMPARED_FIELDS)).over(history_window),
            "next_seen": lead("run_ts").over(history_window),
        }
    )
    changed_fields = matching_labels(
        {name: ~col(name).eqNullSafe(col(f"before.{name}")) for name in COMPARED_FIELDS}
    )
    upsert_event = struct(
        "run_ts",
        "previous_run_ts",
        when(col("continued"), "changed").otherwise("added").alias("change"),
        when(col("continued"), changed_fields)
        .otherwise(empty_string_array())
        .alias("fields"),
    )
    removal_event = struct(
        col("next_run_ts").alias("run_ts"),
        col("run_ts").alias("previous_run_ts"),
        lit("removed").alias("change"),
        empty_string_array().alias("fields"),
    )
    is_removed = ~col("next_seen").eqNullSafe(col("next_run_ts"))
    events = observations.select(
        "cif", "url", inline(array(upsert_event, when(is_removed, removal_event)))
    )
    is_change = col("previous_run_ts").isNotNull() & (
        (col("change") != "changed") | (size("fields") > 0)
    )
    return events.filter(is_change).select(
        *RUN_KEY, "url", "previous_run_ts", "change", "fields"
    )


def build_posting_history(postings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per span of consecutive runs that listed a posting unchanged."""
    history_window = _advert_history_window()
    versioned_values = struct(*VERSIONED_FIELDS)
    is_new_version = ~(
        col("continued")
        & versioned_values.eqNullSafe(lag(versioned_values).over(history_window))
    )
    flagged = _get_run_observations(postings).withColumn("starts", is_new_version)
    versioned = flagged.withColumn(
        "version", count_if("starts").over(history_window).cast("int")
    )
    return versioned.groupBy("cif", "url", "version", *VERSIONED_FIELDS).agg(
        F.min("run_ts").alias("valid_from"),
        max_by("next_run_ts", "run_ts").alias("valid_to"),
        count("*").alias("runs"),
    )


def delisted_jobs(
    jobs: DataFrame, postings: DataFrame, markers: DataFrame
) -> DataFrame:
    """Return the stored jobs that have been missing from completed runs since they were last scraped or listed.

    A job counts as missing from a run only if that run has other ``postings`` from the job's source. Each job is
    joined to a single array of its employer's run timestamps rather than to one row per run.
    """
    completed_run_postings = skew_join(
        postings.select(*RUN_KEY, "url", "source"),
        markers.select(*RUN_KEY).distinct(),
        RUN_KEY,
        "left_semi",
    )
    staged_postings = stage(completed_run_postings)
    last_seen = staged_postings.groupBy("cif", "url").agg(F.max("run_ts").alias("seen"))
    runs_by_source = staged_postings.groupBy("cif", "source").agg(
        collect_set("run_ts").alias("runs")
    )
    jobs_with_runs = skew_join(
        jobs.select("url", "cif", "source", "scraped_at"),
        runs_by_source,
        ["cif", "source"],
        "inner",
    )

    def is_after(timestamp: Column, cutoff: Column) -> Column:
        return cutoff.isNull() | (timestamp > cutoff)

    missed_runs = F.filter(
        "runs", lambda run_ts: is_after(run_ts, greatest("scraped_at", "seen"))
    )
    delisted = (
        jobs_with_runs.join(last_seen, ["cif", "url"], "left")
        .withColumn("misses", missed_runs)
        .filter(size("misses") > 0)
    )
    return delisted.select(
        "url",
        "cif",
        "source",
        when(is_after(col("seen"), col("scraped_at")), col("seen")).alias(
            "last_listed"
        ),
        array_min("misses").alias("missing_since"),
        size("misses").cast("bigint").alias("missed_runs"),
    )
