"""Compute the current state of each link from its time-ordered checks.

Consecutive checks are aggregated into summaries that can be merged with adjacent summaries. Aggregation
runs in two stages, first per link and minute and then per link, so even a hot link with a third of all
checks is spread across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from jobmill.operators.liveness import ACTIVE, ERROR, EXPIRED
from jobmill.schemas import LONG, TEXT, TIME, table

_STATE_TYPES = {
    "verdict": TEXT,
    "checked_at": TIME,
    "since": TIME,
    "streak": LONG,
    "checks": LONG,
    "revivals": LONG,
}
LINK_STATE_SCHEMA = table(url=TEXT, **_STATE_TYPES)
SUMMARY_SCHEMA = table(
    url=TEXT,
    minute=LONG,
    probe_id=LONG,
    **_STATE_TYPES,
    first_conclusive=TEXT,
    last_conclusive=TEXT
)


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's summaries, which must be consecutive when ordered by ``checked_at, probe_id``."""
    sort_key = struct("checked_at", "probe_id")
    ordered_window = Window.partitionBy(*keys).orderBy("checked_at", "probe_id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    extends_streak = (col("streak") == col("checks")) & col("verdict").eqNullSafe(
        lag("verdict").over(ordered_window)
    )
    was_expired = (
        last("last_conclusive", ignorenulls=True).over(preceding_window) == EXPIRED
    )
    is_revival = was_expired & (col("first_conclusive") == ACTIVE)
    flagged = summaries.withColumns(
        {"streak_start": when(~extends_streak, sort_key), "revived": is_revival}
    )
    in_last_streak = sort_key >= F.max("streak_start").over(full_window)
    conclusive_sort_key = when(col("last_conclusive").isNotNull(), sort_key)
    return (
        flagged.withColumn("current", in_last_streak)
        .groupBy(*keys)
        .agg(
            max_by("verdict", sort_key).alias("verdict"),
            F.max("checked_at").alias("checked_at"),
            max_by("probe_id", sort_key).alias("probe_id"),
            F.min(when(col("current"), col("since"))).alias("since"),
            F.sum(when(col("current"), col("streak"))).alias("streak"),
            F.sum("checks").alias("checks"),
            (F.sum("revivals") + count_if("revived")).alias("revivals"),
            min_by("first_conclusive", conclusive_sort_key).alias("first_conclusive"),
            max_by("last_conclusive", conclusive_sort_key).alias("last_conclusive"),
        )
    )


def group_checks_by_minute(checks: DataFrame) -> DataFrame:
    """Collect the distinct ``checks`` per ``url`` and ``minute``. Supports both streaming and batch input."""
    grouped = checks.groupBy(
        "url", expr("unix_seconds(probed_at) div 60").alias("minute")
    )
    return grouped.agg(
        collect_set(struct("probed_at", "probe_id", "verdict")).alias("checks")
    )


def summarize_minutes(checks_by_minute: DataFrame) -> DataFrame:
    """Aggregate each set of checks from ``group_checks_by_minute`` into one ``SUMMARY_SCHEMA`` row."""
    conclusive_verdict = when(col("verdict") != ERROR, col("verdict"))
    per_check_summaries = checks_by_minute.select(
        "url", "minute", inline("checks")
    ).withColumns(
        {
            "checked_at": col("probed_at"),
            "since": col("probed_at"),
            "streak": lit(1),
            "checks": lit(1),
            "revivals": lit(0),
            "first_conclusive": conclusive_verdict,
            "last_conclusive": conclusive_verdict,
        }
    )
    return _merge_summaries(per_check_summaries, "url", "minute")


def link_states(summaries: DataFrame) -> DataFrame:
    """Return each link's latest ``verdict``, its ``streak`` of checks with that verdict, and its ``revivals``.

    A revival is an active check immediately following an expired one, ignoring failed checks.
    """
    return _merge_summaries(summaries, "url").select(*LINK_STATE_SCHEMA.names)
