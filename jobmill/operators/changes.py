"""Ordered change log for the job table.

Writes replace whole rows, so a log of any length compacts to the latest change per URL and the latest purge
per employer. Compaction is independent of the order and batching in which changes arrive, so batch and
streaming ingestion can share it.

A change is a job row plus:

``op``
    ``upsert``, ``delete_url`` or ``delete_cif``.
``purged_cif``
    The employer targeted by a ``delete_cif``, for which ``url`` is null.
``applied_at``, ``sequence``, ``writer``
    The ordering key: the latest timestamp wins, then the highest sequence number, then the lowest writer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    date_add,
    desc,
    exists,
    lag,
    lit,
    octet_length,
    struct,
    when,
)

from jobmill.buckets import join_by_bucket
from jobmill.functions.text import is_non_empty
from jobmill.functions.times import start_of_day, utc_day
from jobmill.operators.keyed import first_per_key, skew_join, replace_rows
from jobmill.schemas import JOB_COLUMNS, JOB_TYPES, LONG, TEXT, TIME, table

UPSERT = "upsert"
DELETE_URL = "delete_url"
DELETE_CIF = "delete_cif"
CHANGE_SCHEMA = table(
    **JOB_TYPES, op=TEXT, purged_cif=TEXT, applied_at=TIME, sequence=LONG, writer=TEXT
)
POSITION_SCHEMA = table(applied_at=TIME, sequence=LONG)

MAX_BROADCAST_BYTES = 64 << 20
# Estimated size of a broadcast row, excluding its key.
_ESTIMATED_ROW_BYTES = 64


def _to_change_schema(
    df: DataFrame, keep_columns: list[str], **values: Column
) -> DataFrame:
    """Project ``df`` onto the change schema using ``keep_columns`` and ``values``; other columns are null."""
    columns = {**{name: col(name) for name in keep_columns}, **values}
    return df.select(*(value.alias(name) for name, value in columns.items())).to(
        CHANGE_SCHEMA
    )


def is_purge() -> Column:
    """Return whether a change deletes all of an employer's jobs."""
    return col("purged_cif").isNotNull()


def change_position() -> Column:
    """Return a change's position in the log, used to order writes relative to purges."""
    return struct(*POSITION_SCHEMA.names)


def build_run_changes(runs: DataFrame, run_jobs: DataFrame) -> DataFrame:
    """Build changes from resolved runs: inactive runs purge their employer, then active runs upsert their jobs."""
    run_ts = col("run_ts")
    purges = _to_change_schema(
        runs.filter(~col("active")),
        [],
        op=lit(DELETE_CIF),
        purged_cif=col("resolved_cif"),
        applied_at=run_ts,
        sequence=lit(0),
    )
    upserts = _to_change_schema(
        run_jobs,
        JOB_COLUMNS,
        op=lit(UPSERT),
        applied_at=run_ts,
        sequence=lit(1),
        writer=col("run_cif"),
    )
    return purges.unionByName(upserts)


def build_sweep_changes(expiries: DataFrame) -> DataFrame:
    """Build a delete for each ``url``, ordered after all runs of its UTC ``day`` and before any run of the next."""
    next_day = start_of_day(date_add("day", 1))
    return _to_change_schema(
        expiries, ["url"], op=lit(DELETE_URL), applied_at=next_day, sequence=lit(-1)
    )


def get_effective_expiries(
    jobs: DataFrame, run_changes: DataFrame, expiries: DataFrame
) -> DataFrame:
    """Return the ``expiries`` whose job is in the table at the end of their day, with that job's ``cif``.

    A job is in the table if the URL's previous event is a write or its stored row, with no purge in between.
    """
    dated_changes = run_changes.withColumn("day", utc_day(col("applied_at")))
    daily_writes = first_per_key(
        dated_changes.filter(~is_purge()),
        ["url", "day"],
        [desc("applied_at"), "writer"],
    )
    job_versions = daily_writes.select("url", "cif", "day", "applied_at").unionByName(
        jobs.select("url", "cif"), True
    )
    events = expiries.unionByName(
        job_versions.select("url", "day", struct("cif", "applied_at").alias("job")),
        True,
    )
    previous_job = lag("job").over(
        Window.partitionBy("url").orderBy("day", col("job").isNull())
    )
    matched = (
        events.withColumn("met", previous_job)
        .filter("job IS NULL AND met IS NOT NULL")
        .select(*expiries.columns, "met.*")
    )

    purges = dated_changes.filter(is_purge()).groupBy(col("purged_cif").alias("cif"))
    with_purges = skew_join(
        matched, purges.agg(collect_set("applied_at").alias("purges")), ["cif"]
    )
    written_at = col("applied_at")
    was_purged = exists(
        "purges",
        lambda ts: (written_at.isNull() | (ts > written_at))
        & (utc_day(ts) <= col("day")),
    )
    return with_purges.filter(~was_purged.eqNullSafe(True)).select(
        *expiries.columns, "cif"
    )


def update_rejection_reason() -> Column:
    """Return why a ``job_updates`` row is invalid (``unknown_op``, ``no_cif`` or ``no_url``), or null if valid."""
    op = col("op")
    return (
        when(~op.isin(UPSERT, DELETE_URL, DELETE_CIF), "unknown_op")
        .when((op == DELETE_CIF) & ~is_non_empty(col("cif")), "no_cif")
        .when((op != DELETE_CIF) & ~is_non_empty(col("url")), "no_url")
    )


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the deduplicated invalid updates with all their columns and the rejection ``reason``."""
    return (
        updates.withColumn("reason", update_rejection_reason())
        .filter(col("reason").isNotNull())
        .distinct()
    )


def build_update_changes(updates: DataFrame) -> DataFrame:
    """Convert the valid rows of ``job_updates`` to changes, positioned by ``sent_at`` and ``update_id``."""
    is_delete_cif = col("op") == DELETE_CIF
    return _to_change_schema(
        updates.filter(update_rejection_reason().isNull()),
        [*JOB_COLUMNS, "op"],
        url=when(~is_delete_cif, col("url")),
        purged_cif=when(is_delete_cif, col("cif")),
        applied_at=col("sent_at"),
        sequence=col("update_id"),
    )


def get_latest_writes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each URL."""
    return first_per_key(
        changes.filter(~is_purge()),
        ["url"],
        [desc("applied_at"), desc("sequence"), "writer"],
    )


def get_latest_purges(changes: DataFrame) -> DataFrame:
    """Return each purged employer's ``cif`` with the position of its latest purge as ``purged``."""
    purges = changes.filter(is_purge()).groupBy(col("purged_cif").alias("cif"))
    return purges.agg(F.max(change_position()).alias("purged"))


def drop_employer_jobs(
    jobs: DataFrame,
    employers: DataFrame,
    condition: Column | None = None,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the jobs of ``employers`` (one row per ``cif``) where the optional join ``condition`` holds.

    The jobs keep their partitioning. The employers are broadcast unless their estimated size exceeds
    ``max_bytes``, in which case they are joined to just the job keys and the matching URLs are anti-joined out.
    """
    condition = lit(True) if condition is None else condition
    (estimated_bytes,) = employers.agg(
        F.sum(octet_length("cif") + _ESTIMATED_ROW_BYTES)
    ).first()
    if not estimated_bytes:
        return jobs
    if estimated_bytes > max_bytes:
        urls_to_drop = (
            skew_join(jobs, employers, ["cif"], "inner").filter(condition).select("url")
        )
        return join_by_bucket(jobs, urls_to_drop, ["url"], "left_anti")
    broadcast_employers = broadcast(employers.withColumnRenamed("cif", "gone"))
    return jobs.join(
        broadcast_employers, (col("cif") == col("gone")) & condition, "left_anti"
    )


def drop_purged_jobs(jobs: DataFrame, purges: DataFrame) -> DataFrame:
    """Remove the jobs of purged employers whose ``written`` position is null or no later than ``purged``."""
    return drop_employer_jobs(
        jobs, purges, col("written").isNull() | (col("written") <= col("purged"))
    )


def apply_changes(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all ``changes`` to the job table. Only the changes are ranked and shuffled."""
    upserts = (
        get_latest_writes(changes)
        .filter(col("op") == UPSERT)
        .withColumn("written", change_position())
    )
    existing = jobs.withColumn("written", lit(None).cast(POSITION_SCHEMA))
    merged = replace_rows(existing, changes.select("url").distinct(), upserts)
    return drop_purged_jobs(merged, get_latest_purges(changes)).select(*JOB_COLUMNS)
