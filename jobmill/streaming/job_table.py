"""A job table maintained from a stream of possibly out-of-order changes (see ``operators.changes``).

Spark's keyed state holds the latest change per URL and the latest purge per employer. A change is applied to the
published table only if it becomes the latest for its key. Late or duplicate changes therefore never overwrite
a newer row or restore a deleted job, even if another writer deleted it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    current_timestamp,
    min_by,
    struct,
    unix_micros,
    when,
)

from jobmill.buckets import join_by_bucket
from jobmill.operators.changes import (
    POSITION_SCHEMA,
    UPSERT,
    get_latest_purges,
    change_position,
    drop_purged_jobs,
)
from jobmill.operators.keyed import replace_rows, upsert
from jobmill.schemas import TEXT, table
from jobmill.session import run_concurrently
from jobmill.staging import Scratch
from jobmill.streaming.runner import MicroBatch, StreamRunner

# Takes a job table and a staging directory, and returns the `url` of every job to delete.
SweepFunction = Callable[[DataFrame, Scratch], DataFrame]


def get_latest_changes(
    changes: DataFrame, *extra_keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Return the latest change across all batches for each key in a micro-batch.

    ``is_new`` flags changes that arrived in the current batch. Rows are grouped by URL, purged employer and any
    ``extra_keys``. Rows without ``applied_at`` are not treated as changes; they only cause their key to be
    emitted or contribute to ``extra_aggregates``.
    """
    keys = ["url", "purged_cif", *extra_keys]
    # In a streaming query this is the batch timestamp, which is restored from the checkpoint on replay.
    batch_timestamp = current_timestamp()
    sort_key = struct(
        -unix_micros("applied_at"), bitwise_not("sequence"), "writer", "arrived"
    )
    change = struct(
        *(name for name in changes.columns if name not in (*keys, *extra_aggregates)),
        "arrived"
    )
    latest_change = min_by(change, when(col("applied_at").isNotNull(), sort_key)).alias(
        "last"
    )
    grouped = changes.withColumn("arrived", batch_timestamp).groupBy(*keys)
    state = grouped.agg(
        latest_change, *(expr.alias(name) for name, expr in extra_aggregates.items())
    ).select(*keys, "last.*", *extra_aggregates)
    return state.withColumn("is_new", col("arrived").eqNullSafe(batch_timestamp)).drop(
        "arrived"
    )


class JobTable:
    """The table ``name`` in a stream's output directory, initialized from ``jobs`` and with the same columns.

    A purge affects URLs that are not in its micro-batch, so two narrow tables are published alongside the jobs:
    the last write position per URL, to handle late purges, and the latest purges, to handle late writes.
    """

    def __init__(self, runner: StreamRunner, jobs: DataFrame, name: str = "jobs"):
        self.rows = runner.table(name, jobs, ["url"])
        self._writes = runner.own_table(
            "writes", table(url=TEXT, written=POSITION_SCHEMA), ["url"]
        )
        self._purges = runner.own_table(
            "purges", table(cif=TEXT, purged=POSITION_SCHEMA), ["cif"], bucketed=False
        )

    def apply(self, batch: MicroBatch, sweep: SweepFunction | None = None) -> None:
        """Apply a micro-batch from ``get_latest_changes``, delete any jobs that ``sweep`` returns, and publish."""
        new_changes = batch.rows.filter("is_new")
        writes = new_changes.filter(col("url").isNotNull()).withColumn(
            "written", change_position()
        )
        purges = get_latest_purges(new_changes)
        existing_jobs = join_by_bucket(
            self.rows.before(batch), self._writes.before(batch), ["url"], "left"
        )
        all_purges = upsert(self._purges.before(batch), purges, ["cif"])

        def publish_jobs() -> None:
            retained_jobs, incoming_jobs = run_concurrently(
                new_changes.sparkSession,
                lambda: drop_purged_jobs(existing_jobs, purges),
                lambda: drop_purged_jobs(
                    writes.filter(col("op") == UPSERT), all_purges
                ),
            )
            changed_urls = writes.select("url")
            if sweep:
                urls_to_delete = sweep(
                    replace_rows(retained_jobs, changed_urls, incoming_jobs),
                    batch.scratch,
                ).select("url")
                changed_urls = changed_urls.union(urls_to_delete)
                incoming_jobs = incoming_jobs.join(urls_to_delete, "url", "left_anti")
            self.rows.publish(replace_rows(retained_jobs, changed_urls, incoming_jobs))

        run_concurrently(
            new_changes.sparkSession,
            publish_jobs,
            lambda: self._writes.upsert(batch, writes),
            lambda: self._purges.publish(all_purges),
        )
