"""Reversible reachability sweeps.

A link may be unreachable only because of a temporary outage. A sweep therefore retains the backup of each employer
whose jobs it deletes, so that a later restore can reinsert the jobs whose links are reachable again.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from jobmill.functions.times import timestamp_literal
from jobmill.operators import liveness
from jobmill.operators.employers import count_by_company
from jobmill.operators.lookups import select_jobs
from jobmill.operators.store import insert_or_replace_jobs
from jobmill.plans.maintenance import publish_backups
from jobmill.plans.sweeps import publish_sweep
from jobmill.restart import Run
from jobmill.sinks import envelopes
from jobmill.staging import Scratch, stage
from jobmill.warehouse import Warehouse

WEEKLY_SWEEPS = (
    datetime(2026, 1, 9, 6, tzinfo=UTC),
    datetime(2026, 1, 16, 6, tzinfo=UTC),
)
STAYED = "stayed"
RESTORED = "restored"
DELETED = "deleted"


class _SweepResult(NamedTuple):
    judged: DataFrame
    remaining: DataFrame


def _build_sweep_id(run: Run, source: Warehouse) -> str:
    """Build a sweep id that is reused only when the sweep restarts on the same job table version."""
    version_path = source.published_path("jobs")
    return f"{run.name}-{version_path.rpartition('/')[2]}" if version_path else run.name


def _back_up_and_sweep(
    sink: Warehouse,
    jobs: DataFrame,
    probes: DataFrame,
    sweep_time: datetime,
    run: str,
    cif: str | None,
    delete: bool,
) -> _SweepResult:
    with Scratch(sink.spark) as scratch:
        backups = publish_backups(
            Warehouse(sink.spark, scratch.path) if delete else sink,
            jobs,
            sweep_time,
            cif,
        )
        links = envelopes.explode_backup_links(backups)
        classified = stage(
            liveness.classify_links(links, probes, liveness.REACHABILITY_POLICY)
        )
        unreachable = classified.filter(col("verdict") == liveness.EXPIRED)
        if delete:
            sink.publish_json(
                envelopes.KEPT_BACKUPS,
                envelopes.kept_backups(backups, unreachable, run),
            )
    return _SweepResult(
        classified,
        publish_sweep(
            sink, jobs, unreachable.select("url", "cif", "http_status"), delete
        ),
    )


def backup_and_check_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cif: str | None = None,
    extracted_at: datetime | None = None,
    delete: bool = False,
) -> DataFrame:
    """Back up the jobs of every employer, or of ``cif``, and check each link in the new backup files.

    The backups are timestamped with ``extracted_at``, which defaults to the current time. A dry run publishes all
    of them. With ``delete``, unreachable jobs are deleted and only the backups that contain one are published, as
    ``kept_backups``, before the job table is written. They never overwrite another sweep's backups, even if the
    timestamps match.
    """
    with Run(spark, "backup_and_check_jobs", output_dir) as run:
        source, sink = run.folders(input_dir)
        jobs = source.read("jobs")
        probes = source.read("probes")
        sweep_time = extracted_at or datetime.now(UTC)
        classified, remaining = _back_up_and_sweep(
            sink, jobs, probes, sweep_time, _build_sweep_id(run, source), cif, delete
        )
    return count_by_company(
        liveness.summarize_liveness(classified, "cif"), remaining, "cif", "remaining"
    ).select(
        "cif",
        col("total").alias("backed_up"),
        col("active").alias("reachable"),
        col("expired").alias("deleted" if delete else "unreachable"),
        "unprobed",
        "remaining",
        ((col("expired") > 0) | lit(not delete)).alias("backup_kept"),
    )


def backup_and_verify_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cif: str | None = None,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Back up the jobs, delete the unreachable ones, retain the backups that contain them and return the counts."""
    return backup_and_check_jobs(
        spark, input_dir, output_dir, cif, extracted_at, delete=True
    )


def _restore_swept_jobs(
    sink: Warehouse, kept: DataFrame, jobs: DataFrame, probes: DataFrame
) -> DataFrame:
    missing_jobs = envelopes.extract_swept_jobs(kept).join(jobs, "url", "left_anti")
    classified = liveness.classify_links(
        missing_jobs, probes, liveness.REACHABILITY_POLICY, ("probed_at", "http_status")
    )
    swept_jobs = stage(
        classified.withColumn(
            "state",
            when(col("verdict") == liveness.ACTIVE, RESTORED).otherwise(DELETED),
        )
    )
    restored_jobs = swept_jobs.filter(col("state") == RESTORED)
    sink.publish(
        "restored_urls",
        restored_jobs.select("url", "cif", "extracted_at", "probed_at", "http_status"),
    )
    sink.publish("jobs", insert_or_replace_jobs(jobs, restored_jobs))
    return swept_jobs.select(*jobs.columns, "state", "extracted_at", "job_count")


def restore_reachable_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    backups_dir: str | None = None,
    cif: str | None = None,
) -> DataFrame:
    """Restore jobs that a sweep deleted and whose latest HEAD probe succeeded, optionally only for ``cif``.

    Requires only the job table, the probes and the ``kept_backups`` in ``backups_dir``, which defaults to the input
    directory. Existing jobs are never overwritten, and jobs removed for another reason, such as a purge, are not
    restored. Returns every swept job that was missing, with ``state`` set to ``restored`` or ``deleted``.
    """
    with Run(spark, "restore_reachable_jobs", output_dir) as run:
        source, sink = run.folders(input_dir)
        kept_backups = select_jobs(
            Warehouse(spark, backups_dir or input_dir).read_json(
                envelopes.KEPT_BACKUPS
            ),
            cif,
        )
        return _restore_swept_jobs(
            sink, kept_backups, source.read("jobs"), source.read("probes")
        )


def restore_swept_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    sweep_times: Sequence[datetime] = WEEKLY_SWEEPS,
) -> DataFrame:
    """Backfill the sweeps scheduled at ``sweep_times``, then restore the jobs deleted only because of an outage.

    Each sweep uses the probes before its scheduled time and the previous sweep's output table. Returns every job
    with its ``state``: ``stayed``, ``restored`` or ``deleted``. Restored and deleted jobs come from the latest
    retained backup that contains them, and include its ``extracted_at`` and ``job_count``.
    """
    with Run(spark, "restore_swept_jobs", output_dir) as run:
        source, sink = run.folders(input_dir)
        jobs, probes, sweep_id = (
            source.read("jobs"),
            source.read("probes"),
            _build_sweep_id(run, source),
        )
        for sweep_time in sorted(set(sweep_times)):
            prior_probes = probes.filter(
                col("probed_at") < timestamp_literal(sweep_time)
            )
            jobs = _back_up_and_sweep(
                sink, jobs, prior_probes, sweep_time, sweep_id, cif=None, delete=True
            ).remaining
        swept_jobs = _restore_swept_jobs(
            sink, sink.read_json(envelopes.KEPT_BACKUPS), jobs, probes
        )
    return jobs.withColumn("state", lit(STAYED)).unionByName(
        swept_jobs, allowMissingColumns=True
    )
