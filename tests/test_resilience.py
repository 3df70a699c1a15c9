"""Test that results are independent of partitioning and executor-local state."""

import pytest

from jobmill.plans import ingest, maintenance, matching, reports, sweeps
from jobmill.staging import Scratch
from tests.bruteforce import expected_rows
from tests.support import assert_same_rows, collect_rows, settings

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}


@pytest.mark.parametrize(
    "job",
    [
        ingest.export_job_batches,
        maintenance.restore_jobs,
        matching.match_employer_names,
        reports.posting_changes,
        reports.salary_benchmarks,
        sweeps.expiry_report,
    ],
)
def test_skew_join_splitting_does_not_change_results(spark, odd, job):
    with settings(spark, SKEW_JOIN_CONF):
        assert_same_rows(collect_rows(job(spark, odd.folder)), expected_rows(job, odd))


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as if every executor had been replaced."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "job",
    [matching.vacancy_clusters, matching.company_group_rollup, reports.find_companies],
)
def test_jobs_tolerate_loss_of_all_executors_between_steps(
    spark, odd, monkeypatch, job
):
    original_stage = Scratch.stage

    def stage_then_lose_executors(*args):
        staged_df = original_stage(*args)
        simulate_executor_loss(spark)
        return staged_df

    monkeypatch.setattr(Scratch, "stage", stage_then_lose_executors)
    assert_same_rows(collect_rows(job(spark, odd.folder)), expected_rows(job, odd))
