"""Tests that concurrent writes to the same table never cause lost updates."""

import pytest
from pyspark.errors import StreamingQueryException

from jobmill.plans import employers, maintenance, recovery, sweeps
from jobmill.streaming import runner, updates
from jobmill.warehouse import OvertakenError, Warehouse
from tests.support import day, probe, write_tables


@pytest.fixture
def folder(tmp_path):
    """Write inputs where job ``a`` is expired and unreachable, ``b`` is open, and ``c`` is a pending upsert."""
    unreachable_probe = {**probe(2, "a", 500, None), "http_method": "HEAD"}
    return write_tables(
        tmp_path,
        jobs=[{"url": "a", "cif": "1"}, {"url": "b", "cif": "1"}],
        probes=[probe(1, "a", 200, "Job expired"), unreachable_probe],
        job_updates=[
            {"update_id": 1, "sent_at": day(5), "op": "upsert", "url": "c", "cif": "1"}
        ],
    )


@pytest.fixture
def meanwhile(monkeypatch):
    """Inject write conflicts by running another job to completion after a table is computed but before it is written."""
    original_draft = Warehouse.draft

    def inject_conflict(table_name, concurrent_job, num_conflicts=1):
        def draft_with_conflict(self, name, *args):
            nonlocal num_conflicts
            if name == table_name and num_conflicts:
                remaining, num_conflicts = num_conflicts - 1, 0
                concurrent_job()
                num_conflicts = remaining
            return original_draft(self, name, *args)

        monkeypatch.setattr(Warehouse, "draft", draft_with_conflict)

    return inject_conflict


def read_stored_urls(spark, folder):
    return "".join(
        sorted(row.url for row in Warehouse(spark, folder).read("jobs").collect())
    )


def test_micro_batch_is_retried_after_conflict_with_sweep(spark, folder, meanwhile):
    meanwhile("jobs", lambda: sweeps.sweep_expired_jobs(spark, folder, folder))
    updates.stream_job_updates(spark, folder, folder)
    assert read_stored_urls(spark, folder) == "bc"


@pytest.mark.parametrize(
    "sweep", [sweeps.sweep_expired_jobs, recovery.backup_and_verify_jobs]
)
def test_sweep_fails_on_write_conflict_and_can_be_rerun(
    spark, folder, meanwhile, sweep
):
    meanwhile("jobs", lambda: updates.stream_job_updates(spark, folder, folder))
    with pytest.raises(OvertakenError, match="jobs"):
        sweep(spark, folder, folder)
    assert read_stored_urls(spark, folder) == "abc"

    sweep(spark, folder, folder)
    assert read_stored_urls(spark, folder) == "bc"


def test_stream_fails_after_max_attempts_without_losing_batch(spark, folder, meanwhile):
    meanwhile(
        "jobs",
        lambda: maintenance.normalize_jobs(spark, folder, folder),
        runner.MAX_ATTEMPTS,
    )
    with pytest.raises(StreamingQueryException, match="OvertakenError"):
        updates.stream_job_updates(spark, folder, folder)
    assert read_stored_urls(spark, folder) == "ab"

    updates.stream_job_updates(spark, folder, folder)
    assert read_stored_urls(spark, folder) == "abc"


def test_company_upsert_fails_on_write_conflict(spark, folder, meanwhile):
    warehouse = Warehouse(spark, folder)
    concurrent_df = spark.sql("SELECT '7' AS id").to(warehouse.read("companies").schema)
    meanwhile("companies", lambda: warehouse.publish("companies", concurrent_df))
    with pytest.raises(OvertakenError, match="companies"):
        employers.upsert_companies(spark, folder, folder)
    assert [row.id for row in warehouse.read("companies").collect()] == ["7"]
