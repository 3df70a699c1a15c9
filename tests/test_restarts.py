"""Test that a job writing to its own input folder can be restarted after an interruption following any publish."""

import shutil
from functools import partial
from pathlib import Path

import pytest

from jobmill.folders import Folder
from jobmill.plans import employers, ingest, recovery
from jobmill.warehouse import SUCCESS_MARKER, Warehouse
from tests.support import assert_same_rows, day, read_json_lines, collect_rows

# Maps each job to a sequence of tables; a failure is injected after each one is published. For tables that
# are published concurrently, only one representative is listed.
FAILURE_POINTS = {
    employers.check_employers: ["employer_checks", "jobs"],
    ingest.ingest_and_sweep: ["companies", "jobs", "deleted_urls", "jobs"],
    ingest.ingest_day_by_day: ["jobs", "finished_days"],
    partial(recovery.backup_and_verify_jobs, extracted_at=day(15)): [
        "deleted_urls",
        "jobs",
    ],
}


def read_published_tables(spark, folder):
    """Return the current rows of every table published in a folder, keyed by table name."""
    warehouse = Warehouse(spark, folder)
    names = {
        str(version.parent.relative_to(folder))
        for version in Path(folder).rglob("v[0-9]*")
    }
    return {
        name: (
            collect_rows(warehouse.read(name))
            if any(Path(folder, name).rglob("*.parquet"))
            else read_json_lines(*warehouse.json_paths(name))
        )
        for name in names
    }


@pytest.mark.parametrize("job", FAILURE_POINTS)
def test_in_place_restarts_produce_same_tables_as_clean_run(
    spark, odd, tmp_path, monkeypatch, job
):
    clean_dir, interrupted_dir = (
        str(shutil.copytree(odd.folder, tmp_path / name))
        for name in ("clean", "stopped")
    )
    expected = collect_rows(job(spark, clean_dir, clean_dir))
    original_touch = Folder.touch
    pending_failures = list(FAILURE_POINTS[job])

    def touch_and_inject_failure(folder, name):
        is_new = original_touch(folder, name)
        if (
            name == SUCCESS_MARKER
            and [Path(folder.path).parent.name] == pending_failures[:1]
        ):
            raise InterruptedError(pending_failures.pop(0))
        return is_new

    monkeypatch.setattr(Folder, "touch", touch_and_inject_failure)
    while pending_failures:
        with pytest.raises(InterruptedError):
            job(spark, interrupted_dir, interrupted_dir)
    assert_same_rows(
        collect_rows(job(spark, interrupted_dir, interrupted_dir)), expected
    )

    restarted_tables = read_published_tables(spark, interrupted_dir)
    clean_tables = read_published_tables(spark, clean_dir)
    assert restarted_tables.keys() == clean_tables.keys()
    for name, rows in restarted_tables.items():
        assert_same_rows(rows, clean_tables[name])
