"""Test that jobs deleted by a reachability sweep can be restored. URLs and responses are synthetic test data."""

import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest

from jobmill import cli
from jobmill.plans import maintenance, recovery
from jobmill.restart import Run
from jobmill.sinks.envelopes import CHUNK_SIZE
from jobmill.warehouse import Warehouse
from tests.bruteforce import links
from tests.support import (
    assert_same_rows,
    day,
    frame,
    read_json_lines,
    probe,
    collect_rows,
    write_rows,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    """Return a warehouse with four jobs from one employer, for pipelines to update in place."""
    return Warehouse(
        spark,
        write_tables(
            tmp_path / "store", jobs=[{"url": url, "cif": "1"} for url in "abcd"]
        ),
    )


def write_probes(warehouse, **status_by_url):
    probes = (
        probe(index, url, status, None, "HEAD")
        for index, (url, status) in enumerate(status_by_url.items())
    )
    write_rows(f"{warehouse.folder}/probes.parquet", "probes", probes)


def run_in_place(job, warehouse, **options):
    return job(warehouse.spark, warehouse.folder, warehouse.folder, **options)


def collect_urls(df):
    return "".join(sorted(row.url for row in df.collect()))


def test_every_deleted_job_is_in_a_retained_backup(spark, sample, out):
    counts = collect_rows(
        recovery.backup_and_verify_jobs(spark, sample.folder, out.folder)
    )
    backups = read_json_lines(*out.json_paths("kept_backups"))
    deleted_urls = {job["url"] for job in sample["jobs"]} - {
        row.url for row in out.read("jobs").collect()
    }

    assert {backup["cif"] for backup in backups} == {
        row["cif"] for row in counts if row["backup_kept"]
    }
    assert deleted_urls and deleted_urls <= {
        job["url"] for backup in backups for job in backup["jobs"]
    }
    assert deleted_urls == {
        url for backup in backups for url in backup.get("deletedUrls", [])
    }


def test_single_employer_dry_run_writes_backup_without_deleting_jobs(spark, odd, out):
    (expected,) = (
        row for row in links.backup_and_verify_jobs(odd) if row["cif"] == "100001"
    )
    (counts,) = collect_rows(
        recovery.backup_and_check_jobs(spark, odd.folder, out.folder, cif="100001")
    )
    assert (counts["unreachable"], counts["remaining"]) == (
        expected["deleted"],
        expected["backed_up"],
    )
    assert out.published_path("backups") and not out.published_path("jobs")


@pytest.mark.parametrize(
    ("job", "name"),
    [("backup_jobs", "backups"), ("backup_and_verify_jobs", "kept_backups")],
)
def test_backups_record_run_timestamp(spark, store, out, job, name):
    write_probes(store, a=404)
    start_time = datetime.now(UTC)
    cli.main([job, "--input-dir", store.folder, "--output-dir", out.folder], spark)
    (backup,) = read_json_lines(*out.json_paths(name))
    assert (
        start_time <= datetime.fromisoformat(backup["extractedAt"]) <= datetime.now(UTC)
    )


@pytest.mark.parametrize("first_is_stopped", [False, True])
def test_two_sweeps_with_same_timestamp_retain_both_backups(
    spark, store, out, monkeypatch, first_is_stopped
):
    write_probes(store, a=0)
    with monkeypatch.context() as patch:
        if first_is_stopped:
            patch.setattr(Run, "__exit__", lambda *_: None)
        run_in_place(recovery.backup_and_verify_jobs, store, extracted_at=day(9))
    # Another job updates the table published by the first sweep, whether or not that sweep completed.
    run_in_place(maintenance.delete_jobs, store)
    write_probes(store, b=503)
    run_in_place(recovery.backup_and_verify_jobs, store, extracted_at=day(9))

    backups = sorted(
        read_json_lines(*store.json_paths("kept_backups")),
        key=lambda backup: backup["run"],
    )
    assert [(backup["count"], backup["deletedUrls"]) for backup in backups] == [
        (4, ["a"]),
        (3, ["b"]),
    ]
    assert collect_urls(store.read("jobs")) == "cd"
    assert (
        collect_urls(
            maintenance.restore_jobs(
                spark, store.folder, out.folder, backups_dir=store.folder
            )
        )
        == "abcd"
    )


def test_restore_recovers_only_jobs_deleted_due_to_outage(store):
    write_probes(store, a=0, b=0, c=404)
    run_in_place(recovery.backup_and_verify_jobs, store)
    # After the sweep, b is reinserted and d is deleted for an unrelated reason.
    store.publish("jobs", frame(store.spark, "jobs", {"url": "b", "title": "New"}))
    write_probes(store, a=200, b=200, c=404, d=200)

    states = (
        run_in_place(recovery.restore_reachable_jobs, store)
        .select("url", "state")
        .collect()
    )
    assert (
        sorted(states) == [("a", "restored"), ("c", "deleted")]
        and collect_urls(store.read("restored_urls")) == "a"
    )
    assert sorted(store.read("jobs").select("url", "cif", "title").collect()) == [
        ("a", "1", None),
        ("b", None, "New"),
    ]

    jobs_before_rerun = collect_rows(store.read("jobs"))
    run_in_place(recovery.restore_reachable_jobs, store)
    assert_same_rows(collect_rows(store.read("jobs")), jobs_before_rerun)
    assert store.read("restored_urls").isEmpty()


def test_restore_requires_only_retained_backups_jobs_and_probes(
    spark, odd, tmp_path, out
):
    job_count = 2 * CHUNK_SIZE + 1
    jobs = [
        {**odd["jobs"][n % len(odd["jobs"])], "url": f"job-{n}", "cif": "1"}
        for n in range(job_count)
    ]
    swept_warehouse = Warehouse(spark, write_tables(tmp_path / "swept", jobs=jobs))
    write_probes(swept_warehouse, **{job["url"]: 0 for job in jobs[::2]})
    run_in_place(recovery.backup_and_verify_jobs, swept_warehouse)

    for name in ("kept_backups", "jobs"):
        shutil.copytree(Path(swept_warehouse.folder, name), Path(out.folder, name))
    write_probes(out, **{job["url"]: 200 for job in jobs})
    restored_df = run_in_place(recovery.restore_reachable_jobs, out)
    assert restored_df.groupBy("state", "job_count").count().collect() == [
        ("restored", job_count, CHUNK_SIZE + 1)
    ]
    assert_same_rows(collect_rows(out.read("jobs")), jobs)


def test_final_table_excludes_only_deleted_jobs(spark, sample, out):
    states = collect_rows(
        recovery.restore_swept_jobs(spark, sample.folder, out.folder).select(
            "url", "state"
        )
    )
    assert {row["state"] for row in states} == {"stayed", "restored", "deleted"}
    for name, expected_states in {
        "jobs": ("stayed", "restored"),
        "restored_urls": ("restored",),
    }.items():
        assert {row.url for row in out.read(name).collect()} == {
            row["url"] for row in states if row["state"] in expected_states
        }
