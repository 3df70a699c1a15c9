"""Tests for the ingest jobs: published outputs, idempotency and recovery after an interruption."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from jobmill.plans import extraction, ingest
from jobmill.schemas import TABLE_SCHEMAS
from jobmill.sinks.envelopes import JOB_BATCHES, compute_batch_totals
from jobmill.sinks.snapshots import SNAPSHOTS, flatten_snapshot_summaries
from jobmill.warehouse import Warehouse
from tests.bruteforce import employers, expected_rows, handed_in, links, pages, store
from tests.support import (
    assert_same_rows,
    make_captures,
    day,
    read_json_lines,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def ingested(spark, odd, tmp_path_factory):
    """Return a copy of the `odd` dataset with the outputs of a dry-run daily cycle published into it."""
    folder = str(
        shutil.copytree(odd.folder, tmp_path_factory.mktemp("ingest") / "tables")
    )
    ingest.daily_cycle(spark, folder, folder)
    return Warehouse(spark, folder)


def test_every_output_is_published(ingested, odd):
    assert_same_rows(collect_rows(ingested.read("jobs")), store.ingest_jobs(odd))
    assert_same_rows(
        collect_rows(ingested.read("companies")), employers.refresh_companies(odd)
    )
    assert_same_rows(
        collect_rows(ingested.read("run_summary")), store.ingest_run_summary(odd)
    )
    assert_same_rows(
        collect_rows(compute_batch_totals(ingested.read_json(JOB_BATCHES))),
        store.export_job_batches(odd),
    )
    assert_same_rows(
        collect_rows(flatten_snapshot_summaries(ingested.read_json(SNAPSHOTS))),
        employers.snapshot_companies(odd),
    )


def test_unresolved_runs_and_untitled_requisitions_are_quarantined(ingested, odd):
    errors = {
        (run["cif"], run["run_ts"]): run["error"]
        for run in employers.resolve_companies(odd)
    }
    runs = {(capture["cif"], capture["run_ts"]) for capture in odd["captures"]}
    reasons = [
        {
            "cif": cif,
            "run_ts": run_ts,
            "reason": errors.get((cif, run_ts), "not_a_target"),
        }
        for cif, run_ts in runs
    ]
    assert_same_rows(
        collect_rows(ingested.read("quarantine/runs")),
        [row for row in reasons if row["reason"]],
    )

    requisitions = pages.parse_requisitions(odd)
    untitled = sorted(
        (row["capture_id"], row["pos"], "no_title")
        for row in requisitions
        if row["title"] is None
    )
    assert (
        sorted(
            ingested.read("quarantine/requisitions")
            .select("capture_id", "pos", "reason")
            .collect()
        )
        == untitled
    )


def test_sweep_reports_dead_urls_without_deleting_by_default(ingested, odd):
    dead_urls = {job["url"] for job in store.ingest_jobs(odd)} - {
        job["url"] for job in links.ingest_and_sweep(odd)
    }
    assert (
        dead_urls
        and {row.url for row in ingested.read("dead_urls").collect()} == dead_urls
    )
    assert ingested.published_path("deleted_urls") is None


def test_ingest_is_idempotent(spark, ingested, out):
    rerun_df = ingest.ingest_jobs(spark, ingested.folder, out.folder)
    assert_same_rows(collect_rows(rerun_df), collect_rows(ingested.read("jobs")))
    assert_same_rows(
        collect_rows(out.read("companies")), collect_rows(ingested.read("companies"))
    )


def test_restart_after_interruption_produces_same_tables(
    spark, odd, ingested, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "publish_companies", raise_interrupted)
        ingest.ingest_and_sweep(spark, odd.folder, out.folder)
    assert out.published_path("job_batches") and not out.published_path("jobs")

    assert_same_rows(
        collect_rows(ingest.ingest_and_sweep(spark, odd.folder, out.folder)),
        links.ingest_and_sweep(odd),
    )
    for name in ("job_batches", "snapshots"):
        assert_same_rows(
            read_json_lines(out.current_path(name)),
            read_json_lines(ingested.current_path(name)),
        )


def test_restart_between_ingest_and_sweep_produces_same_jobs(spark, odd, ingested, out):
    remaining_jobs = collect_rows(
        ingest.ingest_and_sweep(spark, ingested.folder, out.folder)
    )
    assert_same_rows(remaining_jobs, links.ingest_and_sweep(odd))
    assert_same_rows(
        collect_rows(out.read("deleted_urls")), collect_rows(ingested.read("dead_urls"))
    )


def write_crawl_input(folder, titles_by_day):
    """Write an input folder with one crawl run per day for a synthetic employer."""
    responses = []
    for day_number, titles in titles_by_day.items():
        requisitions = [
            {"jobId": 1, "column": [title, '["Bucharest"]']} for title in titles
        ]
        run = {"run_ts": day(day_number)}
        responses.append(
            (
                "registry_record",
                "/100001",
                {"data": {"cui": 7, "name": "Țesătura srl"}},
                run,
            )
        )
        responses.append(("ats_search", "", {"requisitionList": requisitions}, run))
        responses.append(("cards", "", None, {**run, "http_status": 0}))
    target = {
        "cif": "100001",
        "brand": "Acme",
        "api_base": "https://ats.example",
        "website": "acme.example",
    }
    return write_tables(folder, captures=make_captures(*responses), targets=[target])


def test_rerun_overwrites_only_its_own_batches(spark, tmp_path, out):
    ingest.export_job_batches(
        spark, write_crawl_input(tmp_path / "first", {2: [], 3: ["Old"]}), out.folder
    )
    ingest.export_job_batches(
        spark,
        write_crawl_input(tmp_path / "second", {3: [" Senior Developer "]}),
        out.folder,
    )

    unchanged, overwritten = sorted(
        read_json_lines(*out.json_paths("job_batches")),
        key=lambda batch: batch["scrapedAt"],
    )
    assert (
        unchanged["source"],
        unchanged["company"],
        unchanged["cif"],
        unchanged["jobs"],
    ) == ("acme.example", "ȚESĂTURA SRL", "7", [])
    assert overwritten["jobs"] == [
        {
            "url": "https://ats.example/careersection/external/jobdetail.ftl?job=1",
            "title": "Senior Developer",
            "company": "ȚESĂTURA SRL",
            "cif": "7",
            "location": ["România"],
            "workmode": "hybrid",
            "date": "2026-01-03T06:00:00.000000Z",
            "status": "scraped",
            "source": "ats",
        }
    ]


def test_incremental_ingest_prunes_earlier_day_partitions(spark, tmp_path, out):
    input_dir = write_crawl_input(tmp_path / "delivered", {2: ["Swept later"], 3: []})
    shutil.copytree(
        input_dir, out.folder, ignore=shutil.ignore_patterns("captures.parquet")
    )
    extraction.land_captures(spark, input_dir, out.folder)
    assert (
        ingest.ingest_jobs(
            spark, out.folder, out.folder, last_day=date(2026, 1, 2)
        ).count()
        == 1
    )
    (first_day_path,) = out.json_paths("job_batches")
    out.publish("jobs", out.read("jobs").limit(0))

    # Corrupt the first day's partition: the next ingest must not even open these files.
    for file in Path(out.folder).glob(
        "captures.parquet/run_day=2026-01-02/*/*.parquet"
    ):
        file.write_bytes(b"unreadable")
    assert ingest.ingest_jobs(
        spark, out.folder, out.folder, first_day=date(2026, 1, 3)
    ).isEmpty()
    assert out.json_paths("job_batches") == [
        first_day_path,
        f"{out.current_path('job_batches')}/day=2026-01-03",
    ]


def test_day_by_day_ingest_resumes_across_calls(spark, odd, tmp_path):
    folder = str(shutil.copytree(odd.folder, tmp_path / "tables"))
    warehouse = Warehouse(spark, folder)
    days = list(links.replay_days(odd))
    for batch, last_day in ((days[:2], days[1][0]), (days[2:], None)):
        assert_same_rows(
            collect_rows(ingest.ingest_day_by_day(spark, folder, folder, last_day)),
            batch[-1][2],
        )
        expected_deleted = [
            {"url": job["url"], "cif": job["cif"], "day": run_day}
            for run_day, jobs, _ in batch
            for job in jobs
        ]
        assert_same_rows(
            collect_rows(warehouse.read("deleted_urls").select("url", "cif", "day")),
            expected_deleted,
        )
    assert_same_rows(
        collect_rows(warehouse.read("companies")), employers.refresh_companies(odd)
    )
    assert_same_rows(
        collect_rows(compute_batch_totals(warehouse.read_json(JOB_BATCHES))),
        store.export_job_batches(odd),
    )

    version_path = warehouse.current_path("jobs")
    assert_same_rows(
        collect_rows(ingest.ingest_day_by_day(spark, folder, folder)), days[-1][2]
    )
    assert warehouse.current_path("jobs") == version_path


def test_load_summary_reconciles_with_raw_postings(spark, odd, out):
    ingest.ingest_raw_postings(spark, odd.folder, out.folder)
    accepted = list(handed_in.candidates(odd))
    input_ids = {row["posting_id"] for row in odd["raw_postings"]}
    loaded_count = len({job["url"] for job in accepted})
    rejected_ids = sorted(input_ids - {job["posting_id"] for job in accepted})

    assert (
        sorted(row.posting_id for row in out.read("quarantine/raw_postings").collect())
        == rejected_ids
    )
    totals = out.read("load_summary").groupBy().sum().first()
    assert totals == (
        len(input_ids),
        len(rejected_ids),
        len(accepted) - loaded_count,
        loaded_count,
    )


def test_dry_run_leaves_link_checks_pending_for_next_sweep(spark, odd, out):
    assert_same_rows(
        collect_rows(ingest.apply_new_days(spark, odd.folder, out.folder)),
        store.ingest_jobs(odd),
    )
    assert not out.read("dead_urls").isEmpty()
    assert_same_rows(
        collect_rows(ingest.ingest_day_by_day(spark, odd.folder, out.folder)),
        links.ingest_day_by_day(odd),
    )


def filter_to_employer(tables, log_table, cif):
    """Return all tables, with `log_table` filtered to one employer's rows."""
    return {
        name: [row for row in tables[name] if name != log_table or row["cif"] == cif]
        for name in TABLE_SCHEMAS
    }


@pytest.mark.parametrize(
    ("job", "log"),
    [(ingest.ingest_jobs, "captures"), (ingest.ingest_raw_postings, "raw_postings")],
)
def test_ingest_can_be_filtered_to_one_employer(spark, odd, job, log):
    expected = expected_rows(job, filter_to_employer(odd, log, "100001"))
    assert any(
        row not in odd["jobs"] for row in expected
    ) and expected != expected_rows(job, odd)
    assert_same_rows(collect_rows(job(spark, odd.folder, cif="100001")), expected)


def test_single_employer_ingest_leaves_days_pending_for_other_employers(
    spark, odd, out
):
    remaining_urls = {
        job["url"]
        for job in collect_rows(
            ingest.ingest_day_by_day(spark, odd.folder, out.folder, cif="100001")
        )
    }
    ingested_jobs = store.ingest_jobs(filter_to_employer(odd, "captures", "100001"))
    assert remaining_urls <= {job["url"] for job in ingested_jobs}
    assert {
        job["cif"] for job in ingested_jobs if job["url"] not in remaining_urls
    } == {"100001"}
    assert_same_rows(
        collect_rows(ingest.ingest_day_by_day(spark, odd.folder, out.folder)),
        links.ingest_day_by_day(odd),
    )
