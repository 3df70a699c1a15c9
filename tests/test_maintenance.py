"""Tests for the side outputs of the jobs that land captures and maintain the jobs table."""

import json
import shutil
from collections import Counter
from pathlib import Path

import pytest

from jobmill.plans import enrichment, extraction, maintenance, sweeps
from jobmill.schemas import JOB_COLUMNS
from jobmill.sinks.envelopes import CHUNK_SIZE
from jobmill.streaming.crawls import stream_ingest_jobs
from jobmill.streaming.discovery import stream_links_to_details
from tests.bruteforce import expected_rows, pages
from tests.bruteforce.values import distinct
from tests.support import (
    assert_same_rows,
    make_captures,
    day,
    read_json_lines,
    probe,
    collect_rows,
    write_tables,
)


def test_landed_captures_are_deduplicated_and_usable_as_input(
    spark, odd, tmp_path, out
):
    partial_input_dir = write_tables(
        tmp_path / "earlier", captures=odd["captures"][:500]
    )
    for folder in (partial_input_dir, odd.folder, odd.folder):
        extraction.land_captures(spark, folder, out.folder)

    assert (
        Path(out.folder) / "captures.parquet" / "run_day=2026-01-02" / "kind=cards"
    ).is_dir()
    assert_same_rows(
        collect_rows(out.read("captures").drop("run_day")),
        distinct(odd["captures"], "capture_id"),
    )
    assert_same_rows(
        collect_rows(extraction.extract_result_cards(spark, out.folder)),
        pages.extract_result_cards(odd),
    )
    assert_same_rows(
        collect_rows(stream_links_to_details(spark, out.folder)),
        pages.stream_links_to_details(odd),
    )
    with pytest.raises(ValueError, match="cannot be landed"):
        extraction.land_captures(spark, out.folder, out.folder)


def test_landing_is_idempotent_for_edge_case_partition_values(spark, tmp_path, out):
    kinds = ["", "007", "a/b=c", "Șir "]
    folder = write_tables(
        tmp_path / "in", captures=make_captures(*((kind, "", None) for kind in kinds))
    )
    for _ in range(2):
        extraction.land_captures(spark, folder, out.folder)
        assert out.read("captures").count() == len(kinds)


def test_landed_captures_can_be_ingested(spark, odd, out):
    shutil.copytree(
        odd.folder, out.folder, ignore=shutil.ignore_patterns("captures.parquet")
    )
    extraction.land_captures(spark, odd.folder, out.folder)
    assert_same_rows(
        collect_rows(stream_ingest_jobs(spark, out.folder)),
        expected_rows(stream_ingest_jobs, odd),
    )


def test_malformed_responses_are_quarantined(spark, tmp_path, out):
    # The malformed response bodies are synthetic.
    bodies = [('{"data": [', {}), ("[]", {}), ("{}", {"http_status": 500})]
    captures = make_captures(
        *(
            (kind, "", *body)
            for kind in ("ats_search", "registry_search")
            for body in bodies
        )
    )
    folder = write_tables(tmp_path / "in", captures=captures * 2)
    extraction.parse_requisitions(spark, folder, out.folder)
    extraction.parse_registry_search(spark, folder, out.folder)

    reasons_df = out.read("quarantine/ats_searches").select("capture_id", "reason")
    assert sorted(reasons_df.collect()) == [
        (0, "invalid_json"),
        (1, "no_requisition_list"),
    ]
    failures_df = out.read("quarantine/registry_searches").select(
        "capture_id", "failure"
    )
    assert sorted(failures_df.collect()) == [(3, "json"), (4, "json"), (5, "http")]


def test_postings_of_unknown_employers_are_quarantined(spark, odd, out):
    valid_ids = {
        row.posting_id
        for row in enrichment.to_job_model(spark, odd.folder, out.folder).collect()
    }
    quarantined_ids = [
        row.posting_id for row in out.read("quarantine/postings").collect()
    ]
    assert sorted(quarantined_ids) == sorted(
        {row["posting_id"] for row in odd["raw_postings"]} - valid_ids
    )


def test_updates_without_a_key_are_quarantined_and_not_applied(spark, tmp_path, out):
    requests = [
        ("upsert", "", "1"),
        ("delete_url", "", "1"),
        ("delete_cif", "a", ""),
        ("delete_cif", "a", None),
    ]
    updates = [
        {"update_id": update_id, "sent_at": day(2), "op": op, "url": url, "cif": cif}
        for update_id, (op, url, cif) in enumerate(requests)
    ]
    folder = write_tables(
        tmp_path / "in",
        job_updates=updates * 2,
        jobs=[{"url": "", "cif": ""}, {"url": "a"}],
    )

    for job in (maintenance.upsert_jobs, maintenance.delete_jobs):
        assert sorted(
            job(spark, folder, out.folder).select("url", "cif").collect()
        ) == [("", ""), ("a", None)]
    assert out.read("quarantine/upserts").select("update_id", "reason").collect() == [
        (0, "no_url")
    ]
    deletes_df = out.read("quarantine/deletes").select("update_id", "reason")
    assert sorted(deletes_df.collect()) == [(1, "no_url"), (2, "no_cif"), (3, "no_cif")]


@pytest.mark.parametrize(
    "job",
    [
        maintenance.upsert_jobs,
        maintenance.delete_jobs,
        maintenance.purge_inactive_companies,
        maintenance.normalize_jobs,
        sweeps.promote_job_status,
        sweeps.sweep_expired_jobs,
    ],
)
def test_in_place_rewrite_preserves_other_columns_and_is_idempotent(
    spark, odd, out, job
):
    shutil.copytree(odd.folder, out.folder)
    jobs_by_url = {row["url"]: row for row in odd["jobs"]}
    merged_rows = (
        {**jobs_by_url.get(row["url"], {}), **row} for row in expected_rows(job, odd)
    )
    expected = [{name: row[name] for name in JOB_COLUMNS} for row in merged_rows]
    for _ in range(2):
        job(spark, out.folder, out.folder)
        assert_same_rows(collect_rows(out.read("jobs")), expected)


def test_purge_reports_deleted_job_counts_per_company(spark, odd, out):
    remaining_jobs = collect_rows(
        maintenance.purge_inactive_companies(spark, odd.folder, out.folder)
    )
    deleted_counts = Counter(job["cif"] for job in odd["jobs"]) - Counter(
        job["cif"] for job in remaining_jobs
    )
    assert (
        deleted_counts
        and Counter(
            dict(out.read("purged_companies").select("cif", "deleted_jobs").collect())
        )
        == deleted_counts
    )


def test_large_backup_is_chunked_and_round_trips(spark, odd, tmp_path, out):
    job_count = 3 * CHUNK_SIZE + 1
    jobs = [
        {**odd["jobs"][n % len(odd["jobs"])], "url": f"job-{n}", "cif": "1"}
        for n in range(job_count)
    ]
    folder = write_tables(tmp_path / "in", jobs=jobs)
    maintenance.backup_jobs(spark, odd.folder, out.folder)
    maintenance.backup_jobs(spark, folder, out.folder, extracted_at=day(20))

    chunks = read_json_lines(out.current_path("backups"))
    headers = sorted(
        (chunk["piece"], chunk["pieces"], chunk["count"], chunk["extractedAt"])
        for chunk in chunks
    )
    assert headers == [
        (chunk_no, 4, job_count, "2026-01-20T06:00:00.000000Z")
        for chunk_no in range(1, 5)
    ]
    assert max(len(chunk["jobs"]) for chunk in chunks) < CHUNK_SIZE

    maintenance.restore_jobs(spark, folder, out.folder, backups_dir=out.folder)
    assert_same_rows(collect_rows(out.read("jobs")), jobs)


def test_restore_falls_back_to_previous_backup_when_latest_is_corrupt(
    spark, tmp_path, out
):
    backup_json = json.dumps(
        {"cif": "1", "jobs": [{"url": "a"}, {"title": "No address"}]}
    )
    # The newer file is deliberately truncated.
    files = [
        {
            "file_path": "old",
            "kind": "backup",
            "saved_at": day(1),
            "file_text": backup_json,
        },
        {
            "file_path": "new",
            "kind": "backup",
            "saved_at": day(2),
            "file_text": backup_json[:-2],
        },
    ]
    restored_df = maintenance.restore_jobs(
        spark, write_tables(tmp_path / "in", job_files=files), out.folder
    )

    assert restored_df.select("url", "file_path").collect() == [("a", "old")]
    assert out.read("quarantine/backups").collect() == [("new", "invalid_json")]
    assert out.read("quarantine/backup_entries").collect() == [("old", 1, "no_url")]


def test_backup_exceeding_variant_limit_is_fully_restored_and_verified(
    spark, tmp_path, out
):
    job_count, padding = 14_000, "x" * 10_000
    large_backup = json.dumps(
        {
            "jobs": [{"url": f"job-{n}", "unknown": padding} for n in range(job_count)],
            "cif": "1",
        }
    )
    assert len(large_backup) > 128 << 20
    # The newest file is deliberately truncated.
    texts = [
        json.dumps({"cif": "1", "jobs": [{"url": "stale"}]}),
        large_backup,
        '{"cif": "1", "jobs": [{"url": "cut"}',
    ]
    files = [
        {
            "file_path": str(n),
            "kind": "backup",
            "saved_at": day(n),
            "file_text": texts[n],
        }
        for n in range(3)
    ]
    folder = write_tables(tmp_path / "in", job_files=files)

    restored_df = maintenance.restore_jobs(spark, folder, out.folder)
    assert restored_df.groupBy("file_path").count().collect() == [("1", job_count)]
    assert out.read("quarantine/backups").collect() == [("2", "invalid_json")]
    assert "file_path" not in spark.read.parquet(out.current_path("jobs")).columns
    assert sweeps.verify_backed_up_jobs(spark, folder).count() == job_count


def test_single_employer_backup_can_be_refreshed_and_verified(spark, tmp_path, out):
    jobs = [{"url": url, "cif": cif} for url, cif in ("a1", "b1", "c2")]
    probes = [
        probe(probe_id, url, 404, None, "HEAD") for probe_id, url in enumerate("ac")
    ]
    folder = write_tables(tmp_path / "in", jobs=jobs, probes=probes)
    maintenance.backup_jobs(spark, folder, out.folder, day(15))
    assert (
        maintenance.backup_jobs(spark, folder, out.folder, day(20), cif="1").count()
        == 2
    )
    backup_dates = sorted(
        (backup["cif"], backup["extractedAt"][:10])
        for backup in read_json_lines(out.current_path("backups"))
    )
    assert backup_dates == [("1", "2026-01-20"), ("2", "2026-01-15")]

    checked_df = sweeps.check_backed_up_jobs(
        spark, folder, out.folder, delete=True, backups_dir=out.folder, cif="1"
    )
    assert sorted(checked_df.select("url", "deleted").collect()) == [
        ("a", True),
        ("b", False),
    ]
