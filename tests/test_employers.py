"""Example-based tests for employer resolution. All companies and tax IDs are synthetic."""

import json

import pytest

from jobmill.plans import employers
from tests.support import (
    assert_same_rows,
    make_captures,
    day,
    read_json_lines,
    collect_rows,
    write_tables,
)

ACME = {"cui": 1, "name": "Acme srl"}
OTHER = {"cui": 2, "name": "Acme Retail srl"}
ENDS_WITH_BRAND = {"cui": 3, "name": "Grup Acme"}
FAILED_RESPONSE = {"success": False}


def with_active_status(record):
    return {**record, "statusLabel": "Funcțiune"}


# Each case is (cached snapshot, tax ID lookup responses, brand search candidates, expected result).
CASES = {
    "cache_wins": (
        {"registry": ACME, "summary": {"cif": "1"}},
        [{"data": OTHER}],
        None,
        ("cache", "1", None),
    ),
    "fresh_beats_partial_cache": (
        {"registry": ACME},
        [{"data": OTHER}],
        None,
        ("tax_id", "2", None),
    ),
    "retry_succeeds": (
        None,
        [FAILED_RESPONSE, "<html>", {"data": ACME}],
        None,
        ("tax_id", "1", None),
    ),
    "fourth_attempt_is_ignored": (
        None,
        [FAILED_RESPONSE] * 3 + [{"data": ACME}],
        None,
        (None, None, "search_failed"),
    ),
    "failure_falls_back": (
        {"registry": ACME},
        [FAILED_RESPONSE],
        None,
        ("fallback", "1", None),
    ),
    "empty_does_not_fall_back": (
        {"registry": ACME},
        [{"data": None}],
        [with_active_status(OTHER)],
        (None, None, "no_data"),
    ),
    "nameless": (None, [{"data": {"cui": 1}}], None, (None, None, "no_name")),
    "id_of_wrong_type": (
        None,
        [{"data": {**ACME, "cui": "1"}}],
        None,
        (None, None, "no_cui"),
    ),
    "brand_word_wins": (
        None,
        [FAILED_RESPONSE],
        [with_active_status(ENDS_WITH_BRAND), with_active_status(OTHER)],
        ("brand", "2", None),
    ),
    "no_candidates": (None, [FAILED_RESPONSE], [], (None, None, "no_candidates")),
    "only_struck_off": (
        None,
        [FAILED_RESPONSE],
        [{**OTHER, "statusLabel": "Radiată"}],
        (None, None, "no_active"),
    ),
    "candidate_not_looked_up": (
        None,
        [FAILED_RESPONSE],
        [with_active_status(ACME)],
        (None, None, "lookup_failed"),
    ),
}


def target(cif):
    return {"cif": cif, "brand": "acme", "api_base": "https://ats.example"}


@pytest.fixture(scope="module")
def resolved(spark, tmp_path_factory):
    responses, snapshots = [], []
    for cif, (snapshot, lookup_bodies, candidates, _) in CASES.items():
        responses += [
            ("registry_record", f"/{cif}", body, {"cif": cif}) for body in lookup_bodies
        ]
        responses.append(("registry_record", "/2", {"data": OTHER}, {"cif": cif}))
        if candidates is not None:
            responses.append(
                ("registry_search", "", {"data": candidates}, {"cif": cif})
            )
        if snapshot:
            snapshots.append(
                {"cif": cif, "saved_at": day(1), "file_text": json.dumps(snapshot)}
            )
    tables = {
        "captures": make_captures(*responses),
        "snapshot_files": snapshots,
        "targets": map(target, CASES),
    }
    runs_df = employers.resolve_companies(
        spark, write_tables(tmp_path_factory.mktemp("cases"), **tables)
    )
    return {
        run.cif: (run.resolved_by, run.resolved_cif, run.error)
        for run in runs_df.collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_resolution_order(resolved, case):
    assert resolved[case] == CASES[case][-1]


@pytest.fixture
def checked_folder(tmp_path):
    captures = make_captures(
        (
            "registry_record",
            "/1",
            {"data": {**ACME, "address": "", "unknown": [1, None]}},
            {"cif": "1"},
        ),
        ("directory", "", {"companies": [{"id": "1"}]}, {"cif": "1"}),
        ("registry_record", "/2", {"data": {**OTHER, "inactive": True}}, {"cif": "2"}),
        ("directory", "", None, {"cif": "2", "http_status": 0}),
        ("registry_record", "/3", {"data": None}, {"cif": "3"}),
    )
    jobs = [{"url": f"job-{cif}", "cif": cif} for cif in "1234"]
    return write_tables(
        tmp_path / "in", captures=captures, jobs=jobs, targets=map(target, "1234")
    )


def test_check_employers_purges_only_inactive_and_quarantines_unresolved(
    spark, checked_folder, out
):
    statuses = collect_rows(
        employers.check_employers(spark, checked_folder, out.folder)
    )

    assert {row["cif"]: row["deleted_jobs"] for row in statuses} == {
        "1": 0,
        "2": 1,
        "3": 0,
        "4": 0,
    }
    assert {job.url for job in out.read("jobs").collect()} == {
        "job-1",
        "job-3",
        "job-4",
    }
    assert dict(out.read("quarantine/employers").collect()) == {
        "3": "no_data",
        "4": "no_runs",
    }

    snapshots = read_json_lines(out.current_path("snapshots"))
    assert_same_rows(
        collect_rows(employers.check_employers(spark, checked_folder, out.folder)),
        statuses,
    )
    assert_same_rows(read_json_lines(out.current_path("snapshots")), snapshots)


def test_snapshots_preserve_full_records_and_reload_as_cache(
    spark, checked_folder, out
):
    employers.snapshot_companies(spark, checked_folder, out.folder)
    first, second = sorted(
        read_json_lines(out.current_path("snapshots")),
        key=lambda snapshot: snapshot["cif"],
    )

    assert first["validatedAt"] == "2026-01-02T06:00:00.000000Z"
    assert first["registry"] == {**ACME, "address": "", "unknown": [1, None]}
    assert len(first["summary"]) == 10 and first["summary"]["address"] is None
    assert (first["directory"], second["directory"]) == ({"id": "1"}, None)

    employers.cache_snapshots(
        spark, checked_folder, checked_folder, published_dir=out.folder
    )
    runs_df = employers.resolve_companies(spark, checked_folder).select(
        "cif", "resolved_by", "active"
    )
    assert sorted(runs_df.collect()) == [
        ("1", "cache", True),
        ("2", "cache", False),
        ("3", None, None),
    ]


def test_reads_snapshots_from_directory(spark, empty, tmp_path, out):
    folder = tmp_path / "files"
    folder.mkdir()
    valid_json = json.dumps({"registry": ACME}, indent=2)
    (folder / "7.json").write_text(valid_json)
    # Deliberately truncated to produce invalid JSON.
    (folder / "8.json").write_text(valid_json[:-1])

    snapshots_df = employers.read_company_snapshots(
        spark, empty.folder, out.folder, snapshots_dir=folder
    )
    assert snapshots_df.select("cif", "cui").collect() == [("7", 1)]
    assert out.read("quarantine/snapshots").collect() == [("8", "invalid_json")]


def test_invalid_documents_are_quarantined_with_validation_errors(spark, tmp_path, out):
    invalid_doc = {
        "submission_id": 1,
        "sent_at": day(1),
        "doc": '{"id": 1, "company": "", "status": "x", "extra": 0}',
    }
    folder = write_tables(
        tmp_path / "in",
        company_docs=[invalid_doc, invalid_doc],
        companies=[{"id": "1", "company": "KEPT"}],
    )

    assert employers.upsert_companies(spark, folder, out.folder).select(
        "company"
    ).collect() == [("KEPT",)]
    errors = out.read("quarantine/company_docs").select("errors").collect()
    assert errors == [(["enum:status", "required:company", "type:id"],)]
