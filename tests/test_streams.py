"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobmill.plans import sweeps
from jobmill.sources import directory
from jobmill.streaming import crawls, discovery, probes, updates
from jobmill.streaming.runner import StreamRunner, StreamOptions
from jobmill.warehouse import Warehouse
from tests.bruteforce import employers, expected_rows, reports
from tests.bruteforce.values import distinct, group_by
from tests.support import (
    assert_same_rows,
    make_captures,
    day,
    frame,
    find_operators,
    get_physical_plan,
    probe,
    collect_rows,
    settings,
    write_rows,
    write_tables,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


class IncrementalInput:
    """A copy of an input folder in which the given log tables start empty and are appended to one file at a time."""

    def __init__(self, source_dir, folder, *log_tables):
        ignore_logs = shutil.ignore_patterns(
            *(f"{log_table}.parquet" for log_table in log_tables)
        )
        self.folder = str(shutil.copytree(source_dir, folder, ignore=ignore_logs))
        self._files = Counter()
        for log_table in log_tables:
            Path(folder, f"{log_table}.parquet").mkdir()

    def add(self, log_table, rows):
        self._files[log_table] += 1
        write_rows(
            f"{self.folder}/{log_table}.parquet/{self._files[log_table]}.parquet",
            log_table,
            rows,
        )


def split_into_thirds(rows):
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[offset::3] for offset in range(3)]


@pytest.fixture
def stop_after(monkeypatch):
    """Run a stream and crash it after the first batch matching a predicate is processed, but before it is committed."""
    original_run = StreamRunner.run

    def run_until_crash(should_crash, stream, *args, **kwargs):
        def inject_crash(query):
            def apply_and_maybe_crash(batch):
                query.apply(batch)
                if should_crash(query, batch):
                    raise InterruptedError("simulated crash")

            return query._replace(apply=apply_and_maybe_crash)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="simulated crash"
        ):
            patch.setattr(
                StreamRunner,
                "run",
                lambda self, *queries: original_run(self, *map(inject_crash, queries)),
            )
            stream(*args, **kwargs)

    return run_until_crash


@pytest.fixture
def run_with_a_crash(spark, odd, tmp_path, out, stop_after):
    """Stream a log table as three shuffled files. The second batch crashes after publishing and is replayed."""

    def run(stream, log_table):
        inputs, (first, second, third) = IncrementalInput(
            odd.folder, tmp_path / "in", log_table
        ), split_into_thirds(odd[log_table])
        args = spark, inputs.folder, out.folder
        inputs.add(log_table, first)
        inputs.add(log_table, second)
        stop_after(
            lambda _, batch: batch.number == 1, stream, *args, ONE_FILE_PER_BATCH
        )
        inputs.add(log_table, third)
        result = collect_rows(stream(*args, ONE_FILE_PER_BATCH))

        assert {
            commit.name
            for commit in Path(out.folder).glob("checkpoints/**/commits/[0-9]")
        } == set("012")
        assert_same_rows(result, expected_rows(stream, odd))
        assert_same_rows(collect_rows(stream(*args)), result)
        return result

    return run


@pytest.mark.parametrize(
    ("stream", "log", "table"),
    [
        (updates.stream_dashboard_counts, "job_updates", "job_counts"),
        (probes.stream_link_state, "probes", "link_states"),
        (probes.stream_host_health, "probes", "host_health"),
        (discovery.stream_new_postings, "raw_postings", "new_postings"),
        (discovery.stream_links_to_details, "captures", "board_links"),
    ],
)
def test_streams_publish_plain_parquet_after_out_of_order_input_and_crash(
    run_with_a_crash, out, stream, log, table
):
    result = run_with_a_crash(stream, log)
    assert result
    assert_same_rows(pq.read_table(out.current_path(table)).to_pylist(), result)


def test_update_stream_quarantines_each_invalid_update_once(run_with_a_crash, odd, out):
    run_with_a_crash(updates.stream_job_updates, "job_updates")
    key_by_op = {"upsert": "url", "delete_url": "url", "delete_cif": "cif"}
    invalid_updates = [
        update
        for update in distinct(odd["job_updates"], "update_id")
        if not update.get(key_by_op.get(update["op"]))
    ]
    assert_same_rows(
        collect_rows(out.read("quarantine/updates").drop("reason")), invalid_updates
    )


def assert_side_outputs_are_current(odd, out, jobs):
    completed_runs = group_by(odd["crawl_runs"], "cif run_ts")
    input_tables = {
        name: odd[name] for name in ("targets", "snapshot_files", "companies")
    }
    input_tables["captures"] = [
        row for row in odd["captures"] if (row["cif"], row["run_ts"]) in completed_runs
    ]
    companies = list(employers.refresh_companies(input_tables))
    assert_same_rows(collect_rows(out.read("companies")), companies)
    assert_same_rows(
        collect_rows(out.read("dashboard")),
        reports.employer_dashboard({"companies": companies, "jobs": jobs}),
    )

    runs = employers.resolve_companies(input_tables)
    unresolved = [
        {"cif": run["cif"], "run_ts": run["run_ts"], "reason": run["error"]}
        for run in runs
        if run["error"]
    ]
    assert_same_rows(
        collect_rows(out.read("quarantine/runs").filter("reason != 'not_a_target'")),
        unresolved,
    )


def test_ingest_stream_updates_companies_dashboard_and_quarantine(
    run_with_a_crash, odd, out
):
    assert_side_outputs_are_current(
        odd, out, run_with_a_crash(crawls.stream_ingest_jobs, "crawl_runs")
    )


def test_job_lifecycle_handles_out_of_order_streams_and_crash(
    spark, odd, tmp_path, stop_after
):
    inputs = IncrementalInput(odd.folder, tmp_path / "in", "crawl_runs", "probes")
    args = (spark, inputs.folder, inputs.folder)
    warehouse = Warehouse(spark, inputs.folder)
    for index, (run_markers, link_checks) in enumerate(
        zip(
            split_into_thirds(odd["crawl_runs"]),
            split_into_thirds(odd["probes"]),
            strict=True,
        )
    ):
        inputs.add("crawl_runs", run_markers)
        inputs.add("probes", link_checks)
        if index == 1:
            stop_after(
                lambda query, _: query.name == "tables",
                crawls.stream_job_lifecycle,
                *args,
            )
        else:
            jobs = collect_rows(crawls.stream_job_lifecycle(*args))

    assert_same_rows(jobs, expected_rows(crawls.stream_job_lifecycle, odd))
    assert_side_outputs_are_current(odd, warehouse, jobs)
    deleted_urls = {
        job["url"] for job in expected_rows(crawls.stream_ingest_jobs, odd)
    } - {job["url"] for job in jobs}
    assert deleted_urls and deleted_urls <= {
        row.url for row in warehouse.read("swept_urls").collect()
    }


def test_every_batch_publishes_jobs_table_as_plain_parquet(spark, odd, tmp_path, out):
    inputs = IncrementalInput(odd.folder, tmp_path / "in", "job_updates")
    for end in (50, 100):
        inputs.add("job_updates", odd["job_updates"][:end])
        updates.stream_job_updates(spark, inputs.folder, out.folder)
        input_tables = {"jobs": odd["jobs"], "job_updates": odd["job_updates"][:end]}
        published = pq.read_table(out.current_path("jobs")).to_pylist()
        assert_same_rows(
            published, expected_rows(updates.stream_job_updates, input_tables)
        )


def collect_url_suffixes(df):
    return "".join(sorted(row.url[-1] for row in df.collect()))


def make_upserts(*urls_and_days):
    return [
        {
            "update_id": day_number,
            "sent_at": day(day_number),
            "op": "upsert",
            "url": url,
        }
        for url, day_number in urls_and_days
    ]


def test_resumed_stream_preserves_sweep_deletions(spark, tmp_path):
    expired_probes = [
        probe(probe_id, url, 200, "Job expired") for probe_id, url in enumerate("abc")
    ]
    source_dir = write_tables(
        tmp_path / "original", jobs=[{"url": "a"}], probes=expired_probes
    )
    inputs = IncrementalInput(source_dir, tmp_path / "in", "job_updates")
    args = spark, inputs.folder, inputs.folder
    inputs.add("job_updates", make_upserts(("b", 5), ("c", 6), ("d", 7)))
    assert collect_url_suffixes(updates.stream_job_updates(*args)) == "abcd"
    assert collect_url_suffixes(sweeps.sweep_expired_jobs(*args)) == "d"

    # Duplicate and older upserts do not restore a deleted job; only a newer upsert does.
    inputs.add("job_updates", make_upserts(("b", 5), ("b", 4), ("c", 8), ("e", 1)))
    assert collect_url_suffixes(updates.stream_job_updates(*args)) == "cde"


def test_sweep_between_stream_start_and_first_batch_is_preserved(
    spark, tmp_path, monkeypatch
):
    tables = {
        "jobs": [{"url": "a"}],
        "probes": [probe(1, "a", 200, "Job expired")],
        "job_updates": make_upserts(("b", 5)),
    }
    folder = write_tables(tmp_path, **tables)
    original_run = StreamRunner.run

    def sweep_and_run(runner, *queries):
        sweeps.sweep_expired_jobs(spark, folder, folder)
        original_run(runner, *queries)

    monkeypatch.setattr(StreamRunner, "run", sweep_and_run)
    assert (
        collect_url_suffixes(updates.stream_job_updates(spark, folder, folder)) == "b"
    )


def test_resuming_from_checkpoint_fails_without_published_tables(spark, odd, tmp_path):
    inputs = IncrementalInput(odd.folder, tmp_path / "in", "probes")
    options = StreamOptions(str(tmp_path / "checkpoint"))
    inputs.add("probes", odd["probes"][:10])
    probes.stream_host_health(spark, inputs.folder, tmp_path / "first", options)
    inputs.add("probes", odd["probes"][10:])
    with pytest.raises(StreamingQueryException, match="Nothing is published"):
        probes.stream_host_health(spark, inputs.folder, tmp_path / "second", options)


@pytest.fixture
def two_employers(tmp_path):
    """Create synthetic employers 1 and 2, each with one job (ID equal to its CIF) crawled on days 2, 4 and 6."""
    responses = []
    for cif, day_number in (
        (cif, day_number) for cif in "12" for day_number in (2, 4, 6)
    ):
        run = {"cif": cif, "run_ts": day(day_number)}
        responses.append(
            (
                "registry_record",
                f"/{cif}",
                {"data": {"cui": int(cif), "name": "Acme"}},
                run,
            )
        )
        responses.append(
            (
                "ats_search",
                "",
                {"requisitionList": [{"jobId": cif, "column": ["Casier"]}]},
                run,
            )
        )
    targets = [
        {"cif": cif, "brand": "Acme", "api_base": "https://ats.example"} for cif in "12"
    ]
    source_dir = write_tables(
        tmp_path / "original", captures=make_captures(*responses), targets=targets
    )
    return IncrementalInput(source_dir, tmp_path / "in", "crawl_runs", "probes")


def make_run_markers(*runs):
    return [
        {"cif": cif, "run_ts": day(day_number), "completed_at": day(9)}
        for cif, day_number in runs
    ]


def make_link_checks(body, day_number):
    url_prefix = "https://ats.example/careersection/external/jobdetail.ftl?job="
    return [
        {
            **probe(10 * day_number + job_id, f"{url_prefix}{job_id}", 200, body),
            "probed_at": day(day_number),
        }
        for job_id in (1, 2)
    ]


def test_swept_job_is_restored_only_by_run_after_latest_expiry(
    spark, two_employers, out
):
    args = spark, two_employers.folder, out.folder
    two_employers.add("probes", make_link_checks("Job expired", 4))
    assert collect_url_suffixes(crawls.stream_job_lifecycle(*args)) == ""

    two_employers.add("probes", make_link_checks("Apply now", 5))
    two_employers.add("crawl_runs", make_run_markers(("1", 2), ("1", 4), ("2", 6)))
    assert (
        collect_url_suffixes(crawls.stream_job_lifecycle(*args)) == "2"
        and collect_url_suffixes(out.read("swept_urls")) == "1"
    )


def test_dry_runs_and_single_employer_runs_do_not_consume_input(
    spark, two_employers, out
):
    args = spark, two_employers.folder, out.folder
    two_employers.add("probes", make_link_checks("Job expired", 4))
    two_employers.add("crawl_runs", make_run_markers(("1", 2), ("2", 2)))
    assert (
        collect_url_suffixes(crawls.stream_ingest_and_check(*args, cif="1"))
        == collect_url_suffixes(out.read("dead_urls"))
        == "1"
    )
    assert (
        collect_url_suffixes(crawls.stream_ingest_and_check(*args))
        == collect_url_suffixes(out.read("dead_urls"))
        == "12"
    )
    assert collect_url_suffixes(crawls.stream_job_lifecycle(*args, cif="1")) == "2"
    assert (
        collect_url_suffixes(crawls.stream_job_lifecycle(*args)) == ""
        and collect_url_suffixes(out.read("swept_urls")) == "12"
    )
    assert out.read("dashboard").groupBy().sum("total_jobs").first() == (0,)


def test_polling_queries_pass_data_downstream_and_stop_together(
    spark, two_employers, out, stop_after
):
    two_employers.add("crawl_runs", make_run_markers(("1", 2)))
    args = spark, two_employers.folder, out.folder, StreamOptions(poll_seconds=1)
    stop_after(
        lambda query, _: query.name == "tables", crawls.stream_ingest_jobs, *args
    )
    assert collect_url_suffixes(out.read("jobs")) == "1" and spark.streams.active == []


def test_backlog_over_broadcast_limit_matches_broadcast_result(spark, odd):
    source = Warehouse(spark, odd.folder)
    runs_df = source.read("crawl_runs").select("cif", "run_ts").distinct()
    args = source.read("captures"), runs_df, directory.readers()
    joined_rows, broadcast_rows = (
        crawls.digest_runs(*args, max_broadcast=limit).collect() for limit in (0, 1000)
    )
    assert joined_rows
    assert_same_rows(
        (row.asDict() for row in joined_rows), (row.asDict() for row in broadcast_rows)
    )


@pytest.mark.parametrize(("max_broadcast", "is_shuffled"), [(2, False), (1, True)])
def test_large_backlog_shuffles_only_when_unmarked_runs_exceed_broadcast_limit(
    spark, max_broadcast, is_shuffled
):
    captures_df = frame(
        spark,
        "captures",
        *make_captures(
            *(("directory", "u", {}, {"cif": cif}) for cif in [*"123456", None])
        ),
    )
    runs_df = frame(
        spark, "crawl_runs", *({"cif": cif, "run_ts": day(2)} for cif in "12349")
    ).select("cif", "run_ts")
    result_df = crawls.digest_runs(
        captures_df, runs_df, directory.readers(), max_broadcast
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            bool(find_operators(get_physical_plan(result_df), "Exchange"))
            == is_shuffled
        )
    assert sorted(row.cif for row in result_df.collect()) == list("1234")
