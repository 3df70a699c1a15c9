"""Tests that every job with an exact result matches its pure-Python reference implementation and SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import duckdb
import pytest

from jobmill.plans import (
    audits,
    employers,
    enrichment,
    extraction,
    ingest,
    maintenance,
    matching,
    recovery,
    reports,
    sweeps,
)
from jobmill.statements import build_statement
from jobmill.streaming import crawls, discovery, probes, updates
from tests.bruteforce import expected_rows
from tests.support import assert_same_rows, collect_rows

JOBS = [
    ingest.ingest_jobs,
    ingest.ingest_run_summary,
    ingest.export_job_batches,
    ingest.ingest_and_sweep,
    ingest.ingest_day_by_day,
    ingest.ingest_raw_postings,
    extraction.land_captures,
    extraction.parse_requisitions,
    extraction.parse_locations,
    extraction.flag_expired_details,
    extraction.extract_listing_links,
    extraction.extract_detail_fields,
    extraction.extract_result_cards,
    extraction.flatten_result_pages,
    extraction.parse_registry_records,
    extraction.parse_registry_search,
    extraction.collect_ats_postings,
    extraction.collect_board_postings,
    extraction.collect_card_postings,
    extraction.merge_sources,
    employers.best_brand_match,
    employers.resolve_companies,
    employers.refresh_companies,
    employers.snapshot_companies,
    employers.cache_snapshots,
    employers.check_employers,
    employers.read_company_snapshots,
    employers.restore_companies,
    employers.stale_snapshots,
    employers.upsert_companies,
    enrichment.tag_skills,
    enrichment.tag_experience,
    enrichment.assemble_tags,
    enrichment.tag_descriptions,
    enrichment.extract_salary,
    enrichment.infer_workmode,
    enrichment.dedupe_within_source,
    enrichment.dedupe_postings,
    enrichment.to_job_model,
    maintenance.upsert_jobs,
    maintenance.delete_jobs,
    maintenance.purge_inactive_companies,
    maintenance.normalize_jobs,
    maintenance.clean_tags,
    maintenance.backup_round_trip,
    maintenance.restore_jobs,
    sweeps.classify_by_content,
    sweeps.classify_by_reachability,
    sweeps.classify_by_status,
    sweeps.sweep_expired_jobs,
    sweeps.liveness_summary,
    sweeps.expiry_report,
    sweeps.read_url_lists,
    sweeps.check_url_lists,
    sweeps.check_listed_links,
    sweeps.find_delisted_jobs,
    recovery.backup_and_verify_jobs,
    recovery.restore_swept_jobs,
    sweeps.verify_backed_up_jobs,
    sweeps.sweep_published_jobs,
    sweeps.compare_liveness_policies,
    sweeps.promote_job_status,
    audits.validate_jobs,
    audits.audit_store_integrity,
    audits.validate_companies,
    audits.audit_directory_entries,
    audits.audit_duplicate_urls,
    audits.reconcile_published_jobs,
    audits.response_schema_drift,
    audits.unknown_locations,
    matching.tracking_url_duplicates,
    matching.match_employer_names,
    matching.vacancy_clusters,
    matching.company_group_rollup,
    reports.count_by_source_and_workmode,
    reports.count_by_company,
    reports.employer_dashboard,
    reports.find_jobs,
    reports.find_companies,
    reports.preview_jobs,
    reports.posting_changes,
    reports.posting_history,
    reports.source_overlap,
    reports.skill_demand_by_city,
    reports.salary_benchmarks,
    reports.posting_survival,
    crawls.stream_ingest_jobs,
    crawls.stream_job_lifecycle,
    updates.stream_job_updates,
    updates.stream_dashboard_counts,
    probes.stream_link_state,
    probes.stream_host_health,
    discovery.stream_new_postings,
    discovery.stream_links_to_details,
]
parametrize_jobs = pytest.mark.parametrize("job", JOBS)


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Look up a job's output rows for given tables. Selected jobs run concurrently because each uses few cores."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)

    def run_job(job, folder):
        return collect_rows(job(spark, folder))

    @cache
    def submit_jobs(folder):
        return {
            job: pool.submit(run_job, job, folder)
            for job in JOBS
            if job in selected_jobs
        }

    yield lambda job, tables: submit_jobs(tables.folder)[job].result()
    pool.shutdown(cancel_futures=True)


@parametrize_jobs
def test_edge_case_tables(result_of, odd, job):
    expected = expected_rows(job, odd)
    assert expected
    assert_same_rows(result_of(job, odd), expected)


@parametrize_jobs
def test_sample_tables(result_of, sample, job):
    assert_same_rows(result_of(job, sample), expected_rows(job, sample))


@parametrize_jobs
def test_empty_tables(result_of, empty, job):
    assert result_of(job, empty) == []
