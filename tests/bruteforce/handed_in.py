"""Brute-force reference implementation of raw posting ingestion, composed from the individual steps."""

from tests.bruteforce import postings, reports, store
from tests.bruteforce import values as v


def candidates(tables):
    skills = v.terms(tables, "skills_long")
    enriched_postings = [
        {
            **p,
            "tags": p["tags"] or v.extract_tags(skills, p["title"], p["description"]),
            "salary": p["salary"] or v.parse_salary(p["description"]),
            "workmode": p["workmode"]
            or v.workmode_from_title(p["source_rank"], p["title"]),
        }
        for p in postings.postings(tables)
    ]
    source_ranks = {p["posting_id"]: p["source_rank"] for p in enriched_postings}
    active_companies = [
        company for company in tables["companies"] if company["status"] == "activ"
    ]
    jobs = list(
        postings.to_job_model(
            {"raw_postings": enriched_postings, "companies": active_companies}
        )
    )
    job_tables = {"jobs": jobs, "vocabulary": tables["vocabulary"]}
    for job, normalized, cleaned in zip(
        jobs,
        store.normalize_jobs(job_tables),
        store.clean_tags(job_tables),
        strict=True,
    ):
        row = {
            **job,
            **normalized,
            "tags": cleaned["tags"],
            "vdate": None,
            "expirationdate": None,
        }
        if not {"url", "title_missing"} & {
            violation["rule"] for violation in reports.validate_jobs({"jobs": [row]})
        }:
            yield {**row, "source_rank": source_ranks[job["posting_id"]]}


def ingest_raw_postings(tables):
    jobs = store.stored(tables)
    by_priority = sorted(
        candidates(tables),
        key=v.make_key_func("cif source_rank posting_id"),
        reverse=True,
    )
    for job in sorted(by_priority, key=v.make_key_func("scraped_at")):
        jobs[job["url"]] = {name: job[name] for name in v.JOB_FIELDS}
    return jobs.values()
