"""Reference implementations of ingestion and other job table updates, replayed sequentially."""

from collections import Counter

from tests.bruteforce import pages
from tests.bruteforce import values as v
from tests.bruteforce.employers import get_resolved_runs
from tests.bruteforce.pages import RUN_KEY


def stored(tables):
    return {job["url"]: job for job in tables["jobs"]}


def get_runs_with_jobs(tables):
    cities = v.terms(tables, "cities")
    postings_by_run = v.group_by(pages.merge_sources(tables), RUN_KEY)

    def build_job(run, posting):
        return {
            **dict.fromkeys(v.JOB_FIELDS),
            **v.pick(posting, "url salary status source"),
            "title": v.strip(posting["title"])[:200],
            "company": run["company"],
            "cif": run["resolved_cif"],
            "location": v.normalize_portal_locations(posting["location"], cities),
            "tags": posting["tags"] or None,
            "workmode": v.workmode_from_text(posting["workmode"]),
            "scraped_at": run["run_ts"],
        }

    return [
        {
            **run,
            "jobs": [
                build_job(run, p)
                for p in postings_by_run.get(v.make_key_func(RUN_KEY)(run), [])
            ],
        }
        for run in get_resolved_runs(tables)
    ]


def replay_runs(tables, runs, should_upsert=lambda job: True):
    jobs = stored(tables)
    for _, concurrent_runs in sorted(v.group_by(runs, "run_ts").items()):
        inactive_cifs = {
            run["resolved_cif"] for run in concurrent_runs if not run["active"]
        }
        jobs = {
            url: job for url, job in jobs.items() if job["cif"] not in inactive_cifs
        }
        for run in sorted(concurrent_runs, key=v.make_key_func("cif"), reverse=True):
            jobs.update(
                {
                    job["url"]: job
                    for job in run["jobs"]
                    if run["active"] and should_upsert(job)
                }
            )
    return list(jobs.values())


def ingest_jobs(tables):
    return replay_runs(tables, get_runs_with_jobs(tables))


def stream_ingest_jobs(tables):
    run_markers = v.group_by(tables["crawl_runs"], RUN_KEY)
    scraped_at_by_url = {
        job["url"]: job["scraped_at"] for job in tables["jobs"] if job["scraped_at"]
    }
    runs = [
        run
        for run in get_runs_with_jobs(tables)
        if v.make_key_func(RUN_KEY)(run) in run_markers
    ]
    return replay_runs(
        tables,
        runs,
        lambda job: scraped_at_by_url.get(job["url"], job["scraped_at"])
        <= job["scraped_at"],
    )


def ingest_run_summary(tables):
    runs = get_runs_with_jobs(tables)
    collected_counts = Counter(map(v.make_key_func(RUN_KEY), pages.collected(tables)))
    counts_before, counts_after = (
        Counter(job["cif"] for job in jobs)
        for jobs in (tables["jobs"], replay_runs(tables, runs))
    )
    for run in (run for run in runs if run["active"]):
        source_counts = Counter(job["source"] for job in run["jobs"])
        yield {
            **v.pick(run, f"{RUN_KEY} resolved_cif"),
            "stored_before": counts_before[run["resolved_cif"]],
            "collected": collected_counts[v.make_key_func(RUN_KEY)(run)],
            "duplicates_removed": collected_counts[v.make_key_func(RUN_KEY)(run)]
            - len(run["jobs"]),
            "unique_postings": len(run["jobs"]),
            **{
                f"from_{source}": source_counts[source]
                for source in ("ats", "board", "cards")
            },
            "stored_after": counts_after[run["resolved_cif"]],
        }


def export_job_batches(tables):
    targets_by_cif = pages.targets(tables)
    for run in (run for run in get_runs_with_jobs(tables) if run["active"]):
        yield {
            **v.pick(run, f"{RUN_KEY} company resolved_cif"),
            "source": targets_by_cif[run["cif"]]["website"],
            "job_count": len(run["jobs"]),
            "with_tags": sum(job["tags"] is not None for job in run["jobs"]),
            "with_salary": sum(job["salary"] is not None for job in run["jobs"]),
            "first_url": min((job["url"] for job in run["jobs"]), default=None),
        }


def upsert_jobs(tables):
    def precedence_key(update):
        scraped_at = update["scraped_at"]
        age = -scraped_at.timestamp() if scraped_at else float("inf")
        return age, update["cif"] is None, update["cif"], -update["update_id"]

    upserts = v.group_by(
        [u for u in tables["job_updates"] if u["op"] == "upsert" and u["url"]], "url"
    )
    latest_by_url = {
        url: v.pick(min(group, key=precedence_key), v.JOB_FIELDS)
        for url, group in upserts.items()
    }
    return (stored(tables) | latest_by_url).values()


def delete_jobs(tables):
    urls = {
        u["url"] for u in tables["job_updates"] if u["op"] == "delete_url" and u["url"]
    }
    cifs = {
        u["cif"] for u in tables["job_updates"] if u["op"] == "delete_cif" and u["cif"]
    }
    return [
        job
        for job in tables["jobs"]
        if job["url"] not in urls and job["cif"] not in cifs
    ]


def purge_inactive_companies(tables):
    inactive_cifs = {
        row["id"]
        for row in tables["companies"]
        if row["status"] in ("suspendat", "inactiv", "radiat")
    }
    return [job for job in tables["jobs"] if job["cif"] not in inactive_cifs]


def stream_job_updates(tables):
    jobs = stored(tables)
    for update in sorted(
        tables["job_updates"], key=v.make_key_func("sent_at update_id")
    ):
        if update["op"] == "upsert" and update["url"]:
            jobs[update["url"]] = v.pick(update, v.JOB_FIELDS)
        elif update["op"] == "delete_url" and update["url"]:
            jobs.pop(update["url"], None)
        elif update["op"] == "delete_cif" and update["cif"]:
            jobs = {
                url: job for url, job in jobs.items() if job["cif"] != update["cif"]
            }
    return jobs.values()


def stream_dashboard_counts(tables):
    counts_before = Counter(job["cif"] for job in tables["jobs"])
    jobs_after = v.group_by(stream_job_updates(tables), "cif")
    upserted_cifs = {
        u["cif"] for u in tables["job_updates"] if u["op"] == "upsert" and u["url"]
    }
    for cif in filter(None, counts_before.keys() | upserted_cifs):
        jobs = jobs_after.get(cif, [])
        verified_count = sum(job["status"] == "verified" for job in jobs)
        yield {
            "cif": cif,
            "total_jobs": len(jobs),
            "verified_jobs": verified_count,
            "net_change": len(jobs) - counts_before[cif],
        }


def normalize_jobs(tables):
    cities = v.terms(tables, "cities")
    for job in tables["jobs"]:
        yield {
            "url": job["url"],
            "company": v.upper(job["company"]),
            "location": v.normalize_portal_locations(job["location"], cities),
            "workmode": v.workmode_from_text(job["workmode"]),
        }


def clean_tags(tables):
    for job in tables["jobs"]:
        normalized = (
            v.strip(v.strip_diacritics(tag.lower())) for tag in job["tags"] or [] if tag
        )
        tags = list(dict.fromkeys(filter(None, normalized)))[:20] or None
        yield {"url": job["url"], "tags": tags, "changed": tags != job["tags"]}


def backup_round_trip(tables):
    counts = Counter(job["cif"] for job in tables["jobs"])
    extracted_at = v.instant("2026-01-15T06:00:00Z")
    return [
        {**job, "extracted_at": extracted_at, "job_count": counts[job["cif"]]}
        for job in tables["jobs"]
        if job["cif"]
    ]


def backups(tables):
    files = [
        (file, v.load(file["file_text"]))
        for file in tables["job_files"]
        if file["kind"] == "backup"
    ]
    files_with_cif = [(file, doc) for file, doc in files if v.get(doc, "cif")]
    return [
        {**file, "cif": doc["cif"], "jobs": v.get(doc, "jobs", kind=list)}
        for file, doc in files_with_cif
    ]


def restore_jobs(tables):
    latest_backups = v.last_by_key(
        [file for file in backups(tables) if file["jobs"] is not None],
        "cif",
        "saved_at file_path",
    )
    jobs = {}
    for file in sorted(
        latest_backups.values(), key=v.make_key_func("saved_at file_path")
    ):
        for entry in (entry for entry in file["jobs"] if v.get(entry, "url")):
            array_fields = {
                name: v.get(entry, name, kind=list) for name in ("location", "tags")
            }
            jobs[entry["url"]] = {
                **{name: v.get(entry, name) for name in v.JOB_FIELDS},
                **{
                    name: items and list(map(v.get, items))
                    for name, items in array_fields.items()
                },
                **{
                    name: v.instant(v.get(entry, name))
                    for name in ("vdate", "expirationdate")
                },
                "scraped_at": v.instant(v.get(entry, "date")),
                "file_path": file["file_path"],
            }
    return jobs.values()
