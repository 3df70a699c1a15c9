"""Brute-force reference implementations for link liveness checks and expired job cleanup."""

import re
from collections import Counter
from datetime import UTC
from itertools import pairwise, takewhile

from tests.bruteforce import pages, store
from tests.bruteforce import values as v

CLOSED_PATTERN = re.compile(
    "(position|job|this vacancy) is no longer available|no longer accepting applications"
    "|this position has been filled|job expired"
)
CHECK_ORDER = "probed_at probe_id"


def probes(tables, method):
    return [
        p
        for p in v.distinct(tables["probes"], "probe_id")
        if p["http_method"] == method
    ]


def check(probe, verdict):
    error = None if probe["http_status"] else probe["error"]
    return {
        **v.pick(probe, "probe_id url probed_at http_status"),
        "verdict": verdict,
        "error": error,
    }


def classify_by_content(tables):
    for probe in probes(tables, "GET"):
        if probe["http_status"] == 0:
            yield {**check(probe, "error"), "title": None}
        else:
            body = probe["body"] or ""
            title_match = re.search(
                "<title>([^<]+)</title>", body, re.IGNORECASE | re.ASCII
            )
            verdict = "expired" if CLOSED_PATTERN.search(body.lower()) else "active"
            yield {
                **check(probe, verdict),
                "title": title_match and v.strip(title_match[1]),
            }


def classify_by_reachability(tables):
    return [
        check(probe, "active" if v.ok(probe) else "expired")
        for probe in probes(tables, "HEAD")
    ]


def classify_by_status(tables):
    verdicts = {200: "active", 404: "expired", 0: "expired"}
    return [
        check(probe, verdicts.get(probe["http_status"], "error"))
        for probe in probes(tables, "HEAD")
    ]


class LatestChecks(dict):
    def __init__(self, checks):
        super().__init__(v.last_by_key(checks, "url", CHECK_ORDER))

    def __missing__(self, url):
        return {"verdict": "unprobed", "http_status": None}


def counts(verdicts):
    verdict_counts = Counter(verdicts)
    return {
        "total": verdict_counts.total(),
        **v.pick(verdict_counts, "active expired unprobed"),
        "errors": verdict_counts["error"],
    }


def group_jobs_by_employer(tables):
    return v.group_by([job for job in tables["jobs"] if job["cif"]], "cif")


def sweep_expired_jobs(tables):
    latest = LatestChecks(classify_by_content(tables))
    return [job for job in tables["jobs"] if latest[job["url"]]["verdict"] != "expired"]


def ingest_and_sweep(tables):
    latest = LatestChecks(classify_by_status(tables))
    for job in store.ingest_jobs(tables):
        last_check = latest[job["url"]]
        if last_check["http_status"] != 404 or (
            job["scraped_at"] and job["scraped_at"] > last_check["probed_at"]
        ):
            yield job


def replay_days(tables):
    """Replay ingestion and the expiry sweep for each UTC day, yielding (day, deleted jobs, remaining jobs)."""

    def to_utc_date(timestamp):
        return timestamp.astimezone(UTC).date()

    runs = store.get_runs_with_jobs(tables)
    checks = list(classify_by_content(tables))
    jobs = tables["jobs"]
    for day in sorted(
        {to_utc_date(run["run_ts"]) for run in runs}
        | {to_utc_date(c["probed_at"]) for c in checks}
    ):
        ingested = store.replay_runs(
            {"jobs": jobs}, [run for run in runs if to_utc_date(run["run_ts"]) == day]
        )
        latest = LatestChecks(c for c in checks if to_utc_date(c["probed_at"]) == day)
        jobs = [job for job in ingested if latest[job["url"]]["verdict"] != "expired"]
        yield day, [
            job for job in ingested if latest[job["url"]]["verdict"] == "expired"
        ], jobs


def ingest_day_by_day(tables):
    return [tables["jobs"], *(jobs for _, _, jobs in replay_days(tables))][-1]


def liveness_summary(tables):
    latest = LatestChecks(classify_by_content(tables))
    for cif, jobs in group_jobs_by_employer(tables).items():
        yield {"cif": cif, **counts(latest[job["url"]]["verdict"] for job in jobs)}


def expiry_report(tables):
    latest = LatestChecks(classify_by_content(tables))
    for cif, jobs in group_jobs_by_employer(tables).items():
        checks = [latest[job["url"]] for job in jobs if job["url"] in latest]
        summary = v.pick(
            counts(c["verdict"] for c in checks), "total active expired errors"
        )
        for failed_check in (
            c for c in checks if summary["expired"] and c["verdict"] != "active"
        ):
            yield {
                "cif": cif,
                **v.pick(failed_check, "url verdict title error"),
                **summary,
            }


def check_url_lists(tables):
    latest = LatestChecks(classify_by_content(tables))
    entries = v.group_by(pages.read_url_lists(tables), "file_path")
    for file in (file for file in tables["job_files"] if file["kind"] == "url_list"):
        verdicts = (
            latest[entry["url"]]["verdict"]
            for entry in entries.get(file["file_path"], [])
        )
        yield {
            "file_path": file["file_path"],
            "readable": pages.url_list(file)[0] is not None,
            **counts(verdicts),
        }


def check_listed_links(tables):
    latest = LatestChecks(classify_by_content(tables))
    for entry in pages.read_url_lists(tables):
        check_fields = {
            name: latest[entry["url"]].get(name)
            for name in "verdict probed_at http_status title error".split()
        }
        yield {**v.pick(entry, "file_path pos url"), **check_fields}


def find_delisted_jobs(tables):
    crawl_runs = v.group_by(tables["crawl_runs"], pages.RUN_KEY)
    postings_by_cif = v.group_by(
        [
            p
            for p in pages.merge_sources(tables)
            if (p["cif"], p["run_ts"]) in crawl_runs
        ],
        "cif",
    )
    for job in tables["jobs"]:
        later_postings = [
            p
            for p in postings_by_cif.get(job["cif"], [])
            if not job["scraped_at"] or p["run_ts"] > job["scraped_at"]
        ]
        last_listed = max(
            (p["run_ts"] for p in later_postings if p["url"] == job["url"]),
            default=None,
        )
        missed_runs = {
            p["run_ts"]
            for p in later_postings
            if p["source"] == job["source"]
            and (not last_listed or p["run_ts"] > last_listed)
        }
        if missed_runs:
            history = {
                "last_listed": last_listed,
                "missing_since": min(missed_runs),
                "missed_runs": len(missed_runs),
            }
            yield {**v.pick(job, "url cif source"), **history}


def backup_and_verify_jobs(tables):
    latest = LatestChecks(classify_by_reachability(tables))
    for cif, jobs in group_jobs_by_employer(tables).items():
        verdict_counts = Counter(latest[job["url"]]["verdict"] for job in jobs)
        metrics = {
            "reachable": verdict_counts["active"],
            "deleted": verdict_counts["expired"],
            "unprobed": verdict_counts["unprobed"],
        }
        outcome = {
            "remaining": len(jobs) - verdict_counts["expired"],
            "backup_kept": verdict_counts["expired"] > 0,
        }
        yield {"cif": cif, "backed_up": len(jobs), **metrics, **outcome}


def restore_swept_jobs(tables):
    jobs, final_checks = tables["jobs"], LatestChecks(classify_by_reachability(tables))
    for sweep_ts in map(v.instant, ("2026-01-09T06:00:00Z", "2026-01-16T06:00:00Z")):
        latest = LatestChecks(
            check
            for check in classify_by_reachability(tables)
            if check["probed_at"] < sweep_ts
        )
        job_counts = Counter(job["cif"] for job in jobs)
        expired_jobs = {
            job["url"]: job
            for job in jobs
            if job["cif"] and latest[job["url"]]["verdict"] == "expired"
        }
        jobs = [job for job in jobs if job["url"] not in expired_jobs]
        for url, job in expired_jobs.items():
            state = (
                "restored" if final_checks[url]["verdict"] == "active" else "deleted"
            )
            yield {
                **job,
                "state": state,
                "extracted_at": sweep_ts,
                "job_count": job_counts[job["cif"]],
            }
    yield from (
        {**job, "state": "stayed", "extracted_at": None, "job_count": None}
        for job in jobs
    )


def stream_job_lifecycle(tables):
    expired_checks = v.group_by(
        [
            check
            for check in classify_by_content(tables)
            if check["verdict"] == "expired"
        ],
        "url",
    )
    for job in store.stream_ingest_jobs(tables):
        if all(
            job["scraped_at"] and check["probed_at"] < job["scraped_at"]
            for check in expired_checks.get(job["url"], [])
        ):
            yield job


def verify_backed_up_jobs(tables):
    latest = LatestChecks(classify_by_reachability(tables))
    stored_jobs = store.stored(tables)
    for cif, file in v.last_by_key(
        store.backups(tables), "cif", "saved_at file_path"
    ).items():
        for url in filter(None, {v.get(entry, "url") for entry in file["jobs"] or []}):
            valid = v.ok(latest[url]) if url in latest else None
            deleted = valid is False and url in stored_jobs
            yield {
                "cif": cif,
                "url": url,
                **v.pick(latest[url], "http_status"),
                "valid": valid,
                "deleted": deleted,
            }


def sweep_published_jobs(tables):
    latest = LatestChecks(classify_by_status(tables))
    stored_jobs = store.stored(tables)
    for cif, listing in pages.get_latest_listings(tables).items():
        for url, title in listing.items():
            deleted = latest[url]["verdict"] == "expired" and url in stored_jobs
            check_fields = v.pick(latest[url], "http_status verdict")
            yield {
                "cif": cif,
                "url": url,
                "title": title,
                **check_fields,
                "deleted": deleted,
            }


def compare_liveness_policies(tables):
    classifiers = {
        "content": classify_by_content,
        "reachability": classify_by_reachability,
        "status": classify_by_status,
    }
    checks_by_policy = {
        policy: LatestChecks(classify(tables))
        for policy, classify in classifiers.items()
    }
    for cif, jobs in group_jobs_by_employer(tables).items():
        job_verdicts = [
            {
                policy: latest[job["url"]]["verdict"]
                for policy, latest in checks_by_policy.items()
            }
            for job in jobs
        ]
        for policy in checks_by_policy:
            disputed = sum(
                verdicts[policy] == "expired" and "active" in verdicts.values()
                for verdicts in job_verdicts
            )
            yield {
                "cif": cif,
                "policy": policy,
                **counts(verdicts[policy] for verdicts in job_verdicts),
                "disputed": disputed,
            }


def promote_job_status(tables):
    latest = LatestChecks(classify_by_content(tables))
    for job in tables["jobs"]:
        last_check = latest[job["url"]]
        status = job["status"]
        vdate = job["vdate"]
        if (
            status in ("scraped", None, "")
            and last_check["verdict"] == "active"
            and v.ok(last_check)
        ):
            is_complete = all(
                v.make_key_func("title company location tags workmode")(job)
            )
            status, vdate = (
                ("verified", last_check["probed_at"])
                if is_complete
                else ("tested", None)
            )
        yield {
            "url": job["url"],
            "old_status": job["status"],
            "status": status,
            "vdate": vdate,
        }


def compute_lifetimes(tables):
    checks_by_url = v.group_by(
        [c for c in classify_by_content(tables) if c["verdict"] != "error"], "url"
    )
    for job in (job for job in tables["jobs"] if job["scraped_at"]):
        if checks := [
            c
            for c in checks_by_url.get(job["url"], [])
            if c["probed_at"] >= job["scraped_at"]
        ]:
            expiry_times = [c["probed_at"] for c in checks if c["verdict"] == "expired"]
            end_ts = (
                min(expiry_times)
                if expiry_times
                else max(c["probed_at"] for c in checks)
            )
            yield {
                "source": job["source"] or "unknown",
                "age": (end_ts - job["scraped_at"]).days,
                "ended": bool(expiry_times),
            }


def posting_survival(tables):
    for source, jobs in v.group_by(compute_lifetimes(tables), "source").items():
        survival = 1.0
        for age, jobs_at_age in sorted(v.group_by(jobs, "age").items()):
            at_risk = sum(job["age"] >= age for job in jobs)
            ended = sum(job["ended"] for job in jobs_at_age)
            survival *= 1 - ended / at_risk
            metrics = {
                "at_risk": at_risk,
                "ended": ended,
                "censored": len(jobs_at_age) - ended,
                "survival": survival,
            }
            yield {"source": source, "age_days": age, **metrics}


def link_state(checks):
    checks = sorted(checks, key=v.make_key_func(CHECK_ORDER))
    streak = list(
        takewhile(lambda c: c["verdict"] == checks[-1]["verdict"], reversed(checks))
    )
    verdicts = [c["verdict"] for c in checks if c["verdict"] != "error"]
    return {
        **v.pick(checks[-1], "url verdict"),
        "checked_at": checks[-1]["probed_at"],
        "since": streak[-1]["probed_at"],
        "streak": len(streak),
        "checks": len(checks),
        "revivals": list(pairwise(verdicts)).count(("expired", "active")),
    }


def stream_link_state(tables):
    return map(link_state, v.group_by(classify_by_content(tables), "url").values())


def stream_host_health(tables):
    checks = [
        {
            "host": re.split("[/?#]", probe["url"].partition("://")[2])[0].lower(),
            "window_start": probe["probed_at"].replace(
                minute=0, second=0, microsecond=0
            ),
            "failed": probe["http_status"] in (0, 403, 429)
            or probe["http_status"] >= 500,
        }
        for probe in v.distinct(tables["probes"], "probe_id")
    ]
    for group in v.group_by(checks, "host window_start").values():
        failures = sum(row["failed"] for row in group)
        outage = len(group) >= 5 and failures >= len(group) / 2
        yield {
            **v.pick(group[0], "host window_start"),
            "checks": len(group),
            "failures": failures,
            "outage": outage,
        }
