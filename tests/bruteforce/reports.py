"""Reference implementations of audits, lookups and metrics over the stored tables."""

import re
import statistics
import unicodedata
from collections import Counter
from datetime import date

from tests.bruteforce import pages
from tests.bruteforce import values as v

VALIDATION_RULES = {
    "url": (
        "url",
        lambda url: not re.fullmatch(
            f"https?://[^{v.WHITESPACE_CHARS}/][^{v.WHITESPACE_CHARS}]*", url
        ),
    ),
    "title_untrimmed": ("title", lambda title: title != v.strip(title)),
    "title_html": ("title", lambda title: re.search("<[^>]+>", title)),
    "title_long": ("title", lambda title: len(title) > 200),
    "company_case": ("company", lambda name: name != name.upper()),
    "cif": ("cif", lambda cif: not re.fullmatch("[0-9]{6,9}", cif)),
    "tags_count": ("tags", lambda tags: len(tags) > 20),
    "tags_case": ("tags", lambda tags: any(tag != tag.lower() for tag in tags if tag)),
    "tags_diacritics": (
        "tags",
        lambda tags: any(
            v.strip_diacritics(t) != unicodedata.normalize("NFD", t) for t in tags if t
        ),
    ),
    "workmode": ("workmode", lambda mode: mode not in ("remote", "on-site", "hybrid")),
    "status": (
        "status",
        lambda status: status not in ("scraped", "tested", "verified", "published"),
    ),
    "salary": (
        "salary",
        lambda salary: not re.fullmatch("[0-9]+-[0-9]+ [A-Z]{3}", salary),
    ),
}


def validate_jobs(tables):
    for job in tables["jobs"]:
        violations = {
            rule: job[column] is not None and is_invalid(job[column])
            for rule, (column, is_invalid) in VALIDATION_RULES.items()
        }
        violations.update(
            title_missing=not job["title"],
            vdate=job["vdate"] and job["status"] != "verified",
        )
        yield from (
            {"url": job["url"], "rule": rule} for rule in violations if violations[rule]
        )


def is_link(text):
    return re.fullmatch(
        f"https?://[^{v.WHITESPACE_CHARS}/][^{v.WHITESPACE_CHARS}]*", text
    )


def is_day(text):
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def audit_store_integrity(tables):
    def are_valid_site_urls(urls):
        return all(is_link(url) and url[-1] != "/" for url in urls if url is not None)

    validators = {
        "id": lambda text: re.fullmatch("[0-9]{6,9}", text),
        "status": ("activ", "suspendat", "inactiv", "radiat").__contains__,
        "website": are_valid_site_urls,
        "career": are_valid_site_urls,
        "scraper_file": is_link,
        "last_scraped": is_day,
    }
    company_names, findings = {
        row["id"]: row["company"] for row in tables["companies"]
    }, []
    for row in tables["companies"]:
        violations = {
            column: row[column] is not None and not is_valid(row[column])
            for column, is_valid in validators.items()
        }
        violations.update(
            company_missing=not row["company"],
            company_case=row["company"] != v.upper(row["company"]),
        )
        findings += [
            ("companies", row["id"], rule) for rule in violations if violations[rule]
        ]
    for job in (job for job in tables["jobs"] if job["cif"]):
        if job["cif"] not in company_names:
            findings.append(("jobs", job["url"], "unknown_company"))
        elif (
            job["company"]
            and company_names[job["cif"]]
            and job["company"].upper() != company_names[job["cif"]].upper()
        ):
            findings.append(("jobs", job["url"], "company_name"))
    findings += [
        ("targets", row["cif"], "not_stored")
        for row in tables["targets"]
        if row["cif"] not in company_names
    ]
    return [
        {"table_name": name, "record_key": key, "rule": rule}
        for name, key, rule in findings
    ]


def audit_duplicate_urls(tables):
    for rows in v.group_by(pages.flatten_result_pages(tables), pages.RUN_KEY).values():
        urls = [row["url"] for row in rows if row["url"]]
        first_page_row = min(rows, key=v.make_key_func("page_no"))
        yield {
            **v.pick(first_page_row, f"{pages.RUN_KEY} num_found"),
            "listed": len(rows),
            "without_url": len(rows) - len(urls),
            "distinct_urls": len(set(urls)),
            "duplicates": len(urls) - len(set(urls)),
            "consistent": len(urls) == len(set(urls)) == first_page_row["num_found"],
        }


def reconcile_published_jobs(tables):
    jobs_by_cif = v.group_by(tables["jobs"], "cif")
    for cif, published in pages.get_latest_listings(tables).items():
        stored = {job["url"]: job["title"] for job in jobs_by_cif.get(cif, [])}
        for url in {url for url, _ in stored.items() ^ published.items()}:
            finding = (
                "store_only"
                if url not in published
                else "portal_only" if url not in stored else "title_differs"
            )
            titles = {
                "stored_title": stored.get(url),
                "published_title": published.get(url),
            }
            yield {"cif": cif, "url": url, "finding": finding, **titles}


def canonicalize_url(url):
    base, _, query = url.split("#")[0].partition("?")
    params = [
        param
        for param in query.split("&")
        if param and not re.match(r"utm_|(ref|refId|trackingId)(=|\Z)", param)
    ]
    return f"{base}?{'&'.join(params)}" if params else base


def tracking_url_duplicates(tables):
    canonicalized = [
        {**job, "canonical_url": canonicalize_url(job["url"])} for job in tables["jobs"]
    ]
    for group in (
        group
        for group in v.group_by(canonicalized, "canonical_url").values()
        if len(group) > 1
    ):
        latest_ts = max(
            (job["scraped_at"] for job in group if job["scraped_at"]), default=None
        )
        url_to_keep = min(job["url"] for job in group if job["scraped_at"] == latest_ts)
        for job in group:
            yield {
                **v.pick(job, "url canonical_url"),
                "copies": len(group),
                "keep": job["url"] == url_to_keep,
            }


def count_by_company(tables):
    counts = Counter(job["cif"] for job in tables["jobs"])
    return [
        {"cif": target["cif"], "stored_jobs": counts[target["cif"]]}
        for target in tables["targets"]
    ]


def employer_dashboard(tables):
    counts_by_cif = Counter(job["cif"] for job in tables["jobs"])
    jobs_by_company = v.group_by(
        [job for job in tables["jobs"] if job["company"] is not None], "company"
    )
    for company in tables["companies"]:
        jobs = jobs_by_company.get(company["company"], [])
        yield {
            **v.pick(company, "id company brand status last_scraped"),
            "total_jobs": len(jobs),
            "verified_jobs": sum(job["status"] == "verified" for job in jobs),
            "jobs_by_cif": counts_by_cif[company["id"]],
            "cities": v.join_locations(company["location"]),
            **{name: (company[name] or [None])[0] for name in ("website", "career")},
        }


def find_jobs(tables):
    jobs_by_cif = v.group_by(tables["jobs"], "cif")
    jobs_by_company = v.group_by(tables["jobs"], "company")
    for target in tables["targets"]:
        name_matches = (
            jobs_by_company.get(target["legal_name"].upper(), [])
            if target["legal_name"]
            else []
        )
        verified = [job for job in name_matches if job["status"] == "verified"]
        matches = {
            "cif": jobs_by_cif.get(target["cif"], []),
            "company": name_matches,
            "company_verified": verified,
        }
        for lookup, jobs in matches.items():
            for job in jobs:
                yield {
                    "target_cif": target["cif"],
                    "lookup": lookup,
                    **v.pick(job, "url title status"),
                }


def find_companies(tables):
    company_names = {row["id"]: row["company"] or "" for row in tables["companies"]}
    for target in tables["targets"]:
        brand = target["brand"].upper()
        prefix_matches = [
            cif
            for cif, name in company_names.items()
            if brand and name.startswith(brand)
        ]
        for lookup, ids in {
            "id": company_names.keys() & {target["cif"]},
            "prefix": prefix_matches,
        }.items():
            yield {
                "target_cif": target["cif"],
                "lookup": lookup,
                "num_found": len(ids),
                "ids": sorted(ids)[:10],
            }


def preview_jobs(tables):
    for jobs in v.group_by(
        [job for job in tables["jobs"] if job["cif"]], "cif"
    ).values():
        for rank, job in enumerate(sorted(jobs, key=v.make_key_func("url"))[:5], 1):
            preview = v.pick(job, "cif url title workmode")
            yield {
                **preview,
                "rank": rank,
                "places": v.join_locations(job["location"]),
                "num_found": len(jobs),
            }


def path_to_root(node, parents):
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    root = (
        min(path[path.index(parents[path[-1]]) :]) if path[-1] in parents else path[-1]
    )
    return root, path.index(root)


def company_group_rollup(tables):
    def normalize(name):
        return v.strip((name or "").upper())

    companies = tables["companies"]
    job_counts = Counter(job["cif"] for job in tables["jobs"])
    id_by_name = {
        normalize(row["company"]): row["id"]
        for row in sorted(companies, key=v.make_key_func("id"), reverse=True)
    }
    id_by_name.pop("", None)
    parents = {
        row["id"]: id_by_name[normalize(row["group_name"])]
        for row in companies
        if normalize(row["group_name"]) in id_by_name
    }
    hierarchy = []
    for row in companies:
        root, depth = path_to_root(row["id"], parents)
        hierarchy.append(
            {
                "id": row["id"],
                "root_id": root,
                "depth": depth,
                "own_jobs": job_counts[row["id"]],
            }
        )
    for group in v.group_by(hierarchy, "root_id").values():
        totals = {
            "group_companies": len(group),
            "group_jobs": sum(member["own_jobs"] for member in group),
        }
        yield from ({**member, **totals} for member in group)


def skill_demand_by_city(tables):
    cities = set(v.terms(tables, "cities"))
    jobs_with_city = [
        {**job, "city": city}
        for job in tables["jobs"]
        for city in {v.strip(place.lower()) for place in job["location"] or [] if place}
        & cities
    ]
    for city, jobs in v.group_by(jobs_with_city, "city").items():
        jobs_by_skill = v.group_by(
            [
                {**job, "skill": skill}
                for job in jobs
                for skill in v.get_job_skills(job)
            ],
            "skill",
        )
        top_skills = sorted(
            (-len(skill_jobs), skill) for skill, skill_jobs in jobs_by_skill.items()
        )[:5]
        for rank, (_, skill) in enumerate(top_skills, 1):
            job_count = len(jobs_by_skill[skill])
            employer_count = len(
                {job["cif"] for job in jobs_by_skill[skill] if job["cif"]}
            )
            metrics = {
                "job_count": job_count,
                "employers": employer_count,
                "share": job_count / len(jobs),
            }
            yield {"city": city, "rank": rank, "skill": skill, **metrics}


def salary_benchmarks(tables):
    offers = []
    for job in tables["jobs"]:
        match = re.fullmatch(
            "([0-9]{1,9})-([0-9]{1,9}) (RON|LEI|EUR)", job["salary"] or ""
        )
        if match and int(match[1]) <= int(match[2]):
            offer = {
                "low": int(match[1]),
                "high": int(match[2]),
                "currency": match[3].replace("LEI", "RON"),
            }
            offers += [{**offer, "skill": skill} for skill in v.get_job_skills(job)]
    for group in v.group_by(offers, "skill currency").values():
        midpoints = [(offer["low"] + offer["high"]) / 2 for offer in group]
        yield {
            **v.pick(group[0], "skill currency"),
            "job_count": len(group),
            "lowest": min(offer["low"] for offer in group),
            "highest": max(offer["high"] for offer in group),
            "mean_pay": statistics.fmean(midpoints),
            "median_pay": statistics.median(midpoints),
        }
