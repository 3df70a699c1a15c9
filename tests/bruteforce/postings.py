"""Reference implementations of enrichment, history and matching for raw postings."""

import re
import unicodedata
from collections import Counter
from functools import cache
from itertools import combinations, groupby, pairwise

from tests.bruteforce import values as v

PRIORITY_ORDER = "source_rank posting_id"


def postings(tables):
    return v.distinct(tables["raw_postings"], "posting_id")


def map_postings(tables, name, value):
    return [{"posting_id": p["posting_id"], name: value(p)} for p in postings(tables)]


def tag_skills(tables):
    skills = v.terms(tables, "skills_long")
    return map_postings(
        tables,
        "skills",
        lambda p: v.extract_skills(skills, p["title"], p["description"]),
    )


def tag_experience(tables):
    return map_postings(
        tables, "experience", lambda p: v.extract_experience(p["description"])
    )


def assemble_tags(tables):
    skills = v.terms(tables, "skills_long")
    return map_postings(
        tables, "tags", lambda p: v.extract_tags(skills, p["title"], p["description"])
    )


def tag_descriptions(tables):
    skills = v.terms(tables, "skills_short")
    return map_postings(
        tables,
        "tags",
        lambda p: v.extract_short_tags(skills, p["title"], p["description"]),
    )


def extract_salary(tables):
    return map_postings(tables, "salary", lambda p: v.parse_salary(p["description"]))


def infer_workmode(tables):
    for p in postings(tables):
        yield {
            **v.pick(p, PRIORITY_ORDER),
            "workmode": v.workmode_from_title(p["source_rank"], p["title"]),
        }


def get_deduplicated_postings(tables):
    return list(v.first(postings(tables), "cif run_ts url", PRIORITY_ORDER).values())


def dedupe_within_source(tables):
    deduplicated = v.first(
        postings(tables), "cif run_ts source_rank url", "posting_id"
    ).values()
    return [v.pick(p, f"cif run_ts url {PRIORITY_ORDER} title") for p in deduplicated]


def dedupe_postings(tables):
    for group in v.group_by(postings(tables), "cif run_ts url").values():
        preferred = v.pick(
            min(group, key=v.make_key_func(PRIORITY_ORDER)),
            f"cif run_ts url {PRIORITY_ORDER} title",
        )
        source_count = len({p["source_rank"] for p in group})
        yield {
            **preferred,
            "dropped_within": len(group) - source_count,
            "dropped_across": source_count - 1,
        }


def to_job_model(tables):
    company_names = {row["id"]: v.upper(row["company"]) for row in tables["companies"]}
    for p in (p for p in postings(tables) if p["cif"] in company_names):
        yield {
            **v.pick(p, "posting_id url cif"),
            **{
                name: p[name] or None
                for name in ("location", "tags", "workmode", "salary")
            },
            "title": v.strip(p["title"] or "")[:200],
            "company": company_names[p["cif"]],
            "scraped_at": p["run_ts"],
            "status": p["status"] or "scraped",
            "source": p["source"] or "unknown",
        }


def count_employers(rows):
    return len({row["cif"] for row in rows})


def count_by_source_and_workmode(tables):
    active_cifs = {row["id"] for row in tables["companies"] if row["status"] == "activ"}
    active_postings = [
        {
            "cif": p["cif"],
            "source": p["source"] or "unknown",
            "workmode": v.workmode_from_text(p["workmode"]) or "unknown",
        }
        for p in get_deduplicated_postings(tables)
        if p["cif"] in active_cifs
    ]
    for group in v.group_by(active_postings, "source workmode").values():
        yield {
            **v.pick(group[0], "source workmode"),
            "postings": len(group),
            "employers": count_employers(group),
        }


def build_timelines(tables):
    for cif, rows in v.group_by(get_deduplicated_postings(tables), "cif").items():
        yield cif, [
            (run_ts, {p["url"]: p for p in run})
            for run_ts, run in sorted(v.group_by(rows, "run_ts").items())
        ]


def posting_changes(tables):
    for cif, runs in build_timelines(tables):
        for (previous_ts, old), (run_ts, new) in pairwise(runs):
            for url in old.keys() | new.keys():
                change = (
                    "added"
                    if url not in old
                    else "removed" if url not in new else "changed"
                )
                compared_fields = (
                    ("location", "salary", "title", "workmode")
                    if change == "changed"
                    else ()
                )
                changed_fields = [
                    name for name in compared_fields if old[url][name] != new[url][name]
                ]
                if changed_fields or change != "changed":
                    timestamps = {"run_ts": run_ts, "previous_run_ts": previous_ts}
                    yield {
                        "cif": cif,
                        "url": url,
                        **timestamps,
                        "change": change,
                        "fields": changed_fields,
                    }


def build_versions(url, runs):
    timestamps = [*(run_ts for run_ts, _ in runs), None]
    start = 0
    for posting, streak in groupby(
        url in run and v.pick(run[url], "cif url title salary workmode")
        for _, run in runs
    ):
        run_count = len(list(streak))
        if posting:
            yield {
                **posting,
                "valid_from": timestamps[start],
                "valid_to": timestamps[start + run_count],
                "runs": run_count,
            }
        start += run_count


def posting_history(tables):
    for _, runs in build_timelines(tables):
        for url in {url for _, run in runs for url in run}:
            yield from (
                {**version, "version": number}
                for number, version in enumerate(build_versions(url, runs), 1)
            )


def source_overlap(tables):
    adverts = [
        {
            "cif": cif,
            "source_ranks": ",".join(
                map(str, sorted({p["source_rank"] for p in group}))
            ),
        }
        for (cif, _), group in v.group_by(postings(tables), "cif url").items()
    ]
    for ranks, group in v.group_by(adverts, "source_ranks").items():
        share = len(group) / len(adverts)
        yield {
            "source_ranks": ranks,
            "adverts": len(group),
            "employers": count_employers(group),
            "share": share,
        }


def unknown_locations(tables):
    def normalize_place(text):
        return v.strip(v.strip_diacritics(text.lower()).split(",")[0])

    known_places = {"", "romania", "românia", *v.terms(tables, "cities")}
    entries = sorted(
        tables["vocabulary"], key=v.make_key_func("entry_id"), reverse=True
    )
    cities = {
        normalize_place(entry["term"]): entry["term"]
        for entry in entries
        if entry["list_name"] == "cities"
    }
    mentions = [
        {"place": place, "cif": p["cif"]}
        for p in postings(tables)
        for place in {v.strip(place.lower()) for place in p["location"] or [] if place}
        - known_places
    ]
    for place, group in v.group_by(mentions, "place").items():
        suggestion = cities.get(normalize_place(place))
        yield {
            "place": place,
            "postings": len(group),
            "employers": count_employers(group),
            "suggestion": suggestion,
        }


def normalize_name(name):
    return re.sub("[^A-Z0-9]", "", unicodedata.normalize("NFD", (name or "").upper()))


def within_one_edit(left, right):
    if abs(len(left) - len(right)) > 1:
        return False
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def match_employer_names(tables):
    known_names = {
        (normalize_name(row[column]), row["id"])
        for row in tables["companies"]
        for column in ("company", "brand")
    }

    @cache
    def find_candidates(normalized):
        return [
            (int(name != normalized), company_id)
            for name, company_id in known_names
            if name and within_one_edit(name, normalized)
        ]

    for (cif, scraped_name), group in v.group_by(
        postings(tables), "cif company"
    ).items():
        if normalize_name(scraped_name):
            candidates = (
                (distance, company_id != cif, company_id)
                for distance, company_id in find_candidates(
                    normalize_name(scraped_name)
                )
            )
            best_match = zip(
                ("distance", "mislabeled", "matched_id"),
                min(candidates, default=[None] * 3),
                strict=True,
            )
            yield {
                "cif": cif,
                "scraped_name": scraped_name,
                "postings": len(group),
                **dict(best_match),
            }


def connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def vacancy_clusters(tables):
    for cif, rows in v.group_by(postings(tables), "cif").items():
        edges = [
            (left["url"], right["url"])
            for column, min_length in {
                "uid": 1,
                "job_id": 1,
                "description": 100,
            }.items()
            for value, group in v.group_by(rows, column).items()
            if len(value or "") >= min_length
            for left, right in pairwise(group)
        ]
        for url, members in connected_components(
            {p["url"] for p in rows}, edges
        ).items():
            yield {
                "cif": cif,
                "url": url,
                "vacancy_url": min(members),
                "urls": len(members),
            }


def shingles(text):
    words = re.findall(f"[^{v.WHITESPACE_CHARS}]+", text.lower())
    return {tuple(words[start : start + 3]) for start in range(len(words) - 2)}


def near_duplicate_adverts(tables):
    latest = v.last_by_key(
        [p for p in postings(tables) if p["description"]], "cif url", "posting_id"
    )
    for cif, adverts in v.group_by(latest.values(), "cif").items():
        shingle_sets = {p["url"]: shingles(p["description"]) for p in adverts}
        for url_a, url_b in combinations(
            sorted(url for url in shingle_sets if shingle_sets[url]), 2
        ):
            similarity = len(shingle_sets[url_a] & shingle_sets[url_b]) / len(
                shingle_sets[url_a] | shingle_sets[url_b]
            )
            if similarity >= 0.8:
                yield {
                    "cif": cif,
                    "url_a": url_a,
                    "url_b": url_b,
                    "similarity": similarity,
                }


def count_titles(tables):
    return Counter(
        filter(
            None,
            (
                re.sub(f"{v.WHITESPACE_CLASS}+", " ", v.strip(p["title"] or "").lower())
                for p in postings(tables)
            ),
        )
    )


def stream_new_postings(tables):
    stored_urls = {job["url"] for job in tables["jobs"]}
    for group in v.group_by(
        [p for p in postings(tables) if p["url"] not in stored_urls], "url"
    ).values():
        earliest = min(group, key=v.make_key_func(f"run_ts {PRIORITY_ORDER}"))
        stats = {
            "first_seen": earliest["run_ts"],
            "last_seen": max(p["run_ts"] for p in group),
            "sightings": len(group),
        }
        yield {**v.pick(earliest, "url posting_id cif title"), **stats}
