"""Parsing, normalization and grouping helpers for the reference implementations."""

import json
import re
import unicodedata
from collections import defaultdict
from datetime import UTC, datetime

WHITESPACE_CHARS = (
    "".join(
        c
        for c in map(chr, range(0x3001))
        if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
    )
    + "\ufeff"
)
WHITESPACE_CLASS = f"[{WHITESPACE_CHARS}]"
JOB_FIELDS = "url title company cif location tags workmode salary scraped_at status vdate expirationdate source".split()
INVALID = object()


def strip(text):
    return text.strip(WHITESPACE_CHARS)


def upper(text):
    return None if text is None else text.upper()


def strip_diacritics(text):
    return "".join(
        c
        for c in unicodedata.normalize("NFD", text)
        if not unicodedata.category(c).startswith("M")
    )


def load(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def get(value, *path, kind=str):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and key < len(value) else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is kind else None


def instant(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def pick(row, columns):
    return {
        column: row[column]
        for column in (columns.split() if isinstance(columns, str) else columns)
    }


def make_key_func(columns):
    return lambda row: tuple(row[column] for column in columns.split())


def group_by(rows, columns):
    groups = defaultdict(list)
    for row in rows:
        key = make_key_func(columns)(row)
        groups[key if len(key) > 1 else key[0]].append(row)
    return dict(groups)


def first(rows, keys, order_by):
    return {
        key: min(group, key=make_key_func(order_by))
        for key, group in group_by(rows, keys).items()
    }


def last_by_key(rows, keys, order_by):
    return {
        key: max(group, key=make_key_func(order_by))
        for key, group in group_by(rows, keys).items()
    }


def distinct(rows, key_column):
    return list({row[key_column]: row for row in rows}.values())


def ok(row):
    return 200 <= row["http_status"] <= 299


def terms(tables, list_name):
    entries = sorted(tables["vocabulary"], key=make_key_func("entry_id"))
    return list(
        dict.fromkeys(
            e["term"].lower()
            for e in entries
            if e["list_name"] == list_name and e["term"]
        )
    )


def extract_skills(vocabulary, title, text):
    title, text = (title or "").lower(), (text or "").lower()
    return [term for term in vocabulary if term in title or term in text]


def extract_experience(text):
    text = (text or "").lower()
    years = re.findall(f"([0-9]+)-[0-9]+{WHITESPACE_CLASS}*ani", text) or re.findall(
        f"minimum{WHITESPACE_CLASS}*([0-9]+){WHITESPACE_CLASS}*years", text
    )
    return list(dict.fromkeys(f"{number}-ani" for number in years))


def extract_tags(vocabulary, title, text):
    normalized = (text or "").lower().replace("part time", "part-time")
    keywords = [
        keyword
        for keyword in "bachelor master internship part-time remote hybrid".split()
        if keyword in normalized
    ]
    return list(
        dict.fromkeys(
            extract_skills(vocabulary, title, text)
            + extract_experience(text)
            + keywords
        )
    )[:20]


def extract_short_tags(vocabulary, title, text):
    return extract_skills(vocabulary, title, text)[:15] if text else []


def parse_salary(text):
    match = re.search(
        f"([0-9]{{3,4}}){WHITESPACE_CLASS}*-{WHITESPACE_CLASS}*([0-9]{{3,4}}){WHITESPACE_CLASS}*(ron|eur|lei)",
        (text or "").lower(),
    )
    return match and f"{match[1]}-{match[2]} {match[3].upper()}"


def workmode_from_title(source_rank, title):
    title = (title or "").lower()
    if source_rank not in (0, 1, 2):
        return None
    if "remote" in title:
        return "remote"
    if source_rank == 0:
        return "on-site" if "on-site" in title or "office" in title else "hybrid"
    return (
        "hybrid"
        if "hybrid" in title or (source_rank == 2 and "mix" in title)
        else "on-site"
    )


def workmode_from_text(text):
    if not text:
        return None
    text = text.lower()
    return (
        "remote"
        if "remote" in text
        else "on-site" if "office" in text or "site" in text else "hybrid"
    )


def normalize_portal_locations(places, cities):
    valid_places = [
        p
        for p in places or []
        if p is not None and strip(p.lower()) in ("romania", "românia", *cities)
    ]
    return [
        "România" if place.lower() == "romania" else place for place in valid_places
    ] or ["România"]


def get_job_skills(job):
    return {tag.lower() for tag in job["tags"] or [] if tag}


def join_locations(places):
    return (
        None
        if places is None
        else ", ".join(place for place in places if place is not None)
    )
