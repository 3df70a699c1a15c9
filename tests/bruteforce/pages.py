"""Brute-force reference implementations for extracting records from captured pages and files."""

import re
from collections import Counter
from datetime import UTC
from html.parser import HTMLParser
from urllib.parse import urljoin

from tests.bruteforce import values as v

RUN_KEY = "cif run_ts"


class Element:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = attributes
        self.children = []

    def has_class(self, *names):
        return not set((self.attributes.get("class") or "").split()).isdisjoint(names)

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class HtmlTreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element("", {})
        self.path = [self.root]
        # Escape query parameters such as `&copy=1`: the HTML spec preserves them, but HTMLParser would decode them.
        self.feed(re.sub(r"&(?=\w+=)", "&amp;", html or ""))
        # Skip close() after a truncated tag or comment: the HTML spec drops it, but close() would emit it as text.
        if not re.match("</?[A-Za-z]|<!", self.rawdata):
            self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(reversed(attrs)))
        self.path[-1].children.append(element)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def captures(tables, kind, only_ok=True):
    return [
        c
        for c in v.distinct(tables["captures"], "capture_id")
        if c["kind"] == kind and (v.ok(c) or not only_ok)
    ]


def targets(tables):
    return {target["cif"]: target for target in tables["targets"]}


def land_captures(tables):
    dated_captures = [
        {**c, "run_day": c["run_ts"].astimezone(UTC).date()} for c in tables["captures"]
    ]
    for (day, kind), group in v.group_by(dated_captures, "run_day kind").items():
        deduplicated = v.distinct(group, "capture_id")
        usable_count = sum(map(v.ok, deduplicated))
        failed_count = sum(c["http_status"] == 0 for c in deduplicated)
        by_employer = v.group_by(deduplicated, "cif").values()
        yield {
            "run_day": day,
            "kind": kind,
            "landed": len(deduplicated),
            "repeats": len(group) - len(deduplicated),
            "usable": usable_count,
            "failed_requests": failed_count,
            "http_errors": len(deduplicated) - usable_count - failed_count,
            "employers": len(by_employer),
            "employers_without_data": sum(
                not any(map(v.ok, employer_captures))
                for employer_captures in by_employer
            ),
        }


def parse_requisitions(tables):
    targets_by_cif = targets(tables)
    for capture in captures(tables, "ats_search"):
        body = v.load(capture["body"]) if capture["cif"] in targets_by_cif else None
        for pos, entry in enumerate(v.get(body, "requisitionList", kind=list) or []):
            numeric_id = v.get(entry, "jobId", kind=int)
            job_id = v.get(entry, "jobId") if numeric_id is None else str(numeric_id)
            path = f"/careersection/external/jobdetail.ftl?job={'undefined' if job_id is None else job_id}"
            yield {
                **v.pick(capture, f"capture_id {RUN_KEY}"),
                "pos": pos,
                "job_id": job_id,
                "uid": v.get(entry, "contestNo"),
                "title": v.get(entry, "column", 0),
                "location_text": v.get(entry, "column", 1),
                "posted_date": v.get(entry, "column", 2),
                "url": targets_by_cif[capture["cif"]]["api_base"] + path,
                "declared_total": v.get(body, "pagingData", "totalCount", kind=int)
                or 0,
            }


def parse_location_text(text):
    locations, text = v.load(text), text or ""
    if isinstance(locations, list) and all(
        isinstance(location, str) for location in locations
    ):
        return [v.strip(location.replace("Romania-", "", 1)) for location in locations]
    if "Bucuresti" in text or "Bucharest" in text:
        return ["București"]
    return ["Cluj-Napoca" if "Cluj" in text else "România"]


def parse_locations(tables):
    for row in parse_requisitions(tables):
        yield {
            **v.pick(row, "capture_id pos location_text"),
            "location": parse_location_text(row["location_text"]),
        }


def extract_listing_links(tables):
    for capture in captures(tables, "board_listing"):
        links = [
            e.attributes
            for e in HtmlTreeParser(capture["body"]).root.descendants()
            if e.tag == "link"
        ]
        hrefs = [
            link["href"]
            for link in links
            if link.get("rel") == "prerender" and link.get("href")
        ]
        absolute_urls = [
            "https://board.example" + href if href[0] == "/" else href for href in hrefs
        ]
        for pos, link in enumerate(link for link in absolute_urls if "/anunt/" in link):
            yield {**v.pick(capture, f"capture_id {RUN_KEY}"), "pos": pos, "link": link}


def extract_first_group(pattern, text):
    match = re.search(pattern, text)
    return match[1] if match else ""


def extract_detail_fields(tables):
    for capture in captures(tables, "board_detail"):
        body = capture["body"] or ""
        page_title = re.sub(
            rf"{v.WHITESPACE_CLASS}*\|{v.WHITESPACE_CLASS}*Panoul{v.WHITESPACE_CLASS}*\Z",
            "",
            extract_first_group("<title>([^<]+)</title>", body),
        )
        job_title, location_text, *_ = [
            *re.split(
                f"{v.WHITESPACE_CLASS}+in{v.WHITESPACE_CLASS}+", v.strip(page_title)
            ),
            "",
        ]
        location = v.strip(
            extract_first_group(
                rf"^(.*?){v.WHITESPACE_CLASS}+(?:la{v.WHITESPACE_CLASS}+|\Z)",
                location_text,
            )
        )
        description = body.partition(r'"description":"<p><br><\/p>\n\n<p>')[
            2
        ].partition('"')[0]
        description = re.sub("<[^>]+>", "", description.replace(r"\n", " "))
        fields = {
            "title": v.strip(job_title)
            or v.strip(extract_first_group("<h1[^>]*>([^<]+)</h1>", body)),
            "company": extract_first_group('"affiliation":"([^"]+)"', body),
            "location": extract_first_group('"location_id":"([^"]+)"', body)
            or location,
            "description": description
            or extract_first_group('<meta name="description" content="([^"]+)"', body),
            "linkout_url": extract_first_group('"linkout_url":"([^"]+)"', body).replace(
                r"\/", "/"
            ),
            "work_type": extract_first_group('"item_category3":"([^"]+)"', body),
        }
        yield {
            **v.pick(capture, f"capture_id {RUN_KEY} url"),
            **{name: text or None for name, text in fields.items()},
        }


def is_title_link(element):
    return (
        element.tag == "a" and element.attributes.get("data-anonymize") == "job-title"
    )


CARD_FIELD_MATCHERS = {
    "title": lambda e: e.has_class("job-card-list__title", "base-search-card__title")
    or is_title_link(e),
    "company": lambda e: e.has_class(
        "job-card-container__company-name",
        "base-search-card__subtitle",
        "artdeco-entity-lockup__subtitle",
    ),
    "place": lambda e: e.has_class(
        "job-card-container__metadata-wrapper",
        "job-search-card__location",
        "base-search-card__metadata",
    ),
}


def parse_cards(html):
    for card in HtmlTreeParser(html).root.descendants():
        has_card_class = card.has_class(
            "job-card-container", "jobs-search-results__list-item", "base-card"
        )
        descendants = (
            list(card.descendants())
            if has_card_class or "data-job-id" in card.attributes
            else []
        )
        texts = {
            name: next((e.text() for e in descendants if matcher(e)), "")
            for name, matcher in CARD_FIELD_MATCHERS.items()
        }
        fields = {
            name: re.sub(f"{v.WHITESPACE_CLASS}+", " ", v.strip(text)) or None
            for name, text in texts.items()
        }
        anchors = [e for e in descendants if e.tag == "a"]
        links = [
            e
            for e in anchors
            if is_title_link(e)
            or e.has_class("base-card__full-link", "job-card-list__title")
        ]
        if fields["title"] and links and links[0].attributes.get("href"):
            yield {
                **fields,
                "url": urljoin("https://cards.example/", links[0].attributes["href"]),
            }


def extract_result_cards(tables):
    for capture in captures(tables, "cards"):
        for pos, card in enumerate(parse_cards(capture["body"])):
            yield {**v.pick(capture, f"capture_id {RUN_KEY}"), "pos": pos, **card}


def flag_expired_details(tables):
    for page in v.last_by_key(
        captures(tables, "ats_detail", only_ok=False), f"{RUN_KEY} url", "capture_id"
    ).values():
        text = page["body"] or ""
        expired = (
            page["http_status"] == 0 or "no longer available" in text or "404" in text
        )
        flags = {"expired": expired, "has_text": bool(text)}
        yield {
            **v.pick(page, f"{RUN_KEY} url"),
            "detail_id": page["capture_id"],
            **flags,
        }


def collect_ats_postings(tables):
    skills = v.terms(tables, "skills_long")
    bodies = {c["capture_id"]: c["body"] for c in tables["captures"]}
    details = v.last_by_key(flag_expired_details(tables), f"{RUN_KEY} url", "detail_id")
    requisitions = [
        row for row in parse_requisitions(tables) if row["title"] is not None
    ]
    for key, row in v.first(requisitions, f"{RUN_KEY} url", "capture_id pos").items():
        detail = details.get(key) if row["job_id"] else None
        if detail and detail["expired"]:
            continue
        text = detail and bodies[detail["detail_id"]]
        yield {
            **v.pick(row, f"{RUN_KEY} url capture_id pos title"),
            "location": parse_location_text(row["location_text"]),
            "workmode": v.workmode_from_title(0, row["title"]),
            "tags": v.extract_tags(skills, row["title"], text) if text else [],
            "salary": v.parse_salary(text),
            "status": "verified" if text else "scraped",
        }


def resolve_employer_name(targets_by_cif, row, name):
    return v.upper(name or targets_by_cif.get(row["cif"], {}).get("brand"))


def collect_board_postings(tables):
    skills = v.terms(tables, "skills_short")
    targets_by_cif = targets(tables)
    pages = v.last_by_key(extract_detail_fields(tables), f"{RUN_KEY} url", "capture_id")
    for key, link in v.first(
        extract_listing_links(tables), f"{RUN_KEY} link", "capture_id pos"
    ).items():
        if page := pages.get(key):
            title = page["title"] or "Unknown Position"
            yield {
                **link,
                "url": page["linkout_url"] or link["link"],
                "title": title,
                "company": resolve_employer_name(targets_by_cif, link, page["company"]),
                "location": [page["location"] or "România"],
                "workmode": v.workmode_from_title(1, title),
                "tags": v.extract_short_tags(skills, title, page["description"]),
                "description": (page["description"] or "")[:500],
                "status": "scraped",
            }


def collect_card_postings(tables):
    targets_by_cif = targets(tables)
    for card in v.first(
        extract_result_cards(tables), f"{RUN_KEY} url", "capture_id pos"
    ).values():
        location = v.strip((card["place"] or "").removeprefix("Romania"))
        yield {
            **v.pick(card, f"{RUN_KEY} url capture_id pos title"),
            "company": resolve_employer_name(targets_by_cif, card, card["company"]),
            "location": ["România" if location in ("", "Romania") else location],
            "workmode": v.workmode_from_title(2, card["title"]),
            "tags": [],
            "status": "scraped",
        }


def collected(tables):
    collectors = {
        "ats": collect_ats_postings,
        "board": collect_board_postings,
        "cards": collect_card_postings,
    }
    return [
        {"salary": None, **row, "source": name}
        for name, collect in collectors.items()
        for row in collect(tables)
    ]


def merge_sources(tables):
    deduplicated = v.first(
        collected(tables), f"{RUN_KEY} url", "source capture_id pos"
    ).values()
    return [
        v.pick(row, f"{RUN_KEY} url source title location workmode tags salary status")
        for row in deduplicated
    ]


def flatten_result_pages(tables):
    responses = [
        {**c, "body": v.get(v.load(c["body"]), "response", kind=dict)}
        for c in captures(tables, "job_search")
    ]
    valid_pages = [
        c
        for c in responses
        if c["page_no"] is not None and v.get(c["body"], "docs", kind=list) is not None
    ]
    for pages in v.group_by(
        v.last_by_key(valid_pages, f"{RUN_KEY} page_no", "capture_id").values(), RUN_KEY
    ).values():
        for page in sorted(pages, key=v.make_key_func("page_no")):
            if not page["body"]["docs"]:
                break
            for pos, job in enumerate(page["body"]["docs"]):
                yield {
                    **v.pick(page, f"{RUN_KEY} page_no"),
                    "pos": pos,
                    "url": v.get(job, "url"),
                    "title": v.get(job, "job_title") or v.get(job, "title"),
                    "num_found": v.get(page["body"], "numFound", kind=int),
                }


def get_latest_listings(tables):
    listings = {}
    for cif, rows in v.group_by(flatten_result_pages(tables), "cif").items():
        latest_run_ts = max(row["run_ts"] for row in rows)
        entries = v.first(
            [row for row in rows if row["run_ts"] == latest_run_ts and row["url"]],
            "url",
            "page_no pos",
        )
        listings[cif] = {url: row["title"] for url, row in entries.items()}
    return listings


def url_list(file):
    document = v.load(file["file_text"])
    paths_by_shape = {"array": (), "jobs": ("jobs",), "urls": ("urls",)}
    candidates = (
        (shape, v.get(document, *path, kind=list))
        for shape, path in paths_by_shape.items()
    )
    return next(
        ((shape, entries) for shape, entries in candidates if entries is not None),
        (None, []),
    )


def read_url_lists(tables):
    for file in v.group_by(tables["job_files"], "kind").get("url_list", []):
        shape, entries = url_list(file)
        for pos, entry in enumerate(entries):
            if url := v.get(entry) or v.get(entry, "url"):
                yield {
                    "file_path": file["file_path"],
                    "pos": pos,
                    "shape": shape,
                    "url": url,
                }


JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def response_schema_drift(tables):
    response_counts, observed_fields = Counter(), []
    for kind in (
        "ats_search",
        "registry_record",
        "registry_search",
        "directory",
        "job_search",
    ):
        for capture in captures(tables, kind):
            body = v.get(v.load(capture["body"]), kind=dict)
            response_counts[kind] += body is not None
            for field, value in (body or {}).items():
                observed_fields.append(
                    {
                        **capture,
                        "field": field,
                        "json_type": JSON_TYPES.get(type(value), "null"),
                    }
                )
    for group in v.group_by(observed_fields, "kind field json_type").values():
        yield {
            **v.pick(group[0], "kind field json_type"),
            "responses": len(group),
            "share": len(group) / response_counts[group[0]["kind"]],
            "first_run": min(row["run_ts"] for row in group),
            "last_run": max(row["run_ts"] for row in group),
        }


def stream_links_to_details(tables):
    fetched_at = {c["capture_id"]: c["fetched_at"] for c in tables["captures"]}
    details = v.group_by(
        captures(tables, "board_detail", only_ok=False), f"{RUN_KEY} url"
    )
    for key, link_rows in v.group_by(
        extract_listing_links(tables), f"{RUN_KEY} link"
    ).items():
        successful_ids = [c["capture_id"] for c in details.get(key, []) if v.ok(c)]
        yield {
            **v.pick(link_rows[0], f"{RUN_KEY} link"),
            "listed_at": min(fetched_at[row["capture_id"]] for row in link_rows),
            "state": (
                "fetched"
                if successful_ids
                else "failed" if key in details else "missing"
            ),
            "detail_id": max(successful_ids, default=None),
        }
