"""Generate small edge-case input tables with nulls, ties, duplicates, wrong types and malformed markup.

All names, URLs and pages are synthetic, and the corruption is deliberate. Values are drawn from
small pools so that key collisions and ordering ties are frequent.
"""

import json
import random

from tests.support import day

ABSENT = object()

CIFS = [str(number) for number in (*range(100001, 100013), 99, 1000, 20000001)]
TITLES = [
    "Casier",
    " Remote Developer\ufeff",
    "\u2003Office  MIX operator\n",
    "Hybrid C++ lead",
    "ON-SITE Șofer",
    "<b>Sudor</b>",
    "İnginer 🚀" * 30,
    "",
    " ",
    None,
]
NAMES = [
    "Acme SRL",
    "ACME SRL",
    "Acmé  S.R.L.",
    "Akme SRL",
    "Grup Acme Nord",
    "Cme SRL",
    "Straße SA",
    "A",
    "?",
    "",
    None,
]
PLACES = [
    "Arad",
    " ARAD\xa0",
    "Iași",
    "Iaşi",
    "Iasi, Romania",
    "ROMANIA",
    " romania",
    "România",
    "Vienna",
    "",
    None,
]
ACCENTED_TAGS = ["Șofer", "cafe\u0301", "한국어", "\u0301", "İ", "ø", "\u2126"]
TAGS = ["sql", "SQL", " sql", *ACCENTED_TAGS, "", None, *"abcdefghijklmnopqrstuv"]
WORKMODES = [
    "Remote",
    "remote",
    "home OFFICE",
    "on-site",
    "hybrid",
    "flexible",
    " ",
    "",
    None,
]
MALFORMED_SALARIES = ["1-2 RON\n", "٣-٤ RON", "", None]
SALARIES = [
    "5000-8000 RON",
    "5001-9000 LEI",
    "900-800 EUR",
    "1-999999999 EUR",
    "30000-90000 RON",
    *MALFORMED_SALARIES,
]
STATUSES = [
    "scraped",
    "scraped",
    "verified",
    "tested",
    "published",
    "Verified",
    "",
    None,
]
SENTENCES = [
    "JavaScript training",
    "SQL, 3-5 ani and 03-7\xa0ANI",
    "Minimum\u2003 2 years, minimum2years",
    "12000-9000 lei",
    "10000-12000 RON",
    "700 -\n900\ufeffEur",
    "part time, Remote, for a Master",
    "c++ and c#",
    "call 0404 now",
    "٣-٥ ani",
    " ".join(f"skill{number:02d}" for number in range(24)),
    "a long and steady sentence about the daily duties that comes up again and again in many of the adverts",
]
TIMESTAMPS = [
    "2025-07-08T06:23:58.000Z",
    "2025-07-08T06:23:58.123456+02:00",
    "2025-07-08T06:23",
    "2025-07-08",
    "2025-02-30",
    "soon",
]
CAPTURE_KINDS = "ats_search ats_detail board_listing board_detail cards registry_record registry_search directory job_search"
PLACE_LISTS = [
    '["Romania-Arad"," Romania-Romania-Iași",""]',
    "[]",
    '["Cluj",1]',
    '["Arad",null]',
    "Bucuresti",
    None,
]
UNCHANGED_POSTING = {
    "title": "Casier",
    "salary": None,
    "workmode": "remote",
    "location": ["Arad"],
}
PAGES = [
    "<title> Casier\xa0</title>Apply",
    "<TITLE>A &amp; B</TITLE><script>'Job Expired'</script>",
    "<title> </title>This position has been FILLED",
    "<title></title>job is no longer\navailable",
    "",
    None,
]
LINKS = [
    '<link rel="prerender" href="/anunt/{}">',
    "<LINK HREF='https://board.example/anunt/{}' REL=prerender />",
    '<link title="a>b" data-href="/anunt/0" rel=prerender\n href = /anunt/{}>',
    '<link rel="prerender" href="&#47;anunt&sol;{}?a=1&amp;b=2&copy=3" href="/anunt/0">',
    '<link rel="prefetch" href="/anunt/{}"><link rel="prerender" href="/ANUNT/1"><link rel="prerender" href="">',
    '<!-- <link rel="prerender" href="/anunt/{}"> -->',
    """<script>let a = '<link rel="prerender" href="/anunt/{}">';</SCRIPT >""",
    """<a title='<link rel="prerender" href="/anunt/{}">'>1 < 2</a>""",
]
ADVERT_PARTS = [
    "<title>Casier in Arad la Acme | Panoul</title>",
    "<title>\n Remote SQL in\xa0Marketing in Iași la Acme|Panoul </title>",
    "<title>Sudor in Arad</title>",
    "<title> | Panoul</title>",
    '<h1 class="x"> Hybrid &amp; more </h1>',
    '"affiliation":"Acme srl"',
    '"location_id":" Iași"',
    '"item_category3":"Sezonier","affiliation":""',
    r'"linkout_url":"https:\/\/jobs.example\/3"',
    r'"linkout_url":"https:\/\/ats.example\/careersection\/external\/jobdetail.ftl?job=1"',
    r'"description":"<p><br><\/p>\n\n<p>'
    + "text " * 110
    + r'<b\n>Java<\/b>\ntraining"',
    r'"description":"<p><br><\/p>\n\n<p><br>"',
    '<meta name="description" content="Short SQL text">',
]
CARD_PARTS = [
    '<li class="jobs-search-results__list-item">',
    '<div class="wide  base-card">',
    "<ARTICLE data-job-id>",
    '<div class="base-card-promo">',
    '<a class="job-card-list__title" href="/jobs/1?a=1&amp;b=2"> Mix <b>operator</b>&nbsp;\n</a>',
    "<a data-anonymize=job-title href='https://jobs.example/3'>Remote<!-- x --> tester<script>1</script></a>",
    '<a class="base-card__full-link" href="../view/./2"></a>',
    '<a class="base-card__full-link">no address</a>',
    '<h3 class="base-search-card__title">Casier &lt; 3',
    '<h3 class="base-search-card__title"> \ufeff </h3>',
    '<img class="base-search-card__subtitle">',
    '<span class="job-card-container__company-name">Acme<br>srl</span>',
    '<span class="job-search-card__location">Romania Arad</span>',
    '<div class="base-search-card__metadata">Romanian coast</div>',
    '<span class="job-search-card__location">RomaniaRomania</span>',
    '<h3 class="base-search-card__title">Cook <svg><title>Verified</title></svg></h3>',
    '<h3 class="base-search-card__title"><textarea>Welder</textarea></h3>',
    '<svg><title/><path class="base-search-card__subtitle"/></svg>',
    "</div>",
    "</li>",
    "</em>",
]


class EdgeCaseGenerator(random.Random):
    def some(self, pool, max_size):
        return self.choices(pool, k=self.randint(0, max_size))

    def maybe_list(self, pool, max_size):
        return None if self.random() < 0.15 else self.some(pool, max_size)

    def time(self):
        return day(self.randint(2, 4), hours=self.choice([0, 0, 17]))

    def url(self):
        suffixes = [
            "",
            "",
            "",
            "",
            "?ref=1",
            "?utm_x=1&&a=2#top",
            "?a=2&refId",
            "?reference=1",
            "#?x",
            " ",
            "\n",
        ]
        rare_urls = [
            "",
            "jobs.example/1",
            "HTTP://Jobs.Example?x",
            "https:///1",
            self.ats_url(),
        ]
        if self.random() < 0.15:
            return self.choice(rare_urls)
        return f"https://jobs.example/{self.randint(1, 12)}{self.choice(suffixes)}"

    def ats_url(self):
        return f"https://ats.example/careersection/external/jobdetail.ftl?job={self.choice([1, 2, 3, '', 'undefined'])}"

    def description(self):
        return (
            self.choice([None, ""])
            if self.random() < 0.1
            else ". ".join(self.some(SENTENCES, 4))
        )

    def mangle(self, value):
        """Randomly drop parts of a JSON value or replace them with values of arbitrary types."""
        if self.random() < 0.04:
            return self.choice(
                [ABSENT, None, "", 0, 7, 1.5, True, "text", [], [1], {}, {"x": 1}]
            )
        if isinstance(value, dict):
            fields = {name: self.mangle(field) for name, field in value.items()}
            return {
                name: field for name, field in fields.items() if field is not ABSENT
            }
        if isinstance(value, list):
            return [
                element for element in map(self.mangle, value) if element is not ABSENT
            ]
        return value

    def cut(self, text):
        return text[: self.randint(0, len(text))] if self.random() < 0.1 else text

    def json(self, value):
        value = self.mangle(value)
        dump_options = {
            "ensure_ascii": self.random() < 0.5,
            "indent": self.choice([None, 1]),
        }
        text = json.dumps(None if value is ABSENT else value, **dump_options)
        if self.random() < 0.05:
            single_quoted = text.replace('"', "'")
            duplicate_key = text.replace("{", '{"a":1,"a":2,', 1)
            return self.choice(
                [f"{text}]", f"{text} x", text * 2, single_quoted, duplicate_key]
            )
        return self.cut(text)

    def record(self, cif):
        return {
            "cui": int(cif if self.random() < 0.7 else self.choice(CIFS[:3])),
            "name": self.choice(NAMES[:-1]),
            "inactive": self.random() < 0.2,
            "vatRegistered": self.random() < 0.5,
            "eFacturaRegistered": self.choice([True, None]),
            "inactiveSince": self.choice(["", "2020-01-01"]),
            "address": "Strada 1",
            "caenCode": "4711",
            "nested": {"kept": [1, None]},
        }

    def company(self):
        return {
            "id": self.choice(CIFS),
            "company": self.choice(NAMES),
            "brand": self.choice(NAMES),
            "group": self.choice(NAMES),
            "status": self.choice(["activ", "activ", "radiat", "Activ", 1, None]),
            "location": self.some([*PLACES, 3], 3),
            "website": ["https://acme.example"],
            "lastScraped": "2026-01-01",
            **dict.fromkeys(self.some(["Brand", "ă", "a.b"], 1)),
        }

    def job(self):
        return {
            "url": self.url(),
            "title": self.choice(TITLES),
            "company": self.choice(NAMES),
            "cif": self.choice([*CIFS, "", None, "100001\n"]),
            "location": self.maybe_list(PLACES, 3),
            "tags": self.maybe_list(TAGS, self.choice([3, 60])),
            "workmode": self.choice(WORKMODES),
            "salary": self.choice(SALARIES),
            "scraped_at": self.choice(
                [None, day(-9, microseconds=1), day(-3), self.time()]
            ),
            "status": self.choice(STATUSES),
            "vdate": self.choice([None, None, self.time()]),
            "expirationdate": self.choice([None, day(-200_000), day(40)]),
            "source": self.choice(["ats", "board", "", None]),
        }

    def requisition(self):
        locations = self.choice(PLACE_LISTS)
        column = [self.choice(TITLES), locations, "azi"][: self.choice([1, 3, 3, 3])]
        return {
            "jobId": self.choice([1, "1", 2, 3, 10**20, "", None]),
            "contestNo": "R1",
            "column": column,
        }

    def candidate(self):
        label = self.choice(["Funcțiune", "Funcțiune", "Funcţiune", "Radiată"])
        return {
            "cui": self.choice([100001, 100002, 0]),
            "name": self.choice(NAMES),
            "statusLabel": label,
        }

    def listed_job(self):
        return {
            "url": self.url(),
            "job_title": self.choice(TITLES),
            "title": self.choice(TITLES),
        }

    def several(self, factory, max_size):
        return [factory() for _ in range(self.randint(0, max_size))]

    def response(self, kind, cif):
        """Generate the URL and response body for a capture of the given kind."""
        match kind:
            case "ats_search":
                body = {
                    "requisitionList": self.several(self.requisition, 4),
                    "pagingData": {"totalCount": 3},
                }
            case "ats_detail":
                return self.ats_url(), self.description()
            case "board_listing":
                return "list", self.cut(
                    "\n".join(
                        link.format(self.randint(1, 3)) for link in self.some(LINKS, 6)
                    )
                )
            case "board_detail":
                url = f"https://board.example/anunt/{self.randint(1, 3)}"
                return url, self.cut("".join(self.some(ADVERT_PARTS, 6)))
            case "cards":
                return "search", self.cut(
                    CARD_PARTS[1] + "".join(self.some(CARD_PARTS, 20))
                )
            case "registry_record":
                requested_cif = self.choice([cif, cif, "100001", "100002"])
                body = {
                    "success": self.random() < 0.8,
                    "data": self.record(requested_cif),
                }
                return f"https://registry.example/company/{requested_cif}", self.json(
                    body
                )
            case "registry_search":
                body = {"data": self.several(self.candidate, 4)}
            case "directory":
                body = {"companies": self.several(self.company, 2)}
            case _:
                body = {
                    "response": {
                        "numFound": self.randint(1, 3),
                        "docs": self.several(self.listed_job, 3),
                    }
                }
        return kind, self.json(body)

    def capture(self):
        kind = self.choice(
            [
                *CAPTURE_KINDS.split(),
                "ats_detail",
                "board_detail",
                "registry_record",
                "Cards",
            ]
        )
        cif = self.choice(CIFS)
        url, body = self.response(kind, cif)
        return {
            "run_ts": self.time(),
            "cif": cif,
            "kind": kind,
            "page_no": self.choice([None, 1, 1, 2, 4]),
            "attempt": self.randint(1, 3),
            "url": url,
            "http_status": self.choice([*[200] * 10, 299, 300, 404, 0]),
            "body": None if self.random() < 0.03 else body,
            "fetched_at": self.time(),
        }

    def posting(self):
        return {
            **self.job(),
            "run_ts": self.time(),
            "cif": self.choice([*CIFS[:3], "", "55"]),
            "source_rank": self.choice([0, 0, 1, 2, 10]),
            "description": self.description(),
            "uid": self.choice([None, "", str(self.randint(1, 200))]),
            "job_id": self.choice([None, None, "", str(self.randint(1, 200))]),
            **(UNCHANGED_POSTING if self.random() < 0.5 else {}),
        }

    def probe(self):
        return {
            "probed_at": day(
                self.randint(2, 4), seconds=self.choice([0, 0, 1, 70, 3600])
            ),
            "url": self.url(),
            "http_method": self.choice(["GET", "GET", "HEAD", "HEAD", "get"]),
            "http_status": self.choice(
                [200, 200, 200, 204, 0, 403, 404, 404, 410, 503]
            ),
            "body": self.choice(PAGES),
            "error": self.choice([None, "timeout"]),
        }

    def update(self):
        op = self.choice(
            [*["upsert"] * 12, "delete_url", "delete_url", "delete_cif", "Upsert"]
        )
        return {
            **self.job(),
            "sent_at": self.time(),
            "op": op,
            **({"url": None} if self.random() < 0.05 else {}),
        }

    def snapshot(self, cif):
        return {
            "validatedAt": self.choice(TIMESTAMPS),
            "brand": "Acme",
            "registry": self.record(cif),
            "directory": self.choice([None, self.company()]),
            "summary": {"cif": self.choice([cif, "", None])},
        }

    def backed_up_job(self):
        timestamps = {
            name: self.choice(TIMESTAMPS)
            for name in ("date", "scraped_at", "vdate", "expirationdate")
        }
        return {**self.job(), **timestamps}

    def job_file(self, file_index):
        entries = self.several(
            lambda: self.choice([self.url(), {"url": self.url()}]), 5
        )
        url_lists = [
            entries,
            {"jobs": entries, "urls": ["x"]},
            {"jobs": 1, "urls": entries},
            {"links": entries},
        ]
        backup = {
            "cif": self.choice(CIFS),
            "count": 9,
            "jobs": self.several(self.backed_up_job, 5),
        }
        kind, document = self.choice(
            [("backup", backup), ("url_list", self.choice(url_lists))]
        )
        file_fields = {"saved_at": self.time(), "file_text": self.json(document)}
        return {"file_path": f"files/{file_index}.json", "kind": kind, **file_fields}

    def target(self, cif):
        columns = ("website", "career_url", "default_location", "scraper_file")
        optional_fields = {name: self.choice([name, "", None]) for name in columns}
        brand = self.choice(["acme", "Acme", "a", "straße", "%", ""])
        name_fields = {"legal_name": self.choice(NAMES), "brand": brand}
        return {
            "cif": cif,
            **name_fields,
            "api_base": "https://ats.example",
            **optional_fields,
        }

    def stored_company(self, cif):
        names = [*NAMES, *(f"Group {number}" for number in range(20))]
        return {
            "id": cif,
            "company": self.choice(names),
            "brand": self.choice(names),
            "group_name": self.choice(
                [self.choice(names), f" GROUP {self.randint(0, 20)}\xa0"]
            ),
            "status": self.choice(
                [
                    "activ",
                    "activ",
                    "activ",
                    "inactiv",
                    "radiat",
                    "suspendat",
                    "INACTIV",
                    None,
                ]
            ),
            **{
                name: self.maybe_list(PLACES, 2)
                for name in ("location", "website", "career")
            },
        }

    def log(self, id_column, row_factory, num_rows):
        """Generate rows with sequential IDs, duplicate some to simulate redelivery, and shuffle them."""
        rows = [{**row_factory(), id_column: row_id} for row_id in range(num_rows)]
        rows += self.choices(rows, k=num_rows // 8)
        self.shuffle(rows)
        return rows


def make_edge_case_tables(seed):
    """Generate all input tables, keyed by table name."""
    generator = EdgeCaseGenerator(seed)
    numbered_skills = [f"skill{number:02d}" for number in range(24)]
    term_lists = {
        "skills_long": [
            "Java",
            "javascript",
            "",
            "ai",
            "training",
            "JAVA",
            "c++",
            "sql",
            "remote",
            "r c",
            *numbered_skills,
        ],
        "skills_short": ["training", "sql", "java", "position", *numbered_skills],
        "cities": ["Arad", "IAȘI", "Iași", "București"],
    }
    entries = [
        {"list_name": name, "term": term}
        for name, terms in term_lists.items()
        for term in terms
    ]
    return {
        "captures": generator.log("capture_id", generator.capture, 1800),
        "crawl_runs": [
            {
                "cif": generator.choice([*CIFS, "7"]),
                "run_ts": generator.time(),
                "completed_at": generator.time(),
            }
            for _ in range(120)
        ],
        "targets": [generator.target(cif) for cif in [*CIFS[:-1], "424242"]],
        "raw_postings": generator.log("posting_id", generator.posting, 600),
        "jobs": list(
            {job["url"]: job for job in (generator.job() for _ in range(150))}.values()
        ),
        "companies": [
            generator.stored_company(cif)
            for cif in [*CIFS[:6], *map(str, range(60, 100))]
        ],
        "probes": generator.log("probe_id", generator.probe, 500),
        "job_updates": generator.log("update_id", generator.update, 150),
        "company_docs": generator.log(
            "submission_id",
            lambda: {
                "sent_at": generator.time(),
                "doc": generator.json(generator.company()),
            },
            150,
        ),
        "snapshot_files": [
            {
                "cif": cif,
                "saved_at": generator.time(),
                "file_text": generator.json(generator.snapshot(cif)),
            }
            for cif in [*CIFS[::2], *map(str, range(500, 530))]
        ],
        "job_files": [generator.job_file(file_index) for file_index in range(120)],
        "vocabulary": [
            {**entry, "entry_id": entry_id} for entry_id, entry in enumerate(entries)
        ][::-1],
    }
