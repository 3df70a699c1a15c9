"""Tests for the individual store integrity rules. All companies and URLs are synthetic."""

from jobmill.plans.audits import audit_store_integrity
from tests.support import write_tables

# Each case pairs field overrides for a valid company with the space-separated rules they violate.
CHANGES = [
    (
        {
            "website": ["https://a.example", None],
            "career": [],
            "scraper_file": "http://a/",
            "status": "radiat",
        },
        "",
    ),
    ({"last_scraped": "2024-02-29"}, ""),
    ({"id": "12345"}, "id"),
    ({"id": "123456\n"}, "id"),
    ({"id": "١٢٣٤٥٦"}, "id"),
    ({"company": None}, "company_missing"),
    (
        {"company": "", "status": "", "scraper_file": ""},
        "company_missing status scraper_file",
    ),
    ({"company": "ȚESăTURA", "status": "Activ"}, "company_case status"),
    ({"website": ["https://a.example/", "https://b.example/"]}, "website"),
    ({"website": [""], "career": ["https:///jobs"]}, "website career"),
    (
        {"career": ["https://a.example/x\xa0y"], "scraper_file": "HTTPS://a.example"},
        "career scraper_file",
    ),
    *(
        ({"last_scraped": day}, "last_scraped")
        for day in ("", "2025-02-29", "2026-1-05", "2026-01-05\n", "0000-01-01")
    ),
]


def test_reports_each_company_rule_violation(spark, tmp_path):
    companies = [
        {"id": str(100_000 + n), "company": "ACME", **overrides}
        for n, (overrides, _) in enumerate(CHANGES)
    ]
    violations = audit_store_integrity(
        spark, write_tables(tmp_path, companies=companies)
    ).collect()
    expected_rules = zip(
        companies, (rules.split() for _, rules in CHANGES), strict=True
    )
    assert sorted(violations) == sorted(
        ("companies", row["id"], rule)
        for row, rules in expected_rules
        for rule in rules
    )


def test_jobs_and_targets_must_reference_a_stored_company(spark, tmp_path, out):
    company_refs = [
        ("100001", "Acme"),
        ("100001", "ACME "),
        ("100001", ""),
        ("100001 ", "ACME"),
        ("", "X"),
        (None, "X"),
    ]
    folder = write_tables(
        tmp_path / "in",
        companies=[{"id": "100001", "company": "ACME"}],
        jobs=[
            {"url": str(i), "cif": cif, "company": name}
            for i, (cif, name) in enumerate(company_refs)
        ],
        targets=[{"cif": "100001"}, {"cif": "100002"}],
    )
    audit_store_integrity(spark, folder, out.folder)
    assert sorted(out.read("store_violations").collect()) == [
        ("jobs", "1", "company_name"),
        ("jobs", "3", "unknown_company"),
        ("targets", "100002", "not_stored"),
    ]
    assert not out.published_path("jobs") and not out.published_path("companies")
