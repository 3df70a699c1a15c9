"""Brute-force reference implementations for registry lookups, snapshots and the company table."""

from collections import Counter
from datetime import UTC

from tests.bruteforce import values as v
from tests.bruteforce.pages import RUN_KEY, captures, targets

TEXT_FIELDS = {
    "id": "id",
    "company": "company",
    "brand": "brand",
    "group": "group_name",
    "status": "status",
    "lastScraped": "last_scraped",
    "scraperFile": "scraper_file",
}
LIST_FIELDS = ("location", "website", "career")


def extract_identity(record):
    return {
        "cui": v.get(record, "cui", kind=int),
        "name": v.get(record, "name"),
        "inactive": v.get(record, "inactive", kind=bool),
    }


def attempt_failure(capture):
    body = v.load(capture["body"])
    if not v.ok(capture):
        return "http" if capture["http_status"] else "request"
    if not isinstance(body, dict):
        return "json"
    return "refused" if body.get("success") is False else None


def parse_lookups(tables):
    lookups = [
        {**c, "requested_id": c["url"].split("/")[-1]}
        for c in captures(tables, "registry_record", only_ok=False)
    ]
    for group in v.group_by(lookups, f"{RUN_KEY} requested_id").values():
        attempts = sorted(group, key=v.make_key_func("attempt capture_id"))[:3]
        final_attempt = next(
            (capture for capture in attempts if not attempt_failure(capture)),
            attempts[-1],
        )
        failure = attempt_failure(final_attempt)
        record = (
            None if failure else v.get(v.load(final_attempt["body"]), "data", kind=dict)
        )
        yield {
            **v.pick(final_attempt, f"{RUN_KEY} requested_id"),
            "outcome": "failed" if failure else "empty" if record is None else "found",
            "attempts": attempts.index(final_attempt) + 1,
            "failure": failure,
            **extract_identity(record),
            "record": record,
        }


def without(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def parse_registry_records(tables):
    return without(parse_lookups(tables), "record")


def parse_registry_search(tables):
    for capture in captures(tables, "registry_search"):
        for pos, entry in enumerate(
            v.get(v.load(capture["body"]), "data", kind=list) or []
        ):
            candidate = {
                **v.pick(extract_identity(entry), "cui name"),
                "status_label": v.get(entry, "statusLabel"),
            }
            yield {**v.pick(capture, f"capture_id {RUN_KEY}"), "pos": pos, **candidate}


def choose_candidate(search, candidates, brand):
    if not v.ok(search) or not isinstance(v.load(search["body"]), dict):
        return {"error": "search_failed"}
    if not candidates:
        return {"error": "no_candidates"}
    active = [c for c in candidates if c["status_label"] == "Funcțiune"]
    names = [(c, c["name"].upper()) for c in active if c["name"]]
    matching = [
        c for c, name in names if name.startswith(f"{brand} ") or f" {brand} " in name
    ]
    best_match = next(iter(matching + active), {"cui": None})
    return (
        {**v.pick(best_match, "cui name"), "name_matches": bool(matching)}
        if best_match["cui"]
        else {"error": "no_active"}
    )


def best_brand_match(tables):
    targets_by_cif = targets(tables)
    candidates = v.group_by(parse_registry_search(tables), "capture_id")
    for search in v.last_by_key(
        captures(tables, "registry_search", only_ok=False), RUN_KEY, "capture_id"
    ).values():
        if target := targets_by_cif.get(search["cif"]):
            best_match = choose_candidate(
                search, candidates.get(search["capture_id"]), target["brand"].upper()
            )
            yield {
                **v.pick(search, RUN_KEY),
                **dict.fromkeys(["cui", "name", "name_matches", "error"]),
                **best_match,
            }


def snapshots(tables):
    for file in tables["snapshot_files"]:
        document = v.load(file["file_text"])
        fields = extract_identity(v.get(document, "registry", kind=dict))
        if fields["cui"] and fields["name"]:
            yield {
                **v.pick(file, "cif saved_at"),
                "validated_at": v.instant(v.get(document, "validatedAt")),
                **fields,
                "summary_cif": v.get(document, "summary", "cif") or None,
                "document": document,
            }


def read_company_snapshots(tables):
    return without(snapshots(tables), "document", "saved_at")


def choose_record(run, snapshot, records, match):
    if snapshot and snapshot["summary_cif"]:
        return "cache", snapshot["document"]["registry"], None
    if (*run, run[0]) in records:
        return "tax_id", records[*run, run[0]], None
    if snapshot:
        return "fallback", snapshot["document"]["registry"], None
    if match["error"]:
        return None, None, match["error"]
    key = (*run, str(match["cui"]))
    return (
        ("brand", records[key], None)
        if key in records
        else (None, None, "lookup_failed")
    )


def resolve_runs(tables):
    targets_by_cif = targets(tables)
    snapshots_by_cif = {row["cif"]: row for row in snapshots(tables)}
    records = {
        v.make_key_func(f"{RUN_KEY} requested_id")(row): row["record"]
        for row in parse_lookups(tables)
        if not row["failure"]
    }
    matches = v.first(best_brand_match(tables), RUN_KEY, RUN_KEY)
    for run in (
        run
        for run in v.group_by(tables["captures"], RUN_KEY)
        if run[0] in targets_by_cif
    ):
        resolved_by, record, error = choose_record(
            run,
            snapshots_by_cif.get(run[0]),
            records,
            matches.get(run, {"error": "search_failed"}),
        )
        cui, name, inactive = extract_identity(record).values()
        error = error or (
            "no_data"
            if record is None
            else "no_name" if not name else "no_cui" if not cui else None
        )
        resolved = {
            "resolved_by": resolved_by,
            "resolved_cif": str(cui),
            "company": v.upper(name),
            "active": not inactive,
        }
        outcome = dict.fromkeys(resolved) if error else resolved
        yield {
            "cif": run[0],
            "run_ts": run[1],
            **outcome,
            "error": error,
            "record": record,
        }


def resolve_companies(tables):
    return without(resolve_runs(tables), "record")


def get_resolved_runs(tables):
    return [run for run in resolve_runs(tables) if not run["error"]]


def audit(document):
    if not isinstance(document, dict):
        return {"valid": False, "errors": ["not_object"], "extra_fields": []}
    schema = {**dict.fromkeys(TEXT_FIELDS, str), **dict.fromkeys(LIST_FIELDS, list)}
    errors = [
        f"required:{name}"
        for name in ("id", "company")
        if document.get(name) in (None, "")
    ]
    errors += [
        f"type:{name}"
        for name, field_type in schema.items()
        if not isinstance(document.get(name), field_type | None)
    ]
    if document.get("status") not in (None, "activ", "suspendat", "inactiv", "radiat"):
        errors.append("enum:status")
    return {
        "valid": not errors,
        "errors": sorted(errors),
        "extra_fields": sorted(document.keys() - schema.keys()),
    }


def validate_companies(tables):
    submissions = v.distinct(tables["company_docs"], "submission_id")
    return [
        {"submission_id": row["submission_id"], **audit(v.load(row["doc"]))}
        for row in submissions
    ]


def audit_directory_entries(tables):
    for capture in v.last_by_key(
        captures(tables, "directory", only_ok=False), RUN_KEY, "capture_id"
    ).values():
        body = v.get(v.load(capture["body"]), kind=dict) if v.ok(capture) else None
        entry = v.get(body, "companies", 0, kind=dict)
        findings = {"company": v.get(entry, "company"), **audit(entry)}
        outcome = "failed" if body is None else "none" if entry is None else "found"
        yield {
            **v.pick(capture, RUN_KEY),
            "outcome": outcome,
            **(dict.fromkeys(findings) if entry is None else findings),
        }


def get_latest_checks(tables):
    runs_in_directory = {
        v.make_key_func(RUN_KEY)(row)
        for row in audit_directory_entries(tables)
        if row["outcome"] == "found"
    }
    latest = v.last_by_key(get_resolved_runs(tables), "cif", "run_ts")
    return {
        cif: {**run, "in_directory": v.make_key_func(RUN_KEY)(run) in runs_in_directory}
        for cif, run in latest.items()
    }


def check_employers(tables):
    checks = get_latest_checks(tables)
    job_counts = Counter(job["cif"] for job in tables["jobs"])
    for cif in targets(tables):
        if run := checks.get(cif):
            existing_count = job_counts[run["resolved_cif"]]
            yield {
                **v.pick(run, f"{RUN_KEY} resolved_cif company in_directory"),
                "status": "active" if run["active"] else "inactive",
                "existing_jobs": existing_count,
                "deleted_jobs": 0 if run["active"] else existing_count,
            }
        else:
            null_fields = dict.fromkeys(
                ["run_ts", "resolved_cif", "company", "existing_jobs", "in_directory"]
            )
            yield {"cif": cif, "status": "unresolved", "deleted_jobs": 0, **null_fields}


def snapshot_companies(tables):
    targets_by_cif = targets(tables)
    for cif, run in get_latest_checks(tables).items():
        record = run["record"]
        yield {
            **v.pick(run, "cif active in_directory"),
            "validated_at": run["run_ts"],
            "brand": targets_by_cif[cif]["brand"],
            "company": record["name"],
            "summary_cif": run["resolved_cif"],
            "inactive_since": v.get(record, "inactiveSince") or None,
            "reactivated_since": v.get(record, "reactivatedSince") or None,
            "address": v.get(record, "address") or None,
            "registration_number": v.get(record, "registrationNumber") or None,
            "caen_code": v.get(record, "caenCode") or None,
            "vat_registered": record.get("vatRegistered") is True,
            "efactura_registered": record.get("eFacturaRegistered") is True,
        }


def cache_snapshots(tables):
    columns = "validated_at cui name inactive summary_cif".split()
    checks = get_latest_checks(tables)
    usable_snapshots = {row["cif"]: row for row in snapshots(tables)}
    for cif, run in checks.items():
        fields = {
            "validated_at": run["run_ts"],
            **extract_identity(run["record"]),
            "summary_cif": run["resolved_cif"],
        }
        yield {
            "cif": cif,
            "saved_at": run["run_ts"],
            "refreshed": True,
            "usable": True,
            **fields,
        }
    for file in (
        file for file in tables["snapshot_files"] if file["cif"] not in checks
    ):
        fields = {
            name: usable_snapshots.get(file["cif"], {}).get(name) for name in columns
        }
        yield {
            **v.pick(file, "cif saved_at"),
            "refreshed": False,
            "usable": file["cif"] in usable_snapshots,
            **fields,
        }


def refresh_companies(tables):
    targets_by_cif = targets(tables)
    companies = {row["id"]: row for row in tables["companies"]}
    for run in sorted(
        sorted(get_resolved_runs(tables), key=v.make_key_func("cif"), reverse=True),
        key=v.make_key_func("run_ts"),
    ):
        target = targets_by_cif[run["cif"]]
        list_fields = zip(
            LIST_FIELDS,
            v.make_key_func("default_location website career_url")(target),
            strict=True,
        )
        companies[run["resolved_cif"]] = {
            "id": run["resolved_cif"],
            "company": run["company"],
            **v.pick(target, "brand scraper_file"),
            "group_name": None,
            "status": "activ" if run["active"] else "inactiv",
            **{name: [value] if value else None for name, value in list_fields},
            "last_scraped": run["run_ts"].astimezone(UTC).strftime("%Y-%m-%d"),
        }
    return companies.values()


def to_company_row(document):
    list_fields = {name: v.get(document, name, kind=list) for name in LIST_FIELDS}
    return {
        **{column: v.get(document, field) for field, column in TEXT_FIELDS.items()},
        **{
            name: items and [item for item in items if isinstance(item, str)]
            for name, items in list_fields.items()
        },
    }


def upsert_companies(tables):
    companies = {row["id"]: row for row in tables["companies"]}
    for submission in sorted(
        tables["company_docs"], key=v.make_key_func("sent_at submission_id")
    ):
        document = v.load(submission["doc"])
        if audit(document)["valid"]:
            companies[document["id"]] = to_company_row(document)
    return companies.values()


def restore_companies(tables):
    companies = {row["id"]: {**row, "restored": False} for row in tables["companies"]}
    for snapshot in sorted(
        sorted(snapshots(tables), key=v.make_key_func("cif")),
        key=v.make_key_func("saved_at"),
        reverse=True,
    ):
        restored_row = {
            **to_company_row(v.get(snapshot["document"], "directory", kind=dict)),
            "id": str(snapshot["cui"]),
            "company": snapshot["name"].upper(),
            "status": "inactiv" if snapshot["inactive"] else "activ",
            "brand": v.get(snapshot["document"], "brand"),
            "restored": True,
        }
        companies.setdefault(restored_row["id"], restored_row)
    return companies.values()


def stale_snapshots(tables):
    tax_id_lookups = [
        row
        for row in parse_lookups(tables)
        if row["requested_id"] == row["cif"] and row["name"] and row["cui"]
    ]
    latest = v.last_by_key(tax_id_lookups, "cif", "run_ts")
    for snapshot in snapshots(tables):
        if lookup := latest.get(snapshot["cif"]):
            name_changed = snapshot["name"].upper() != lookup["name"].upper()
            changes = {
                "id_changed": snapshot["cui"] != lookup["cui"],
                "name_changed": name_changed,
            }
            was_active = not snapshot["inactive"]
            is_active = not lookup["inactive"]
            if any(changes.values()) or was_active != is_active:
                yield {
                    "cif": snapshot["cif"],
                    "checked_at": lookup["run_ts"],
                    **changes,
                    "was_active": was_active,
                    "is_active": is_active,
                }
