"""Test JSON parsing at any size against Python's parser. All documents are synthetic, many deliberately malformed."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    posexplode,
    repeat,
    struct,
    to_json,
    when,
)

from jobmill.functions import documents, json_segments
from jobmill.functions.json_values import TaggedText, Variant
from jobmill.plans import audits, employers, extraction, maintenance, sweeps
from jobmill.sources.long_lists import ROOT_PATH, JsonListReader
from tests.bruteforce import expected_rows
from tests.bruteforce import values as v
from tests.support import (
    FolderTables,
    assert_same_rows,
    make_captures,
    day,
    evaluate,
    read_json_lines,
    find_operators,
    collect_rows,
    settings,
    write_tables,
)

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
}
JSON_TYPES[type(None)] = "null"
STRINGS = [
    "",
    "s",
    "kcif",
    "7",
    "null",
    'a"b',
    "\\",
    '\\"',
    "ș😀",
    "[{,",
    "]}",
    '":"',
    "\n",
]
FIELD_NAMES = ["cif", "jobs", "urls", "url", "", "x\\"]


def as_tagged_text(text, reader):
    return TaggedText.read(TaggedText.parse(text), reader)


parametrize_readers = pytest.mark.parametrize("read", [documents.read, as_tagged_text])


def random_json(rng, depth=0):
    """Generate a random JSON string with irregular whitespace, escapes and duplicate keys."""
    kind = rng.choices(
        "{[sv",
        [[6, 3, 0.2, 0.2], [1, 6, 2, 1], [3, 1, 4, 1], [0, 0, 3, 1]][min(depth, 3)],
    )[0]
    if kind in "sv":
        value = rng.choice(
            STRINGS if kind == "s" else [0, -7, 2**63, 1.5, True, False, None]
        )
        return json.dumps(value, ensure_ascii=rng.random() < 0.5)
    parts = [random_json(rng, depth + 1) for _ in range(rng.randrange(7 - depth))]
    if kind == "{":
        parts = [
            json.dumps(rng.choice(FIELD_NAMES)) + rng.choice([":", " \n: "]) + part
            for part in parts
        ]
    return (
        rng.choice(["", " "])
        + kind
        + rng.choice([",", " ,\t"]).join(parts)
        + {"{": "}", "[": "]"}[kind]
    )


def random_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        text = random_json(rng)
        offset = rng.randrange(len(text) + 1)
        corrupted = [
            text[:offset],
            text[:offset] + text[offset + 1 :],
            text[:offset] + rng.choice(',:"]') + text[offset:],
        ]
        yield rng.choice([text] * 5 + corrupted)


def test_only_strictly_valid_json_is_parsed(spark):
    valid = ['{"a":1}', " [1] \n", "null", '{"a":1,"a":2}']
    malformed = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}]',
        "1,2",
        "{'a':1}",
        '{"a":NaN}',
        "<html>",
        "",
        None,
    ]
    malformed += ['["a":1]', '{"a":"b":1}', '{"a","b"}', "[1,]", "01", '"\t"', '"\\x"']
    parsed = evaluate(
        spark, lambda value: to_json(Variant.parse(value)), valid + malformed
    )
    assert parsed == ['{"a":1}', "[1]", "null", '{"a":2}', *[None] * len(malformed)]
    for read in (documents.read, as_tagged_text):
        exists = evaluate(
            spark,
            lambda value, read=read: read(value, documents.exists),
            valid + malformed,
        )
        assert exists == [True] * len(valid) + [False] * len(malformed)


@parametrize_readers
@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (documents.string, ["7", None, None, None, None, None, None]),
        (documents.integer, [None, 7, None, None, None, None, None]),
        (documents.identifier, ["7", "7", None, None, None, None, None]),
        (documents.boolean, [None, None, None, True, None, None, None]),
        (documents.strings, [None, None, None, None, None, ["a", None], None]),
        (documents.is_object, [False, False, False, False, False, False, True]),
        (
            documents.type_of,
            ["string", "number", "number", "boolean", "null", "array", "object"],
        ),
    ],
)
def test_json_values_are_not_coerced(spark, read, reader, expected):
    values = ['"7"', "7", "7.0", "true", "null", '["a", 7]', "{}"]
    assert evaluate(spark, lambda value: read(value, reader), values) == expected


@parametrize_readers
def test_random_documents_match_python_parser(spark, read):
    def extract_fields(document):
        return struct(
            documents.type_of(document).alias("type"),
            documents.member_types(document).alias("members"),
            documents.object_text(document).alias("text"),
            documents.strings(document, "$.urls").alias("urls"),
            documents.string(document, "$.jobs[1].url").alias("deep"),
            documents.each(document, "$.jobs", documents.integer).alias("numbers"),
        )

    texts = list(random_texts(1, 1500))
    for text, actual in zip(
        texts,
        evaluate(spark, lambda value: read(value, extract_fields), texts),
        strict=True,
    ):
        value = v.load(text)
        root, urls, jobs = (
            v.get(value, kind=dict),
            v.get(value, "urls", kind=list),
            v.get(value, "jobs", kind=list),
        )
        assert {**actual, "text": actual["text"] and json.loads(actual["text"])} == {
            "type": JSON_TYPES.get(type(value)),
            "members": (
                None
                if root is None
                else sorted((name, JSON_TYPES[type(root[name])]) for name in root)
            ),
            "text": root,
            "urls": urls and list(map(v.get, urls)),
            "deep": v.get(value, "jobs", 1, "url"),
            "numbers": jobs
            and [None if job == 2**63 else v.get(job, kind=int) for job in jobs],
        }, text


def test_parses_oversized_keys_numbers_and_strings(spark):
    def read_padded_document(size):
        prefix = (
            when(size == 1001, '{"a": 1')
            .when(size == 50_001, '{"')
            .otherwise('{"a": "')
        )
        suffix = when(size == 1001, "").when(size == 50_001, '": 0').otherwise('"')
        text = concat(prefix, repeat(lit("1"), size), suffix, lit(', "b": 7}'))
        return documents.read(
            text,
            lambda doc: array(
                length(documents.string(doc, "$.a")), documents.integer(doc, "$.b")
            ),
        )

    sizes = [1001, 50_001, 25_000_000, 135_000_000]
    assert evaluate(spark, read_padded_document, sizes, "int") == [
        [None, 7],
        [None, 7],
        [sizes[2], 7],
        [sizes[3], 7],
    ]


@pytest.fixture(scope="module")
def oversized(tmp_path_factory):
    """Return tables with a complete and a truncated document of each kind, each containing a 25 MB string."""
    long_string = "x" * 25_000_000
    record = {"cui": 7, "name": "Țesătura", "address": "Arad", "logo": long_string}
    bodies = {
        "ats_search": {
            "requisitionList": [{"jobId": 1, "column": ["Cook", long_string]}],
            "pagingData": {"totalCount": 1},
        },
        "registry_record": {"success": True, "data": record},
        "registry_search": {"data": [record, {"cui": "7"}]},
        "directory": {
            "companies": [
                {"id": "7", "company": "A", "brand": long_string, "status": 1}
            ]
        },
        "job_search": {
            "debug": long_string,
            "response": {"numFound": 1, "docs": [{"url": "a", "title": "Cook"}]},
        },
    }

    def serialize_full_and_truncated(document):
        return enumerate([json.dumps(document), json.dumps(document)[:-1]])

    responses = [
        (kind, f"/{n}", text, {"cif": str(n), "page_no": 1})
        for kind, body in bodies.items()
        for n, text in serialize_full_and_truncated(body)
    ]
    job_file = {"cif": "7", "jobs": [{"url": "a", "notes": long_string}, {"url": "b"}]}
    tables = {
        "captures": make_captures(*responses),
        "targets": [
            {"cif": cif, "brand": "Acme", "api_base": "https://ats.example"}
            for cif in "01"
        ],
        "company_docs": [
            {"submission_id": n, "doc": text}
            for n, text in serialize_full_and_truncated(
                {"id": "7", "company": long_string, "x": 0}
            )
        ],
        "snapshot_files": [
            {"cif": f"9{n}", "file_text": text}
            for n, text in serialize_full_and_truncated({"registry": record})
        ],
        "job_files": [
            {
                "file_path": f"{kind}{n}",
                "kind": kind,
                "saved_at": day(1),
                "file_text": text,
            }
            for kind in ("backup", "url_list")
            for n, text in serialize_full_and_truncated(job_file)
        ],
    }
    return FolderTables(write_tables(tmp_path_factory.mktemp("oversized"), **tables))


@pytest.mark.parametrize(
    "job",
    [
        extraction.parse_requisitions,
        extraction.parse_registry_records,
        extraction.parse_registry_search,
        extraction.flatten_result_pages,
        audits.audit_directory_entries,
        audits.validate_companies,
        employers.read_company_snapshots,
        employers.snapshot_companies,
        maintenance.restore_jobs,
        sweeps.read_url_lists,
    ],
)
def test_parses_oversized_documents_and_rejects_truncated_ones(spark, oversized, job):
    expected = expected_rows(job, oversized)
    assert expected
    assert_same_rows(collect_rows(job(spark, oversized.folder)), expected)


def test_record_exceeding_variant_limits_is_saved_intact_and_stays_usable(
    spark, tmp_path, out
):
    record = {"cui": 7, "name": "Acme", "address": "Arad", "n" * 60_000: [1]}
    captures = make_captures(
        ("registry_record", "/100001", {"data": record}),
        ("directory", "", {"companies": [record]}),
    )
    folder = write_tables(
        tmp_path / "in", captures=captures, targets=[{"cif": "100001", "brand": "Acme"}]
    )

    snapshots_df = employers.snapshot_companies(spark, folder, out.folder)
    assert snapshots_df.select("address", "in_directory").first() == ("Arad", True)
    (snapshot,) = read_json_lines(out.current_path("snapshots"))
    assert [json.loads(text) for text in snapshot["oversized"].values()] == [
        record,
        record,
    ]
    cached_df = employers.cache_snapshots(spark, folder, published_dir=out.folder)
    assert cached_df.select("usable", "cui").first() == (True, 7)


def expected_lists(texts):
    """Return the expected file rows (named by index) and their string entries, using Python's parser."""
    files, entries = [], []
    for name, value in enumerate(map(v.load, texts)):
        members = {f"$.{key}": v.get(value, key, kind=list) for key in ("jobs", "urls")}
        lists_by_path = {ROOT_PATH: v.get(value, kind=list), **members}
        path = next(
            (path for path, items in lists_by_path.items() if items is not None), None
        )
        flags = {
            "is_json": value is not v.INVALID,
            "is_object": isinstance(value, dict),
        }
        files.append(
            {"name": name, **flags, "cif": v.get(value, "cif"), "list_path": path}
        )
        entries += [
            {**files[-1], "pos": pos, "entry": v.get(entry)}
            for pos, entry in enumerate(lists_by_path.get(path, []))
        ]
    return files, entries


@pytest.mark.parametrize(
    ("whole_bytes", "chunk_bytes"), [(0, 1), (0, 7), (60, 50), (10**6, 1)]
)
def test_list_parsing_is_independent_of_chunk_boundaries(
    spark, whole_bytes, chunk_bytes
):
    texts = [
        None,
        "",
        "[1,2] [3,4]",
        '[1,2],"x":[3,4]',
        "[1,,2]",
        '{"jobs":[1,2,]}',
        *random_texts(2, 400),
    ]
    expected_files, expected_entries = expected_lists(texts)
    reader = JsonListReader(
        [ROOT_PATH, "$.jobs", "$.urls"],
        documents.string,
        ["cif"],
        whole_bytes,
        chunk_bytes,
    )
    parsed = reader.read(
        spark.createDataFrame(enumerate(texts), "name int, file_text string")
    )
    assert_same_rows(collect_rows(parsed.files.drop("file")), expected_files)
    assert_same_rows(collect_rows(parsed.entries().drop("file")), expected_entries)


def test_single_file_is_split_into_small_segments_across_partitions(spark):
    text = json.dumps({"cif": "1", "jobs": [{"url": f'"{n}",'} for n in range(20_000)]})
    chunks_df = spark.createDataFrame(
        [(0, 2, text)], "file long, list_depth int, text string"
    ).select(
        "file",
        "list_depth",
        posexplode(json_segments.split_into_chunks(col("text"), 4096)).alias(
            "chunk_no", "chunk"
        ),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        segments = (
            json_segments.build_segments(chunks_df, "seal")
            .selectExpr("spark_partition_id()", "length(text)")
            .collect()
        )
    assert max(size for _, size in segments) < 4200
    assert (
        max(Counter(partition_id for partition_id, _ in segments).values())
        < len(segments) / 3
    )


@pytest.mark.parametrize(
    ("job", "kind"),
    [(maintenance.restore_jobs, "backup"), (sweeps.check_url_lists, "url_list")],
)
def test_file_is_scanned_once_and_split_before_any_shuffle_join_or_udf(
    spark, tmp_path, written_plans, job, kind
):
    text = json.dumps(
        {
            "cif": "1",
            "jobs": [{"url": str(n), "title": "x" * 1000} for n in range(3000)],
        }
    )
    folder = write_tables(
        tmp_path,
        job_files=[
            {"file_path": "a", "kind": kind, "saved_at": day(1), "file_text": text}
        ],
    )
    job(spark, folder).write.parquet(str(tmp_path / "result"))

    (scan_plan,) = (plan for plan in written_plans if "file_text#" in plan)
    assert len(find_operators(scan_plan, "Scan")) == 1 and not any(
        operator in scan_plan for operator in ("Exchange", "Join", "Python")
    )
    assert any("ArrowEvalPython" in plan for plan in written_plans)
