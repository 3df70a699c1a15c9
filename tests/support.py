"""Test helpers for building small input folders and comparing results."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from jobmill.schemas import TABLE_SCHEMAS
from jobmill.session import apply_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def day(day_of_month, **offset):
    """Return 06:00 UTC on the given day of January 2026, plus an optional offset."""
    return datetime(2026, 1, 1, 6, tzinfo=UTC) + timedelta(
        days=day_of_month - 1, **offset
    )


def write_rows(path, table_name, rows):
    """Write rows to a Parquet file using an input table's schema; missing columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(folder, **tables):
    """Write all input tables to a folder and return its path; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


class FolderTables(dict):
    """Lazily load and cache the tables of an input folder as lists of dictionaries."""

    def __init__(self, folder):
        super().__init__()
        self.folder = str(folder)

    def __missing__(self, name):
        self[name] = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return self[name]


def collect_rows(df):
    """Collect a DataFrame as a list of dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted((name, _normalize_value(field)) for name, field in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return (
            value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        ).isoformat()
    return float(f"{value:.9g}") if isinstance(value, float) else value


def assert_same_rows(actual, expected):
    """Assert that two collections contain the same rows, ignoring order but counting duplicates."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows.elements(), key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"
        )


def frame(spark, table_name, *rows):
    """Create a DataFrame from rows using an input table's schema; missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        TABLE_SCHEMAS[table_name],
    )


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    input_df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    ).coalesce(1)
    result_df = input_df.select("position", column_fn(col("value")).alias("result"))
    return [
        row["result"]
        for row in sorted(collect_rows(result_df), key=lambda row: row["position"])
    ]


def assert_column_results(spark, column_fn, cases, data_type="string"):
    """Check a column function against (input, expected) pairs."""
    values = [value for value, _ in cases]
    assert (
        list(zip(values, evaluate(spark, column_fn, values, data_type), strict=True))
        == cases
    )


def make_captures(*responses):
    """Build captures from (kind, url, body[, overrides]) tuples, defaulting to HTTP 200 and a single run."""
    defaults = {
        "cif": "100001",
        "run_ts": day(2),
        "attempt": 1,
        "http_status": 200,
        "fetched_at": day(2),
    }
    return [
        {
            **defaults,
            "capture_id": capture_id,
            "kind": kind,
            "url": url,
            "body": body if isinstance(body, str | None) else json.dumps(body),
            **dict(*overrides),
        }
        for capture_id, (kind, url, body, *overrides) in enumerate(responses)
    ]


def probe(probe_id, url, status, body, method="GET"):
    """Build a link-check row for the ``probes`` table."""
    request_fields = {
        "probe_id": probe_id,
        "probed_at": day(2),
        "url": url,
        "http_method": method,
    }
    return {**request_fields, "http_status": status, "body": body, "error": "timeout"}


def read_json_lines(*folders):
    """Read the JSON Lines documents in published folders without using Spark."""
    files = (file for folder in folders for file in Path(folder).rglob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name) for name in values}
    apply_settings(spark, values)
    try:
        yield
    finally:
        apply_settings(spark, previous)


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan, which is final once the DataFrame has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def find_operators(plan, name):
    """Return the descriptions of all operators with the given name in a formatted plan."""
    return re.findall(rf"^\(\d+\) {name}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL)
