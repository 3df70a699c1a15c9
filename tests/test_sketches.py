"""Test that sketch estimates stay within their error bounds of the exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from jobmill.operators import sketches
from jobmill.operators.url_filter import build_url_filter, query_url_filter
from jobmill.plans import matching, reports
from tests.bruteforce import postings
from tests.bruteforce import values as v


@pytest.fixture(params=["odd", "large_sample", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts(spark, tables):
    daily_postings = v.group_by(
        [{**row, "day": row["run_ts"].date()} for row in tables["raw_postings"]],
        "source_rank day",
    )
    actual = reports.approx_distinct_postings(spark, tables.folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(daily_postings)
    for rank, day, *estimates in actual:
        trailing_week = [
            row
            for (r, d), rows in daily_postings.items()
            if r == rank and 0 <= (day - d).days < 7
            for row in rows
        ]
        exact_counts = [
            len(v.group_by(rows, key))
            for rows, key in (
                (daily_postings[rank, day], "url"),
                (trailing_week, "url"),
                (trailing_week, "cif"),
            )
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_salary_quantiles(spark, tables):
    salaries_by_group = defaultdict(list)
    for posting in postings.postings(tables):
        if salary := v.parse_salary(posting["description"]):
            low, high, currency = re.split("[- ]", salary.replace("LEI", "RON"))
            for workmode in (
                v.workmode_from_text(posting["workmode"]) or "unknown",
                "all",
            ):
                salaries_by_group[currency, workmode].append((int(low) + int(high)) / 2)

    actual = reports.approx_salary_quantiles(spark, tables.folder).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, len(values)) for group, values in salaries_by_group.items()
    )
    for row in actual:
        sorted_salaries = sorted(salaries_by_group[row[:2]])
        tolerance = 0.01 * row.postings + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(sorted_salaries, row[name]) + 1
            max_rank = bisect_right(sorted_salaries, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.postings
                <= max_rank + tolerance
            )


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        title for title, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for title, estimate in estimates.items():
        assert (
            exact_counts[title] >= 0.004 * total
            and abs(estimate - exact_counts[title]) <= 0.001 * total
        )


def test_frequent_titles(spark, tables):
    assert_frequency_estimates(
        dict(reports.frequent_titles(spark, tables.folder).collect()),
        postings.count_titles(tables),
    )


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    title = (
        when(bucket < 50, "just frequent")
        .when(bucket < 89, "just rare")
        .when(bucket < 3400, "hot")
    )
    postings_df = spark.range(500_000).select(
        col("id").alias("posting_id"), title.otherwise(F.hex("id")).alias("title")
    )
    expected = {"just frequent": 2500, "hot": 165_550}
    assert dict(sketches.find_frequent_titles(postings_df).collect()) == pytest.approx(
        expected, abs=500
    )


def test_url_filter_has_no_false_negatives(spark, tables):
    stored_urls, queried_urls = (
        {row["url"] for row in tables[name]} for name in ("jobs", "raw_postings")
    )
    results = matching.known_url_filter(spark, tables.folder).collect()
    positives = {url for url, maybe_stored in results if maybe_stored}
    assert sorted(url for url, _ in results) == sorted(queried_urls)
    assert (
        stored_urls & queried_urls <= positives
        and len(positives - stored_urls) <= 0.01 * len(queried_urls - stored_urls) + 5
    )


def test_full_url_filter_is_compact_with_low_false_positive_rate(spark, out):
    def make_urls(start, end):
        return spark.range(start, end).select(
            concat(lit("https://jobs.example/"), "id").alias("url")
        )

    url_count = 300_000
    url_filter = out.publish("filter", build_url_filter(make_urls(0, url_count)))
    assert (
        sum(file.stat().st_size for file in Path(out.current_path("filter")).iterdir())
        <= 3.5 * url_count
    )
    assert (
        query_url_filter(url_filter, make_urls(0, url_count))
        .filter("maybe_stored")
        .count()
        == url_count
    )
    assert (
        query_url_filter(url_filter, make_urls(url_count, 2 * url_count))
        .filter("maybe_stored")
        .count()
        <= 0.003 * url_count
    )
