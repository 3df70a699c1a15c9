"""Parsing and filtering of captures, the HTTP responses logged by the crawler.

Response bodies account for nearly all of the data, so they are never shuffled: each capture kind has a *reader*
that parses the body into typed content in the scan stage.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, when

from jobmill.functions.core import with_column_evaluated_once
from jobmill.functions.times import in_date_range
from jobmill.schemas import RUN_KEY

BodyReader = Callable[[Column], Column]


def request_succeeded() -> Column:
    """Return whether the response has a 2xx status."""
    return col("http_status").between(200, 299)


def request_failed() -> Column:
    """Return whether the request received no response."""
    return col("http_status") == 0


def transport_failure_reason() -> Column:
    """Return ``request`` if there was no response, ``http`` for a non-2xx status, and null otherwise."""
    return when(request_failed(), "request").when(~request_succeeded(), "http")


def get_distinct_runs(df: DataFrame) -> DataFrame:
    """Return the distinct run keys in a DataFrame of captures, postings or markers."""
    return df.select(*RUN_KEY).distinct()


@lru_cache(maxsize=64)
def applied_reader(
    spark: SparkSession, reader: BodyReader, column: str = "body"
) -> Column:
    """Return a reader's column expression.

    Building it takes thousands of calls, so it is cached per session rather than rebuilt for every batch.
    """
    return reader(col(column))


def digest(captures: DataFrame, readers: Mapping[str, BodyReader]) -> DataFrame:
    """Replace ``body`` with one column per capture kind, holding the output of that kind's reader.

    Each kind is filtered into its own union branch, so rows are parsed only by their own reader, and the bodies
    of kinds without a reader are never read. Jobs that need several kinds stage this result once. Every parser
    accepts it in place of the raw captures.
    """
    kind_col = col("kind")
    content_by_kind = {
        kind: applied_reader(captures.sparkSession, reader)
        for kind, reader in readers.items()
    }
    parsed_branches = (
        captures.filter(kind_col == kind).withColumn(kind, content)
        for kind, content in content_by_kind.items()
    )
    unparsed_branch = captures.filter(~kind_col.isin(*readers) | kind_col.isNull())
    branches = (branch.drop("body") for branch in (*parsed_branches, unparsed_branch))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), branches
    )


def read_captures_by_kind(
    captures: DataFrame, kind: str, reader: BodyReader
) -> DataFrame:
    """Return the captures of one kind, including duplicates, with ``body`` replaced by parsed ``content``."""
    filtered_captures = captures.filter(col("kind") == kind)
    if kind in captures.columns:
        return filtered_captures.withColumnRenamed(kind, "content")
    return with_column_evaluated_once(
        filtered_captures, "content", applied_reader(captures.sparkSession, reader)
    ).drop("body")


def filter_by_period(
    captures: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter captures to runs in an inclusive UTC date range, pruning ``run_day`` partitions if present."""
    if "run_day" in captures.columns:
        captures = (
            captures.filter(col("run_day") >= start_date) if start_date else captures
        )
        captures = captures.filter(col("run_day") <= end_date) if end_date else captures
    return captures.filter(in_date_range(col("run_ts"), start_date, end_date))


def filter_by_time_ranges(
    captures: DataFrame, time_ranges: Sequence[tuple[date, int, int]]
) -> DataFrame:
    """Filter captures to runs in any ``(day, start, end)`` range, with inclusive bounds in epoch microseconds."""
    if "run_day" in captures.columns:
        captures = captures.filter(
            col("run_day").isin([day for day, _, _ in time_ranges])
        )
    predicates = [
        col("run_ts").between(*(timestamp_micros(lit(bound)) for bound in bounds))
        for _, *bounds in time_ranges
    ]
    # Combine pairwise into a balanced OR tree, so a large backlog does not nest too deeply for the planner.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return captures.filter(predicates[0] if predicates else lit(False))
