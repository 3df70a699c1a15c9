"""Parsers for applicant tracking systems (ATS): JSON search responses and the rendered text of job detail pages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from jobmill.functions import documents
from jobmill.functions.core import let
from jobmill.functions.json_values import Json
from jobmill.functions.salary import advertised_salary
from jobmill.functions.tags import find_mentioned_terms, requirement_tags
from jobmill.functions.text import contains_any, is_non_empty
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.schemas import RUN_KEY
from jobmill.sources.captures import (
    BodyReader,
    read_captures_by_kind,
    request_failed,
    request_succeeded,
)

# A posting's URL is the ATS base URL followed by this path and the job ID.
DETAIL_PATH = "/careersection/external/jobdetail.ftl?job="
MISSING_JOB_ID = "undefined"

# Case-sensitive substrings that mark a posting as withdrawn, matched anywhere on the page.
EXPIRY_MARKERS = ("no longer available", "404")


def _parse_requisition(entry: Json) -> Column:
    return struct(
        documents.identifier(entry, "$.jobId").alias("job_id"),
        documents.string(entry, "$.contestNo").alias("uid"),
        documents.string(entry, "$.column[0]").alias("title"),
        documents.string(entry, "$.column[1]").alias("location_text"),
        documents.string(entry, "$.column[2]").alias("posted_date"),
    )


def read_search(body: Column) -> Column:
    """Parse a search response into its requisitions and declared total count."""
    return documents.read(
        body,
        lambda response: struct(
            documents.exists(response).alias("is_json"),
            documents.each(response, "$.requisitionList", _parse_requisition).alias(
                "requisitions"
            ),
            documents.integer(response, "$.pagingData.totalCount").alias(
                "declared_total"
            ),
        ),
    )


def read_detail(
    body: Column, skills: Sequence[str], markers: Sequence[str] = EXPIRY_MARKERS
) -> Column:
    """Extract the withdrawn flag, skills, requirements and salary from a detail page's text."""
    extracted_fields = let(
        lower(body),
        lambda text: struct(
            requirement_tags(text).alias("requirements"),
            advertised_salary(text).alias("salary"),
        ),
    )
    return struct(
        is_non_empty(body).alias("has_text"),
        coalesce(contains_any(body, markers), lit(False)).alias("withdrawn"),
        find_mentioned_terms(skills, body).alias("skills"),
        extracted_fields.alias("wording"),
    )


def readers(skills: Sequence[str]) -> dict[str, BodyReader]:
    """Return this source's body readers, keyed by capture kind."""
    return {
        "ats_search": read_search,
        "ats_detail": partial(read_detail, skills=skills),
    }


def parse_requisitions(captures: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per requisition in the targets' successful searches. Duplicate captures yield duplicate rows."""
    searches = read_captures_by_kind(captures, "ats_search", read_search).filter(
        request_succeeded()
    )
    entries = skew_join(
        searches, targets.select("cif", "api_base"), ["cif"], "inner"
    ).select(
        "capture_id",
        *RUN_KEY,
        "api_base",
        coalesce("content.declared_total", lit(0)).alias("declared_total"),
        posexplode("content.requisitions").alias("pos", "entry"),
    )
    url = concat(
        "api_base", lit(DETAIL_PATH), coalesce("entry.job_id", lit(MISSING_JOB_ID))
    )
    return entries.select(
        "capture_id", "pos", *RUN_KEY, "entry.*", url.alias("url"), "declared_total"
    )


def find_unparseable_searches(captures: DataFrame) -> DataFrame:
    """Return successful searches that have no parseable requisition list, with a rejection reason."""
    searches = read_captures_by_kind(captures, "ats_search", read_search)
    reason = when(col("content.is_json"), "no_requisition_list").otherwise(
        "invalid_json"
    )
    unparseable = searches.filter(
        request_succeeded() & col("content.requisitions").isNull()
    )
    return unparseable.select(
        "capture_id", *RUN_KEY, "url", reason.alias("reason")
    ).distinct()


def find_untitled_requisitions(requisitions: DataFrame) -> DataFrame:
    """Return requisitions that cannot become postings because they have no title, with a rejection reason."""
    untitled = requisitions.filter(col("title").isNull())
    return untitled.select(
        "capture_id", "pos", *RUN_KEY, "url", lit("no_title").alias("reason")
    ).distinct()


def parse_details(
    captures: DataFrame,
    skills: Sequence[str] = (),
    markers: Sequence[str] = EXPIRY_MARKERS,
) -> DataFrame:
    """Parse the latest capture of each detail page per run.

    ``expired`` is true if the request got no response or the page contains one of ``markers``.
    """
    details = read_captures_by_kind(
        captures, "ats_detail", partial(read_detail, skills=skills, markers=markers)
    ).select(
        *RUN_KEY,
        "url",
        col("capture_id").alias("detail_id"),
        (request_failed() | col("content.withdrawn")).alias("expired"),
        "content.has_text",
        "content.skills",
        "content.wording.*",
    )
    return first_per_key(details, [*RUN_KEY, "url"], [desc("detail_id")])
