"""Parse the public portal's paginated search results, which list an employer's published jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, posexplode, size, struct, when

from jobmill.functions import documents
from jobmill.functions.json_values import Json
from jobmill.functions.text import null_if_empty
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.schemas import RUN_KEY
from jobmill.sources.captures import read_captures_by_kind, request_succeeded


def _parse_job_entry(entry: Json) -> Column:
    title = coalesce(
        null_if_empty(documents.string(entry, "$.job_title")),
        documents.string(entry, "$.title"),
    )
    return struct(documents.string(entry, "$.url").alias("url"), title.alias("title"))


def read_page(body: Column) -> Column:
    """Parse a result page into its jobs and the reported total count."""
    return documents.read(
        body,
        lambda page: struct(
            documents.each(page, "$.response.docs", _parse_job_entry).alias("jobs"),
            documents.integer(page, "$.response.numFound").alias("num_found"),
        ),
    )


def parse_result_pages(captures: DataFrame) -> DataFrame:
    """Return the latest successfully parsed response for each run and page number."""
    responses = read_captures_by_kind(captures, "job_search", read_page).filter(
        request_succeeded() & col("page_no").isNotNull()
    )
    valid_pages = responses.select(
        *RUN_KEY, "page_no", "capture_id", "content.*"
    ).filter(col("jobs").isNotNull())
    return first_per_key(valid_pages, [*RUN_KEY, "page_no"], [desc("capture_id")]).drop(
        "capture_id"
    )


def _summarize_listings(pages: DataFrame) -> DataFrame:
    """Return the runs with a non-empty listing, each with the number of its first empty page, if any."""
    runs = pages.groupBy(*RUN_KEY).agg(
        F.min("page_no").alias("first_page"),
        F.min(when(size("jobs") == 0, col("page_no"))).alias("end_page"),
    )
    return runs.filter(~col("first_page").eqNullSafe(col("end_page"))).drop(
        "first_page"
    )


def _explode_listed_jobs(pages: DataFrame, listings: DataFrame) -> DataFrame:
    is_before_end_page = col("end_page").isNull() | (col("page_no") < col("end_page"))
    entries = (
        skew_join(pages, listings, RUN_KEY, "inner")
        .filter(is_before_end_page)
        .select(
            *RUN_KEY, "page_no", posexplode("jobs").alias("pos", "job"), "num_found"
        )
    )
    return entries.select(*RUN_KEY, "page_no", "pos", "job.*", "num_found")


def flatten_result_pages(pages: DataFrame) -> DataFrame:
    """Return one row per listed job. A run's listing ends at its first empty page."""
    return _explode_listed_jobs(pages, _summarize_listings(pages))


def get_latest_listings(pages: DataFrame) -> DataFrame:
    """Return each employer's latest run with a non-empty listing."""
    return first_per_key(_summarize_listings(pages), ["cif"], [desc("run_ts")])


def get_published_jobs(pages: DataFrame) -> DataFrame:
    """Return the jobs in each employer's latest listing, deduplicated by URL and keeping the first entry's title."""
    jobs_with_url = _explode_listed_jobs(pages, get_latest_listings(pages)).filter(
        col("url") != ""
    )
    return first_per_key(jobs_with_url, ["cif", "url"], ["page_no", "pos"]).select(
        "cif", "url", "title"
    )
