"""Extract job postings from captured pages with one collector per source, then merge the results."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    struct,
    substring,
    upper,
    when,
)

from jobmill.functions.core import empty_string_array
from jobmill.functions.places import COUNTRY, card_locations, requisition_locations
from jobmill.functions.tags import assembled_tags, board_tags, find_mentioned_terms
from jobmill.functions.workmode import workmode_from_title
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.schemas import RUN_KEY
from jobmill.sources import ats, board, cards
from jobmill.sources.captures import BodyReader
from jobmill.sources.vocabulary import Vocabulary

# In order of priority; a source's position is its `source_rank`.
SOURCES = ("ats", "board", "cards")
DEFAULT_TITLE = "Unknown Position"
MAX_DESCRIPTION_LENGTH = 500

_PAGE_ORDER = ["capture_id", "pos"]
_POSTING_COLUMNS = [
    "source",
    "title",
    "location",
    "workmode",
    "tags",
    "salary",
    "status",
]


def readers(vocabulary: Vocabulary) -> dict[str, BodyReader]:
    """Return the body reader for each capture kind used by the collectors."""
    return {**ats.readers(vocabulary.skills_long), **board.readers(), **cards.readers()}


def enrich_with_details(
    postings: DataFrame, details: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Drop postings whose detail page has expired; tag and verify those whose detail page has text.

    Page text is reduced to a list of skills at read time. Any term found in those skills also occurs on the
    page, so searching the skills and title yields the same tags, in the same order, as searching the page and title.
    """
    has_page = coalesce(
        (col("job_id") != "") & col("detail_id").isNotNull(), lit(False)
    )
    unexpired = postings.join(details, [*RUN_KEY, "url"], "left").filter(
        ~(has_page & col("expired"))
    )
    skills = find_mentioned_terms(vocabulary.skills_long, col("title"), col("skills"))
    is_verified = has_page & col("has_text")
    return unexpired.withColumns(
        {
            "tags": when(
                is_verified, assembled_tags(skills, col("requirements"))
            ).otherwise(empty_string_array()),
            "salary": when(is_verified, col("salary")),
            "status": when(is_verified, "verified").otherwise("scraped"),
        }
    )


def ats_postings(
    captures: DataFrame, targets: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return one posting per run and URL for ATS requisitions that have a title and have not expired."""
    requisitions = ats.parse_requisitions(captures, targets).filter(
        col("title").isNotNull()
    )
    details = ats.parse_details(captures, vocabulary.skills_long)
    postings = enrich_with_details(
        first_per_key(requisitions, [*RUN_KEY, "url"], _PAGE_ORDER), details, vocabulary
    )
    return postings.select(
        *RUN_KEY,
        "url",
        *_PAGE_ORDER,
        "title",
        requisition_locations(col("location_text")).alias("location"),
        workmode_from_title("ats", col("title")).alias("workmode"),
        "tags",
        "salary",
        "status",
    )


def join_links_to_details(links: DataFrame, details: DataFrame) -> DataFrame:
    """Join each link's first occurrence in a run to the latest fetch of its page, dropping unfetched links."""
    join_keys = [*RUN_KEY, "link"]
    pages = details.withColumnsRenamed({"url": "link", "capture_id": "detail_id"})
    return first_per_key(links, join_keys, _PAGE_ORDER).join(
        first_per_key(pages, join_keys, [desc("detail_id")]), join_keys
    )


def board_postings(captures: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one posting per run and fetched listing link, using the outbound URL when there is one."""
    title = coalesce("title", lit(DEFAULT_TITLE))
    details = board.extract_detail_fields(captures).withColumns(
        {
            "title": title,
            "tags": board_tags(vocabulary.skills_short, title, col("description")),
            "description": substring(
                coalesce("description", lit("")), 1, MAX_DESCRIPTION_LENGTH
            ),
        }
    )
    return join_links_to_details(board.extract_listing_links(captures), details).select(
        *RUN_KEY,
        "link",
        *_PAGE_ORDER,
        coalesce("linkout_url", "link").alias("url"),
        "title",
        "company",
        array(coalesce("location", lit(COUNTRY))).alias("location"),
        workmode_from_title("board", col("title")).alias("workmode"),
        "tags",
        "description",
        lit("scraped").alias("status"),
    )


def card_postings(captures: DataFrame) -> DataFrame:
    """Return one posting per run and URL from result cards. Cards have no description, so tags are empty."""
    return first_per_key(
        cards.extract_result_cards(captures), [*RUN_KEY, "url"], _PAGE_ORDER
    ).select(
        *RUN_KEY,
        "url",
        *_PAGE_ORDER,
        "title",
        "company",
        card_locations(col("place")).alias("location"),
        workmode_from_title("cards", col("title")).alias("workmode"),
        empty_string_array().alias("tags"),
        lit("scraped").alias("status"),
    )


def normalize_employer_names(postings: DataFrame, targets: DataFrame) -> DataFrame:
    """Uppercase each posting's employer name, falling back to the target's brand when it is null."""
    with_brand = skew_join(postings, targets.select("cif", "brand"), ["cif"])
    return with_brand.withColumn("company", upper(coalesce("company", "brand"))).drop(
        "brand"
    )


def union_sources(**sources: DataFrame) -> DataFrame:
    """Union sources with different schemas, adding ``source`` and a ``source_rank`` based on argument order."""
    labelled = (
        postings.withColumns({"source": lit(name), "source_rank": lit(rank)})
        for rank, (name, postings) in enumerate(sources.items())
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def merge_sources(postings: DataFrame) -> DataFrame:
    """Deduplicate by run and URL, keeping the entire highest-priority row; ``copies`` counts the input rows."""
    deduplicated = postings.groupBy(*RUN_KEY, "url").agg(
        min_by(struct(*_POSTING_COLUMNS), struct("source_rank", *_PAGE_ORDER)).alias(
            "winner"
        ),
        count("*").alias("copies"),
    )
    return deduplicated.select(*RUN_KEY, "url", "winner.*", "copies")


def collect_postings(
    captures: DataFrame, targets: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Collect and merge postings from all three sources. A failed page or source does not affect the others."""
    return merge_sources(
        union_sources(
            ats=ats_postings(captures, targets, vocabulary),
            board=board_postings(captures, vocabulary),
            cards=card_postings(captures),
        )
    )
