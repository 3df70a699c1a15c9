"""Parser for the search site that lists job postings as HTML result cards."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from jobmill.functions.markup import CardLayout, Selector, result_cards
from jobmill.schemas import RUN_KEY
from jobmill.sources.captures import (
    BodyReader,
    read_captures_by_kind,
    request_succeeded,
)

# The site serves three versions of its markup concurrently.
CARD_LAYOUT = CardLayout(
    base_url="https://cards.example/",
    card=(
        Selector(css_class="job-card-container"),
        Selector(css_class="jobs-search-results__list-item"),
        Selector(css_class="base-card"),
        Selector(attribute="data-job-id"),
    ),
    title=(
        Selector(css_class="job-card-list__title"),
        Selector(css_class="base-search-card__title"),
        Selector("a", attribute="data-anonymize", value="job-title"),
    ),
    company=(
        Selector(css_class="job-card-container__company-name"),
        Selector(css_class="base-search-card__subtitle"),
        Selector(css_class="artdeco-entity-lockup__subtitle"),
    ),
    place=(
        Selector(css_class="job-card-container__metadata-wrapper"),
        Selector(css_class="job-search-card__location"),
        Selector(css_class="base-search-card__metadata"),
    ),
    url=(
        Selector("a", attribute="data-anonymize", value="job-title"),
        Selector("a", css_class="base-card__full-link"),
        Selector("a", css_class="job-card-list__title"),
    ),
)


def readers(layout: CardLayout = CARD_LAYOUT) -> dict[str, BodyReader]:
    """Return this source's body reader, keyed by capture kind."""
    return {"cards": partial(result_cards, layout=layout)}


def extract_result_cards(
    captures: DataFrame, layout: CardLayout = CARD_LAYOUT
) -> DataFrame:
    """Return one row per card with a title and a URL. Nested cards and duplicate captures are not deduplicated."""
    pages = read_captures_by_kind(
        captures, "cards", partial(result_cards, layout=layout)
    ).filter(request_succeeded())
    cards = pages.select(
        "capture_id", posexplode("content").alias("pos", "card"), *RUN_KEY
    )
    return cards.select("capture_id", "pos", *RUN_KEY, "card.*")
