"""Tests for URL resolution in result cards, using synthetic pages."""

from itertools import product
from urllib.parse import urljoin

from jobmill.functions.markup import result_cards
from jobmill.sources.cards import CARD_LAYOUT
from tests.support import assert_column_results


def test_link_resolution_matches_urljoin(spark):
    prefixes = [
        "",
        "/",
        "//",
        "https://cards.example",
        "https://cards.example/",
        "HTTPS://other.example/",
    ]
    paths = [
        "jobs/view/1",
        "a/",
        "a//b",
        "a/./b",
        "a/../b",
        "a/..",
        "a.b;c",
        "é",
        "a\tb",
    ]
    links = [
        "".join(parts)
        for parts in product(prefixes, paths, ["", "?", "?id=1&to=2", "#", "#top", " "])
    ]
    card_template = '<div class="base-card"><a class="job-card-list__title" href="{}">Cook</a></div>'
    cases = [
        (card_template.format(link), [urljoin(CARD_LAYOUT.base_url, link.strip())])
        for link in links
    ]
    assert_column_results(
        spark, lambda page: result_cards(page, CARD_LAYOUT)["url"], cases
    )
