"""Example-based tests for column functions. All text and pages are synthetic."""

import time
import unicodedata
from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import array, concat, left, lit, regexp_replace

from jobmill.functions import (
    documents,
    places,
    salary,
    tags,
    text,
    times,
    urls,
    workmode,
)
from jobmill.functions.markup import CardLayout, Selector, link_targets, result_cards
from jobmill.sources import cards
from jobmill.sources.vocabulary import Vocabulary, load_vocabulary
from tests.support import assert_column_results, evaluate, frame


def test_whitespace_regex_matches_whitespace_constant(spark):
    bmp_chars = "".join(
        chr(code) for code in range(0x10000) if unicodedata.category(chr(code)) != "Cs"
    )
    remove_non_whitespace = partial(
        regexp_replace, pattern=text.NOT_SPACE, replacement=""
    )
    assert evaluate(spark, remove_non_whitespace, [bmp_chars]) == [text.WHITE_SPACE]


def test_trim_and_squeeze_handle_unicode_whitespace(spark):
    assert_column_results(
        spark,
        text.trim,
        [("\ufeff\t a\xa0b\u2003\n", "a\xa0b"), (" ", ""), (None, None)],
    )
    assert_column_results(spark, text.squeeze, [("\ufeff a\xa0\n b ", "a b")])


def test_iso_timestamps_default_to_utc(spark):
    cases = [
        ("2026-01-18T10:00:00.000123Z", datetime(2026, 1, 18, 10, 0, 0, 123, UTC)),
        ("2026-01-18T10:00+0200", datetime(2026, 1, 18, 8, tzinfo=UTC)),
        ("2026-01-18", datetime(2026, 1, 18, tzinfo=UTC)),
        *(
            (invalid, None)
            for invalid in ("2026-02-30", "2026", "10:00", "now", "", None)
        ),
    ]
    assert_column_results(spark, times.parse_iso, cases)


def test_day_and_hour_truncation_use_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    assert evaluate(spark, times.utc_day, [before_epoch], "timestamp") == [
        date(1969, 12, 31)
    ]
    assert evaluate(spark, times.utc_hour, [before_epoch], "timestamp") == [
        datetime(1969, 12, 31, 23, tzinfo=UTC)
    ]


def test_skills_match_substrings_and_preserve_vocabulary_order(spark):
    terms = ("java", "javascript", "c++", "ai", "training", "v j")
    cases = [
        ("JavaScript training", ["java", "javascript", "ai", "training"]),
        ("c+ C++", ["c++"]),
        (None, []),
    ]
    assert_column_results(
        spark, lambda value: tags.find_mentioned_terms(terms, lit("Dev"), value), cases
    )


def test_requirements_prefer_ranges_and_list_flags_last(spark):
    cases = [
        ("sql, 3-5 ani, minimum 2 years, 5000 - 8000 ron", ["3-ani"]),
        ("remote, minimum 2 years, part time", ["2-ani", "part-time", "remote"]),
        ("10-12ani, 1-2-3 ani, 10-15\xa0ani", ["10-ani", "2-ani"]),
        (None, []),
    ]
    assert_column_results(spark, tags.requirement_tags, cases)


def test_tag_limit_drops_requirements_first(spark):
    skills = [f"skill {number}" for number in range(19)]
    assemble_tags = partial(
        tags.assembled_tags, requirements=lit(["skill 0", "3-ani", "remote"])
    )
    assert_column_results(
        spark, assemble_tags, [(skills, [*skills, "3-ani"])], "array<string>"
    )


def test_board_postings_without_description_have_no_tags(spark):
    cases = [(None, []), ("", []), ("filler " * 50_000 + "SQL", ["python", "sql"])]
    assert_column_results(
        spark,
        partial(tags.board_tags, ("python", "sql"), lit("Python Developer")),
        cases,
    )


def test_tag_cleaning_is_idempotent(spark):
    cases = [
        ([" Șofer", "sofer", None, "\u0301", "Café"], ["sofer", "cafe"]),
        ([""], None),
        (None, None),
    ]
    assert_column_results(spark, tags.cleaned_tags, cases, "array<string>")
    assert_column_results(
        spark,
        lambda value: tags.cleaned_tags(tags.cleaned_tags(value)),
        cases,
        "array<string>",
    )


def test_salary_pattern_is_not_anchored(spark):
    cases = [
        ("5000 -\xa08000 ron", "5000-8000 RON"),
        ("12000-9000 lei", "2000-9000 LEI"),
        ("10000-12000 ron", None),
    ]
    assert_column_results(spark, salary.advertised_salary, cases)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("ats", ["remote", "on-site", "hybrid", "hybrid"]),
        ("board", ["remote", "on-site", "on-site", "on-site"]),
        ("cards", ["remote", "on-site", "hybrid", "on-site"]),
    ],
)
def test_workmode_from_title_uses_source_specific_rules(spark, source, expected):
    titles = ["Remote Developer", "On-Site Engineer", "Mix Operator", None]
    assert (
        evaluate(spark, partial(workmode.workmode_from_title, source), titles)
        == expected
    )


def test_normalizes_free_text_workmodes(spark):
    cases = [
        ("Remote", "remote"),
        ("ON-SITE", "on-site"),
        ("home office", "on-site"),
        ("flexible", "hybrid"),
    ]
    cases += [("Hybrid", "hybrid"), ("", None), (None, None)]
    assert_column_results(spark, workmode.normalized_workmode, cases)


def test_unknown_locations_fall_back_to_country(spark):
    unchanged = [
        ["România"],
        ["Bucharest"],
        ["Cluj-Napoca"],
        ["Sibiu", "Sibiu"],
        [" romania"],
    ]
    replaced = [["Bulgaria"], [], None, ["ROMANIA"], ["Bucuresti"], [None]]
    cases = [(known, known) for known in unchanged] + [
        (unknown, ["România"]) for unknown in replaced
    ]
    cases.append((["ARAD", "Vienna"], ["ARAD"]))
    cities = Vocabulary(
        cities=("Bucharest", "București", "Cluj-Napoca", "Sibiu", "Arad")
    ).cities
    assert_column_results(
        spark, partial(places.known_locations, cities=cities), cases, "array<string>"
    )


def test_requisition_locations_are_parsed_from_json_or_inferred(spark):
    cases = [
        ('["Romania-Arad"]', ["Arad"]),
        ("Cluj, RO", ["Cluj-Napoca"]),
        ("[1]", ["România"]),
        ("[]", []),
    ]
    cases += [('["Bucharest", null]', ["București"]), (None, ["România"])]
    assert_column_results(spark, places.requisition_locations, cases)


def test_card_locations_strip_country_name(spark):
    cases = [("Romania Arad", ["Arad"]), ("Romania", ["România"]), (None, ["România"])]
    assert_column_results(spark, places.card_locations, cases)


def test_link_extraction_follows_html_parsing_rules(spark):
    link = '<link rel="prerender" href="/1">'
    cases = [
        (
            "<LINK href='/1?a=1&amp;copy=2&reg=3&#38;b' title=\">\" REL=prerender>",
            ["/1?a=1&copy=2&reg=3&b"],
        ),
        (f"<!-->{link}<!-- {link}", ["/1"]),
        (f"<script>{link}</script>{link}<script>{link}", ["/1"]),
        (link[:-1], []),
        (None, []),
    ]
    assert_column_results(spark, partial(link_targets, relation="prerender"), cases)


def test_nested_cards_are_each_extracted_and_unclosed_fields_close_with_parent(spark):
    page = '<li data-job-id><div class="base-card"><a class="job-card-list__title" href="/1">A <b>b</div>c</li>'
    card = {
        "title": "A b",
        "company": None,
        "place": None,
        "url": "https://cards.example/1",
    }
    assert_column_results(
        spark, partial(result_cards, layout=cards.CARD_LAYOUT), [(page, [card, card])]
    )


def test_result_cards_supports_custom_layout(spark):
    row, link, italics = ((Selector(tag),) for tag in ("tr", "a", "i"))
    layout = CardLayout(
        "https://other.example/a/",
        card=row,
        title=link,
        company=(),
        place=italics,
        url=link,
    )
    card = {
        "title": "Cook",
        "company": None,
        "place": "Arad",
        "url": "https://other.example/a/7",
    }
    assert_column_results(
        spark,
        partial(result_cards, layout=layout),
        [("<tr><a href=7>Cook</a><i>Arad</i></tr>", [card])],
    )


def test_pathological_markup_is_parsed_in_linear_time(spark):
    nested_card = "<p data-job-id class=job-card-list__title>x"
    fragments = [
        "<a ",
        '<a b="',
        "<a b=c ",
        "<!--",
        "<script ",
        "<",
        "<p></q>",
        nested_card,
    ]
    start_time = time.monotonic()
    assert not any(
        evaluate(
            spark,
            partial(result_cards, layout=cards.CARD_LAYOUT),
            [fragment * 100_000 for fragment in fragments],
        )
    )
    assert time.monotonic() - start_time < 30


def test_malformed_text_does_not_fail_job(spark):
    # Deliberately corrupt: an invalid UTF-8 byte, an out-of-range character reference and a malformed URL.
    char_ref = b"&#" + b"9" * 5000
    page = (
        b'<link rel=prerender href="/\xff"><p data-job-id><a class=job-card-list__title href="//[">SQL\xff'
        + char_ref
    )

    def apply_parsers(binary_col):
        malformed_text = binary_col.cast("string")
        return array(
            link_targets(malformed_text, "prerender")[0],
            result_cards(malformed_text, cards.CARD_LAYOUT)[0]["url"],
            tags.find_mentioned_terms(("sql",), malformed_text)[0],
            left(text.normalize_nfd(malformed_text), lit(5)),
            documents.read(concat(lit("[" * 5000), malformed_text), documents.type_of),
        )

    assert evaluate(spark, apply_parsers, [page], "binary") == [
        ["/\ufffd", "//[", "sql", "<link", None]
    ]


def test_canonical_url_strips_only_tracking_params_and_fragment(spark):
    cases = [
        ("a?ref=1&b=2&&utm_x#c?d", "a?b=2"),
        ("a?refId", "a"),
        ("a?Ref=1&x=ref?", "a?Ref=1&x=ref?"),
        ("", ""),
    ]
    assert_column_results(spark, urls.canonical_url, cases)


def test_oversized_vocabulary_is_rejected(spark):
    entries_df = frame(
        spark,
        "vocabulary",
        *({"entry_id": -n, "list_name": "cities", "term": f"C{n}"} for n in range(3)),
    )
    assert load_vocabulary(entries_df, max_entries=3).cities == ("c2", "c1", "c0")
    with pytest.raises(ValueError, match="more than 2"):
        load_vocabulary(entries_df, max_entries=2)
