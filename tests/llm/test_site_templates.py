"""Test main-text extraction on synthetic sites with known article text."""

import random
import re
from collections import Counter, defaultdict
from html import escape, unescape
from xml.etree import ElementTree

import pytest

from jobmill.llm.queries import page_texts
from jobmill.llm.site_templates import extract_main_text, find_templates
from tests.llm.corpora import random_prose, table, write_corpus
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
)


def make_pages(pages):
    return [
        {"page_id": page_id, "url": url, "html": html}
        for page_id, (url, html) in enumerate(pages)
    ]


@pytest.fixture
def extracted(spark, tmp_path):
    """Return a function that runs the job on (url, html) pairs and returns the extracted texts in input order."""

    def extract_texts(pages):
        texts_df = page_texts(spark, write_corpus(tmp_path, pages=make_pages(pages)))
        return [
            row["text"]
            for row in sorted(collect_rows(texts_df), key=lambda row: row["page_id"])
        ]

    return extract_texts


def random_line(rng, n_words=25):
    return " ".join(random_prose(rng, n_words).split())


def make_non_semantic_page(
    blocks,
    sidebar="Opening hours: nine to five",
    closing_line="Sign up for our letters.",
):
    """Build a page with no semantic markup to distinguish the article from the site template."""
    article = "".join(f"<p>{escape(block)}" for block in [*blocks, closing_line])
    return f"<div><div>The Daily Site</div><ul><li>News<li>Sport</ul></div><div>{article}</div><div>{sidebar}</div>"


def test_extracts_articles_from_sample_pages(spark, corpus):
    def expected_row(page):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split())
            for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(filter(None, blocks))
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    assert_same_rows(
        collect_rows(page_texts(spark, corpus.folder).drop("template_chars")),
        map(expected_row, corpus["pages"]),
    )


def test_template_removal_is_scoped_to_host(extracted):
    rng = random.Random(13)
    articles = [[random_line(rng), random_line(rng)] for _ in range(20)]
    pages = [
        (
            f"https://A.example:80/{n}",
            make_non_semantic_page(articles[n], f"Offer {n % 4}"),
        )
        for n in range(20)
    ]
    texts = extracted(
        [*pages, ("https://b.example/", pages[0][1]), (None, pages[0][1])]
    )
    assert texts[:20] == ["\n".join(blocks) for blocks in articles]
    assert texts[20] == texts[21] and texts[20].startswith(
        "The Daily Site\nNews\nSport\n"
    )


def test_duplicate_articles_and_quoted_paragraphs_are_not_templates(extracted):
    rng = random.Random(14)
    quote = random_line(rng)
    duplicate_article = [random_line(rng), random_line(rng)]
    articles = (
        [duplicate_article] * 30
        + [[random_line(rng, 40), quote] for _ in range(5)]
        + [[random_line(rng)] for _ in range(9)]
    )
    texts = extracted(
        [("http://a.example/", make_non_semantic_page(blocks)) for blocks in articles]
    )
    assert texts == ["\n".join(blocks) for blocks in articles]


def test_removes_rotating_boilerplate_regardless_of_host_size(extracted):
    rng = random.Random(15)
    articles = [[random_line(rng), random_line(rng)] for _ in range(602)]
    # Each offer appears on three pages, except the last, which appears on only two.
    pages = [
        (f"https://a.example/{n}", make_non_semantic_page(blocks, f"Offer {n // 3}"))
        for n, blocks in enumerate(articles)
    ]
    expected = [
        "\n".join(blocks if n < 600 else [*blocks, "Offer 200"])
        for n, blocks in enumerate(articles)
    ]
    assert extracted(pages) == expected


def test_republished_article_keeps_nested_containers(extracted):
    rng = random.Random(16)
    leads = [random_line(rng)] * 5 + [random_line(rng) for _ in range(95)]
    facts = ["Own table"] * 5 + [f"Table {n}" for n in range(95)]
    html_pages = (
        f"<div><p>{leads[n]}<div>{facts[n]}</div></div><div>Offer {n % 20}</div>"
        for n in range(100)
    )
    texts = extracted([("https://a.example/", html) for html in html_pages])
    assert texts == [f"{lead}\n{fact}" for lead, fact in zip(leads, facts)]


def test_standalone_pages_are_cleaned_by_markup_heuristics(extracted):
    cases = [
        (None, ""),
        ("", ""),
        (
            "plain &amp; <b>sim</b>ple&nbsp;\n text<br>here &#x1F600; 1 < 2",
            "plain & simple text here 😀 1 < 2",
        ),
        (
            "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- c --><p>a<p>b<p hidden>c",
            "a\nb",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header>Body</article>Rest",
            "Title\nBody",
        ),
        (
            "<main><p>Body<div class='top-ad'>Buy</div><form>Mail</form></main><footer>End</footer>",
            "Body",
        ),
        (
            "<article>Body</article><div id=comments><article>A far longer remark</article></div>",
            "Body",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Body text<aside>More</aside></div></form>",
            "Title\nBody text",
        ),
        (
            "<div><a>Home</a></div><div><h1>Title</h1><p>A <a>big</a> body</div><div>Nice!</div>",
            "Title\nA big body",
        ),
        (
            "<div id=header>Site</div><article class=has-comments><h1>T</h1>B</article><nav>Long menu</nav>",
            "T\nB",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><p>cut <a href='", "a\nb\nc\ncut"),
        ("<div>" * 5000 + "word " * 100_000, ("word " * 100_000).strip()),
    ]
    assert extracted([("no address", html) for html, _ in cases]) == [
        text for _, text in cases
    ]


def test_class_and_id_heuristics_preserve_article_text(extracted):
    story = "<h2>Title</h2><p>Body</p>"
    comment = "A remark that is much longer than the article"
    cases = [
        (
            f"<article>{story}<h2 id=market-share>Share</h2><h2 id=comments>Notes</h2></article>",
            "\nShare\nNotes",
        ),
        (
            f"<article>{story}<section id=social-impact>A</section><section id=cookies>B</section></article>",
            "\nA\nB",
        ),
        (
            f"<article>{story}<p class=market-share>9%<ul class=share-bar><li>Mail</ul></article>",
            "\n9%",
        ),
        (
            f"<div class=content-sidebar-wrap><article>{story}</article><aside>More</aside></div><p>{comment}",
            "",
        ),
        (
            f"<form><nav>Menu</nav><article>{story}<form>{comment}</form></article></form>",
            "",
        ),
        (
            f"<h1>Site</h1><article class='post tag-social-media'>{story}</article><p>{comment}",
            "",
        ),
        (
            "<article><div class=header><h1>Title</h1></div>Body<section class=ad>Buy</section></article>",
            "",
        ),
        (
            f"<article>{story}<section><article><h1>Ann</h1>{comment}</article></section></article>",
            "",
        ),
        (
            f"<article>{story}<section id=comments><h3>Replies</h3>{comment}</section></article>",
            "",
        ),
        ("<article><h1>Title</h1><article>Body</article></article>", ""),
        (
            f"<article>{story}</article><div class=sidebar><article>{comment}</article></div>",
            "",
        ),
        (
            f"<div><h1>Title</h1>Body<p>{comment}</div><div id=related-reads><article>Other",
            f"\n{comment}",
        ),
        (
            f"<div class=content-sidebar-wrap>{story}<div id=related-work><h3>W</h3></div></div>",
            "\nW",
        ),
    ]
    assert extracted([(None, html) for html, _ in cases]) == [
        f"Title\nBody{suffix}" for _, suffix in cases
    ]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_revisions_are_not_templates(extracted, tag):
    rng = random.Random(19)
    long_text = random_line(rng, 200)
    short_text = random_line(rng)
    revisions = [
        ["Title", f"{long_text} Revision {i}", short_text, f"Updated on day {i}"]
        for i in range(3)
    ]
    html_pages = (
        f"<{tag}><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</{tag}>"
        for title, *paragraphs in revisions
    )
    assert extracted([("https://a.example/", html) for html in html_pages]) == [
        "\n".join(blocks) for blocks in revisions
    ]


def test_preserves_article_republished_under_different_headlines(extracted):
    body = random_line(random.Random(20))
    pages = [
        ("https://a.example/", f"<article><h1>Title {n}</h1><p>{body}</article>")
        for n in range(3)
    ]
    assert extracted(pages) == [f"Title {n}\n{body}" for n in range(3)]


def make_non_semantic_sites():
    """Build well-formed, non-semantic pages with rotating menus and offers, shared closing lines and duplicates."""
    rng, pages = random.Random(21), []
    for i in range(300):
        host = rng.choice("aaaaaaaabbbcd") if i > 1 else "e"
        menu = f"<div><ul><li>Start {rng.randrange(30)}</li><li>News</li></ul></div>"
        closing_line = "<p>Thanks for reading.</p>" * (
            rng.random() < {"a": 0.9, "b": 0.3}.get(host, 0.7)
        )
        story = f"<div><h2>Story {i}</h2><p>{random_line(rng)}</p>{closing_line}</div>"
        pages.append(
            (
                f"https://{host}.example/",
                f"<body>{menu}{story}<div>Offer {rng.randrange(40)}</div></body>",
            )
        )
    return pages + pages[:20] * 3


def expected_template_counts(pages):
    """Return the distinct page count of each template, keyed by site URL and serialized subtree."""
    page_counts = Counter(url for url, _ in set(pages))
    subtree_counts = defaultdict(Counter)
    for url, html in set(pages):
        subtree_counts[url].update(
            {
                ElementTree.tostring(element)
                for element in ElementTree.fromstring(html).iter()
            }
        )
    return {
        (url, subtree): count
        for url in page_counts
        for subtree, count in subtree_counts[url].items()
        if count >= 3
        and (subtree.startswith((b"<div", b"<ul")) or count >= 0.6 * page_counts[url])
    }


def test_templates_and_texts_match_reference(spark):
    pages = make_non_semantic_sites()
    expected = expected_template_counts(pages)
    pages_df = table(spark, make_pages(pages), "pages")
    templates_df = find_templates(pages_df)
    actual = Counter(
        (f"https://{row.host}/", row.pages) for row in templates_df.collect()
    )
    assert actual == Counter((url, count) for (url, _), count in expected.items())

    def iter_non_template_text(url, element):
        if (url, ElementTree.tostring(element)) not in expected:
            yield from filter(None, [element.text])
            yield from (
                text for child in element for text in iter_non_template_text(url, child)
            )

    def expected_row(url, html):
        full_text = "".join(ElementTree.fromstring(html).itertext())
        blocks = list(iter_non_template_text(url, ElementTree.fromstring(html)))
        return {
            "html": html,
            "text": "\n".join(blocks),
            "template_chars": len(full_text) - len("".join(blocks)),
        }

    for max_broadcast, expect_shuffle in (
        (len(expected), False),
        (len(expected) - 1, True),
    ):
        with settings(spark, NO_BROADCAST_CONF):
            texts_df = extract_main_text(pages_df, templates_df, max_broadcast)
            assert ("Exchange" in get_physical_plan(texts_df)) == expect_shuffle
            assert texts_df.columns == [*pages_df.columns, "text", "template_chars"]
            assert_same_rows(
                collect_rows(texts_df.select("html", "text", "template_chars")),
                [expected_row(*page) for page in pages],
            )
