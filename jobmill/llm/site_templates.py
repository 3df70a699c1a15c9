"""Extract the main text of web pages by removing each site's template.

Element subtrees are hashed and counted per host, and those that recur across its pages are removed first.
Counting cannot detect reader comments or ads that appear only once or twice, so these are then removed by markup.
Pages are parsed twice, for keys and for extraction, which is cheaper than storing or shuffling their parse trees.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count_distinct,
    explode,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from jobmill.llm import arrays
from jobmill.llm.article import PageContent
from jobmill.llm.corpus import map_texts, text_bytes
from jobmill.llm.outline import (
    ARTICLE,
    CONTAINER_TAGS,
    HEADING_TAGS,
    MAIN,
    Outline,
    Subtree,
    with_ancestors,
)
from jobmill.operators.keyed import unique_column_name, skew_join
from jobmill.staging import Scratch, stage

# Each template subtree is broadcast as an 8-byte key, so this caps the broadcast at 64 MB.
MAX_BROADCAST_KEYS = 1 << 23

_STORY_SHINGLE_WORDS = 5
_SUMMARY_TYPE = pa.struct({"story": pa.int64(), "subtrees": pa.list_(pa.int64())})
_EXTRACTION_TYPE = pa.struct({"text": pa.string(), "template_chars": pa.int64()})


@dataclass(frozen=True)
class TemplateThresholds:
    """How many of a host's distinct pages must contain a subtree for it to count as part of the template.

    A container outside the article only needs ``min_pages``, regardless of host size. A subtree that could belong
    to the article must also appear on ``article_share`` of the pages, because articles quote one another.
    """

    min_pages: int = 3
    article_share: float = 0.6

    def __post_init__(self):
        if self.min_pages < 2 or not 0 < self.article_share <= 1:
            raise ValueError(
                "A template needs at least two pages and a positive share of them."
            )


class _Page:
    """A parsed page outline and the ``keys`` used to count its subtrees.

    Each key is the subtree's hash, with the lowest bit set if the subtree is a container outside the article.
    """

    def __init__(self, html: bytes):
        self._outline = outline = Outline(html.decode())
        self._untouched = PageContent(outline)
        markup_mask = self._untouched.marked(ARTICLE, MAIN)
        self._content = markup_mask or self._untouched.kept
        self._longest = max(
            compress(outline.blocks, self._content), key=len, default=""
        )
        core_cumsum = [
            0,
            *accumulate(
                markup_mask or (block == self._longest for block in outline.blocks)
            ),
        ]
        outside_flags = (
            tree.tag in CONTAINER_TAGS
            and core_cumsum[tree.end] == core_cumsum[tree.start]
            for tree in outline.subtrees
        )
        self.keys = np.array(
            [
                tree.digest >> 2 << 1 | is_outside
                for tree, is_outside in zip(outline.subtrees, outside_flags)
            ],
            np.int64,
        )

    def story(self) -> int:
        """Return a near-duplicate fingerprint built from the page's headings and the MinHash of its longest block."""
        words = self._longest.split(" ")
        shingles = zip(
            *(words[shift:] for shift in range(min(_STORY_SHINGLE_WORDS, len(words))))
        )
        min_hash = min(
            map(xxhash.xxh3_64_intdigest, map(str.encode, map(" ".join, shingles)))
        )
        heading_starts = (
            tree.start
            for tree in self._outline.subtrees
            if tree.tag in HEADING_TAGS and self._content[tree.start]
        )
        return (
            xxhash.xxh3_64_intdigest(
                "\n".join(self._outline.blocks[i] for i in heading_starts).encode(),
                min_hash,
            )
            >> 1
        )

    def _deletable(self, recurring: list[Subtree]) -> list[Subtree]:
        """Return the recurring subtrees that are safe to remove.

        An article identified by markup always keeps its headline. If more than a third of its text recurs, it is
        treated as a reprint and kept in full.
        """
        if not recurring or not (article_mask := self._untouched.marked(ARTICLE)):
            return recurring
        article_cumsum = [0, *accumulate(article_mask)]
        recurring_mask = bytearray(len(article_mask))
        headline_trees = with_ancestors(
            tree
            for tree in self._outline.subtrees
            if tree.tag == "h1" and article_mask[tree.start]
        )
        recurring = [tree for tree in recurring if tree not in headline_trees]
        for tree in recurring:
            recurring_mask[tree.start : tree.end] = article_mask[tree.start : tree.end]
        recurring_chars, article_chars = (
            sum(map(len, compress(self._outline.blocks, mask)))
            for mask in (recurring_mask, article_mask)
        )
        return [
            tree
            for tree in recurring
            if 3 * recurring_chars <= article_chars
            or article_cumsum[tree.end] == article_cumsum[tree.start]
        ]

    def extract(self, template_mask: Iterable[bool]) -> tuple[str, int]:
        """Return the article text and the number of characters removed with the template subtrees."""
        content = PageContent(
            self._outline,
            self._deletable(list(compress(self._outline.subtrees, template_mask))),
        )
        return (
            "\n".join(compress(self._outline.blocks, content.article())),
            content.deleted_chars,
        )


def _host() -> Column:
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
    host = regexp_extract(col("url").cast("string"), pattern, 1)
    return when(host != "", lower(host))


def _summarize_html_batch(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [
            (page.story(), np.unique(page.keys))
            for page in map(_Page, htmls.to_pylist())
        ],
        _SUMMARY_TYPE,
    )


def _page_key() -> Column:
    """Build a page's join key. Collisions are harmless: they only add more keys from the same host's template."""
    return struct(
        _host().alias("host"),
        xxhash64(text_bytes("url"), text_bytes("html")).alias("hash"),
    )


def _summarize_pages(pages: DataFrame) -> DataFrame:
    """Compute the ``story`` fingerprint and ``subtrees`` keys of every ``page`` that has a ``host``."""
    summary = map_texts(
        text_bytes("html"),
        _summarize_html_batch,
        "struct<story: bigint, subtrees: array<bigint>>",
    )
    pages_with_host = pages.filter(_host().isNotNull()).select(
        _page_key().alias("page"), summary.alias("summary")
    )
    return pages_with_host.select("page.host", "page", "summary.*")


def _select_templates(
    summaries: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    host_page_counts = summaries.groupBy("host").agg(
        count_distinct("story").alias("site_pages")
    )
    subtree_keys = summaries.select(
        "host", "story", explode("subtrees").alias("subtree")
    )
    counts = subtree_keys.groupBy("host", "subtree").agg(
        count_distinct("story").alias("pages")
    )
    counts = skew_join(
        counts.filter(col("pages") >= thresholds.min_pages),
        host_page_counts,
        ["host"],
        "inner",
    )
    is_outside_article = col("subtree") % 2 == 1
    page_fraction = col("pages") / col("site_pages")
    return counts.filter(
        is_outside_article | (page_fraction >= thresholds.article_share)
    ).drop("site_pages")


def _with_extracted_text(
    pages: DataFrame,
    extract_fn: Callable[[pa.Array, pa.Array], pa.Array],
    template_col: Column,
) -> DataFrame:
    result_col = unique_column_name(pages, "extract")
    schema = "struct<text: string, template_chars: bigint>"
    extracted = pages.withColumn(
        result_col, arrow_udf(extract_fn, schema)(text_bytes("html"), template_col)
    )
    return extracted.withColumns(
        {field: col(result_col)[field] for field in _EXTRACTION_TYPE.names}
    ).drop(result_col)


def _extract_with_broadcast(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract text by broadcasting all template keys as one sorted array, which avoids shuffling the pages."""
    template_keys = (
        templates.select(xxhash64("host").bitwiseXOR(col("subtree")))
        .toArrow()[0]
        .to_numpy()
    )
    broadcast_keys = pages.sparkSession.sparkContext.broadcast(np.sort(template_keys))

    def is_in_template(keys: np.ndarray) -> np.ndarray:
        return broadcast_keys.value.searchsorted(
            keys
        ) < broadcast_keys.value.searchsorted(keys, "right")

    def extract(htmls: pa.Array, host_hashes: pa.Array) -> pa.Array:
        page_host_pairs = zip(map(_Page, htmls.to_pylist()), host_hashes.to_pylist())
        return pa.array(
            [
                page.extract(is_in_template(page.keys ^ host_hash))
                for page, host_hash in page_host_pairs
            ],
            _EXTRACTION_TYPE,
        )

    return _with_extracted_text(pages, extract, xxhash64(_host()))


def _extract_with_join(
    pages: DataFrame, summaries: DataFrame, templates: DataFrame
) -> DataFrame:
    """Extract text by joining each page to only the template keys it contains, so templates can be any size."""

    def extract(htmls: pa.Array, page_templates: pa.Array) -> pa.Array:
        offsets, keys = arrays.unpack_list_array(page_templates)
        page_template_pairs = zip(
            map(_Page, htmls.to_pylist()),
            (keys[start:end].to_numpy() for start, end in pairwise(offsets)),
        )
        return pa.array(
            [
                page.extract(np.isin(page.keys, template))
                for page, template in page_template_pairs
            ],
            _EXTRACTION_TYPE,
        )

    page_subtrees = summaries.select(
        "host", "page", explode("subtrees").alias("subtree")
    )
    matched_keys = (
        skew_join(page_subtrees, templates, ["host", "subtree"], "left_semi")
        .groupBy("page")
        .agg(collect_set("subtree"))
    )
    key_col = unique_column_name(pages, "page")
    template_col = unique_column_name(pages, "template")
    joined = pages.withColumn(key_col, _page_key()).join(
        stage(matched_keys.toDF(key_col, template_col)), key_col, "left"
    )
    return _with_extracted_text(joined, extract, col(template_col)).drop(
        key_col, template_col
    )


def find_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Find the template subtrees in ``pages`` (``url``, ``html``).

    Returns one row per ``host`` and ``subtree``, with its count of ``pages``. Exact duplicates count once, as do
    near-duplicates with the same headings and nearly the same longest block.
    """
    with Scratch(pages.sparkSession) as scratch:
        return stage(
            _select_templates(scratch.stage(_summarize_pages(pages)), thresholds)
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add each page's main ``text`` and ``template_chars``, the number of characters removed as template.

    The text contains the article's blocks, one per line. Character references are decoded, and whitespace within
    a block is collapsed to a single space. Null or empty ``html`` yields empty text. A page with no host, or whose
    host has no template, is cleaned using markup alone. All rows are preserved, including duplicates. Each page is
    parsed in full regardless of length, which takes about 20 times its size in memory.

    Templates with up to ``max_broadcast_keys`` subtrees in total are broadcast. Larger ones are joined to the
    pages, with identical results.
    """
    if templates.count() <= max_broadcast_keys:
        return _extract_with_broadcast(pages, templates)
    return _extract_with_join(pages, _summarize_pages(pages), templates)


def remove_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Run :func:`extract_main_text` using the templates found in ``pages``."""
    return extract_main_text(pages, find_templates(pages, thresholds))
