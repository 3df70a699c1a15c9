"""Detection of pages that respond successfully but announce an expired posting in wording the phrase list misses.

Sites reuse the same expiry sentences, and some pages are known to be expired: those with a 404 or 410 status,
those containing a listed phrase, and those whose unique text was replaced by text shared with other URLs.
A sentence is an expiry notice if it appears on such pages far more often than the base rate of the same sites
predicts, which works in any language. For sites without such pages, a shared sentence still qualifies if it
contains an expiry stem and its pages have no unique text.

Sentences are shuffled as hashes; the text is read from one example page only after it is identified as a notice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from jobmill.functions.core import with_column_evaluated_once
from jobmill.functions.text import HTML_TAG, SPACE, contains_any, squeeze
from jobmill.functions.urls import host
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.operators.liveness import (
    ACTIVE,
    CONTENT_POLICY,
    EXPIRY_PHRASES,
    get_latest_per_url,
)
from jobmill.sources.captures import request_succeeded
from jobmill.staging import stage

GONE_STATUSES = (404, 410)
# Minimum number of URLs for a sentence to count as shared, and of expired pages for it to count as a notice.
MIN_PAGES = 3
MIN_LIFT = 2.0
# English and Romanian stems that indicate an expired posting.
EXPIRY_STEMS = (
    "expir",
    "closed",
    "filled",
    "no longer",
    "withdrawn",
    "închis",
    "încheiat",
    "ocupat",
    "nu mai",
)

# Pseudo-count, in pages, that smooths each site's expiry rate towards the global rate.
_SITE_SMOOTHING = 50
# Maps each expiry signal column to its evidence label.
_SIGNAL_COUNT_COLUMNS = {
    "gone": "gone_pages",
    "phrased": "phrase_pages",
    "replaced": "replaced_adverts",
}

_INVISIBLE_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|title)\b.*?(?:</\1\s*>|\z)"
)
_INLINE_TAG_PATTERN = r"(?i)</?(?:a|b|i|u|em|strong|span)\b[^>]*>"
_SPACING_MARKUP_PATTERN = r"(?i)&nbsp;|&#160;|<br\s*/?>"
_SENTENCE_END_PATTERN = rf"{HTML_TAG}|[.!?…]+(?={SPACE}|<|\z)"


def extract_visible_sentences(html: Column) -> Column:
    """Extract the distinct visible sentences of a page, lowercased and with whitespace collapsed."""
    visible = regexp_replace(
        regexp_replace(html, _INVISIBLE_HTML_PATTERN, " "), _INLINE_TAG_PATTERN, ""
    )
    text = squeeze(lower(regexp_replace(visible, _SPACING_MARKUP_PATTERN, " ")))
    return array_except(
        transform(split(text, _SENTENCE_END_PATTERN), lambda sentence: trim(sentence)),
        lit([""]),
    )


def _hash_sentences(sentences: Column) -> Column:
    return transform(sentences, lambda sentence: xxhash64(sentence))


def get_page_versions(probes: DataFrame) -> DataFrame:
    """Return the latest probe of each distinct page version per URL, including 404 and 410 responses."""
    is_gone = col("http_status").isin(*GONE_STATUSES)
    responses = probes.filter(
        (col("http_method") == CONTENT_POLICY.http_method)
        & (request_succeeded() | is_gone)
    )
    sentences = col("wordings")
    versions = with_column_evaluated_once(
        responses, "wordings", extract_visible_sentences(coalesce("body", lit("")))
    ).select(
        "url",
        "probed_at",
        "probe_id",
        host(col("url")).alias("site"),
        is_gone.alias("gone"),
        (CONTENT_POLICY.verdict() == ACTIVE).alias("passes"),
        xxhash64(sentences).alias("version"),
        _hash_sentences(sentences).alias("sentences"),
        _hash_sentences(
            F.filter(sentences, lambda text: contains_any(text, EXPIRY_PHRASES))
        ).alias("listed"),
        _hash_sentences(
            F.filter(sentences, lambda text: contains_any(text, EXPIRY_STEMS))
        ).alias("of_closing"),
    )
    return first_per_key(
        versions,
        ["url", "gone", "passes", "version"],
        [desc("probed_at"), desc("probe_id")],
    )


def _add_expiry_signals(pages: DataFrame) -> DataFrame:
    """Add the flags ``hollow`` (no unique sentences), ``phrased`` (has a listed phrase) and ``replaced``."""
    url_sentences = pages.select(
        "url", explode("sentences").alias("sentence")
    ).distinct()
    rare_sentences = (
        url_sentences.groupBy("sentence")
        .count()
        .filter(col("count") < MIN_PAGES)
        .select("sentence")
    )
    sentences = pages.select("probe_id", explode("sentences").alias("sentence"))
    unique_text = skew_join(sentences, rare_sentences, ["sentence"], "left_semi")
    unique_text = unique_text.groupBy("probe_id").agg(
        collect_set("sentence").alias("own")
    )
    with_unique_text = stage(
        pages.join(unique_text, "probe_id", "left").withColumn(
            "own", coalesce("own", array())
        )
    )
    originals = first_per_key(
        with_unique_text.filter(size("own") > 0), ["url"], ["probed_at", "probe_id"]
    )
    with_original = skew_join(
        with_unique_text,
        originals.select("url", struct("probed_at", "own").alias("advert")),
        ["url"],
    )
    is_text_removed = (size(array_except("own", "advert.own")) == 0) & (
        2 * size("own") <= size("advert.own")
    )
    is_replaced = (col("probed_at") >= col("advert.probed_at")) & is_text_removed
    signals = {
        "hollow": size("own") == 0,
        "phrased": size("listed") > 0,
        "replaced": is_replaced.eqNullSafe(True),
    }
    return with_original.withColumns(signals).drop("own", "advert")


def _find_expiry_sentences(pages: DataFrame) -> DataFrame:
    """Return each expiry ``sentence`` with its ``evidence``, its count of ``pages`` and an ``example`` probe ID."""
    global_rates = pages.agg(
        *(
            avg(col(signal).cast("double")).alias(signal)
            for signal in _SIGNAL_COUNT_COLUMNS
        )
    ).first()

    def smoothed_rate(signal: str) -> Column:
        smoothed_count = count_if(signal) + _SITE_SMOOTHING * (
            global_rates[signal] or 0.0
        )
        return (smoothed_count / (count("*") + _SITE_SMOOTHING)).alias(
            f"{signal}_share"
        )

    def has_high_lift(signal: str) -> Column:
        return count_if(signal) >= greatest(
            lit(MIN_PAGES), MIN_LIFT * F.sum(f"{signal}_share")
        )

    site_pages = pages.fillna("", "site")
    with_site_rates = skew_join(
        site_pages,
        site_pages.groupBy("site").agg(*map(smoothed_rate, _SIGNAL_COUNT_COLUMNS)),
        ["site"],
    )
    sentence = col("sentence")
    is_notice = bool_or(array_contains("of_closing", sentence)) & (
        count_if("hollow") >= greatest(lit(MIN_PAGES), 0.9 * count("*"))
    )
    evidence = coalesce(
        when(bool_or(array_contains("listed", sentence)), "respaced_phrase"),
        *(
            when(has_high_lift(signal), label)
            for signal, label in _SIGNAL_COUNT_COLUMNS.items()
        ),
        when(is_notice, "shared_notice"),
    )
    by_sentence = with_site_rates.withColumn("sentence", explode("sentences")).groupBy(
        "sentence"
    )
    classified = by_sentence.agg(
        evidence.alias("evidence"),
        count("*").alias("pages"),
        F.min("probe_id").alias("example"),
    )
    return classified.filter(col("evidence").isNotNull())


def _add_wording(notices: DataFrame, probes: DataFrame) -> DataFrame:
    examples = probes.select(col("probe_id").alias("example"), "body").join(
        notices, "example"
    )
    wording = F.filter(
        extract_visible_sentences(col("body")),
        lambda text: xxhash64(text) == col("sentence"),
    )[0]
    return examples.select(
        "sentence", "evidence", "pages", wording.alias("wording")
    ).distinct()


def detect_soft_expiry(probes: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the URLs whose latest page passes the content check but contains an expiry notice (``wording``).

    ``evidence`` is ``respaced_phrase`` for a listed phrase obscured by markup or whitespace; ``gone_pages``,
    ``phrase_pages`` or ``replaced_adverts`` for a learned sentence; or ``shared_notice``. ``pages`` counts
    the pages with that wording, and ``stored`` indicates whether the URL is in the job table.
    """
    pages = stage(_add_expiry_signals(stage(get_page_versions(probes))))
    notices = _add_wording(stage(_find_expiry_sentences(pages)), probes)
    passing_pages = get_latest_per_url(pages).filter(col("passes") & ~col("gone"))
    sentences = passing_pages.select(
        "url", "probed_at", explode("sentences").alias("sentence")
    )
    order_by = [col("evidence") != "respaced_phrase", desc("pages"), "wording"]
    expired = first_per_key(
        skew_join(sentences, notices, ["sentence"], "inner"), ["url"], order_by
    )
    with_jobs = expired.join(
        jobs.select("url", "cif", lit(True).alias("stored")), "url", "left"
    )
    return with_jobs.fillna(False, "stored").select(
        "url", "cif", "stored", "probed_at", "wording", "evidence", "pages"
    )
