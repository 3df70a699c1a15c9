"""Job posting liveness classification based on link checks (probes)."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    lower,
    product,
    regexp_extract,
    size,
    when,
)

from jobmill.buckets import join_by_bucket
from jobmill.functions.core import let, with_column_evaluated_once
from jobmill.functions.text import (
    contains_any,
    is_non_empty,
    null_if_empty,
    or_default,
    trim,
)
from jobmill.functions.times import days_between, utc_day
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.operators.postings import UNKNOWN
from jobmill.sources.captures import request_failed, request_succeeded

ACTIVE = "active"
EXPIRED = "expired"
ERROR = "error"
UNPROBED = "unprobed"

# Lowercase phrases that indicate a posting has expired.
EXPIRY_PHRASES = (
    "position is no longer available",
    "job is no longer available",
    "this vacancy is no longer available",
    "no longer accepting applications",
    "this position has been filled",
    "job expired",
)
PAGE_TITLE_PATTERN = "(?i)<title>([^<]+)</title>"


class LivenessPolicy(NamedTuple):
    """A link classification policy: the HTTP method to filter probes by and the verdict expression to apply."""

    http_method: str
    verdict: Callable[[], Column]


def _verdict_by_content(phrases: Sequence[str]) -> Column:
    has_expiry_phrase = let(lower("body"), lambda body: contains_any(body, phrases))
    return (
        when(request_failed(), ERROR).when(has_expiry_phrase, EXPIRED).otherwise(ACTIVE)
    )


def _verdict_by_reachability() -> Column:
    return when(request_succeeded(), ACTIVE).otherwise(EXPIRED)


def _verdict_by_status() -> Column:
    status = col("http_status")
    return (
        when(status == 200, ACTIVE).when(status.isin(0, 404), EXPIRED).otherwise(ERROR)
    )


def build_content_policy(phrases: Sequence[str] = EXPIRY_PHRASES) -> LivenessPolicy:
    """Build a policy that marks pages containing any of the lowercase ``phrases`` as expired, regardless of status."""
    return LivenessPolicy("GET", partial(_verdict_by_content, phrases))


CONTENT_POLICY = build_content_policy()
REACHABILITY_POLICY = LivenessPolicy("HEAD", _verdict_by_reachability)
STATUS_POLICY = LivenessPolicy("HEAD", _verdict_by_status)
POLICIES = {
    "content": CONTENT_POLICY,
    "reachability": REACHABILITY_POLICY,
    "status": STATUS_POLICY,
}


def classify_probes(
    probes: DataFrame, policy: LivenessPolicy = CONTENT_POLICY
) -> DataFrame:
    """Classify the policy's probes, replacing the body with a ``verdict`` and page ``title``. Duplicates are kept."""
    classified = with_column_evaluated_once(
        probes.filter(col("http_method") == policy.http_method),
        "verdict",
        policy.verdict(),
    )
    title = trim(let(regexp_extract("body", PAGE_TITLE_PATTERN, 1), null_if_empty))
    return classified.select(
        "probe_id",
        "url",
        "probed_at",
        "http_status",
        "verdict",
        when(~request_failed(), title).alias("title"),
        when(request_failed(), col("error")).alias("error"),
    )


def filter_conclusive_checks(checks: DataFrame) -> DataFrame:
    """Filter out checks with an error verdict, which do not show whether the posting is active."""
    return checks.filter(col("verdict") != ERROR)


def get_latest_per_url(checks: DataFrame) -> DataFrame:
    """Return the latest check for each URL."""
    return first_per_key(checks, ["url"], [desc("probed_at"), desc("probe_id")])


def get_latest_checks(
    probes: DataFrame, policy: LivenessPolicy = CONTENT_POLICY
) -> DataFrame:
    """Classify probes with the policy and return the latest check for each URL."""
    return get_latest_per_url(classify_probes(probes, policy))


def get_daily_expiries(probes: DataFrame) -> DataFrame:
    """Return the latest content check per ``url`` and UTC ``day``, where its verdict is expired."""
    checks = classify_probes(probes).withColumn("day", utc_day(col("probed_at")))
    latest_checks = first_per_key(
        checks, ["url", "day"], [desc("probed_at"), desc("probe_id")]
    )
    return latest_checks.filter(col("verdict") == EXPIRED).select(
        "url", "day", "probed_at", "http_status"
    )


def classify_links(
    links: DataFrame,
    probes: DataFrame,
    policy: LivenessPolicy,
    detail_columns: tuple[str, ...] = ("http_status",),
) -> DataFrame:
    """Add the ``verdict`` and ``detail_columns`` of the latest check to each link. ``url`` need not be unique."""
    checks = get_latest_checks(probes, policy).select("url", *detail_columns, "verdict")
    return skew_join(links, checks, ["url"]).fillna(UNPROBED, "verdict")


def find_expired_jobs(
    jobs: DataFrame, probes: DataFrame, policy: LivenessPolicy = CONTENT_POLICY
) -> DataFrame:
    """Return stored jobs that the policy classifies as expired, with the time and HTTP status of the check."""
    expired_checks = get_latest_checks(probes, policy).filter(col("verdict") == EXPIRED)
    return jobs.select("url", "cif", "scraped_at").join(
        expired_checks.select("url", "probed_at", "http_status"), "url"
    )


def find_404_jobs(jobs: DataFrame, probes: DataFrame) -> DataFrame:
    """Return stored jobs whose latest status check returned 404, excluding those re-scraped since."""
    is_rescraped = coalesce(col("scraped_at") > col("probed_at"), lit(False))
    return find_expired_jobs(jobs, probes, STATUS_POLICY).filter(
        (col("http_status") == 404) & ~is_rescraped
    )


def find_jobs_expired_since_scrape(jobs: DataFrame, expiries: DataFrame) -> DataFrame:
    """Return jobs that were not re-scraped after their URL's latest ``expired_at``, with both timestamps."""
    jobs_with_expiry = jobs.select("url", "cif", "scraped_at").join(expiries, "url")
    return jobs_with_expiry.filter(
        col("scraped_at").isNull() | (col("scraped_at") <= col("expired_at"))
    )


def verdict_counts() -> list[Column]:
    """Return verdict count aggregates: ``total``, ``active``, ``expired``, ``errors`` and ``unprobed``."""
    verdicts = {
        "active": ACTIVE,
        "expired": EXPIRED,
        "errors": ERROR,
        "unprobed": UNPROBED,
    }
    counts = (
        count_if(col("verdict") == verdict).alias(name)
        for name, verdict in verdicts.items()
    )
    return [count("verdict").alias("total"), *counts]


def summarize_liveness(classified_links: DataFrame, *keys: str) -> DataFrame:
    """Count verdicts grouped by ``keys``."""
    return classified_links.groupBy(*keys).agg(*verdict_counts())


def select_employer_links(jobs: DataFrame) -> DataFrame:
    """Select ``url`` and ``cif`` for jobs with a non-empty ``cif``."""
    return jobs.filter(col("cif") != "").select("url", "cif")


def join_content_checks(jobs: DataFrame, probes: DataFrame) -> DataFrame:
    """Inner-join employer jobs to the ``verdict``, ``title`` and ``error`` of their latest content check."""
    return select_employer_links(jobs).join(
        get_latest_checks(probes).select("url", "verdict", "title", "error"), "url"
    )


def build_expiry_findings(checked_jobs: DataFrame) -> DataFrame:
    """Return expired jobs and failed checks for employers with any expired job, with per-employer verdict counts."""
    affected_employers = (
        summarize_liveness(checked_jobs, "cif")
        .filter(col("expired") > 0)
        .drop("unprobed")
    )
    return skew_join(
        checked_jobs.filter(col("verdict") != ACTIVE),
        affected_employers,
        ["cif"],
        "inner",
    )


def compare_policies(jobs: DataFrame, probes: DataFrame) -> DataFrame:
    """Count verdicts per employer and policy.

    A job is ``disputed`` if the policy would delete it as expired while another policy classifies it as active.
    """

    def add_verdict(links: DataFrame, policy_name: str) -> DataFrame:
        verdicts = get_latest_checks(probes, POLICIES[policy_name]).select(
            "url", col("verdict").alias(policy_name)
        )
        return links.join(verdicts, "url", "left")

    classified = reduce(add_verdict, POLICIES, select_employer_links(jobs)).fillna(
        UNPROBED, list(POLICIES)
    )
    by_policy = classified.withColumn(
        "seen_active", array_contains(array(*POLICIES), ACTIVE)
    ).unpivot(["cif", "seen_active"], list(POLICIES), "policy", "verdict")
    disputed_count = count_if((col("verdict") == EXPIRED) & col("seen_active"))
    return by_policy.groupBy("cif", "policy").agg(
        *verdict_counts(), disputed_count.alias("disputed")
    )


def find_live_pages(probes: DataFrame) -> DataFrame:
    """Return ``url`` and ``probed_at`` for pages whose latest content check succeeded with an active verdict."""
    return (
        get_latest_checks(probes)
        .filter((col("verdict") == ACTIVE) & request_succeeded())
        .select("url", "probed_at")
    )


def promote_jobs(jobs: DataFrame, live_pages: DataFrame) -> DataFrame:
    """Promote scraped jobs in ``live_pages`` to ``verified`` if all required fields are set, otherwise to ``tested``.

    The previous status is preserved in a new ``old_status`` column.
    """
    is_promoted = col("probed_at").isNotNull() & (
        or_default(col("status"), "scraped") == "scraped"
    )
    has_text_fields = (
        is_non_empty(col("title"))
        & is_non_empty(col("company"))
        & is_non_empty(col("workmode"))
    )
    is_verified = (
        is_promoted & has_text_fields & (size("location") > 0) & (size("tags") > 0)
    )
    updated_jobs = join_by_bucket(jobs, live_pages, ["url"], "left").withColumns(
        {
            "old_status": col("status"),
            "status": when(is_verified, "verified")
            .when(is_promoted, "tested")
            .otherwise(col("status")),
            "vdate": when(is_verified, col("probed_at")).when(
                ~is_promoted, col("vdate")
            ),
        }
    )
    return updated_jobs.drop("probed_at")


def estimate_survival_curves(jobs: DataFrame, probes: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier estimate, per source, of the share of postings still active at each age in days.

    The event is a job's first expired check since it was scraped; jobs without one are censored at their
    last conclusive check. The window functions run on pre-aggregated data, one row per source and day.
    """
    scraped_jobs = jobs.select(
        "url", "scraped_at", or_default(col("source"), UNKNOWN).alias("source")
    )
    checks = skew_join(
        filter_conclusive_checks(classify_probes(probes)),
        scraped_jobs,
        ["url"],
        "inner",
    ).filter("probed_at >= scraped_at")
    age = days_between(col("scraped_at"), col("probed_at"))
    lifetimes = checks.groupBy("url", "source").agg(
        F.min(when(col("verdict") == EXPIRED, age)).alias("ended_at"),
        F.max(age).alias("last_seen"),
    )
    counts_by_age = lifetimes.groupBy(
        "source", coalesce("ended_at", "last_seen").alias("age_days")
    ).agg(
        count("ended_at").alias("ended"),
        count_if(col("ended_at").isNull()).alias("censored"),
    )
    source_window = Window.partitionBy("source")
    at_risk = F.sum(col("ended") + col("censored")).over(
        source_window.orderBy(desc("age_days"))
    )
    survival = product(1 - col("ended") / col("at_risk")).over(
        source_window.orderBy("age_days")
    )
    return counts_by_age.withColumn("at_risk", at_risk).select(
        "source", "age_days", "at_risk", "ended", "censored", survival.alias("survival")
    )
