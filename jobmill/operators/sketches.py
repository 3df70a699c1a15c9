"""Approximate aggregations using fixed-size, mergeable sketches, where exact results need a large shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    when,
    xxhash64,
)

from jobmill.functions.core import let, with_column_evaluated_once
from jobmill.functions.salary import advertised_salary, salary_range
from jobmill.functions.text import squeeze
from jobmill.functions.times import utc_day
from jobmill.functions.workmode import normalized_workmode
from jobmill.operators.keyed import drop_duplicate_deliveries
from jobmill.operators.postings import UNKNOWN

WINDOW_DAYS = 7
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
MIN_FREQUENT_SHARE = 0.005

# 2**15 registers give a standard error of 0.6%.
_HLL_PRECISION = 15
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Titles tracked per possible heavy hitter; keeps the count error below 10% of the cutoff.
_TRACKED_PER_HEAVY_HITTER = 50


def approx_distinct_postings(postings: DataFrame) -> DataFrame:
    """Estimate distinct URLs per source and day, and distinct URLs and employers over the trailing week.

    The postings are scanned once into daily HyperLogLog sketches, which are merged for the weekly counts.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash the values first, because HLL sketches ignore empty strings.
        return hll_sketch_agg(xxhash64(col_name), _HLL_PRECISION)

    def estimate_union(col_name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(col_name))

    daily = postings.groupBy("source_rank", utc_day(col("run_ts")).alias("day")).agg(
        build_sketch("url").alias("urls"), build_sketch("cif").alias("employers")
    )
    windowed = daily.withColumn(
        "run_day", explode(array(*(date_add("day", n) for n in range(WINDOW_DAYS))))
    )
    weekly = windowed.groupBy("source_rank", "run_day").agg(
        F.max(when(col("day") == col("run_day"), hll_sketch_estimate("urls"))).alias(
            "urls_day"
        ),
        estimate_union("urls").alias("urls_week"),
        estimate_union("employers").alias("employers_week"),
    )
    return weekly.filter(col("urls_day").isNotNull())


def approx_salary_quantiles(postings: DataFrame) -> DataFrame:
    """Estimate quantiles of the salaries in descriptions by currency and work mode, with an ``all`` modes rollup."""
    salary = let(advertised_salary(lower("description")), salary_range)
    offers = with_column_evaluated_once(postings, "offer", salary).filter(
        col("offer").isNotNull()
    )
    workmode = coalesce(normalized_workmode(col("workmode")), lit(UNKNOWN)).alias(
        "workmode"
    )
    deduped = drop_duplicate_deliveries(
        offers.select("posting_id", "offer.currency", "offer.midpoint", workmode),
        "posting_id",
    )
    groups = deduped.groupingSets(
        [["currency", "workmode"], ["currency"]], "currency", "workmode"
    ).agg(
        count("*").alias("postings"),
        percentile_approx(
            "midpoint", list(QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return groups.fillna("all", "workmode").select(
        "currency", "workmode", "postings", *quantiles
    )


def find_frequent_titles(
    postings: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find titles used by at least ``min_share`` of the postings with a title, ignoring case and spacing.

    The cutoff is 10% below ``min_share`` so that sketch error cannot exclude a frequent title.
    """
    cutoff = 0.9 * min_share
    deduped = postings.select("posting_id", "title").distinct()
    titles = with_column_evaluated_once(
        deduped, "plain", squeeze(lower("title"))
    ).filter(col("plain") != "")
    k = math.ceil(1 / cutoff)
    top_k = call_function(
        "approx_top_k", col("plain"), lit(k), lit(k * _TRACKED_PER_HEAVY_HITTER)
    )
    top_titles = titles.agg(top_k.alias("top"), count("*").alias("total")).select(
        "total", inline("top")
    )
    return top_titles.filter(col("count") >= cutoff * col("total")).selectExpr(
        "item AS title", "count AS postings"
    )
