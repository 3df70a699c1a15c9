"""A blocked Bloom filter of URLs, stored as a table so it can be built and queried without a broadcast.

All bits for a URL fall in one 64-bit word (Putze, Sanders and Singler 2007), so building the filter is
a ``bit_or`` aggregation per word and a lookup is a join on the word index. The filter uses three bytes
per URL, has no false negatives, and has a false positive rate of about 0.1%.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

_BITS_PER_URL = 24
_NUM_HASH_FUNCTIONS = 6
_WORDS_PER_SHARD = 1024


def _word_index(num_shards: Column) -> Column:
    return pmod(xxhash64("url"), num_shards * _WORDS_PER_SHARD).alias("word")


def _bit_mask() -> Column:
    """Build a URL's bit mask within its word, taking each bit position from six bits of a second hash."""
    mask_hash = xxhash64(lit("mask"), "url")
    positions = (
        shiftright(mask_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_NUM_HASH_FUNCTIONS)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits).alias("mask")


def build_url_filter(jobs: DataFrame) -> DataFrame:
    """Build a Bloom filter of the URLs in ``jobs``, with one row of 1,024 ``words`` per ``shard``."""
    num_shards = max(1, math.ceil(jobs.count() * _BITS_PER_URL / 64 / _WORDS_PER_SHARD))
    zero_masks = jobs.sparkSession.range(num_shards * _WORDS_PER_SHARD).selectExpr(
        "id AS word", "0L AS mask"
    )
    url_masks = jobs.select(_word_index(lit(num_shards).cast("bigint")), _bit_mask())
    words = (
        url_masks.unionByName(zero_masks)
        .groupBy("word")
        .agg(bit_or("mask").alias("bits"))
    )
    shard = expr(f"word div {_WORDS_PER_SHARD}").alias("shard")
    return words.groupBy(shard).agg(
        sort_array(collect_list(struct("word", "bits")))["bits"].alias("words")
    )


def query_url_filter(url_filter: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with a ``maybe_stored`` flag, using only the Bloom filter."""
    num_shards = lit(url_filter.count()).cast("bigint")
    words = url_filter.select(
        "shard", posexplode("words").alias("offset", "bits")
    ).select((col("shard") * _WORDS_PER_SHARD + col("offset")).alias("word"), "bits")
    lookups = (
        urls.select("url")
        .distinct()
        .select("url", _word_index(num_shards), _bit_mask())
    )
    all_bits_set = col("bits").bitwiseAND(col("mask")) == col("mask")
    return lookups.join(words, "word").select("url", all_bits_set.alias("maybe_stored"))
