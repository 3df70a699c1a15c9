"""Cluster Romanian and English job adverts into occupational families.

Clustering on all words would group adverts by language and boilerplate. A term is therefore kept only if it
is a title word or is used in both languages, and is weighted by its association with specific titles. Each
title is represented by the weighted terms of its adverts and linked to the most similar title with a higher
frequency (density peaks clustering, Rodriguez and Laio 2014). The resulting trees are the families, so the
number of clusters is determined by the data and all model state stays in DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    lit,
    log,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from jobmill.functions.text import is_non_empty, words
from jobmill.models.neighbours import find_nearest_higher_ranked
from jobmill.operators.graph import find_tree_roots
from jobmill.operators.keyed import first_per_key, skew_join, top_n_per_key
from jobmill.staging import stage

# Minimum document frequency of a term, regardless of table size.
MIN_TERM_ADVERTS = 3
# Minimum similarity for linking two titles. Description terms contribute 2/3 of it and title words 1/3.
MIN_SIMILARITY = 0.3

# The most frequent function words in each language.
STOP_WORDS = {
    "ro": ["și", "de", "în", "la", "cu", "pentru", "din", "pe"],
    "en": ["and", "of", "the", "is", "with", "for", "you", "to"],
}

# Maximum factor by which a term may be underrepresented in a language, given that language's share of adverts.
_MAX_LANGUAGE_BIAS = 3
_NAME_TERMS = 4
# Sentinel term added to every advert, so that its counts are the corpus totals.
_ANY_ADVERT = ""


def _detect_language(terms: Column) -> Column:
    ro_count, en_count = (
        size(array_intersect(terms, lit(STOP_WORDS[language])))
        for language in ("ro", "en")
    )
    return when(ro_count > en_count, "ro").when(en_count > 0, "en")


def _extract_advert_terms(postings: DataFrame) -> DataFrame:
    """Extract terms from the latest posting per URL, excluding company and location words.

    Postings with a description take precedence over title-only postings.
    """
    flagged_df = postings.withColumn("described", is_non_empty(col("description")))
    adverts = first_per_key(
        flagged_df, ["url"], [desc("described"), desc("posting_id")]
    )
    full_text = concat_ws(" ", "title", "description")
    entity_names = concat_ws(" ", "company", "location")
    tokenized_df = adverts.select(
        "url",
        "title",
        "described",
        array_except(words(full_text), words(entity_names)).alias("terms"),
        sort_array(array_except(words(col("title")), words(entity_names))).alias(
            "title_words"
        ),
    )
    # An advert with no title words gets its own node.
    node = when(size("title_words") > 0, xxhash64("title_words")).otherwise(
        xxhash64("url", "terms")
    )
    return tokenized_df.withColumns(
        {
            "node": node,
            "language": when(col("described"), _detect_language(col("terms"))),
        }
    )


def _term_statistics(adverts: DataFrame) -> DataFrame:
    """Compute each term's advert, title and per-language counts and the probability that two of its adverts share a title."""
    tokenized_df = adverts.withColumn("title", words(col("title")))
    occurrences = tokenized_df.select(
        "title", "language", explode(array_append("terms", _ANY_ADVERT)).alias("term")
    )
    in_title = array_contains("title", col("term")).alias("in_title")
    counts_per_title = occurrences.groupBy("term", xxhash64("title"), in_title).agg(
        F.count("*").alias("count"),
        *(
            count_if(col("language") == language).alias(language)
            for language in STOP_WORDS
        ),
    )

    def count_pairs(count: Column) -> Column:
        return count * (count - 1.0)

    term_stats = counts_per_title.groupBy("term").agg(
        F.sum("count").alias("adverts"),
        F.sum(when(col("in_title"), col("count"))).alias("titles"),
        *(F.sum(language).alias(language) for language in STOP_WORDS),
        try_divide(F.sum(count_pairs(col("count"))), count_pairs(F.sum("count"))).alias(
            "same_title"
        ),
    )
    return term_stats.filter(col("adverts") > 1)


def _term_weights(adverts: DataFrame) -> DataFrame:
    """Select informative terms and weight each by its log lift in the probability that two adverts share a title."""
    term_stats = stage(_term_statistics(adverts))
    corpus_stats = term_stats.filter(col("term") == _ANY_ADVERT).first()
    if corpus_stats is None:
        return term_stats.select(
            "term", lit(0.0).alias("weight"), lit(False).alias("in_title")
        )
    is_title_word = (2 * col("titles") >= col("adverts")).eqNullSafe(True)
    for language in STOP_WORDS:
        expected_count = (col("ro") + col("en")) * (
            corpus_stats[language] / max(corpus_stats.ro + corpus_stats.en, 1)
        )
        term_stats = term_stats.filter(
            is_title_word | (_MAX_LANGUAGE_BIAS * (col(language) + 1) >= expected_count)
        )
    doc_frequency = col("adverts") / corpus_stats.adverts
    # Fall back to inverse document frequency if all titles are unique.
    weight = (
        log(col("same_title") / corpus_stats.same_title)
        if corpus_stats.same_title
        else -log(doc_frequency)
    )
    is_informative = (
        (col("adverts") >= MIN_TERM_ADVERTS)
        & (col("adverts") < corpus_stats.adverts)
        & (weight > 0)
    )
    return term_stats.filter(is_informative).select(
        "term", weight.alias("weight"), is_title_word.alias("in_title")
    )


def _build_title_profiles(adverts: DataFrame) -> DataFrame:
    """Build a sparse term vector for each title.

    ``mass`` is the weighted term count, and ``value`` is ``mass`` L2-normalized separately over title words
    and other terms.
    """
    term_counts = (
        adverts.select("node", explode("terms").alias("term"))
        .groupBy("node", "term")
        .count()
    )
    weighted_df = skew_join(term_counts, _term_weights(adverts), ["term"], "inner")
    weighted_df = weighted_df.withColumn("mass", col("count") * col("weight"))
    l2_norm = sqrt(F.sum(col("mass") ** 2).over(Window.partitionBy("node", "in_title")))
    return weighted_df.select(
        "node", "term", "in_title", "mass", (col("mass") / l2_norm).alias("value")
    )


def _similarity_contribution(in_title: Column) -> Column:
    """Return the similarity weight: 1/3 for title words, 2/3 for other terms, or 1 if the title has no descriptions."""
    return when(col("rank.texts") == 0, 1.0).when(in_title, 1 / 3).otherwise(2 / 3)


def _find_parent_titles(adverts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find each title's ``parent``, if any: its nearest neighbour among the more frequent titles."""
    rank = struct(
        count_if("described").alias("texts"), F.count("*").alias("adverts"), "node"
    ).alias("rank")
    ranked_df = profiles.join(adverts.groupBy("node").agg(rank), "node")
    return find_nearest_higher_ranked(
        ranked_df.withColumn("weight", _similarity_contribution(col("in_title"))),
        MIN_SIMILARITY,
    )


def _assign_family_ids(sizes: DataFrame) -> DataFrame:
    """Assign each ``root`` a ``family`` id by descending size. The unpartitioned window covers only distinct sizes."""
    num_larger = F.sum("count").over(Window.orderBy(desc("size"))) - col("count")
    sizes_with_offsets = skew_join(
        sizes,
        sizes.groupBy("size").count().select("size", num_larger.alias("larger")),
        ["size"],
    )
    family_id = col("larger") + row_number().over(
        Window.partitionBy("size").orderBy("root")
    )
    return sizes_with_offsets.select("root", family_id.cast("int").alias("family"))


def cluster_job_families(postings: DataFrame) -> DataFrame:
    """Return one row per URL with its ``family`` id, numbered by descending size, and the family's top terms.

    Titles that never have a description are matched on title words alone, or form their own family.
    ``family`` is null if the advert's title has no informative terms or its cluster has fewer than
    ``MIN_TERM_ADVERTS`` adverts.
    """
    adverts = stage(_extract_advert_terms(postings))
    profiles = stage(_build_title_profiles(adverts))
    clustered_df = profiles.join(
        find_tree_roots(_find_parent_titles(adverts, profiles)), "node", "left"
    )
    clustered_df = stage(clustered_df.withColumn("root", coalesce("root", "node")))
    members = skew_join(
        adverts, clustered_df.select("node", "root").distinct(), ["node"]
    )

    sizes = (
        members.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.count("*").alias("size"))
    )
    term_scores = clustered_df.groupBy("root", "term").agg(
        F.round(F.sum("mass"), 6).alias("mass")
    )
    top_terms = top_n_per_key(
        term_scores, ["root"], [desc("mass"), "term"], _NAME_TERMS
    ).groupBy("root")
    family_terms = array_join(
        sort_array(collect_list(struct("rank", "term")))["term"], ", "
    ).alias("family_terms")
    families = _assign_family_ids(sizes.filter(col("size") >= MIN_TERM_ADVERTS)).join(
        top_terms.agg(family_terms), "root"
    )
    return skew_join(members, families, ["root"]).select(
        "url", "title", "language", "family", "family_terms"
    )
