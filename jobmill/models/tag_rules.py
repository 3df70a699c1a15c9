"""Tag suggestions for jobs without a description, using association rules from title words to tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from jobmill.functions.core import empty_string_array
from jobmill.functions.tags import distinct_skills
from jobmill.functions.text import words
from jobmill.models.crossfit import NUM_FOLDS, assign_fold
from jobmill.operators.keyed import skew_join, top_n_per_key
from jobmill.staging import stage

MAX_SUGGESTIONS = 3
# Minimum share of the jobs containing a rule's word that must also have its tag.
MIN_CONFIDENCE = 0.05

# Pseudo-count added to each word's job count, so that rare words yield low-confidence rules.
_SMOOTHING = 5
# Added to every title. Its rules are the most common tags, which pad short suggestion lists.
_WILDCARD_WORD = ""


def _explode_title_words() -> Column:
    return explode(
        array_append(array_distinct(words(col("title"))), _WILDCARD_WORD)
    ).alias("word")


def select_titled_jobs(jobs: DataFrame) -> DataFrame:
    """Select ``url``, ``title`` and the ``known`` tags of jobs with a non-empty title."""
    return jobs.filter(col("title") != "").select(
        "url", "title", distinct_skills(col("tags")).alias("known")
    )


def learn_tag_rules(jobs: DataFrame) -> DataFrame:
    """Learn association rules as rows of ``fold``, ``word``, ``tag`` and ``confidence``.

    Titles are hashed into folds, and each fold's rules are learned only from jobs in the other folds. A single
    aggregation computes the counts for all folds.
    """
    tagged = select_titled_jobs(jobs).filter(size("known") > 0)
    title_words = tagged.select(
        assign_fold("title").alias("fold"), _explode_title_words(), "known"
    )
    # Append a null tag to count all jobs that contain the word.
    word_tags = title_words.withColumn("tag", explode(array_append("known", lit(None))))
    out_of_fold_counts = array(
        *(count_if(col("fold") != fold) for fold in range(NUM_FOLDS))
    )
    pair_counts = word_tags.groupBy("word", "tag").agg(out_of_fold_counts.alias("jobs"))
    counts = stage(
        pair_counts.select("word", "tag", posexplode("jobs").alias("fold", "jobs"))
    )
    word_counts = counts.filter(col("tag").isNull()).select(
        "fold", "word", col("jobs").alias("with_word")
    )
    rules = skew_join(
        counts.filter("tag IS NOT NULL AND jobs > 0"),
        word_counts,
        ["fold", "word"],
        "inner",
    ).select(
        "fold",
        "word",
        "tag",
        (col("jobs") / (col("with_word") + _SMOOTHING)).alias("confidence"),
    )
    is_wildcard = col("word") == _WILDCARD_WORD
    wildcard_rules = top_n_per_key(
        rules.filter(is_wildcard),
        ["fold"],
        [desc("confidence"), "tag"],
        MAX_SUGGESTIONS,
    ).drop("rank")
    return rules.filter(
        ~is_wildcard & (col("confidence") >= MIN_CONFIDENCE)
    ).unionByName(wildcard_rules)


def suggest_tags(rules: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``suggested``, the top three tags for each ``title``. Each distinct title is scored once."""
    titles = jobs.select("title").distinct().withColumn("fold", assign_fold("title"))
    title_words = titles.select("*", _explode_title_words()).filter(
        col("word") != _WILDCARD_WORD
    )
    # Wildcard rules apply to every title, so attach them with a scalar subquery to avoid a hot join key.
    wildcard_rules = rules.filter(col("word") == _WILDCARD_WORD).selectExpr(
        "fold AS rule_fold", "tag", "confidence"
    )
    fallback = titles.withColumn(
        "rules",
        wildcard_rules.agg(collect_list(struct(*wildcard_rules.columns))).scalar(),
    )
    fallback = fallback.select("title", "fold", inline("rules")).filter(
        "fold = rule_fold"
    )
    matches = skew_join(title_words, rules, ["fold", "word"], "inner").unionByName(
        fallback, allowMissingColumns=True
    )
    # Squaring lets one strong rule outweigh several weak ones; decimals make the sum order-independent.
    weight = F.pow("confidence", lit(2)).cast("decimal(7, 6)")
    scores = matches.groupBy("title", "tag").agg(F.sum(weight).alias("score"))
    top_tags = top_n_per_key(scores, ["title"], [desc("score"), "tag"], MAX_SUGGESTIONS)
    suggestions = top_tags.groupBy("title").agg(
        sort_array(collect_list(struct("rank", "tag")))["tag"].alias("suggested")
    )
    return skew_join(jobs, suggestions, ["title"]).withColumn(
        "suggested", coalesce("suggested", empty_string_array())
    )


def evaluate_suggestions(suggestions: DataFrame) -> DataFrame:
    """Compute the hit rate of suggestions against ``known`` tags, and that of a most-common-tags baseline."""

    def hit_rate(prediction_col: str) -> Column:
        return avg(size(array_intersect(prediction_col, "known"))) / MAX_SUGGESTIONS

    tagged = suggestions.filter(size("known") > 0)
    tag_counts = tagged.select(explode("known").alias("tag")).groupBy("tag").count()
    most_common_tags = (
        tag_counts.orderBy(desc("count"), "tag")
        .limit(MAX_SUGGESTIONS)
        .agg(collect_list("tag"))
        .scalar()
    )
    return tagged.withColumn("commonest", most_common_tags).agg(
        count("*").alias("labelled"),
        hit_rate("suggested").alias("hit_rate"),
        hit_rate("commonest").alias("baseline_hit_rate"),
    )
