"""Discovery of skills and tools that are missing from the tagging vocabularies.

Postings mention skills in recurring context patterns (frames) such as "experience with _ and". Known skills are
used as seeds to find those frames, and any other term that fills them is a candidate (after Riloff and Jones 1999).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobmill.functions.core import let
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.staging import stage

# A frame is trusted if enough distinct known skills fill it and they account for at least this share of its matches.
MIN_FRAME_SKILLS = 3
MIN_FRAME_PRECISION = 0.5
# A candidate must occur in several trusted frames and in postings from several employers.
MIN_FRAMES = 2
MIN_EMPLOYERS = 2

# Words may contain the symbols found in names such as c++, .net and tcp/ip. Delimiters end a phrase.
_WORD_PATTERN = r"(?:\.(?<![^\s(]\.))?[\p{L}\p{N}][\p{L}\p{M}\p{N}+#]*+(?:[./&-][\p{L}\p{M}\p{N}+#]++)*+"
_DELIMITERS = list(".,;:!?()\n")
_TOKEN_PATTERN = f"{_WORD_PATTERN}|[{''.join(_DELIMITERS)}]"
_BOUNDARY_TOKEN = "\n"
# A frame consists of the two tokens before a term and the token after it.
_FRAME_COLUMNS = ["lead", "before", "after"]


def _tokenize_postings(postings: DataFrame) -> DataFrame:
    """Tokenize each distinct description of each URL."""
    with_description = postings.filter(col("description") != "").withColumn(
        "text", xxhash64("description")
    )
    tokens = regexp_extract_all(lower("description"), lit(_TOKEN_PATTERN), 0)
    padded = concat(lit([_BOUNDARY_TOKEN] * 2), tokens, lit([_BOUNDARY_TOKEN]))
    return first_per_key(with_description, ["url", "text"], ["posting_id"]).select(
        "cif", padded.alias("tokens")
    )


def _split_phrases(tokenized: DataFrame) -> DataFrame:
    """Split ``tokens`` into phrases, each including its two preceding tokens and its closing delimiter."""
    tokens = col("tokens")

    def split_at(positions: Column) -> Column:
        starts, ends = (
            F.slice(positions, offset, F.size(positions) - 1) for offset in (1, 2)
        )
        return zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start, end - start + 2)
        )

    delimiter_positions = F.filter(
        sequence(lit(1), F.size(tokens) - 1), lambda i: tokens[i].isin(_DELIMITERS)
    )
    return tokenized.select(
        "cif", explode(let(delimiter_positions, split_at)).alias("tokens")
    ).filter(F.size(tokens) > 3)


def _map_word_positions(func: Callable[[Column], Column]) -> Column:
    return transform(sequence(lit(2), F.size("tokens") - 2), lambda start: func(start))


def _left_context_columns(start: Column) -> list[Column]:
    return [
        col("tokens")[start - 2].alias("lead"),
        col("tokens")[start - 1].alias("before"),
    ]


def _slice_term(start: Column, end: Column) -> Column:
    return array_join(F.slice("tokens", start + 1, end - start), " ").alias("term")


def _find_skill_frames(phrases: DataFrame, known_skills: Sequence[str]) -> DataFrame:
    """Return the frames filled by at least ``MIN_FRAME_SKILLS`` distinct known skills."""
    max_skill_words = max((skill.count(" ") + 1 for skill in known_skills), default=1)

    def ngrams_from(start: Column) -> Column:
        def term_with_frame(end: Column) -> Column:
            return struct(
                *_left_context_columns(start),
                _slice_term(start, end),
                col("tokens")[end].alias("after"),
            )

        return transform(
            sequence(start + 1, least(start + max_skill_words, F.size("tokens") - 1)),
            term_with_frame,
        )

    mentions = phrases.select(inline(flatten(_map_word_positions(ngrams_from)))).filter(
        col("term").isin(list(known_skills))
    )
    skill_counts = mentions.groupBy(*_FRAME_COLUMNS).agg(
        count_distinct("term").alias("skills")
    )
    return skill_counts.filter(col("skills") >= MIN_FRAME_SKILLS)


def _count_frame_terms(phrases: DataFrame, known_skills: Sequence[str]) -> DataFrame:
    """Count the ``uses`` of each term, of any length, per employer and skill frame.

    Only word positions are joined to the frames; a term is sliced from its phrase once the closing token is found.
    Each frame takes the shortest match, from its last opening to the first closing token after it. Its terms
    therefore never overlap, and their total word count is bounded by the phrase length.
    """
    positions = phrases.select(
        "phrase",
        inline(
            _map_word_positions(
                lambda i: struct(*_left_context_columns(i), i.alias("start"))
            )
        ),
    )
    frame = btrim(
        concat_ws(" ", "lead", "before", lit("_"), "after"), lit(f" {_BOUNDARY_TOKEN}")
    ).alias("frame")
    frame_starts = skew_join(
        positions,
        stage(_find_skill_frames(phrases, known_skills)),
        ["lead", "before"],
        "inner",
    )
    sorted_starts = sort_array(collect_list(struct(frame, "start", "after"))).alias(
        "opened"
    )
    starts_by_phrase = frame_starts.groupBy("phrase").agg(sorted_starts)

    def extract_term(match: Column, index: Column) -> Column:
        next_match = get("opened", index + 1)
        max_end = when(
            next_match["frame"] == match["frame"], next_match["start"]
        ).otherwise(F.size("tokens") - 1)
        candidate_ends = sequence(match["start"] + 1, max_end)
        ends = F.slice(
            F.filter(candidate_ends, lambda end: col("tokens")[end] == match["after"]),
            1,
            1,
        )
        return transform(
            ends,
            lambda end: struct(
                match["frame"].alias("frame"), _slice_term(match["start"], end)
            ),
        )

    frame_terms = phrases.join(starts_by_phrase, "phrase").select(
        "cif", inline(flatten(transform("opened", extract_term)))
    )
    term_counts = frame_terms.groupBy("frame", "term", "cif").agg(
        count("*").alias("uses")
    )
    return term_counts.withColumn("known", col("term").isin(list(known_skills)))


def _candidates(term_counts: DataFrame) -> DataFrame:
    precision = (F.sum(when(col("known"), col("uses"))) / F.sum("uses")).alias(
        "precision"
    )
    trusted_frames = (
        term_counts.groupBy("frame")
        .agg(precision)
        .filter(col("precision") >= MIN_FRAME_PRECISION)
    )
    mentions = skew_join(
        term_counts.filter(~col("known")), trusted_frames, ["frame"], "inner"
    )
    candidates = mentions.groupBy("term").agg(
        F.sum("uses").alias("mentions"),
        count_distinct("cif").alias("employers"),
        count_distinct("frame").alias("frames"),
        F.round(F.sum(col("uses") * col("precision")) / F.sum("uses"), 3).alias(
            "confidence"
        ),
        max_by("frame", struct("precision", "frame")).alias("best_frame"),
    )
    return candidates.filter(
        (col("frames") >= MIN_FRAMES) & (col("employers") >= MIN_EMPLOYERS)
    )


def _drop_padded_candidates(
    candidates: DataFrame, known_skills: Sequence[str]
) -> DataFrame:
    """Drop candidates that contain a known skill or another candidate as a shorter n-gram."""
    words = split("term", " ")
    # Only generate n-grams as long as some term. Collecting is safe: 1,000 distinct lengths need half a million words.
    term_lengths = {
        size for (size,) in candidates.select(F.size(words)).distinct().collect()
    }
    term_lengths = lit(
        sorted({1, *term_lengths, *(skill.count(" ") + 1 for skill in known_skills)})
    )

    def ngrams_from(start: Column) -> Column:
        lengths = F.filter(
            term_lengths, lambda length: length <= F.size(words) - start + 1
        )
        return transform(
            lengths, lambda length: array_join(F.slice(words, start, length), " ")
        )

    ngrams = flatten(transform(sequence(lit(1), F.size(words)), ngrams_from))
    subterms = candidates.select(
        "term", explode(array_remove(ngrams, col("term"))).alias("part")
    )
    candidate_lookup = candidates.select(
        col("term").alias("part"), lit(True).alias("is_candidate")
    )
    padded = skew_join(subterms, candidate_lookup, ["part"]).filter(
        col("is_candidate") | col("part").isin(list(known_skills))
    )
    return candidates.join(padded, "term", "left_anti")


def suggest_skill_terms(postings: DataFrame, known_skills: Sequence[str]) -> DataFrame:
    """Return terms that occur in the same frames as the lowercase ``known_skills``, with supporting statistics.

    ``confidence`` is the share of matches that are known skills in the term's frames, weighted by its mentions.
    """
    # The generated IDs are non-deterministic, so stage them before anything references them.
    phrases = stage(
        _split_phrases(_tokenize_postings(postings)).withColumn(
            "phrase", monotonically_increasing_id()
        )
    )
    term_counts = stage(_count_frame_terms(phrases, known_skills))
    return _drop_padded_candidates(stage(_candidates(term_counts)), known_skills)
