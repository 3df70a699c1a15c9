"""Toxicity scoring with a linear-chain CRF that tags toxic spans and aggregates its marginals per document.

:func:`fit_tagger` trains on token-level labels. When only document-level labels are available, :func:`train`
derives weak token labels: a token in a toxic document is labelled toxic if its word or stem is strongly
associated with toxic documents. Scoring needs no shuffle and uses a broadcast model with a fixed size of 8 MB.
"""

import math
import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    inline,
    lit,
    log,
    substring,
    transform,
    when,
    xxhash64,
)

from jobmill.functions.core import with_column_evaluated_once
from jobmill.llm import arrays, crf, minhash
from jobmill.llm.corpus import map_texts, text_bytes
from jobmill.operators.keyed import first_per_key, unique_column_name, skew_join
from jobmill.staging import Scratch, stage

_STEM_LENGTHS = (4, 5, 6, 7)
# Minimum ratio of a cue's odds of occurring in a toxic document to the corpus-wide odds.
_CUE_ODDS_RATIO = 12
_CALIBRATION_FOLDS = 5
_ASSESSMENT_SCHEMA = """struct<
    score: double, n_tokens: bigint, toxic_tokens: double, spans: array<struct<start: bigint, end: bigint>>
>"""


def _is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _split_tokens(texts: pa.Array) -> arrays.WordSpans:
    return arrays.split_words(
        texts, lambda data: arrays.classify_characters(data, _is_word_character)
    )


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens, defined as runs of Unicode letters, marks and digits."""

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        words = _split_tokens(texts)
        return arrays.make_list_array(
            words.offsets, pc.utf8_lower(words.values().cast(pa.string()))
        )

    return map_texts(text_bytes(text), tokenize_batch, "array<string>")


def _calibration_features(toxic_tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    density = toxic_tokens / np.maximum(n_tokens, 1)
    return np.column_stack(
        [
            np.ones(len(n_tokens)),
            np.log1p(toxic_tokens),
            density,
            np.log1p(n_tokens / 200),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights and the coefficients of the logistic calibration curve that maps marginals to a score.

    The calibration features are an intercept, the expected count and fraction of toxic tokens, and the
    document length.
    """

    weights: np.ndarray
    curve: tuple[float, ...] = (-4.5, 6.0, 5.0, -1.0)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame that can be stored like any other table."""
        return spark.createDataFrame(
            pa.table({"weights": [self.weights], "curve": [self.curve]})
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "ToxicityModel":
        """Deserialize a model from the output of :meth:`to_table`."""
        row = model_df.toArrow()
        return cls(row["weights"][0].values.to_numpy(), tuple(row["curve"][0].as_py()))

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's score, token counts and spans of tokens with a toxic probability of at least 0.5."""
        words = _split_tokens(texts)
        marginals = crf.forward_backward(
            self.weights, crf.Tokens.of(words.offsets, words.values())
        ).marginals
        text_indices = arrays.offsets_to_parent_indices(words.offsets)
        n_tokens = np.diff(words.offsets)
        toxic_tokens = np.bincount(text_indices, marginals, len(texts)).astype(float)
        scores = _sigmoid(
            _calibration_features(toxic_tokens, n_tokens) @ self.curve
        ) * (n_tokens > 0)

        run_starts, run_ends = arrays.find_true_runs(marginals >= 0.5, words.offsets)
        continuation_offsets = np.flatnonzero(words.data >> 6 == 2)
        byte_offsets = (
            words.text_starts[text_indices[run_starts]],
            words.starts[run_starts],
            words.ends[run_ends - 1],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_offsets, offset)
            for offset in byte_offsets
        )
        spans = arrays.make_struct_array(start=start - text_start, end=end - text_start)
        spans_by_text = arrays.make_list_array(
            np.searchsorted(run_starts, words.offsets), spans
        )
        return arrays.make_struct_array(
            score=scores,
            n_tokens=n_tokens,
            toxic_tokens=toxic_tokens,
            spans=spans_by_text,
        )


def _sample_within_budget(
    df: DataFrame, stratum: Column, size: Column, budget: int
) -> DataFrame:
    """Take a hash-based sample of distinct rows whose total ``size`` is at most ``budget`` per ``stratum``."""
    candidates_df = df.select(
        "*",
        stratum.alias("kind"),
        size.alias("size"),
        (xxhash64("*") / 2.0**64 + 0.5).alias("draw"),
    )
    candidates_df = candidates_df.filter(col("size").between(1, budget))
    sample_rate = lit(0.0)
    for value, total in candidates_df.groupBy("kind").sum("size").collect():
        sample_rate = when(col("kind") == value, 2 * budget / total).otherwise(
            sample_rate
        )
    running_total = F.sum("size").over(Window.partitionBy("kind").orderBy("draw"))
    sampled_df = (
        candidates_df.filter(col("draw") <= sample_rate)
        .distinct()
        .withColumn("so_far", running_total)
    )
    return sampled_df.filter(col("so_far") <= budget).select(*df.columns)


def _fit_crf(sample_df: DataFrame) -> ToxicityModel:
    sorted_table = (
        sample_df.withColumn("order", xxhash64("tokens", "tags"))
        .toArrow()
        .sort_by("order")
    )
    tokens, tags = (sorted_table[name].combine_chunks() for name in ("tokens", "tags"))
    labels = tags.flatten().fill_null(False).to_numpy(zero_copy_only=False)
    return ToxicityModel(
        crf.fit(crf.Tokens.of(*arrays.unpack_list_array(tokens)), labels)
    )


def fit_tagger(sequences: DataFrame, sample_tokens: int = 600_000) -> ToxicityModel:
    """Fit the CRF on arrays of non-empty ``tokens`` and their boolean ``tags``.

    Training uses at most ``sample_tokens`` tokens, with half of that budget reserved for sequences that
    contain a toxic token.
    """
    valid_df = sequences.filter(F.size("tokens") == F.size("tags")).select(
        "tokens", "tags"
    )
    return _fit_crf(
        _sample_within_budget(
            valid_df,
            array_contains("tags", True).eqNullSafe(True),
            F.size("tags"),
            sample_tokens // 2,
        )
    )


def _word_and_stems(word_col: str) -> Column:
    """Explode a word into one ``cue`` row for the word itself and one for each prefix stem."""
    stems = (
        when(
            F.length(word_col) > length,
            concat(substring(word_col, 1, length), lit("-")),
        )
        for length in _STEM_LENGTHS
    )
    return explode(array(word_col, *stems)).alias("cue")


def find_toxic_cues(examples: DataFrame) -> DataFrame:
    """Find the words and stems strongly associated with the toxic class in ``examples`` (``tokens``, ``toxic``).

    A word is counted once per distinct bigram it starts, so duplicate documents do not inflate the counts.
    To correct for multiple testing, a cue's likelihood ratio must exceed the vocabulary size.
    """
    next_tokens = F.slice("tokens", 2, F.size("tokens")).alias("following")
    bigrams = examples.select(
        "toxic", inline(arrays_zip(col("tokens").alias("word"), next_tokens))
    )
    distinct_bigrams = bigrams.select(
        "word", F.hash("following").alias("following"), "toxic"
    ).distinct()
    word_counts = distinct_bigrams.groupBy("word").agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )
    word_counts = stage(word_counts)
    n_words, toxic_total, clean_total = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    base_rate = ((toxic_total or 0) + 1) / ((toxic_total or 0) + (clean_total or 0) + 2)

    cues = word_counts.select(_word_and_stems("word"), "toxic", "clean").filter(
        "cue IS NOT NULL"
    )
    cues = cues.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / (toxic + clean) / expected_rate)).otherwise(
            0
        )
        for count, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    meets_odds_ratio = toxic * (1 - base_rate) >= _CUE_ODDS_RATIO * clean * base_rate
    return cues.filter(
        meets_odds_ratio & (log_likelihood_ratio >= math.log(n_words + 1))
    ).select("cue")


def label_tokens(examples: DataFrame, cues: DataFrame) -> DataFrame:
    """Return each example's ``tokens`` with ``tags`` marking the tokens of ``toxic`` examples that match a cue."""
    keyed_df = examples.withColumn("example", xxhash64("tokens", "toxic"))
    words = keyed_df.filter("toxic").select(
        "example", explode(array_distinct("tokens")).alias("word")
    )
    matched_words = skew_join(
        words.select("*", _word_and_stems("word")), cues, ["cue"], "left_semi"
    )
    joined_df = keyed_df.join(
        matched_words.groupBy("example").agg(collect_set("word").alias("cued")),
        "example",
        "left",
    )
    tags = transform(
        "tokens", lambda token: array_contains("cued", token).eqNullSafe(True)
    )
    return joined_df.select("tokens", tags.alias("tags"))


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the calibration curve on a bounded sample by Newton's method, with the current coefficients as the prior."""
    scored_df = score_toxicity(examples, model).select(
        "toxicity.toxic_tokens", "toxicity.n_tokens", "toxic"
    )
    toxic_tokens, n_tokens, labels = (
        column.to_numpy() for column in scored_df.toArrow().columns
    )
    features = _calibration_features(toxic_tokens, n_tokens)
    coefficients = np.array(model.curve)
    for _ in range(100):
        scores = _sigmoid(features @ coefficients)
        hessian = features.T * (scores * (1 - scores)) @ features + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(
            hessian, features.T @ (scores - labels) + coefficients - model.curve
        )
        coefficients -= step / max(2 * np.abs(step).max(), 1)
    return replace(model, curve=tuple(coefficients.tolist()))


def _minhash_keys(texts: pa.Array) -> pa.Array:
    return pa.array(
        minhash.compute_signatures(*minhash.shingle_hashes(texts, 3), 1)
        .ravel()
        .view(np.int64)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a hash-based sample of at most ``max_labels`` labelled document ids.

    The limit keeps the labels small enough to broadcast. Null labels are ignored, and conflicting labels
    resolve to toxic.
    """
    resolved_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = resolved_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_labels
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )


def train(
    examples: DataFrame, sample_tokens: int = 600_000, calibration_rows: int = 10_000
) -> ToxicityModel:
    """Train a model on documents with a ``text`` and a boolean ``toxic`` label, ignoring unlabelled rows.

    Examples are deduplicated by MinHash key and label to remove near-duplicates, then split 80/20. Cues are
    counted on the training split, and the CRF is fitted on at most ``sample_tokens`` of its tokens. The
    calibration curve is fitted on at most ``calibration_rows`` rows of the held-out split. If there are no
    toxic examples, the model flags nothing as toxic.
    """
    labelled_df = examples.filter("toxic IS NOT NULL").select(
        text_bytes().alias("text"), col("toxic").cast("boolean")
    )
    labelled_df = labelled_df.withColumn(
        "family", map_texts("text", _minhash_keys, "bigint")
    )
    with Scratch(examples.sparkSession) as scratch:
        deduplicated_df = scratch.stage(
            first_per_key(labelled_df, ["family", "toxic"], ["text"])
        )
        is_holdout = col("family") % _CALIBRATION_FOLDS == 0
        tokenized_df = scratch.stage(
            deduplicated_df.filter(~is_holdout).select(
                tokenize("text").alias("tokens"), "toxic"
            )
        )
        sample_df = scratch.stage(
            _sample_within_budget(
                tokenized_df, col("toxic"), F.size("tokens"), sample_tokens // 2
            )
        )
        model = _fit_crf(label_tokens(sample_df, find_toxic_cues(tokenized_df)))
        return _calibrate(
            model,
            _sample_within_budget(
                deduplicated_df.filter(is_holdout), lit(True), lit(1), calibration_rows
            ),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "toxicity"
) -> DataFrame:
    """Add a struct column with each document's ``score`` (0 to 1) and toxic ``spans`` as code point offsets.

    The struct also contains ``n_tokens`` and the expected number of ``toxic_tokens``. Null texts and texts
    without tokens score 0.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.curve)
    )
    assessment = map_texts(
        text_bytes(),
        lambda texts: ToxicityModel(*broadcast_params.value).assess(texts),
        _ASSESSMENT_SCHEMA,
    )
    return with_column_evaluated_once(docs.drop(output), output, assessment)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep only the rows of ``docs`` whose toxicity score is below ``threshold``."""
    temp_col = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, temp_col)
        .filter(col(temp_col)["score"] < threshold)
        .drop(temp_col)
    )
