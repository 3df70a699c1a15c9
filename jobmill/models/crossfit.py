"""Cross-fitted MLlib models over bag-of-tokens features.

Rows are assigned to folds by URL hash, and each fold is scored by a model trained on the other folds.
No row is scored by a model that saw its label, so the predictions for labelled rows are out-of-fold and
can be used directly for evaluation.
"""

from abc import ABC, abstractmethod
from functools import partial
from typing import ClassVar, Self

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from jobmill.session import run_concurrently
from jobmill.staging import stage

NUM_FOLDS = 3

# Feature hashing keeps the model size fixed without dropping any tokens.
_NUM_FEATURES = 2**16
_PRIOR_ROWS = 5
_OUTPUT_PARAMS = ("predictionCol", "rawPredictionCol", "probabilityCol")


def assign_fold(key: str) -> Column:
    """Hash a key column to a fold index. The salt keeps folds independent of Spark's own hash partitioning."""
    return pmod(xxhash64(lit("fold"), key), lit(NUM_FOLDS)).cast("int")


def field_tokens(**fields: Column) -> Column:
    """Concatenate string arrays into one bag of tokens, prefixing each token with its field name."""

    def add_prefix(name: str, values: Column) -> Column:
        non_null_values = coalesce(array_compact(values), array())
        return transform(non_null_values, lambda value: concat(lit(f"{name}="), value))

    return concat(*(add_prefix(name, values) for name, values in fields.items()))


class CrossFittedModel(ABC):
    """A feature hashing stage and one model per fold, saved together as an MLlib pipeline."""

    # Targets for a few synthetic examples with no real tokens. They are added to every training set so
    # that it is never empty or missing a class.
    prior_targets: ClassVar[tuple[float, ...]]
    # The estimator param that names the output column passed to `outputs`.
    output_param: ClassVar[str]

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    @staticmethod
    @abstractmethod
    def tokens() -> Column:
        """Return a row's feature tokens, which are the model's only input."""

    @staticmethod
    @abstractmethod
    def target(label: Column) -> Column:
        """Convert a label to a numeric training target, preserving nulls."""

    @staticmethod
    @abstractmethod
    def estimator() -> Estimator:
        """Return a new, unfitted estimator."""

    @staticmethod
    @abstractmethod
    def outputs(output: Column) -> dict[str, Column]:
        """Derive the prediction columns from the estimator's output."""

    @staticmethod
    @abstractmethod
    def evaluate(scored_df: DataFrame) -> DataFrame:
        """Return one row of evaluation metrics for the labelled rows scored by ``train``."""

    @classmethod
    def _fit_fold(cls, labelled_df: DataFrame, fold: int) -> Transformer:
        estimator = cls.estimator()
        output_cols = {
            name: f"{name}_{fold}"
            for name in _OUTPUT_PARAMS
            if estimator.hasParam(name)
        }
        return estimator.setParams(labelCol="target", **output_cols).fit(
            labelled_df.filter(~col("fold").eqNullSafe(fold))
        )

    @classmethod
    def train(cls, examples: DataFrame) -> tuple[Self, DataFrame]:
        """Train on the ``examples`` that have a ``label`` and return the model and predictions for all examples."""
        spark = examples.sparkSession
        priors_df = spark.range(_PRIOR_ROWS, numPartitions=1).select(
            explode(lit(list(cls.prior_targets))).alias("target"),
            lit([""]).alias("tokens"),
        )
        derived_cols = {
            "fold": assign_fold("url"),
            "target": cls.target(col("label")).cast("double"),
            "tokens": cls.tokens(),
        }
        prepared_df = examples.withColumns(derived_cols).select(
            "url", "label", *derived_cols
        )
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        )
        features_df = stage(
            hashing_tf.transform(
                prepared_df.unionByName(priors_df, allowMissingColumns=True)
            ).drop("tokens")
        )
        labelled_df = features_df.filter(col("target").isNotNull())
        fold_models = run_concurrently(
            spark,
            *(partial(cls._fit_fold, labelled_df, fold) for fold in range(NUM_FOLDS)),
        )
        model = cls(PipelineModel([hashing_tf, *fold_models]))
        return model, model._score_vectors(
            features_df.filter(col("fold").isNotNull()), ["url", "label"]
        )

    def _score_vectors(
        self, features_df: DataFrame, passthrough_cols: list[str]
    ) -> DataFrame:
        fold_outputs = (
            when(assign_fold("url") == fold, col(f"{self.output_param}_{fold}"))
            for fold in range(NUM_FOLDS)
        )
        scored_df = (
            PipelineModel(self.pipeline.stages[1:])
            .transform(features_df)
            .withColumn("output", coalesce(*fold_outputs))
        )
        return scored_df.select(
            *passthrough_cols,
            *(value.alias(name) for name, value in self.outputs(col("output")).items()),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction columns to ``df``, which must have ``url`` and the columns that ``tokens`` reads."""
        hashing_tf = self.pipeline.stages[0]
        return self._score_vectors(
            hashing_tf.transform(df.withColumn("tokens", self.tokens())), df.columns
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(path)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        return cls(PipelineModel.load(path))
