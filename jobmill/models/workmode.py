"""Work mode classification from posting text, for sources that do not provide a work mode."""

from pyspark.ml import Estimator
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    lit,
)

from jobmill.functions.text import words
from jobmill.functions.workmode import WORKMODES, normalized_workmode
from jobmill.models.crossfit import CrossFittedModel, field_tokens
from jobmill.operators.postings import get_latest_described_postings


def build_workmode_examples(postings: DataFrame) -> DataFrame:
    """Return each URL's latest posting with a description, with its stated work mode (if any) as ``label``."""
    return get_latest_described_postings(postings, "url").withColumn(
        "label", normalized_workmode(col("workmode"))
    )


class WorkmodeModel(CrossFittedModel):
    """Naive Bayes classifier over title and description words. Training takes one pass per fold."""

    prior_targets = tuple(map(float, range(len(WORKMODES))))
    output_param = "probabilityCol"

    @staticmethod
    def tokens() -> Column:
        return array_distinct(
            concat(field_tokens(title=words(col("title"))), words(col("description")))
        )

    @staticmethod
    def target(label: Column) -> Column:
        return array_position(lit(list(WORKMODES)), label) - 1

    @staticmethod
    def estimator() -> Estimator:
        # Most hashed features are unused, so add-one smoothing would dominate the counts of a small class.
        return NaiveBayes(smoothing=0.05)

    @staticmethod
    def outputs(output: Column) -> dict[str, Column]:
        probabilities = vector_to_array(output)
        best_position = array_position(probabilities, array_max(probabilities)).cast(
            "int"
        )
        return {
            "predicted": element_at(lit(list(WORKMODES)), best_position),
            "confidence": array_max(probabilities),
        }

    @staticmethod
    def evaluate(scored: DataFrame) -> DataFrame:
        by_label = (
            scored.dropna(subset="label")
            .groupBy("label")
            .agg(
                count("*").alias("rows"),
                count_if(col("predicted") == col("label")).alias("right"),
            )
        )
        return by_label.agg(
            coalesce(F.sum("rows"), lit(0)).alias("labelled"),
            (F.sum("right") / F.sum("rows")).alias("accuracy"),
            (F.max("rows") / F.sum("rows")).alias("baseline_accuracy"),
        )
