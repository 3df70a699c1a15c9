"""Predict the probability that a stored job has expired, to prioritize a limited budget of link checks."""

from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)

from jobmill.functions.text import words
from jobmill.functions.times import days_between
from jobmill.functions.workmode import normalized_workmode
from jobmill.models.crossfit import CrossFittedModel, field_tokens
from jobmill.operators.liveness import (
    EXPIRED,
    classify_probes,
    filter_conclusive_checks,
    get_latest_per_url,
)


def with_as_of(jobs: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add ``as_of``, the reference time for age features. Defaults to the 90th percentile of ``scraped_at``."""
    if as_of:
        return jobs.withColumn("as_of", lit(as_of))
    p90_micros = jobs.agg(percentile_approx(unix_micros("scraped_at"), 0.9)).first()[0]
    return jobs.withColumn("as_of", timestamp_micros(lit(p90_micros).cast("bigint")))


def build_expiry_examples(jobs: DataFrame, probes: DataFrame) -> DataFrame:
    """Return all jobs with a ``label`` indicating whether the latest conclusive content check found them expired."""
    latest_checks = get_latest_per_url(
        filter_conclusive_checks(classify_probes(probes))
    )
    labels = latest_checks.select("url", (col("verdict") == EXPIRED).alias("label"))
    return with_as_of(jobs).join(labels, "url", "left")


def _age_in_weeks(timestamp_col: str) -> Column:
    return array(
        floor(days_between(col(timestamp_col), col("as_of")) / 7).cast("string")
    )


class ExpiryRiskModel(CrossFittedModel):
    """Logistic regression on a job's title, work mode, source, status and dates.

    Dates are encoded as ages in weeks, so a saved model also applies to jobs scraped later.
    """

    prior_targets = (0.0, 1.0)
    output_param = "probabilityCol"

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``risk`` column. Small batches should supply ``as_of``; for a full table it can be inferred."""
        return super().score(df if "as_of" in df.columns else with_as_of(df))

    @staticmethod
    def tokens() -> Column:
        return field_tokens(
            title=words(col("title")),
            mode=array(normalized_workmode(col("workmode"))),
            source=array("source"),
            status=array("status"),
            scraped=_age_in_weeks("scraped_at"),
            expires=_age_in_weeks("expirationdate"),
        )

    @staticmethod
    def target(label: Column) -> Column:
        return label.cast("int")

    @staticmethod
    def estimator() -> Estimator:
        return LogisticRegression(regParam=0.002, standardization=False, maxIter=25)

    @staticmethod
    def outputs(output: Column) -> dict[str, Column]:
        return {"risk": vector_to_array(output)[1]}

    @staticmethod
    def evaluate(scored_df: DataFrame) -> DataFrame:
        labelled_df = scored_df.dropna(subset="label").select(
            col("label").cast("double"), "risk"
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            labelled_df
        )
        has_both_labels = F.min("label") < F.max("label")
        return labelled_df.agg(
            count("*").alias("labelled"),
            when(has_both_labels, auc).alias("area_under_roc"),
        )
