"""Salary estimation in RON, trained on jobs that list a salary."""

import math

from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    transform,
    when,
)

from jobmill.functions.core import let
from jobmill.functions.places import place_key
from jobmill.functions.salary import salary_range
from jobmill.functions.tags import distinct_skills
from jobmill.functions.text import words
from jobmill.functions.workmode import normalized_workmode
from jobmill.models.crossfit import CrossFittedModel, field_tokens

# Fallback estimate when no job lists a salary.
DEFAULT_SALARY = 5000.0
# Monthly salaries have three to five digits; other amounts are hourly, yearly or invalid.
MIN_DIGITS, MAX_DIGITS = 3, 5


def build_salary_examples(jobs: DataFrame) -> DataFrame:
    """Add a ``label`` to every job: the midpoint of its salary range in RON, or null if it has no plausible one."""

    def valid_midpoint(salary: Column) -> Column:
        return when(
            (salary["currency"] == "RON") & (salary["low"] <= salary["high"]),
            salary["midpoint"],
        )

    return jobs.withColumn(
        "label",
        let(salary_range(col("salary"), MIN_DIGITS, MAX_DIGITS), valid_midpoint),
    )


class SalaryModel(CrossFittedModel):
    """Ridge regression on log salary, since seniority, occupation and city have multiplicative effects."""

    prior_targets = (math.log(DEFAULT_SALARY),)
    output_param = "predictionCol"

    @staticmethod
    def tokens() -> Column:
        return field_tokens(
            title=words(col("title")),
            tag=distinct_skills(col("tags")),
            place=transform("location", place_key),
            mode=array(normalized_workmode(col("workmode"))),
        )

    @staticmethod
    def target(label: Column) -> Column:
        return log(label)

    @staticmethod
    def estimator() -> Estimator:
        return LinearRegression(
            solver="l-bfgs", regParam=0.0003, standardization=False, maxIter=30
        )

    @staticmethod
    def outputs(output: Column) -> dict[str, Column]:
        min_salary = lit(10.0 ** (MIN_DIGITS - 1))
        max_salary = lit(10.0**MAX_DIGITS)
        return {"estimate": least(greatest(exp(output), min_salary), max_salary)}

    @staticmethod
    def evaluate(scored: DataFrame) -> DataFrame:
        def median_absolute_error(prediction: Column) -> Column:
            return percentile_approx(F.abs(prediction - col("label")), 0.5)

        labelled = scored.dropna(subset="label")
        median_salary = labelled.agg(percentile_approx("label", 0.5)).scalar()
        return labelled.withColumn("typical", median_salary).agg(
            count("*").alias("labelled"),
            median_absolute_error(col("estimate")).alias("median_error"),
            median_absolute_error(col("typical")).alias("baseline_median_error"),
        )
