"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, size, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream steps filter on it.

    Catalyst pushes a predicate through a projection by duplicating the projected expression. It does not push
    one through a generator, so ``explode`` acts as a pushdown barrier.
    """
    return df.select("*", explode(array(value)).alias(name))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in input order."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return F.filter(labels, lambda label: label.isNotNull())


def null_if_no_elements(elements: Column) -> Column:
    """Return the array, or null if it is empty."""
    return when(size(elements) > 0, elements)


def empty_string_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return array().cast("array<string>")
