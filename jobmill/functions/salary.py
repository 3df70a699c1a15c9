"""Salary range parsing. The job model stores ranges as strings in ``MIN-MAX CUR`` format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    split,
    struct,
    upper,
    when,
)

from jobmill.functions.core import let
from jobmill.functions.text import SPACE, anchor_pattern

# A salary range as written in job postings. Unanchored, so it also matches the suffix of a longer first number.
SALARY_RANGE_PATTERN = (
    rf"(\d{{3,4}}){SPACE}*+-{SPACE}*+(\d{{3,4}}){SPACE}*+(ron|eur|lei)"
)


def advertised_salary(lowered: Column) -> Column:
    """Extract the first salary range from lowercase text as ``MIN-MAX CUR``, or null if there is none."""
    return let(
        regexp_extract(lowered, SALARY_RANGE_PATTERN, 0),
        lambda match: when(
            match != "", upper(regexp_replace(match, SALARY_RANGE_PATTERN, "$1-$2 $3"))
        ),
    )


def salary_range(salary: Column, min_digits: int = 1, max_digits: int = 9) -> Column:
    """Parse a salary into a struct of ``low``, ``high``, ``midpoint`` and ``currency``, or null if malformed.

    LEI is the colloquial name for RON and is normalized to RON.
    """
    number_pattern = rf"\d{{{min_digits},{max_digits}}}"

    def build_struct(parts: Column) -> Column:
        low = parts[0].cast("bigint")
        high = parts[1].cast("bigint")
        return struct(
            low.alias("low"),
            high.alias("high"),
            ((low + high) / 2).alias("midpoint"),
            when(parts[2] == "EUR", "EUR").otherwise("RON").alias("currency"),
        )

    is_valid = salary.rlike(
        anchor_pattern(f"{number_pattern}-{number_pattern} (?:RON|LEI|EUR)")
    )
    return when(is_valid, let(split(salary, "[- ]"), build_struct))
