"""Unicode-aware text helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

# Unicode whitespace plus the byte order mark. Spark's built-in `trim` and `\s` cover only a few of these.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
SPACE = r"[\p{IsWhite_Space}\ufeff]"
NOT_SPACE = r"[^\p{IsWhite_Space}\ufeff]"
COMBINING_MARK = r"\p{M}"
HTML_TAG = "<[^>]+>"


def trim(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim the result."""
    return F.trim(regexp_replace(text, f"{SPACE}+", " "))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, dropping numbers and punctuation. Null yields an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"\p{L}[\p{L}\p{M}+#]*"), 0
    )


def is_non_empty(text: Column) -> Column:
    """Check that the text is neither null nor empty. The result is never null."""
    return coalesce(text != "", lit(False))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def or_default(text: Column, default: str) -> Column:
    """Replace null and empty strings with ``default``."""
    return when(text != "", text).otherwise(default)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings. Null input yields null."""
    return reduce(
        operator.or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex at both ends. Unlike ``$``, this does not allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def normalize_nfd(text: Column) -> Column:
    """Apply Unicode canonical decomposition (NFD) with a vectorized Arrow kernel, as Spark has no built-in."""

    @arrow_udf("string")
    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    return normalize_batch(make_valid_utf8(text))


def normalize_nfd_array(texts: Column) -> Column:
    """Apply NFD normalization to each element of a string array."""

    @arrow_udf("array<string>")
    def normalize_batch(lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(lists).fill_null(0)
        offsets = pa.concat_arrays(
            [pa.array([0], lengths.type), pc.cumulative_sum(lengths)]
        )
        elements = pc.utf8_normalize(lists.flatten(), "NFD")
        return pa.ListArray.from_arrays(offsets, elements, mask=lists.is_null())

    return normalize_batch(transform(texts, lambda text: make_valid_utf8(text)))


def strip_diacritics(decomposed: Column) -> Column:
    """Strip diacritics from NFD-normalized text."""
    return regexp_replace(decomposed, COMBINING_MARK, "")
