"""Tag extraction from job posting text."""

from collections.abc import Iterator, Sequence
from itertools import count

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    transform,
    when,
)

from jobmill.functions.core import (
    matching_labels,
    let,
    empty_string_array,
    null_if_no_elements,
)
from jobmill.functions.text import (
    SPACE,
    contains_any,
    normalize_nfd_array,
    is_non_empty,
    trim,
    strip_diacritics,
)

MAX_TAGS = 20
MAX_BOARD_TAGS = 15

# Experience requirements in Romanian and English; group 1 captures the minimum number of years.
# The lookbehind prevents the search from restarting inside a long number.
YEARS_RANGE_PATTERN = rf"(\d(?<!\d\d)\d*+)-\d++{SPACE}*+ani"
MINIMUM_YEARS_PATTERN = rf"minimum{SPACE}*+(\d++){SPACE}*+years"

# Education and employment type tags mapped to their keywords, in output order.
FLAG_KEYWORDS = {
    "bachelor": ("bachelor",),
    "master": ("master",),
    "internship": ("internship",),
    "part-time": ("part-time", "part time"),
    "remote": ("remote",),
    "hybrid": ("hybrid",),
}


def find_mentioned_terms(terms: Sequence[str], *texts: Column) -> Column:
    """Return the terms that occur in any of the texts, ignoring case, in the order of ``terms``.

    ``terms`` must be distinct, non-empty, lowercase literals; ``texts`` are string or string array columns.
    Matches inside words and overlapping matches count. An Aho-Corasick automaton finds all terms in a single
    pass, whereas ``contains`` would scan each text once per term.
    """
    if not terms:
        return empty_string_array()
    # Join the texts with a character that appears in no term, so a match cannot span two texts.
    alphabet = set("".join(terms))
    separator = next(
        character
        for character in map(chr, count())
        if character.lower() not in alphabet
    )

    @arrow_udf("array<string>")
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for index, term in enumerate(terms):
            automaton.add_word(term, index)
        automaton.make_automaton()

        def match_terms(text: str) -> list[str]:
            term_indices = {index for _, index in automaton.iter(text.lower())}
            return [terms[index] for index in sorted(term_indices)]

        for batch in batches:
            yield pa.array(
                map(match_terms, batch.to_numpy(zero_copy_only=False)),
                pa.list_(pa.string()),
            )

    return find_terms(make_valid_utf8(concat_ws(separator, *texts)))


def experience_tags(lowered: Column) -> Column:
    """Return an ``N-ani`` tag for each distinct experience requirement. Ranges take precedence over minimums."""
    ranges, minimums = (
        regexp_extract_all(lowered, lit(pattern), 1)
        for pattern in (YEARS_RANGE_PATTERN, MINIMUM_YEARS_PATTERN)
    )
    years = coalesce(let(ranges, null_if_no_elements), minimums, empty_string_array())
    return transform(array_distinct(years), lambda number: concat(number, lit("-ani")))


def requirement_tags(lowered: Column) -> Column:
    """Extract experience tags from lowercase text, followed by the matching ``FLAG_KEYWORDS`` tags."""
    flags = matching_labels(
        {
            flag: contains_any(lowered, keywords)
            for flag, keywords in FLAG_KEYWORDS.items()
        }
    )
    return concat(experience_tags(lowered), flags)


def assembled_tags(skills: Column, requirements: Column) -> Column:
    """Merge and deduplicate a posting's tags. Skills come first, so ``MAX_TAGS`` truncates requirements first."""
    return F.slice(array_distinct(concat(skills, requirements)), 1, MAX_TAGS)


def board_tags(terms: Sequence[str], title: Column, description: Column) -> Column:
    """Extract tags for a job board posting. Postings without a description get no tags, regardless of title."""
    skills = F.slice(find_mentioned_terms(terms, title, description), 1, MAX_BOARD_TAGS)
    return when(is_non_empty(description), skills).otherwise(empty_string_array())


def cleaned_tags(tags: Column) -> Column:
    """Lowercase tags, strip diacritics, deduplicate and truncate to ``MAX_TAGS``. Return null if none remain."""
    decomposed = normalize_nfd_array(transform(tags, lambda tag: lower(tag)))
    normalized = F.filter(
        transform(decomposed, lambda tag: trim(strip_diacritics(tag))),
        lambda tag: tag != "",
    )
    return let(F.slice(array_distinct(normalized), 1, MAX_TAGS), null_if_no_elements)


def distinct_skills(tags: Column) -> Column:
    """Return a job's distinct, non-empty tags in lowercase. The result is never null."""
    lowered = transform(F.filter(tags, lambda tag: tag != ""), lambda tag: lower(tag))
    return coalesce(array_distinct(lowered), empty_string_array())
