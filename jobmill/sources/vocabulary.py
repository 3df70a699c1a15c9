"""Term lists used as parameters for tagging and location filtering."""

from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# The lists are serialized with every task, so they must stay small. This Spark config key
# overrides the default size limit.
MAX_ENTRIES_CONFIG_KEY = "spark.jobmill.vocabulary.maxEntries"
DEFAULT_MAX_ENTRIES = 100_000


def _normalize_terms(terms: Iterable[str]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(term.lower() for term in terms if term))


@dataclass
class Vocabulary:
    """Lists of non-empty terms, lowercased and deduplicated in order of first occurrence."""

    skills_long: tuple[str, ...] = ()
    skills_short: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        self.skills_long = _normalize_terms(self.skills_long)
        self.skills_short = _normalize_terms(self.skills_short)
        self.cities = _normalize_terms(self.cities)


def load_vocabulary(entries: DataFrame, max_entries: int | None = None) -> Vocabulary:
    """Load the lists from the ``vocabulary`` table. Raise ``ValueError`` rather than truncate an oversized table."""
    max_entries = max_entries or int(
        entries.sparkSession.conf.get(MAX_ENTRIES_CONFIG_KEY, str(DEFAULT_MAX_ENTRIES))
    )
    list_names = [field.name for field in fields(Vocabulary)]
    rows = entries.filter(col("list_name").isin(list_names)).take(max_entries + 1)
    if len(rows) > max_entries:
        raise ValueError(
            f"The vocabulary has more than {max_entries} entries; {MAX_ENTRIES_CONFIG_KEY} raises that."
        )
    rows.sort(key=lambda row: row.entry_id)
    return Vocabulary(
        **{
            name: tuple(row.term for row in rows if row.list_name == name)
            for name in list_names
        }
    )
