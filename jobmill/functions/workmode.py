"""Work mode classification: ``remote``, ``on-site`` or ``hybrid``."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from jobmill.functions.text import contains_any

WORKMODES = ("remote", "on-site", "hybrid")


class WorkmodeRule(NamedTuple):
    """Keywords for each work mode, checked in order, and the default mode when none match."""

    cues: dict[str, tuple[str, ...]]
    default: str

    def apply(self, text: Column) -> Column:
        """Return the first work mode whose keywords match, or the default for null or unmatched text."""
        lowered = lower(text)
        matches = (
            when(contains_any(lowered, keywords), mode)
            for mode, keywords in self.cues.items()
        )
        return coalesce(*matches, lit(self.default))


# Per-source rules for inferring the work mode from a job title.
TITLE_RULES = {
    "ats": WorkmodeRule(
        {"remote": ("remote",), "on-site": ("on-site", "office")}, default="hybrid"
    ),
    "board": WorkmodeRule(
        {"remote": ("remote",), "hybrid": ("hybrid",)}, default="on-site"
    ),
    "cards": WorkmodeRule(
        {"remote": ("remote",), "hybrid": ("hybrid", "mix")}, default="on-site"
    ),
}
FREE_TEXT_RULE = WorkmodeRule(
    {"remote": ("remote",), "on-site": ("office", "site")}, default="hybrid"
)


def workmode_from_title(source: str, title: Column) -> Column:
    """Infer the work mode from a job title using the rule for its source."""
    return TITLE_RULES[source].apply(title)


def normalized_workmode(text: Column) -> Column:
    """Normalize a free-text work mode to one of ``WORKMODES``. Null or empty input yields null."""
    return when(text != "", FREE_TEXT_RULE.apply(text))
