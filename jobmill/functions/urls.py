"""Job posting URL helpers. URLs may be malformed, so parsing is deliberately lenient."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    get,
    lower,
    regexp_extract,
    split,
    substring_index,
    when,
)

from jobmill.functions.core import let

# Query parameters used only for referral tracking.
TRACKING_PARAMETERS = ("ref", "refId", "trackingId")
TRACKING_PREFIX = "utm_"


def host(url: Column) -> Column:
    """Extract the lowercase host (the text between ``://`` and the path), or ``''`` if there is no scheme."""
    return lower(regexp_extract(url, "://([^/?#]*)", 1))


def _is_non_tracking_parameter(parameter: Column) -> Column:
    name = substring_index(parameter, "=", 1)
    return (
        (parameter != "")
        & ~name.isin(*TRACKING_PARAMETERS)
        & ~name.startswith(TRACKING_PREFIX)
    )


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL by removing its fragment and any tracking or empty query parameters."""

    def rebuild_url(parts: Column) -> Column:
        query = array_join(
            F.filter(split(get(parts, 1), "&"), _is_non_tracking_parameter), "&"
        )
        return let(
            query, lambda params: concat_ws("?", parts[0], when(params != "", params))
        )

    return let(split(substring_index(url, "#", 1), r"\?", 2), rebuild_url)
