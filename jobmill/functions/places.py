"""Parse source place names and normalize them to the values the portal accepts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    forall,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from jobmill.functions import documents
from jobmill.functions.core import let
from jobmill.functions.text import contains_any, normalize_nfd, trim, strip_diacritics

COUNTRY = "România"
COUNTRY_IN_ENGLISH = "Romania"
COUNTRY_SPELLINGS = (COUNTRY.lower(), COUNTRY_IN_ENGLISH.lower())

# Fallback keywords per city, checked in order when a place list cannot be parsed.
CITY_KEYWORDS = {"București": ("Bucuresti", "Bucharest"), "Cluj-Napoca": ("Cluj",)}


def place_key(place: Column) -> Column:
    """Return the lowercased, trimmed key used to look up a place in the city list."""
    return trim(lower(place))


def is_known_place(key: Column, cities: Sequence[str]) -> Column:
    """Return whether a ``place_key`` matches the country or one of the lowercase ``cities``."""
    return key.isin(*COUNTRY_SPELLINGS, *cities)


def normalize_place(place: Column) -> Column:
    """Lowercase a place, strip diacritics and drop anything after a comma, so that misspellings can be matched."""
    return trim(substring_index(strip_diacritics(normalize_nfd(lower(place))), ",", 1))


def known_locations(places: Column, cities: Sequence[str]) -> Column:
    """Filter to known places, preserving city spellings; default to the country if none remain."""
    known_places = F.filter(
        places, lambda place: is_known_place(place_key(place), cities)
    )
    normalized_places = transform(
        known_places,
        lambda place: when(
            lower(place) == COUNTRY_IN_ENGLISH.lower(), COUNTRY
        ).otherwise(place),
    )
    return let(
        normalized_places,
        lambda locations: when(size(locations) > 0, locations).otherwise(
            lit([COUNTRY])
        ),
    )


def requisition_locations(text: Column) -> Column:
    """Decode a JSON list like ``["Romania-Arad"]``; any other text is searched for a city keyword."""

    def strip_country(place: Column) -> Column:
        return trim(array_join(split(place, f"{COUNTRY_IN_ENGLISH}-", 2), ""))

    def clean_places(places: Column) -> Column:
        return when(
            forall(places, lambda place: place.isNotNull()),
            transform(places, strip_country),
        )

    keyword_matches = (
        when(contains_any(text, keywords), city)
        for city, keywords in CITY_KEYWORDS.items()
    )
    parsed_places = let(documents.read(text, documents.strings), clean_places)
    return coalesce(parsed_places, array(coalesce(*keyword_matches, lit(COUNTRY))))


def card_locations(place: Column) -> Column:
    """Strip the country prefix from a result card's place; default to the country if nothing remains."""
    locality = trim(regexp_replace(place, f"^{COUNTRY_IN_ENGLISH}", ""))
    return array(
        when(~locality.isin("", COUNTRY_IN_ENGLISH), locality).otherwise(COUNTRY)
    )
