"""Strictly typed accessors for JSON documents of any size.

``from_json`` coerces numbers to strings and returns partial results for malformed documents. These accessors
require the entire document to be valid and treat a value of an unexpected type as missing.
Paths look like ``$.data.name``. There is no length limit on documents, strings, keys or numbers; as elsewhere
in Spark, the maximum nesting depth is 1,000.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, when

from jobmill.functions.core import let
from jobmill.functions.json_values import STRICT_JSON_OPTIONS, Json, TaggedText, Variant

Reader = Callable[[Json], Column]


def read(text: Column, reader: Reader) -> Column:
    """Parse ``text`` and apply ``reader`` to the document, which is missing unless the entire text is valid JSON.

    The variant parser also rejects valid input that exceeds its size limits, so failures fall back to tagged text.
    """

    def read_with_fallback(variant: Column) -> Column:
        fallback = TaggedText.read(TaggedText.parse(text), reader)
        return when(variant.isNotNull(), reader(Variant(variant))).otherwise(fallback)

    return let(Variant.parse(text), read_with_fallback)


def as_variant(text: Column) -> Column:
    """Convert valid JSON text to a variant for embedding in another document; null if it exceeds variant limits."""
    return from_json(text, "variant", STRICT_JSON_OPTIONS)


def exists(document: Json, path: str = "$") -> Column:
    """Return whether ``path`` has a value, including JSON ``null``. The result is never null."""
    return document.at(path).column.isNotNull()


def string(document: Json, path: str = "$") -> Column:
    """Return the string at ``path``, or null."""
    return document.at(path).scalar("STRING")


def integer(document: Json, path: str = "$") -> Column:
    """Return the 64-bit integer at ``path``, or null."""
    return document.at(path).scalar("BIGINT")


def boolean(document: Json, path: str = "$") -> Column:
    """Return the boolean at ``path``, or null."""
    return document.at(path).scalar("BOOLEAN")


def identifier(document: Json, path: str = "$") -> Column:
    """Return the string or integer at ``path`` as a string, or null."""
    return document.at(path).identifier()


def each(document: Json, path: str, reader: Reader) -> Column:
    """Apply ``reader`` to each element of the array at ``path``; null if there is no array."""
    return document.at(path).each(reader)


def strings(document: Json, path: str = "$") -> Column:
    """Return the array at ``path`` with non-string elements replaced by null; null if there is no array."""
    return each(document, path, string)


def is_object(document: Json, path: str = "$") -> Column:
    """Return whether the value at ``path`` is an object. The result is never null."""
    return document.at(path).is_object()


def object_text(document: Json, path: str = "$") -> Column:
    """Return the object at ``path`` as a JSON string, or null."""
    return document.at(path).object_text()


def type_of(document: Json, path: str = "$") -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null if missing."""
    return document.at(path).kind()


def member_types(document: Json, path: str = "$") -> Column:
    """Return a map of field name to JSON type for the object at ``path``, or null."""
    return document.at(path).member_kinds()
