"""Two column representations of a JSON value with a common interface, using only built-in Spark functions.

``variant`` is fast, but its parser rejects strings over 20 million characters, very long keys or numbers,
and documents over 128 MB. Tagged text has none of these limits and is parsed one nesting level at a time.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    map_values,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from jobmill.functions.core import let

# Options that make Spark's JSON readers accept values of any length and reject non-standard JSON.
STRICT_JSON_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_UTF8_REQUIRED_MESSAGE = "JSON can only be read in a JVM whose default charset is UTF-8; start it with -Dfile.encoding=UTF-8."
_PATH_STEP = re.compile(r"\.(\w+)|\[(\d+)]")

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_COLON = r"[ \t\n\r]*+:"
_NEXT_STRING = rf'\G([^"]*+)"({_STRING_BODY})"'
_NEXT_NAME = (
    rf'\G((?:[^"]++|"{_STRING_BODY}"(?!{_COLON}))*+)"s({_STRING_BODY})"{_COLON}'
)
_NEXT_TAGGED = rf'\G([^"]*+)(?:"":"k({_STRING_BODY})",""|"s?({_STRING_BODY})")'


class Json(ABC):
    """A JSON value. ``column`` is SQL null for a missing value, but not for JSON ``null``."""

    def __init__(self, column: Column):
        self.column = column

    @abstractmethod
    def at(self, path: str) -> "Json":
        """Return the value at a path such as ``$.data[0].name``. For duplicate keys, the last value is used."""

    @abstractmethod
    def kind(self) -> Column:
        """Return the JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""

    @abstractmethod
    def scalar(self, sql_type: str) -> Column:
        """Return the value if it matches ``sql_type`` (``STRING``, ``BIGINT`` or ``BOOLEAN``), otherwise null."""

    @abstractmethod
    def identifier(self) -> Column:
        """Return the value as a string if it is a string or an integer of up to 38 digits, otherwise null."""

    @abstractmethod
    def each(self, reader: Callable[["Json"], Column]) -> Column:
        """Apply ``reader`` to each element; null if the value is not an array."""

    @abstractmethod
    def is_object(self) -> Column:
        """Return whether the value is an object. The result is never null."""

    @abstractmethod
    def member_kinds(self) -> Column:
        """Return a map from an object's sorted keys to the JSON types of their values."""

    @abstractmethod
    def object_text(self) -> Column:
        """Serialize an object to a JSON string."""


def _infer_kind_from_prefix(prefix: Column, kind_by_prefix: dict[str, str]) -> Column:
    lookup = map_from_arrays(
        lit(list(kind_by_prefix)), lit(list(kind_by_prefix.values()))
    )
    return let(
        prefix, lambda key: when(key.isNotNull(), coalesce(lookup[key], lit("number")))
    )


def _wrap_with_sentinel(text: Column, sentinel: Column) -> Column:
    """Wrap text as ``[text, sentinel]`` to detect trailing content, which Spark's parsers otherwise ignore."""
    return concat(lit("["), text, lit(',"'), sentinel, lit('"]'))


class Variant(Json):
    """A JSON value backed by Spark's ``variant`` type."""

    @staticmethod
    def parse(text: Column) -> Column:
        """Parse the entire text as a single variant, returning null on failure.

        Spark decodes variant strings with the JVM's default charset, which depends on the locale on Java 17.
        The sentinel starts with a non-ASCII character, so a misconfigured executor fails instead of corrupting names.
        """
        checksum = xxhash64(text).cast("string")
        sentinel = concat(lit("ă"), checksum)

        def validate_and_unwrap(parsed: Column) -> Column:
            value = try_variant_get(parsed, "$[0]", "variant")
            parsed_sentinel = try_variant_get(parsed, "$[1]", "string")
            return when(parsed_sentinel == sentinel, value).when(
                parsed_sentinel.endswith(checksum), raise_error(_UTF8_REQUIRED_MESSAGE)
            )

        return let(
            try_parse_json(_wrap_with_sentinel(text, sentinel)), validate_and_unwrap
        )

    def _as(self, sql_type: str) -> Column:
        return try_variant_get(self.column, "$", sql_type)

    def at(self, path: str) -> Json:
        return (
            self
            if path == "$"
            else Variant(try_variant_get(self.column, path, "variant"))
        )

    def kind(self) -> Column:
        kind_by_prefix = {
            "OB": "object",
            "AR": "array",
            "ST": "string",
            "BO": "boolean",
            "VO": "null",
        }
        return _infer_kind_from_prefix(
            substring(schema_of_variant(self.column), 1, 2), kind_by_prefix
        )

    def scalar(self, sql_type: str) -> Column:
        return when(
            schema_of_variant(self.column) == sql_type, self.column.cast(sql_type)
        )

    def identifier(self) -> Column:
        is_identifier = schema_of_variant(self.column).rlike(
            r"^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))$"
        )
        return when(is_identifier, self.column.cast("string"))

    def each(self, reader: Callable[[Json], Column]) -> Column:
        return transform(
            self._as("array<variant>"), lambda element: reader(Variant(element))
        )

    def is_object(self) -> Column:
        return self._as("struct<>").isNotNull()

    def member_kinds(self) -> Column:
        return transform_values(
            self._as("map<string, variant>"), lambda _, value: Variant(value).kind()
        )

    def object_text(self) -> Column:
        return when(self.is_object(), to_json(self.column))


def _parse_elements(tagged: Column) -> Column:
    return from_json(tagged, "array<string>", STRICT_JSON_OPTIONS)


def _or_json_null(part: Column) -> Column:
    return coalesce(part, lit("null"))


def _members(tagged: Column) -> Column:
    """Return an object's members in reverse order, as a flat array of alternating values and tagged keys."""
    parts = map_values(from_json(tagged, "map<string, string>", STRICT_JSON_OPTIONS))
    return reverse(transform(parts, _or_json_null))


class TaggedText(Json):
    """A JSON value stored as a string whose first character identifies its type.

    ``from_json`` can split an array or object of any size into strings, but drops the quotes that distinguish
    ``"7"`` from ``7``, so every string in the document is first prefixed with ``s``. Keys are prefixed with ``k`` and
    stored as values to bypass the parser's key length limit: ``{"a":"b"}`` is encoded as ``{"":"ka","":"sb"}``.
    """

    def __init__(self, column: Column, members: Column | None = None):
        super().__init__(column)
        self._members = members

    @staticmethod
    def parse(text: Column) -> Column:
        """Parse the entire text as a single tagged value, returning null on failure."""
        tagged = regexp_replace(
            regexp_replace(text, _NEXT_STRING, '$1"s$2"'), _NEXT_NAME, '$1"":"k$2","":'
        )
        sentinel = xxhash64(text).cast("string")
        return let(
            _parse_elements(_wrap_with_sentinel(tagged, sentinel)),
            lambda parts: when(get(parts, 1) == sentinel, _or_json_null(parts[0])),
        )

    @classmethod
    def read(cls, tagged: Column, reader: Callable[[Json], Column]) -> Column:
        """Apply ``reader`` to a tagged value, parsing its members only once."""
        return let(
            tagged,
            lambda value: let(
                _members(value), lambda members: reader(cls(value, members))
            ),
        )

    def _from_members(self, body: Callable[[Column], Column]) -> Column:
        return (
            let(_members(self.column), body)
            if self._members is None
            else body(self._members)
        )

    def _step(self, step: re.Match) -> "TaggedText":
        key, index = step.groups()

        def get_member(members: Column) -> Column:
            return get(members, array_position(members, f"k{key}").cast("int") - 2)

        if key:
            return TaggedText(self._from_members(get_member))
        return TaggedText(
            get(transform(_parse_elements(self.column), _or_json_null), int(index))
        )

    def at(self, path: str) -> Json:
        return reduce(TaggedText._step, _PATH_STEP.finditer(path), self)

    def kind(self) -> Column:
        kind_by_prefix = {
            "{": "object",
            "[": "array",
            "s": "string",
            "t": "boolean",
            "f": "boolean",
            "n": "null",
        }
        return _infer_kind_from_prefix(substring(self.column, 1, 1), kind_by_prefix)

    def scalar(self, sql_type: str) -> Column:
        if sql_type == "STRING":
            return let(
                self.column,
                lambda value: when(value.startswith("s"), substr(value, lit(2))),
            )
        pattern = r"\A-?\d+\z" if sql_type == "BIGINT" else r"\A[tf]"
        return let(
            self.column,
            lambda value: when(value.rlike(pattern), value.try_cast(sql_type)),
        )

    def identifier(self) -> Column:
        return get(
            regexp_extract_all(self.column, lit(r"(?s)\A(?:s|(?=-?\d{1,38}\z))(.*)")), 0
        )

    def each(self, reader: Callable[[Json], Column]) -> Column:
        return transform(
            _parse_elements(self.column),
            lambda element: self.read(_or_json_null(element), reader),
        )

    def is_object(self) -> Column:
        return self.column.startswith("{").eqNullSafe(True)

    def member_kinds(self) -> Column:
        def build_kind_map(members: Column) -> Column:
            def to_entry(tagged_key: Column, index: Column) -> Column:
                kind = TaggedText(get(members, index - 1)).kind().alias("kind")
                return when(
                    index % 2 == 1,
                    struct(substr(tagged_key, lit(2)).alias("name"), index, kind),
                )

            def to_deduplicated_map(entries: Column) -> Column:
                deduplicated = F.filter(
                    entries,
                    lambda entry, i: ~entry["name"].eqNullSafe(
                        get(entries, i - 1)["name"]
                    ),
                )
                return map_from_arrays(deduplicated["name"], deduplicated["kind"])

            return let(
                sort_array(F.filter(transform(members, to_entry), isnotnull)),
                to_deduplicated_map,
            )

        return self._from_members(build_kind_map)

    def object_text(self) -> Column:
        return when(
            self.is_object(), regexp_replace(self.column, _NEXT_TAGGED, '$1"$2$3"')
        )
