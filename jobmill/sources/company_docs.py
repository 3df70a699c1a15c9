"""Parse JSON company documents and validate them against the company schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, map_keys, sort_array, struct, when

from jobmill.functions import documents
from jobmill.functions.core import (
    matching_labels,
    empty_string_array,
    with_column_evaluated_once,
)
from jobmill.functions.json_values import Json
from jobmill.schemas import COMPANY_TYPES, TEXTS, json_name

ACTIVE = "activ"
INACTIVE = "inactiv"
CLOSED_STATUSES = ("suspendat", INACTIVE, "radiat")
REQUIRED_FIELDS = ("id", "company")
FIELD_TYPES = {
    json_name(name): "array" if data_type == TEXTS else "string"
    for name, data_type in COMPANY_TYPES.items()
}


def to_company_status(is_active: Column) -> Column:
    """Map a boolean active flag to the stored company status."""
    return when(is_active, ACTIVE).otherwise(INACTIVE)


def company_fields(document: Json) -> Column:
    """Convert a document to a struct matching the company table. Non-string array elements are dropped."""

    def extract_field(name: str) -> Column:
        path = f"$.{json_name(name)}"
        if COMPANY_TYPES[name] == TEXTS:
            return F.filter(
                documents.strings(document, path), lambda text: text.isNotNull()
            )
        return documents.string(document, path)

    return struct(*(extract_field(name).alias(name) for name in COMPANY_TYPES))


def parse_company_document(text: Column) -> Column:
    """Parse a document into its member ``types`` (null unless it is a JSON object) and company ``fields``."""

    def parse_company(document: Json) -> Column:
        return struct(
            documents.member_types(document).alias("types"),
            company_fields(document).alias("fields"),
        )

    return documents.read(text, parse_company)


def _validation_errors(types: Column, fields: Column) -> Column:
    actual_types = {name: coalesce(types[name], lit("null")) for name in FIELD_TYPES}
    rules = {
        f"type:{name}": ~actual_types[name].isin(expected, "null")
        for name, expected in FIELD_TYPES.items()
    }
    for name in REQUIRED_FIELDS:
        rules[f"required:{name}"] = (actual_types[name] == "null") | (
            fields[name] == ""
        )
    status = coalesce(fields["status"], lit(""))
    rules["enum:status"] = (actual_types["status"] != "null") & ~status.isin(
        ACTIVE, *CLOSED_STATUSES
    )
    return matching_labels(dict(sorted(rules.items(), key=lambda rule: rule[0])))


def validate_company(company: Column) -> Column:
    """Return the sorted ``errors`` and ``extra_fields`` of a ``parse_company_document`` result.

    Extra fields are reported but do not fail validation.
    """
    types = company["types"]
    errors = when(types.isNull(), lit(["not_object"])).otherwise(
        _validation_errors(types, company["fields"])
    )
    extra_fields = F.filter(map_keys(types), lambda name: ~name.isin(*FIELD_TYPES))
    return struct(
        errors.alias("errors"),
        coalesce(sort_array(extra_fields), empty_string_array()).alias("extra_fields"),
    )


def validation_columns(validation: Column) -> list[Column]:
    """Expand a ``validate_company`` result into the columns ``valid``, ``errors`` and ``extra_fields``."""
    is_valid = validation["errors"] == empty_string_array()
    return [
        is_valid.alias("valid"),
        *(validation[name].alias(name) for name in ("errors", "extra_fields")),
    ]


def parse_submissions(company_docs: DataFrame) -> DataFrame:
    """Return every submission, including duplicates, with its validation result and company ``fields``."""
    parsed = with_column_evaluated_once(
        company_docs, "parsed", parse_company_document(col("doc"))
    )
    validated = with_column_evaluated_once(
        parsed, "audit", validate_company(col("parsed"))
    )
    return validated.select(
        "submission_id", "sent_at", *validation_columns(col("audit")), "parsed.fields"
    )
