"""Company snapshots, used as a cache for the next run and as a backup of the company table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when
from pyspark.sql.types import VariantType

from jobmill.functions import documents
from jobmill.functions.core import with_column_evaluated_once
from jobmill.functions.json_values import Json
from jobmill.functions.text import null_if_empty
from jobmill.schemas import FLAG, TEXT, TIME, table
from jobmill.warehouse import DocumentSpec

# Registry fields copied into the summary, mapped to their output column names.
SUMMARY_TEXT_FIELDS = {
    "inactiveSince": "inactive_since",
    "reactivatedSince": "reactivated_since",
    "address": "address",
    "registrationNumber": "registration_number",
    "caenCode": "caen_code",
}
SUMMARY_FLAG_FIELDS = {
    "vatRegistered": "vat_registered",
    "eFacturaRegistered": "efactura_registered",
}

SNAPSHOTS = DocumentSpec(
    "snapshots",
    table(
        cif=TEXT,
        validatedAt=TIME,
        source=TEXT,
        brand=TEXT,
        registry=VariantType(),
        directory=VariantType(),
        summary=table(
            company=TEXT,
            cif=TEXT,
            active=FLAG,
            **dict.fromkeys(SUMMARY_TEXT_FIELDS, TEXT),
            **dict.fromkeys(SUMMARY_FLAG_FIELDS, FLAG),
        ),
        oversized=table(registry=TEXT, directory=TEXT),
    ),
    key=("cif",),
    writes_nulls=True,
)


def _extract_known_fields(record: Json) -> Column:
    return struct(
        documents.integer(record, "$.cui").alias("cui"),
        *(
            documents.string(record, f"$.{name}").alias(name)
            for name in ("name", *SUMMARY_TEXT_FIELDS)
        ),
        *(
            documents.boolean(record, f"$.{name}").alias(name)
            for name in ("inactive", *SUMMARY_FLAG_FIELDS)
        ),
    )


def _summary_struct(known_fields: Column) -> Column:
    return struct(
        known_fields["name"].alias("company"),
        col("resolved_cif").alias("cif"),
        "active",
        *(
            null_if_empty(known_fields[name]).alias(name)
            for name in SUMMARY_TEXT_FIELDS
        ),
        *(
            known_fields[name].eqNullSafe(True).alias(name)
            for name in SUMMARY_FLAG_FIELDS
        ),
    )


def build_company_snapshots(checks: DataFrame, targets: DataFrame) -> DataFrame:
    """Build a ``SNAPSHOTS`` document for each checked employer.

    The registry and directory records are stored in full, including unknown fields. A record over Spark's 128 MB
    variant limit is stored as text under ``oversized``, and ``registry`` falls back to the fields the jobs read.
    """
    checks_with_brand = checks.join(targets.select("cif", "brand"), "cif")
    json_columns = {"registry": col("record.json"), "directory": col("entry")}
    parsed = with_column_evaluated_once(
        checks_with_brand,
        "known",
        documents.read(json_columns["registry"], _extract_known_fields),
    ).withColumns(
        {
            name: documents.as_variant(raw_json)
            for name, raw_json in json_columns.items()
        }
    )
    oversized_fields = [
        when(col(name).isNull(), raw_json).alias(name)
        for name, raw_json in json_columns.items()
    ]
    return parsed.select(
        "cif",
        col("run_ts").alias("validatedAt"),
        lit("registry").alias("source"),
        "brand",
        coalesce("registry", documents.as_variant(to_json("known"))).alias("registry"),
        "directory",
        _summary_struct(col("known")).alias("summary"),
        when(coalesce(*oversized_fields).isNotNull(), struct(*oversized_fields)).alias(
            "oversized"
        ),
    )


def flatten_snapshot_summaries(snapshots: DataFrame) -> DataFrame:
    """Flatten the ``summary`` struct of ``SNAPSHOTS`` documents into top-level columns."""
    field_to_column = {
        "company": "company",
        "cif": "summary_cif",
        "active": "active",
        **SUMMARY_TEXT_FIELDS,
        **SUMMARY_FLAG_FIELDS,
    }
    is_directory_oversized = col("oversized.directory").isNotNull()
    return snapshots.select(
        "cif",
        col("validatedAt").alias("validated_at"),
        "brand",
        *(
            col("summary")[field].alias(column)
            for field, column in field_to_column.items()
        ),
        (
            to_json("directory").startswith("{").eqNullSafe(True)
            | is_directory_oversized
        ).alias("in_directory"),
    )
