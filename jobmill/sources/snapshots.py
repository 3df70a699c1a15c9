"""Read cached company snapshots: an employer's registry record and directory entry, saved as JSON."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, regexp_replace, struct, when

from jobmill.functions import documents
from jobmill.functions.core import with_column_evaluated_once
from jobmill.functions.json_values import Json
from jobmill.functions.text import null_if_empty
from jobmill.functions.times import parse_iso
from jobmill.sources.captures import applied_reader
from jobmill.sources.files import read_json_files
from jobmill.sources.registry import record_rejection_reason, registry_record


def read_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ``<cif>.json`` files into the ``snapshot_files`` schema."""
    cif = regexp_replace("file_name", r"\.json\z", "").alias("cif")
    return read_json_files(spark, folder).select(cif, "saved_at", "file_text")


def read_published_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON Lines snapshots published by the jobs into the ``snapshot_files`` schema."""
    return spark.read.text(path).select(
        get_json_object("value", "$.cif").alias("cif"),
        parse_iso(get_json_object("value", "$.validatedAt")).alias("saved_at"),
        col("value").alias("file_text"),
    )


def _extract_snapshot_fields(document: Json) -> Column:
    return struct(
        documents.is_object(document).alias("readable"),
        documents.string(document, "$.validatedAt").alias("validated_at"),
        documents.string(document, "$.brand").alias("brand"),
        documents.string(document, "$.summary.cif").alias("summary_cif"),
        registry_record(document, "$.registry").alias("record"),
        documents.object_text(document, "$.directory").alias("entry"),
    )


def _parse_snapshot(text: Column) -> Column:
    return documents.read(text, _extract_snapshot_fields)


def parse_snapshots(snapshot_files: DataFrame) -> DataFrame:
    """Return one row per file, with a rejection ``reason`` if it is corrupt or does not identify a company."""
    snapshot = applied_reader(snapshot_files.sparkSession, _parse_snapshot, "file_text")
    parsed = with_column_evaluated_once(snapshot_files, "snapshot", snapshot)
    reason = when(~col("snapshot.readable"), "invalid_json").otherwise(
        record_rejection_reason(col("snapshot.record"))
    )
    return parsed.select(
        "cif",
        "saved_at",
        parse_iso(col("snapshot.validated_at")).alias("validated_at"),
        "snapshot.brand",
        null_if_empty(col("snapshot.summary_cif")).alias("summary_cif"),
        "snapshot.record",
        "snapshot.entry",
        reason.alias("reason"),
    )
