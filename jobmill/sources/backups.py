"""Readers for job backups: ``{extractedAt, cif, count, jobs}``, one document per employer or per chunk."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, from_json, lit, struct, when

from jobmill.functions import documents
from jobmill.functions.core import let
from jobmill.functions.json_values import STRICT_JSON_OPTIONS, Json
from jobmill.functions.text import is_non_empty
from jobmill.functions.times import parse_iso
from jobmill.operators.keyed import first_per_key, skew_join
from jobmill.schemas import JOB_TYPES, TEXTS, TIME, json_name
from jobmill.sources.long_lists import JsonListReader, ParsedLists

NO_JOBS_REASON = "no_jobs_array"


def read_published_backups(
    spark: SparkSession, name: str, paths: Sequence[str]
) -> DataFrame:
    """Read published JSON Lines backups into the column layout of the ``job_files`` table.

    Lines with the same timestamp and run share a ``file_path``, so all chunks of a backup are treated as one file.
    """
    metadata = from_json(
        "value", "extractedAt string, run string", STRICT_JSON_OPTIONS
    ).alias("stamp")
    return (
        spark.read.text(list(paths), recursiveFileLookup=True)
        .select("value", metadata)
        .select(
            concat_ws("/", lit(name), "stamp.extractedAt", "stamp.run").alias(
                "file_path"
            ),
            let(col("stamp.extractedAt"), parse_iso).alias("saved_at"),
            col("value").alias("file_text"),
        )
    )


def _parse_job_field(entry: Json, name: str) -> Column:
    path = f"$.{json_name(name)}"
    if JOB_TYPES[name] == TEXTS:
        return documents.strings(entry, path)
    text = documents.string(entry, path)
    return let(text, parse_iso) if JOB_TYPES[name] == TIME else text


def build_backup_reader(columns: Sequence[str]) -> JsonListReader:
    """Build a reader for backup files of any size that parses each entry into the given job columns."""

    def parse_job(entry: Json) -> Column:
        return struct(*(_parse_job_field(entry, name).alias(name) for name in columns))

    return JsonListReader(["$.jobs"], parse_job, fields=["cif"])


def extract_backup_headers(backups: ParsedLists) -> DataFrame:
    """Return one row per file with its ``cif`` and, if the file is corrupt, a rejection ``reason``."""
    reason = (
        when(~col("is_object"), "invalid_json")
        .when(~is_non_empty(col("cif")), "no_cif")
        .when(col("list_path").isNull(), NO_JOBS_REASON)
    )
    return backups.files.select(
        "file", "file_path", "saved_at", "cif", reason.alias("reason")
    )


def get_latest_backups(headers: DataFrame) -> DataFrame:
    """Return the headers of all chunks in each employer's latest backup."""
    latest_headers = first_per_key(
        headers, ["cif"], [desc("saved_at"), desc("file_path")]
    )
    return skew_join(headers, latest_headers, ["cif", "file_path"], "left_semi")
