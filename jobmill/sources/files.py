"""Read folders of multi-line JSON files into the file table schema, or in chunks if the files are large."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, md5

from jobmill.functions.json_segments import concat_adjacent_pieces
from jobmill.warehouse import Warehouse


def _scan_json_records(
    spark: SparkSession, folder: str, part_files: bool, **options: object
) -> DataFrame:
    """Read each record's ``value`` and file metadata from either published part files or all other JSON files."""
    parent, _, table_name = str(folder).rstrip("/").rpartition("/")
    warehouse = Warehouse(spark, parent or ".")
    paths = (
        warehouse.json_paths(table_name)
        if warehouse.published_path(table_name)
        else [str(folder)]
    )
    records = spark.read.text(
        paths, pathGlobFilter="*.json", recursiveFileLookup=True, **options
    )
    return records.filter(
        col("_metadata.file_name").rlike(r"^part-\d{5}") == part_files
    ).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_size",
        col("_metadata.file_modification_time").alias("saved_at"),
        col("_metadata.file_block_start").alias("split"),
        "value",
    )


def read_json_files(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Recursively read a folder's JSON files as ``file_path``, ``file_name``, ``saved_at`` and ``file_text``.

    Each line of a published part file is treated as a separate file, with its hash appended to the path. For a
    published table's folder, only the current documents are read. Non-part files larger than ``max_bytes`` are
    skipped without being opened; read them with :func:`read_json_chunks`.
    """
    whole_files = _scan_json_records(spark, folder, part_files=False, wholetext=True)
    if max_bytes is not None:
        whole_files = whole_files.filter(col("file_size") <= max_bytes)
    lines = _scan_json_records(spark, folder, part_files=True).withColumn(
        "file_path", concat_ws("#", "file_path", md5("value"))
    )
    return whole_files.unionByName(lines).select(
        "file_path", "file_name", "saved_at", col("value").alias("file_text")
    )


def read_json_chunks(
    spark: SparkSession, folder: str, threshold_bytes: int
) -> DataFrame:
    """Recursively read JSON files larger than ``threshold_bytes`` in chunks, each task reading its own byte range.

    Every ``piece`` starts with a comma; a file's first comma is synthetic. Order is preserved within a ``split``.
    A byte order mark and a comma at the end of the file are dropped, which can be detected from ``file_size``.
    """
    records = _scan_json_records(spark, folder, part_files=False, lineSep=",").filter(
        col("file_size") > threshold_bytes
    )
    piece = concat(lit(","), "value").cast("binary").alias("piece")
    return concat_adjacent_pieces(
        records.select("file_path", "saved_at", "file_size", "split", piece),
        ["file_path", "split"],
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed files or entries that have no rejection ``reason``."""
    return parsed.filter(col("reason").isNull()).drop("reason")


def select_rejected(parsed: DataFrame, *id_columns: str) -> DataFrame:
    """Return the ``id_columns`` and ``reason`` of the rejected rows."""
    return parsed.filter(col("reason").isNotNull()).select(*id_columns, "reason")
