"""Parse operator-supplied URL lists: a JSON array, ``{"jobs": [...]}`` or ``{"urls": [...]}``."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, when

from jobmill.functions import documents
from jobmill.functions.json_values import Json
from jobmill.sources.long_lists import ROOT_PATH, JsonListReader, ParsedLists

# Maps the JSON path of the list to the file's shape; the first matching path takes precedence.
SHAPES_BY_PATH = {ROOT_PATH: "array", "$.jobs": "jobs", "$.urls": "urls"}
EXPLICIT_LIST_NAME = "<arguments>"


def create_explicit_list(spark: SparkSession, urls: Sequence[str]) -> DataFrame:
    """Wrap the given URLs in a single-row DataFrame that represents one list file."""
    return spark.createDataFrame(
        [(EXPLICIT_LIST_NAME, json.dumps(list(urls)))],
        "file_path string, file_text string",
    )


def _extract_entry_url(entry: Json) -> Column:
    return coalesce(documents.string(entry, "$.url"), documents.string(entry))


URL_LIST_READER = JsonListReader(list(SHAPES_BY_PATH), _extract_entry_url)


def extract_listed_urls(parsed_lists: ParsedLists) -> tuple[DataFrame, DataFrame]:
    """Return all files with their ``shape`` or rejection ``reason``, and all entries with a non-empty URL.

    ``pos`` is the index in the original list, including entries without a URL.
    """
    shape = map_from_arrays(
        lit(list(SHAPES_BY_PATH)), lit(list(SHAPES_BY_PATH.values()))
    )[col("list_path")].alias("shape")
    reason = when(~col("is_json"), "invalid_json").when(
        col("list_path").isNull(), "unknown_shape"
    )
    entries = parsed_lists.entries().select(
        "file_path", "pos", shape, col("entry").alias("url")
    )
    return parsed_lists.files.select(
        "file_path", shape, reason.alias("reason")
    ), entries.filter(col("url") != "")
