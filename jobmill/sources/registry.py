"""Parse company registry responses: tax ID lookups, which are retried, and brand searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    substring_index,
    when,
)

from jobmill.functions import documents
from jobmill.functions.json_values import Json
from jobmill.operators.keyed import (
    drop_duplicate_deliveries,
    first_per_key,
    top_n_per_key,
)
from jobmill.schemas import RUN_KEY
from jobmill.sources.captures import (
    BodyReader,
    read_captures_by_kind,
    transport_failure_reason,
)

MAX_ATTEMPTS = 3


def registry_record(document: Json, path: str) -> Column:
    """Return the identifying fields and full ``json`` of the record at ``path``, or null if it is not an object."""
    fields = struct(
        documents.integer(document, f"{path}.cui").alias("cui"),
        documents.string(document, f"{path}.name").alias("name"),
        documents.boolean(document, f"{path}.inactive").alias("inactive"),
        documents.object_text(document, path).alias("json"),
    )
    return when(documents.is_object(document, path), fields)


def record_rejection_reason(record: Column) -> Column:
    """Return ``no_data``, ``no_name`` or ``no_cui`` if the record does not identify a company, otherwise null."""
    return (
        when(record.isNull(), "no_data")
        .when(coalesce(record["name"], lit("")) == "", "no_name")
        .when(coalesce(record["cui"], lit(0)) == 0, "no_cui")
    )


def is_active(record: Column) -> Column:
    """Return true unless the record is explicitly marked inactive."""
    return ~record["inactive"].eqNullSafe(True)


def read_lookup(body: Column) -> Column:
    """Parse a lookup response into its ``record`` and any ``failure`` detected in the body."""

    def extract_fields(response: Json) -> Column:
        is_refused = ~documents.boolean(response, "$.success")
        failure = when(~documents.is_object(response), "json").when(
            is_refused, "refused"
        )
        return struct(
            failure.alias("failure"),
            registry_record(response, "$.data").alias("record"),
        )

    return documents.read(body, extract_fields)


def _parse_candidate(entry: Json) -> Column:
    return struct(
        documents.integer(entry, "$.cui").alias("cui"),
        documents.string(entry, "$.name").alias("name"),
        documents.string(entry, "$.statusLabel").alias("status_label"),
    )


def read_search(body: Column) -> Column:
    """Parse a search response into its ``candidates`` and any ``failure`` detected in the body."""
    return documents.read(
        body,
        lambda response: struct(
            when(~documents.is_object(response), "json").alias("failure"),
            documents.each(response, "$.data", _parse_candidate).alias("candidates"),
        ),
    )


def readers() -> dict[str, BodyReader]:
    """Return this source's body readers, keyed by capture kind."""
    return {"registry_record": read_lookup, "registry_search": read_search}


def _failure_reason() -> Column:
    return coalesce(transport_failure_reason(), col("content.failure")).alias("failure")


def parse_lookups(captures: DataFrame) -> DataFrame:
    """One row per run and ``requested_id``, with the ``outcome`` ``found``, ``empty`` or ``failed``.

    The first of up to three attempts that does not fail ends the lookup, even if it brings no record.
    If all fail, ``failure`` tells how the last one did.
    """
    lookup_key = [*RUN_KEY, "requested_id"]
    responses = read_captures_by_kind(captures, "registry_record", read_lookup).select(
        *RUN_KEY,
        substring_index("url", "/", -1).alias("requested_id"),
        "attempt",
        "capture_id",
        _failure_reason(),
        "content.record",
    )
    attempts = top_n_per_key(
        drop_duplicate_deliveries(responses, "capture_id"),
        lookup_key,
        ["attempt", "capture_id"],
        MAX_ATTEMPTS,
    )
    failed = col("failure").isNotNull()
    final_attempts = first_per_key(
        attempts,
        lookup_key,
        [failed, when(failed, -col("rank")).otherwise(col("rank"))],
    )
    return final_attempts.select(
        *lookup_key,
        when(failed, "failed")
        .when(col("record").isNull(), "empty")
        .otherwise("found")
        .alias("outcome"),
        col("rank").alias("attempts"),
        "failure",
        when(~failed, col("record")).alias("record"),
    )


def parse_searches(captures: DataFrame) -> DataFrame:
    """Return every brand search, including duplicates, with its ``failure`` or its ordered ``candidates``."""
    searches = read_captures_by_kind(captures, "registry_search", read_search)
    return searches.select(
        "capture_id", *RUN_KEY, "http_status", _failure_reason(), "content.candidates"
    )


def explode_search_candidates(searches: DataFrame) -> DataFrame:
    """Return one row per candidate of each successful search."""
    candidates = searches.filter(col("failure").isNull()).select(
        "capture_id", posexplode("candidates").alias("pos", "candidate"), *RUN_KEY
    )
    return candidates.select("capture_id", "pos", *RUN_KEY, "candidate.*")
