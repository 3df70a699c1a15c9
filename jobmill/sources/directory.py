"""Parse responses from the public company directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct, when

from jobmill.functions import documents
from jobmill.functions.json_values import Json
from jobmill.operators.keyed import first_per_key
from jobmill.schemas import RUN_KEY
from jobmill.sources.captures import (
    BodyReader,
    read_captures_by_kind,
    request_succeeded,
)


def read_response(body: Column) -> Column:
    """Parse a response into a ``readable`` flag and its first ``entry`` as JSON text."""

    def extract_fields(response: Json) -> Column:
        entry = documents.object_text(response, "$.companies[0]")
        return struct(
            documents.is_object(response).alias("readable"), entry.alias("entry")
        )

    return documents.read(body, extract_fields)


def readers() -> dict[str, BodyReader]:
    """Return this source's body readers, keyed by capture kind."""
    return {"directory": read_response}


def parse_directory_entries(captures: DataFrame) -> DataFrame:
    """Return the latest directory lookup per run. ``outcome`` is ``found`` (with ``entry``), ``none`` or ``failed``."""
    succeeded = request_succeeded() & col("content.readable")
    entry = when(succeeded, col("content.entry"))
    responses = read_captures_by_kind(captures, "directory", read_response).select(
        *RUN_KEY,
        "capture_id",
        when(~succeeded, "failed")
        .when(entry.isNull(), "none")
        .otherwise("found")
        .alias("outcome"),
        entry.alias("entry"),
    )
    return first_per_key(responses, RUN_KEY, [desc("capture_id")]).drop("capture_id")
