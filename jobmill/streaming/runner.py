"""Run streaming queries and publish their results as plain Parquet tables.

Streams keep their state in Spark's keyed state store. Each micro-batch emits the rows for the keys it changed,
which are upserted into the published table. The upsert is idempotent, so replays are safe, and a batch that
conflicts with a concurrent writer is retried against that writer's version.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jobmill.buckets import read_parquet
from jobmill.operators.keyed import replace_rows, upsert
from jobmill.staging import Scratch
from jobmill.warehouse import OvertakenError, Warehouse

# A stream fails after this many write conflicts on one batch. On restart, it resumes from that batch.
MAX_ATTEMPTS = 5


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a stream.

    ``checkpoint_dir``
        Stores progress and state, by default under ``checkpoints`` in the output directory. A stream restarted
        with the same directories resumes. With a new checkpoint it starts over from the input tables.
    ``files_per_batch``
        Maximum number of input files per micro-batch.
    ``poll_seconds``
        Trigger interval for a long-running stream. If unset, the stream processes the available data and stops.
    """

    checkpoint_dir: str | None = None
    files_per_batch: int | None = None
    poll_seconds: int | None = None


class MicroBatch(NamedTuple):
    """A micro-batch's staged ``rows``, its batch ID (``number``) and a ``scratch`` directory scoped to the batch."""

    rows: DataFrame
    number: int
    scratch: Scratch


class QuerySpec(NamedTuple):
    """Streaming ``rows`` and their micro-batch handler. Queries in the same stream each need a distinct ``name``."""

    rows: DataFrame
    apply: Callable[[MicroBatch], object]
    name: str = ""


class OutputTable:
    """A table that is republished on every micro-batch. Large tables are ``bucketed`` by their keys."""

    def __init__(
        self,
        sink: Warehouse,
        name: str,
        initial_df: DataFrame,
        keys: Sequence[str],
        bucketed: bool,
    ):
        self.starting = initial_df
        self._sink = sink
        self._name = name
        self._keys = keys
        self._bucketed = bucketed
        self._version_at_start = sink.published_path(name)

    def _rows(self, version_path: str | None) -> DataFrame:
        return (
            read_parquet(self._sink.spark, version_path, self.starting.schema)
            if version_path
            else self.starting
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._rows(self._sink.build_on(self._name))

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the base snapshot for a batch: the initial rows at first, then the latest version from any writer."""
        version_path = self._sink.build_on(self._name)
        use_initial_rows = batch.number == 0 and version_path == self._version_at_start
        return (
            self.starting
            if use_initial_rows
            else self._rows(version_path or self._sink.current_path(self._name))
        )

    def publish(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents and return the new version, read back from storage."""
        bucket_by = self._keys if self._bucketed else ()
        return self._sink.publish(
            self._name, df.select(*self.starting.columns), bucket_by
        )

    def upsert(self, batch: MicroBatch, updates: DataFrame) -> DataFrame:
        """Upsert a batch's changed rows, one per key, and return the new version, read back from storage."""
        if self._bucketed:
            return self.publish(
                replace_rows(self.before(batch), updates.select(*self._keys), updates)
            )
        return self.publish(upsert(self.before(batch), updates, self._keys))


def _apply_batch_with_retry(query: QuerySpec, batch: MicroBatch) -> object:
    for _ in range(MAX_ATTEMPTS - 1):
        with suppress(OvertakenError):
            return query.apply(batch)
    return query.apply(batch)


@dataclass(frozen=True)
class StreamRunner:
    """A streaming job and its output directory. ``name`` namespaces its checkpoint and internal tables."""

    name: str
    sink: Warehouse
    options: StreamOptions

    def table(
        self,
        name: str,
        initial: DataFrame | StructType,
        keys: Sequence[str],
        bucketed: bool = True,
    ) -> OutputTable:
        """Return an output table that starts from the ``initial`` rows, or starts empty if given only a schema."""
        if isinstance(initial, StructType):
            initial = (
                self.sink.spark.range(0).select().to(initial.toNullable()).limit(0)
            )
        return OutputTable(self.sink, name, initial, keys, bucketed)

    def own(self, name: str) -> str:
        """Return the path for data private to this stream, relative to the output directory."""
        return f"streams/{self.name}/{name}"

    def own_table(
        self, name: str, schema: StructType, keys: Sequence[str], bucketed: bool = True
    ) -> OutputTable:
        """Return an internal table of this stream, initially empty."""
        return self.table(self.own(name), schema, keys, bucketed)

    def _start(self, query: QuerySpec) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self.sink.spark) as scratch:
                _apply_batch_with_retry(
                    query, MicroBatch(scratch.stage(batch_df), batch_id, scratch)
                )

        checkpoint_dir = (
            self.options.checkpoint_dir or f"{self.sink.folder}/checkpoints/{self.name}"
        )
        poll_seconds = self.options.poll_seconds
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        writer = (
            query.rows.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        return writer.option(
            "checkpointLocation", f"{checkpoint_dir}/{query.name}"
        ).start()

    def run(self, *queries: QuerySpec) -> None:
        """Run the queries until they finish or one fails. Each query may consume the previous one's output.

        With the ``availableNow`` trigger they run sequentially. With ``poll_seconds`` they run concurrently.
        """
        with ExitStack() as stack:
            started_queries = []
            for query in queries:
                started_queries.append(self._start(query))
                stack.callback(started_queries[-1].stop)
                if not self.options.poll_seconds:
                    started_queries[-1].awaitTermination()
            while not any(query.awaitTermination(1) for query in started_queries):
                pass

    def mirror(self, aggregated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Materialize a streaming aggregation as a table named after the stream, and return it once the stream ends."""
        output_table = self.table(self.name, aggregated_df.schema, keys)
        self.run(
            QuerySpec(
                aggregated_df, lambda batch: output_table.upsert(batch, batch.rows)
            )
        )
        return output_table.read()
