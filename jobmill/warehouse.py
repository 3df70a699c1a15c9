"""A directory of versioned tables that jobs read from and publish to.

A table is either supplied externally as ``<name>.parquet`` or published by a job as numbered
versions ``<name>/v000001``, ``<name>/v000002`` and so on. Readers use the latest version that has
Spark's ``_SUCCESS`` marker. Nothing is overwritten, so a failed write leaves the previous version in
place, and a job can publish to the same directory it reads from. The job table is bucketed by
URL, so later upserts and deletes shuffle only the changed rows.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from jobmill.buckets import SUCCESS_MARKER_SETTING, read_parquet, write_bucketed
from jobmill.folders import Folder
from jobmill.functions.json_values import STRICT_JSON_OPTIONS
from jobmill.functions.times import utc_day
from jobmill.operators.keyed import upsert
from jobmill.schemas import TABLE_SCHEMAS
from jobmill.session import configure_session
from jobmill.staging import Scratch, stage

SUCCESS_MARKER = "_SUCCESS"

_VERSION_PATTERN = re.compile(r"v(\d+)")
_DAY_COLUMN = "day"
_BUCKET_KEYS = {"jobs": ["url"]}
# These tables have multiple writers, each of which rewrites the version it read.
_SHARED_TABLES = ("jobs", "companies")
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class DocumentSpec(NamedTuple):
    """The name, schema and write behavior of a published JSON dataset.

    With a ``key``, new documents are upserted into the published ones. Without one, they replace the whole
    dataset. If ``dated_by`` names a timestamp column in the key, documents are partitioned by its UTC day,
    and each version contains only the partitions it changes.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    writes_nulls: bool = False
    dated_by: str | None = None


class OvertakenError(RuntimeError):
    """Write conflict: another job published the table after this job recorded its base version."""


def _journal_entry_name(version: Folder) -> str:
    return hashlib.sha256(version.address().encode()).hexdigest()


class Warehouse:
    """Reads and publishes the tables in one directory.

    New versions are recorded in the ``journal`` directory. Reads skip versions recorded in ``ignoring``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        journal: Folder | None = None,
        ignoring: Folder | None = None,
    ):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self._journal = journal
        self._ignoring = ignoring
        self._bases: dict[str, str | None] = {}
        # A journaled version's directory is created before the write, so no other job can claim its number.
        self._mode = "append" if journal else "errorifexists"

    def _numbers(self, name: str) -> list[int]:
        matches = map(
            _VERSION_PATTERN.fullmatch,
            Folder(self.spark, f"{self.folder}/{name}").names(),
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _version(self, name: str, number: int) -> Folder:
        return Folder(self.spark, f"{self.folder}/{name}/v{number:06d}")

    def _complete_versions(self, name: str) -> Iterator[Folder]:
        for version in (self._version(name, number) for number in self._numbers(name)):
            if version.holds(SUCCESS_MARKER) and not (
                self._ignoring and self._ignoring.holds(_journal_entry_name(version))
            ):
                yield version

    def published_path(self, name: str) -> str | None:
        """Return the path of a table's latest committed version, or None if there is none."""
        return next((version.path for version in self._complete_versions(name)), None)

    def current_path(self, name: str) -> str:
        """Return the path of a table's latest committed version, or raise ``FileNotFoundError``."""
        path = self.published_path(name)
        if path is None:
            raise FileNotFoundError(f"Nothing is published as {self.folder}/{name}")
        return path

    def build_on(self, name: str) -> str | None:
        """Record a table's current version, if any, as the base for conflict detection and return its path.

        Publishing the table through this instance fails once another job has committed a newer version.
        """
        self._bases[name] = path = self.published_path(name)
        return path

    def next_path(self, name: str) -> str:
        """Allocate a version path that no earlier write has used, including failed writes."""
        version = self._version(name, max(self._numbers(name), default=0) + 1)
        if self._journal:
            version.create()
            self._journal.touch(_journal_entry_name(version))
        return version.path

    def unfinished_path(self, name: str) -> str:
        """Return the latest version's path if it is uncommitted, otherwise allocate the next one."""
        latest_version = self._version(name, max(self._numbers(name), default=1))
        return (
            self.next_path(name)
            if latest_version.holds(SUCCESS_MARKER)
            else latest_version.path
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table. Input tables are read with their fixed schema."""
        return read_parquet(
            self.spark,
            self.published_path(name) or f"{self.folder}/{name}.parquet",
            TABLE_SCHEMAS.get(name),
        )

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input log as a stream of the files that arrive in ``<name>.parquet``."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{self.folder}/{name}.parquet"
        # The file source requires a directory, but a glob with one alternative can also match a single file.
        return reader.parquet(
            path
            if Folder(self.spark, path).exists()
            else f"{self.folder}/{{{name}.parquet}}"
        )

    @contextmanager
    def draft(
        self, name: str, df: DataFrame, bucket_by: Sequence[str] = ()
    ) -> Iterator[DataFrame]:
        """Write ``df`` as a new version, yield it read back from storage, and commit it if the block succeeds.

        Raises ``OvertakenError`` if the base version recorded by ``build_on`` is no longer current, because
        committing would undo the other writer's changes.
        """
        path = self.next_path(name)
        if bucket_keys := bucket_by or _BUCKET_KEYS.get(name):
            write_bucketed(df, path, bucket_keys)
        else:
            df.write.option(SUCCESS_MARKER_SETTING, False).parquet(path, self._mode)
        yield read_parquet(self.spark, path, df.schema)
        if name in self._bases:
            if (current := self.published_path(name)) != self._bases[name]:
                raise OvertakenError(
                    f"Another job has published {current} in the meantime. Run this one again."
                )
            self._bases[name] = path
        Folder(self.spark, path).touch(SUCCESS_MARKER)

    def publish(
        self, name: str, df: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit ``df`` as the table's current version and return it, read back from storage."""
        with self.draft(name, df, bucket_by) as written_df:
            return written_df

    def publish_files(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` with a new version path and commit the files it writes, such as a saved model."""
        path = self.next_path(name)
        write_fn(path)
        Folder(self.spark, path).touch(SUCCESS_MARKER)

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Publish rejected rows as the table ``quarantine/<name>``."""
        return self.publish(f"quarantine/{name}", rejected_df)

    def _day_paths(self, name: str) -> dict[str, str]:
        """Map each day partition to its path in the latest committed version that contains it."""
        paths: dict[str, str] = {}
        for version in self._complete_versions(name):
            for entry in version.names():
                if entry.startswith(f"{_DAY_COLUMN}="):
                    paths.setdefault(entry.partition("=")[2], f"{version.path}/{entry}")
        return paths

    def json_paths(self, name: str) -> list[str]:
        """Return the directories that hold a JSON dataset's current documents."""
        return sorted(self._day_paths(name).values()) or [self.current_path(name)]

    def _read_json(self, spec: DocumentSpec, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(spec.schema).options(
            mode="FAILFAST", **_JSON_OPTIONS, **STRICT_JSON_OPTIONS
        )
        return reader.json(list(paths), recursiveFileLookup=True)

    def read_json(self, spec: DocumentSpec) -> DataFrame:
        """Read the current version of a published JSON dataset."""
        return self._read_json(spec, self.json_paths(spec.name))

    def publish_json(self, spec: DocumentSpec, documents: DataFrame) -> DataFrame:
        """Publish UTF-8 JSON Lines with ISO 8601 UTC timestamps and return the new version, read back from storage."""
        documents = documents.select(*spec.schema.names)
        partition_columns = (
            {_DAY_COLUMN: utc_day(col(spec.dated_by)).cast("string")}
            if spec.dated_by
            else {}
        )
        if partition_columns and (partition_paths := self._day_paths(spec.name)):
            documents = stage(documents)
            affected_days = partition_paths.keys() & {
                row[0]
                for row in documents.select(*partition_columns.values())
                .distinct()
                .collect()
            }
            documents = upsert(
                self._read_json(spec, [partition_paths[day] for day in affected_days]),
                documents,
                spec.key,
            )
        elif spec.key and self.published_path(spec.name):
            documents = upsert(self.read_json(spec), documents, spec.key)
        path = self.next_path(spec.name)
        writer = (
            documents.withColumns(partition_columns)
            .write.partitionBy(*partition_columns)
            .option(SUCCESS_MARKER_SETTING, True)
        )
        writer.options(ignoreNullFields=not spec.writes_nulls, **_JSON_OPTIONS).json(
            path, self._mode
        )
        return self._read_json(spec, [path])


def open_sink(
    spark: SparkSession, folder: str, journal: Folder | None = None
) -> Warehouse:
    """Open an output warehouse that detects conflicting writes to the jobs and companies tables from now on."""
    sink = Warehouse(spark, folder, journal)
    for name in _SHARED_TABLES:
        sink.build_on(name)
    return sink


def open_source_and_sink(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> tuple[Warehouse, Warehouse]:
    """Open a job's source and sink. Without ``output_dir``, outputs last only as long as the Spark application."""
    return Warehouse(spark, input_dir), open_sink(
        spark, output_dir or Scratch(spark).path
    )
