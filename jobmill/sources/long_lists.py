"""Parse JSON files that contain an arbitrarily long list.

Each file is scanned once and each entry is parsed once. Small files are parsed by the task that scans them. Large
files are split into chunks and parsed as segments in parallel, so no join or Python worker handles a whole file.
When reading from a folder, the scan of a large file is also parallel, so the file may exceed a task's memory or
Spark's maximum string size.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bitwise_not,
    bool_and,
    coalesce,
    col,
    count,
    exists,
    first,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    octet_length,
    overlay,
    posexplode,
    posexplode_outer,
    struct,
    substr,
    transform,
    when,
)

from jobmill.functions import documents, json_segments
from jobmill.functions.core import with_column_evaluated_once
from jobmill.functions.json_values import Json
from jobmill.operators.keyed import skew_join
from jobmill.sources.files import read_json_files, read_json_chunks
from jobmill.staging import stage

# JSON path of a top-level array; an array inside an object has the path `$.<name>`.
ROOT_PATH = "$"


@dataclass(frozen=True)
class ParsedLists:
    """Parsed file metadata (``files``) and batches of consecutive list entries (``stretches``).

    ``files`` has one row per file: its input columns except the text, a numeric ID ``file``, ``is_json``,
    ``is_object``, the requested string fields, and the ``list_path`` of its list (null if there is none).
    """

    files: DataFrame
    stretches: DataFrame

    def entries(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Return one row per ``entry`` with its ``pos`` and file columns, optionally only for ``selected_files``."""
        batches = (
            self.stretches
            if selected_files is None
            else skew_join(
                self.stretches, selected_files.select("file"), ["file"], "left_semi"
            )
        )
        exploded = batches.select(
            *self.files.columns,
            "first_pos",
            posexplode("entries").alias("pos", "entry"),
        )
        return exploded.withColumn("pos", col("first_pos") + col("pos")).drop(
            "first_pos"
        )


def _first_true_index(flags: Column) -> Column:
    return nullifzero(array_position(flags, True)).cast("int") - 1


@dataclass(frozen=True)
class JsonListReader:
    """Read the first array found at one of the ``list_paths``, plus the given top-level string ``fields``.

    Files larger than ``whole_bytes`` are split into chunks of ``chunk_bytes``. Neither size affects the results.
    """

    list_paths: Sequence[str]
    read_entry: documents.Reader
    fields: Sequence[str] = ()
    whole_bytes: int = 2 << 20
    chunk_bytes: int = 128 << 10

    def read(self, files: DataFrame) -> ParsedLists:
        """Parse the ``file_text`` of every row. A file yields entries only if the entire file is valid JSON."""
        return self._lists(files.drop("file_text").columns, self._scanned(files))

    def read_folder(self, spark: SparkSession, folder: str) -> ParsedLists:
        """Recursively parse a folder's JSON files as in :meth:`read`, keyed by ``file_path`` and ``saved_at``."""
        keys = ["file_path", "saved_at"]
        small_files = self._scanned(
            read_json_files(spark, folder, self.whole_bytes).select(*keys, "file_text")
        )
        large_file_chunks = self._numbered_chunks(
            read_json_chunks(spark, folder, self.whole_bytes)
        )
        return self._lists(
            keys, small_files.unionByName(large_file_chunks, allowMissingColumns=True)
        )

    def _scanned(self, files: DataFrame) -> DataFrame:
        """Return one row per small file, parsed into ``whole``, and one row per ``chunk`` of each large file."""
        keys = files.drop("file_text").columns
        text = col("file_text")
        is_large = octet_length(text) > self.whole_bytes
        scanned = files.select(
            *keys,
            # These IDs are nondeterministic; staging materializes them before anything references them.
            monotonically_increasing_id().alias("file"),
            documents.read(when(~is_large, text), self._whole_file).alias("whole"),
            when(is_large, json_segments.list_depth(text)).alias("list_depth"),
            when(
                is_large, json_segments.split_into_chunks(text, self.chunk_bytes)
            ).alias("chunks"),
        )
        return stage(
            scanned.select(
                "*", posexplode_outer("chunks").alias("chunk_no", "chunk")
            ).drop("chunks")
        )

    def _numbered_chunks(self, pieces: DataFrame) -> DataFrame:
        """Chunk files that were read in parallel, and number the chunks using only per-split aggregates.

        If bytes are missing from a file's pieces, those bytes were invalid JSON and all of its chunks are set to null.
        """
        text = col("piece").cast("string")
        chunk = col("chunk")
        split_key = ["file_path", "split"]
        piece_stats = {
            "bytes": length("piece"),
            "depth": json_segments.list_depth(substr(text, lit(2))),
        }
        exploded_chunks = posexplode(
            json_segments.split_into_chunks(text, self.chunk_bytes)
        ).alias("in_piece", "chunk")
        chunks = (
            pieces.withColumns(piece_stats).select("*", exploded_chunks).drop("piece")
        )
        # IDs are consecutive within a partition, so they are also consecutive within each of its splits.
        chunks = stage(chunks.withColumn("row", monotonically_increasing_id()))

        split_stats = chunks.groupBy(*split_key, "file_size").agg(
            F.min("row").alias("first_row"),
            count("*").alias("chunks"),
            F.sum(when(col("in_piece") == 0, col("bytes"))).alias("bytes"),
            min_by("depth", "row").alias("depth"),
        )
        file_window = Window.partitionBy("file_path")
        running_window = file_window.orderBy("split")
        split_offsets = split_stats.select(
            *split_key,
            # Use negative IDs to avoid collisions with the files that are scanned whole.
            bitwise_not(F.min("first_row").over(file_window)).alias("file"),
            first("depth").over(running_window).alias("list_depth"),
            (
                F.sum("chunks").over(running_window) - col("chunks") - col("first_row")
            ).alias("shift"),
            (F.sum("bytes").over(file_window) == col("file_size") + 1).alias(
                "complete"
            ),
        )
        chunk_no = (col("row") + col("shift")).cast("int")
        unprefixed_chunk = when(chunk_no == 0, overlay(chunk, lit(b" "), 1)).otherwise(
            chunk
        )
        chunk_columns = {
            "chunk_no": chunk_no,
            "chunk": when(col("complete"), unprefixed_chunk),
        }
        numbered_chunks = skew_join(
            chunks, stage(split_offsets), split_key, "inner"
        ).withColumns(chunk_columns)
        return numbered_chunks.select(
            "file_path", "saved_at", "file", "list_depth", *chunk_columns
        )

    def _lists(self, keys: Sequence[str], scanned: DataFrame) -> ParsedLists:
        headers = batches = scanned.filter("chunk_no IS NULL").select(
            *keys, "file", "whole.*"
        )
        chunks = scanned.filter("chunk IS NOT NULL").select(
            "file", "list_depth", "chunk_no", "chunk"
        )
        large_files = scanned.filter("chunk_no = 0").select(*keys, "file")
        if not large_files.isEmpty():
            large_file_headers, large_file_batches = self._in_segments(
                large_files, chunks
            )
            headers = headers.unionByName(large_file_headers, True)
            batches = batches.unionByName(large_file_batches, True)

        path_index = col("chosen")
        header_columns = [*keys, "file", "is_json", "is_object", *self.fields]
        header_columns.append(
            get(lit(list(self.list_paths)), path_index).alias("list_path")
        )
        return ParsedLists(
            headers.select(*header_columns),
            batches.select(*header_columns, "first_pos", "entries"),
        )

    def _whole_file(self, document: Json) -> Column:
        lists = [
            documents.each(document, path, self.read_entry) for path in self.list_paths
        ]
        is_array_flags = [
            documents.each(document, path, documents.exists).isNotNull()
            for path in self.list_paths
        ]
        return struct(
            documents.exists(document).alias("is_json"),
            documents.is_object(document).alias("is_object"),
            *(
                documents.string(document, f"$.{name}").alias(name)
                for name in self.fields
            ),
            _first_true_index(array(*is_array_flags)).alias("chosen"),
            lit(0).alias("first_pos"),
            coalesce(*lists).alias("entries"),
        )

    def _parsed_segments(self, chunks: DataFrame) -> DataFrame:
        """Parse the ``fields`` and ``lists`` in each segment. The list continued from the previous segment is last.

        ``shapes`` has one element per list: null if the list is absent from the segment, otherwise its ``size`` and
        whether it continues in the next segment (``goes_on``).
        """
        sentinel = uuid.uuid4().hex
        paths = [*self.list_paths, f"$.{sentinel}"]

        def parse_unless_sentinel(entry: Json) -> Column:
            return when(
                ~documents.string(entry).eqNullSafe(sentinel),
                struct(self.read_entry(entry).alias("entry")),
            )

        def parse_segment(segment: Json) -> Column:
            def wrap_if_present(path: str, value: Column) -> Column:
                return when(
                    documents.exists(segment, path), struct(value.alias("value"))
                )

            lists = {
                path: wrap_if_present(
                    path, documents.each(segment, path, parse_unless_sentinel)
                )
                for path in {ROOT_PATH, *paths}
            }
            lists[paths[-1]] = coalesce(lists[paths[-1]], lists[ROOT_PATH])
            lists[ROOT_PATH] = when(col("segment") == 0, lists[ROOT_PATH])
            return struct(
                documents.exists(segment).alias("is_json"),
                documents.is_object(segment).alias("is_object"),
                *(
                    wrap_if_present(
                        f"$.{name}", documents.string(segment, f"$.{name}")
                    ).alias(name)
                    for name in self.fields
                ),
                array(*(lists[path] for path in paths)).alias("lists"),
            )

        def extract_entries(parsed_list: Column) -> Column:
            return F.filter(parsed_list["value"], isnotnull)["entry"]

        def summarize_list(parsed_list: Column) -> Column:
            has_more = exists(parsed_list["value"], isnull).alias("goes_on")
            return when(
                parsed_list.isNotNull(),
                struct(
                    array_size(extract_entries(parsed_list)).alias("size"), has_more
                ),
            )

        segments = json_segments.build_segments(chunks, sentinel)
        parsed = with_column_evaluated_once(
            segments, "content", documents.read(col("text"), parse_segment)
        )
        parsed = parsed.select(*segments.drop("text").columns, "content.*")
        list_columns = {
            "shapes": transform("lists", summarize_list),
            "lists": transform("lists", extract_entries),
        }
        return stage(parsed.withColumns(list_columns))

    def _in_segments(
        self, files: DataFrame, chunks: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the headers and entry batches of large files. Only segment metadata is grouped per file."""
        parsed = self._parsed_segments(chunks)
        segment = col("segment")
        num_paths = len(self.list_paths)
        is_valid = bool_and("is_json")

        def last_occurrence(member: Column, *values: Column) -> Column:
            return when(
                is_valid, F.max(when(member.isNotNull(), struct(segment, *values)))
            )

        def find_list_start(list_summary: Column) -> Column:
            continuation = when(list_summary["goes_on"], col("ends_in")).alias("rest")
            return last_occurrence(
                list_summary,
                list_summary["size"].isNotNull().alias("is_array"),
                continuation,
            )

        headers = parsed.groupBy("file").agg(
            is_valid.alias("is_json"),
            bool_and("is_object").alias("is_object"),
            *(
                last_occurrence(col(name), col(f"{name}.value"))["value"].alias(name)
                for name in self.fields
            ),
            array(
                *(find_list_start(col("shapes")[index]) for index in range(num_paths))
            ).alias("origins"),
        )
        headers = files.join(headers, "file", "left").fillna(
            False, ["is_json", "is_object"]
        )
        headers = stage(
            headers.withColumn("chosen", _first_true_index(col("origins.is_array")))
        )

        list_start = get("origins", "chosen")
        list_index = when(segment == list_start["segment"], col("chosen")).when(
            col("continues") == list_start["rest"], num_paths
        )
        batch_size = get("shapes", "which")["size"]
        first_pos = (
            F.sum(batch_size).over(Window.partitionBy("file").orderBy(segment))
            - batch_size
        ).cast("int")
        segment_metadata = parsed.select("file", "segment", "continues", "shapes").join(
            headers, "file"
        )
        segment_offsets = (
            segment_metadata.withColumn("which", list_index)
            .filter("which IS NOT NULL")
            .withColumn("first_pos", first_pos)
        )
        batches = (
            parsed.select("file", "segment", "lists")
            .hint("merge")
            .join(segment_offsets, ["file", "segment"])
        )
        return headers, batches.withColumn("entries", get("lists", "which"))
