"""On-disk token id storage, with each document compressed independently using a shared zstandard dictionary.

A store is a directory with two Parquet tables, so Spark can read and write it on any file system.

``blocks``
    The documents in ascending ``doc_id`` order. Each row holds about 64 KB of zstandard ``frames`` (one per
    document), their index (``doc_ids``, ``offsets``, ``n_tokens``) and the dictionary hash. Each frame
    contains token ids as little-endian unsigned integers. A document lookup prunes blocks by their
    ``doc_id`` range and decompresses only the matching frame.
``manifest``
    A single row, written last: the dictionary, its hash, the byte width of a token id and the starting
    token offset of each shard.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, explode, length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from jobmill.llm import arrays
from jobmill.llm.corpus import (
    CHUNK_BYTES,
    document_key,
    map_texts,
    cache_per_worker,
    read_tokenizer,
    text_bytes,
)

_BLOCK_BYTES = 64 << 10
_ROW_GROUP_BYTES = 8 << 20
# Long documents have enough internal redundancy to compress well, so the dictionary is trained on short ones.
_SHORT_TEXT_BYTES = 8 << 10
_WORDS_PER_CALL = 512
_PUNCTUATION = b".,"

_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int64()),
        "n_tokens": pa.list_(pa.int64()),
        "dictionary_sha256": pa.string(),
        "frames": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class _TokenSerializer:
    """Tokenizes texts with the tokenizers library and serializes the token ids to bytes."""

    def __init__(self, definition: str, end_id: int, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._word_encoder = (
            arrays.CachingWordEncoder(self._encode_words) if by_word else None
        )
        self._parts_from_stops = cache(self._parts_from_stops)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(end_id, *vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.id_bytes = 2 if len(self._ends_word) <= 1 << 16 else 4

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_group(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words and return the flattened token ids and the token count per word.

        Alphabetic words encode twice as fast when joined into one string. This fast path applies only if
        the word boundaries can be recovered from end-of-word tokens.
        """
        if self._ends_word.any() and "".join(words).isalpha():
            ids = np.array(self._ids(" ".join(words)), np.int32)
            if len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        strings = words.cast(pa.string())
        order = pc.sort_indices(pc.utf8_is_alpha(strings)).to_numpy()
        sorted_words = strings.take(order).to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(sorted_words) + 1, _WORDS_PER_CALL)
        ids, counts = zip(
            *(
                self._encode_group(sorted_words[start : start + _WORDS_PER_CALL])
                for start in batch_starts
            )
        )
        return arrays.make_list_array(
            arrays.counts_to_offsets(np.concatenate(counts)), np.concatenate(ids)
        ).take(np.argsort(order))

    def _parts_from_stops(self, character: str) -> bool:
        """Return whether this is a letter after which the tokenizer treats a period or comma as a separate word."""
        splits_off = (
            self._ids(character + mark) == self._ids(f"{character} {mark}")
            for mark in _PUNCTUATION.decode()
        )
        return character.isalpha() and all(splits_off)

    def _words(self, texts: pa.Array) -> arrays.WordSpans:
        """Split on whitespace and before a trailing period or comma, which reduces distinct words by about 20%."""
        words = arrays.split_words(
            texts, arrays.non_separator_predicate(arrays.WHITESPACE_BYTES)
        )
        punctuated = np.flatnonzero(
            ~arrays.non_separator_predicate(_PUNCTUATION)(words.data[words.ends - 1])
        )
        punctuated = punctuated[
            arrays.classify_characters(words.data, self._parts_from_stops)[
                words.ends[punctuated] - 2
            ]
            > 0
        ]
        split_points = words.ends[punctuated] - 1
        starts = np.insert(words.starts, punctuated + 1, split_points)
        ends = np.insert(words.ends, punctuated, split_points)
        return words._replace(
            starts=starts, ends=ends, offsets=np.searchsorted(starts, words.text_starts)
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        if self._word_encoder:
            words = self._words(texts)
            return self._word_encoder(words.offsets, words.values())
        return pa.array(
            [self._ids(text.decode()) for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        offsets, ids = arrays.unpack_list_array(self._encode(texts))
        terminated_ids = np.insert(
            ids.to_numpy().astype(f"<u{self.id_bytes}"), offsets[1:], self._end_id
        )
        return arrays.make_binary_array(
            (offsets + np.arange(len(offsets))) * self.id_bytes,
            terminated_ids.view(np.uint8),
        )


def _train_dictionary(
    texts: DataFrame,
    get_serializer: Callable[[], _TokenSerializer],
    dictionary_bytes: int,
    sample_size: int,
) -> bytes:
    step = max(texts.count() // sample_size, 1)
    sample_df = texts.where(
        (col("document.text_hash") % step == 0) & (length("text") <= _SHORT_TEXT_BYTES)
    )
    sample_df = (
        sample_df.select("text").distinct().orderBy(xxhash64("text")).limit(sample_size)
    )
    serialized_df = sample_df.select(
        map_texts("text", lambda chunk: get_serializer()(chunk), "binary")
    )
    samples = [bytes(row[0]) for row in serialized_df.collect()]
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data: fall back to using the raw samples as the dictionary.
        return b"".join(samples)[:dictionary_bytes]


def _compress_blocks(
    batches: Iterator[pa.RecordBatch], serializer: _TokenSerializer, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Tokenize the sorted documents of one shard and compress them into blocks."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    shard_metadata = {
        "shard": TaskContext.get().partitionId(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    token_offset = 0
    for batch in batches:
        for chunk in arrays.slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), 5 * CHUNK_BYTES
        ):
            serialized = serializer(batch["text"][chunk]).to_pylist()
            frames = list(map(compressor.compress, serialized))
            frame_sizes = np.array(list(map(len, frames)))
            n_tokens = np.array(list(map(len, serialized))) // serializer.id_bytes
            blocks = []
            for block in arrays.slice_by_budget(frame_sizes, _BLOCK_BYTES):
                doc_ids = batch["doc_id"][chunk][block]
                id_range = {
                    "first_doc_id": pc.min(doc_ids).as_py(),
                    "last_doc_id": pc.max(doc_ids).as_py(),
                }
                index = {
                    "doc_ids": doc_ids.to_pylist(),
                    "offsets": arrays.counts_to_offsets(frame_sizes[block]),
                }
                content = {
                    "start_in_shard": token_offset,
                    "n_tokens": n_tokens[block],
                    "frames": b"".join(frames[block]),
                }
                blocks.append(shard_metadata | id_range | index | content)
                token_offset += int(n_tokens[block].sum())
            yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    by_word: bool = False,
    dictionary_bytes: int = 112 << 10,
    sample_size: int = 2000,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids to a new store in ``folder``.

    ``folder`` must not already contain a store. Use ``by_word`` only with tokenizers that discard
    whitespace; it caches encodings so that each distinct word is encoded once per worker. The compression
    dictionary is trained on at most ``sample_size`` short documents.

    All rows are stored, including duplicates, and rows with a null ``doc_id`` sort last. A null or empty
    text is stored as just ``end_id``.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_file)
    get_serializer = cache_per_worker(
        spark,
        definition,
        lambda tokenizer_json: _TokenSerializer(tokenizer_json, end_id, by_word),
    )
    texts = docs.select(document_key(), text_bytes().alias("text"))
    dictionary = _train_dictionary(texts, get_serializer, dictionary_bytes, sample_size)

    # Range partitioning evaluates its input to sample boundaries, so sort first to avoid tokenizing twice.
    sorted_df = texts.repartitionByRange("document").sortWithinPartitions("document")
    blocks = sorted_df.select("document.doc_id", "text").mapInArrow(
        lambda batches: _compress_blocks(batches, get_serializer(), dictionary),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    blocks.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        f"{folder}/blocks", compression="none"
    )

    written_df = spark.read.schema(blocks.schema).parquet(f"{folder}/blocks")
    shard_totals = dict(
        written_df.select("shard", explode("n_tokens").alias("ids"))
        .groupBy("shard")
        .sum("ids")
        .collect()
    )
    manifest = {
        "dictionary": dictionary,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_bytes": _TokenSerializer(definition, end_id, by_word).id_bytes,
        "shard_starts": arrays.counts_to_offsets(
            [
                shard_totals.get(shard, 0)
                for shard in range(max(shard_totals, default=0) + 1)
            ]
        ),
    }
    spark.createDataFrame(pa.Table.from_pylist([manifest])).coalesce(1).write.parquet(
        f"{folder}/manifest"
    )


def _decompress_blocks(
    batches: Iterator[pa.RecordBatch], manifest: dict, requested_ids: set[int] | None
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(bytes(manifest["dictionary"]))
    )
    dictionary_hash = hashlib.sha256(manifest["dictionary"]).hexdigest()
    for block in (block for batch in batches for block in batch.to_pylist()):
        if block["dictionary_sha256"] != dictionary_hash:
            raise ValueError(
                "A block was compressed with another dictionary than that of the manifest."
            )
        block_start = manifest["shard_starts"][block["shard"]] + block["start_in_shard"]
        starts = block_start + arrays.counts_to_offsets(block["n_tokens"])
        offsets = block["offsets"]
        documents = []
        for index, doc_id in enumerate(block["doc_ids"]):
            if requested_ids is None or doc_id in requested_ids:
                serialized = decompressor.decompress(
                    block["frames"][offsets[index] : offsets[index + 1]]
                )
                ids = np.frombuffer(serialized, f"<u{manifest['id_bytes']}").astype(
                    "<u4"
                )
                documents.append(
                    {
                        "doc_id": doc_id,
                        "start": starts[index],
                        "n_tokens": len(ids),
                        "ids": ids.tobytes(),
                    }
                )
        yield pa.RecordBatch.from_pylist(documents, _DOCUMENT_SCHEMA)


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents from a store, or only those in ``doc_ids``.

    ``start`` is the document's global token offset, and ``ids`` holds its ``n_tokens`` token ids as
    little-endian unsigned 32-bit integers. The read fails on a corrupt frame or a dictionary mismatch.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").first().asDict()
    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(
        f"{folder}/blocks"
    )
    requested_ids = None if doc_ids is None else set(doc_ids)
    if requested_ids is not None:
        in_range = (col("first_doc_id") <= max(requested_ids, default=0)) & (
            col("last_doc_id") >= min(requested_ids, default=0)
        )
        blocks = blocks.where(
            in_range & exists("doc_ids", lambda doc_id: doc_id.isin(requested_ids))
        )
    return blocks.mapInArrow(
        lambda batches: _decompress_blocks(batches, manifest, requested_ids),
        from_arrow_schema(_DOCUMENT_SCHEMA),
    )
