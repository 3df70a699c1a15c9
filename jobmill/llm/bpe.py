"""Byte-level BPE encoding and decoding using contiguous rank arrays.

Each short word is stored as a row of tokens and a parallel row of merge ranks, one per adjacent token pair.
A merge step finds the lowest rank, merges that pair and updates the neighboring ranks. The step is vectorized
across all words with the same token count. Encoding and decoding are both map-only and need no shuffle.
"""

import heapq
import json
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers.pre_tokenizers import ByteLevel

from jobmill.llm import arrays
from jobmill.llm.corpus import (
    CHUNK_BYTES,
    map_texts,
    cache_per_worker,
    read_tokenizer,
    text_bytes,
)

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_BYTES = 48

_NO_RANK = np.iinfo(np.int32).max
_LETTER, _NUMBER, _SYMBOL, _BLANK = range(4)
# English contractions that the byte-level pre-tokenizer splits into separate words.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        code for code in range(256) if chr(code).isprintable() and code != 0x20
    ]
    non_printable = [code for code in range(256) if code not in printable]
    return {code: code for code in printable} | dict(enumerate(non_printable, 256))


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _classify_character(splitter: ByteLevel, character: str) -> int:
    """Classify a character by probing the pre-tokenizer, to match the tokenizers library's Unicode version."""
    samples = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
    matches = (
        kind
        for kind, sample in samples.items()
        if len(splitter.pre_tokenize_str(sample + character)) == 1
    )
    return next(matches, _BLANK)


def _find_word_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where the byte-level pre-tokenizer starts a word. Words never cross ``boundaries``."""
    classes = arrays.classify_characters(
        data, partial(_classify_character, ByteLevel(add_prefix_space=False))
    )
    starts = boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]
    # The last whitespace character before a word is split off on its own, except a space, which prefixes the word.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~boundaries[1:-1]
    )
    starts[last_whitespace + 1] = data[last_whitespace] != 0x20
    while (is_continuation_byte := data[last_whitespace] >> 6 == 2).any():
        last_whitespace -= is_continuation_byte
    starts[last_whitespace] = True
    for start, end in map(re.Match.span, _CONTRACTION.finditer(data)):
        if starts[start] and not boundaries[start + 1 : end].any():
            starts[start + 1], starts[end] = False, True
    return starts


class Vocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer, loaded from its JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self._special = {
            added["content"].encode(): added["id"] for added in config["added_tokens"]
        }
        tokens = {token_id: token for token, token_id in self._special.items()}
        for token, token_id in vocab.items():
            if token_id not in tokens:
                tokens[token_id] = token.translate(alphabet).encode("latin-1")
        # The last entry is an empty sentinel that all unknown ids map to.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [vocab[chr(code)] for code in sorted(alphabet, key=alphabet.get)], np.int32
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        ).reshape(-1, 3)
        keys = merges[:, 0].astype(np.int64) << 32 | merges[:, 1].astype(np.int64)
        self._pair_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.argsort(keys), _NO_RANK).astype(np.int32)
        self._merged_ids = merges[:, 2].astype(np.int32)
        self._encode_words = arrays.CachingWordEncoder(self._merge_words)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = np.asarray(left, np.int64) << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NO_RANK
        )

    def _delete_lowest_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row, choosing the leftmost on ties."""
        rows = np.arange(len(tokens))
        merge_index = ranks.argmin(axis=1)
        width = ranks.shape[1]
        before_merge = np.arange(width) < merge_index[:, None]
        tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
        tokens[rows, merge_index] = self._merged_ids[ranks[rows, merge_index]]
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for neighbor in (merge_index - 1, merge_index):
            row = np.flatnonzero((neighbor >= 0) & (neighbor < width - 1))
            boundary = neighbor[row]
            ranks[row, boundary] = self._ranks(
                tokens[row, boundary], tokens[row, boundary + 1]
            )
        return tokens, ranks

    def _merge_long_word(self, word: np.ndarray) -> np.ndarray:
        ranks = [*self._ranks(word[:-1], word[1:]).tolist(), _NO_RANK]
        tokens, end = word.tolist(), len(word)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = sorted(
            (rank, left) for left, rank in enumerate(ranks) if rank != _NO_RANK
        )
        rank_cache: dict[tuple[int, int], int] = {}
        while heap:
            rank, left = heapq.heappop(heap)
            if rank != ranks[left] or rank == _NO_RANK:
                continue
            right = next_index[left]
            tokens[left], tokens[right] = int(self._merged_ids[rank]), None
            ranks[left] = ranks[right] = _NO_RANK
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for index in (prev_index[left], left):
                if index >= 0 and next_index[index] < end:
                    pair = tokens[index], tokens[next_index[index]]
                    if pair not in rank_cache:
                        rank_cache[pair] = int(self._ranks(*pair))
                    ranks[index] = rank_cache[pair]
                    heapq.heappush(heap, (ranks[index], index))
        return np.array([token for token in tokens if token is not None], np.int32)

    def _merge_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return each word's token ids. Merged ids overwrite the word's byte ids in place, from its start offset."""
        offsets, data = arrays.unpack_string_array(words)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        for token, token_id in self._special.items():
            if (word := words.index(token).as_py()) >= 0:
                ids[starts[word]], counts[word] = token_id, 1
        long_words = np.flatnonzero(counts > SHORT_WORD_BYTES)
        max_width = min(counts.max(initial=1), SHORT_WORD_BYTES)
        active = np.empty(0, int)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(counts == width)
            new_tokens = ids[starts[new_words, None] + np.arange(width)]
            active = np.concatenate([active, new_words])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            done = (ranks == _NO_RANK).all(axis=1)
            ids[starts[active[done], None] + np.arange(width)], counts[active[done]] = (
                tokens[done],
                width,
            )
            if width > 1:
                active, (tokens, ranks) = active[~done], self._delete_lowest_boundary(
                    tokens[~done], ranks[~done]
                )
        for word in long_words:
            merged = self._merge_long_word(ids[offsets[word] : offsets[word + 1]])
            ids[starts[word] : starts[word] + len(merged)], counts[word] = merged, len(
                merged
            )
        return arrays.make_list_array(
            arrays.counts_to_offsets(counts), ids[arrays.concat_ranges(starts, counts)]
        )

    def _special_spans(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        longest_first = sorted(self._special, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        text_bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        return np.array(
            [
                match.span()
                for bounds in text_bounds
                for match in pattern.finditer(data, *bounds)
            ],
            int,
        ).reshape(-1, 2)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts as lists of token ids."""
        offsets, data = arrays.unpack_string_array(texts)
        special_spans = self._special_spans(offsets, data)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[offsets] = boundaries[special_spans] = True
        starts = _find_word_starts(data, boundaries)
        starts[
            arrays.concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        word_offsets = np.flatnonzero(starts)
        return self._encode_words(
            np.searchsorted(word_offsets, offsets),
            arrays.make_binary_array(word_offsets, data),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode lists of token ids into text."""
        offsets, ids = arrays.unpack_list_array(id_lists)
        clamped_ids = np.minimum(
            ids.fill_null(-1).to_numpy().view(np.uint32), len(self._tokens) - 1
        )
        token_offsets, data = arrays.unpack_string_array(self._tokens.take(clamped_ids))
        texts = arrays.make_binary_array(token_offsets[offsets], data).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _load_definition(tokenizer_file: str | Path) -> str:
    definition = read_tokenizer(tokenizer_file)
    _check_supported(json.loads(definition))
    return definition


def encode(
    docs: DataFrame, tokenizer_file: str | Path, output: str = "ids"
) -> DataFrame:
    """Add a column of token ids for ``text``, matching the tokenizers library with no added tokens or truncation.

    Null or empty text yields an empty array. Special tokens that appear in the text are encoded as their own ids.
    """
    get_vocab = cache_per_worker(
        docs.sparkSession, _load_definition(tokenizer_file), Vocabulary
    )
    ids = map_texts(
        text_bytes(),
        lambda texts: get_vocab().encode(texts),
        "array<int>",
        2 * CHUNK_BYTES,
    )
    return docs.withColumn(output, ids)


def decode(
    df: DataFrame, tokenizer_file: str | Path, output: str = "text"
) -> DataFrame:
    """Add a column with the text decoded from ``ids``, including special tokens.

    A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 bytes become
    replacement characters.
    """
    get_vocab = cache_per_worker(
        df.sparkSession, _load_definition(tokenizer_file), Vocabulary
    )

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_budget(
            np.diff(arrays.unpack_list_array(id_lists)[0]), CHUNK_BYTES
        )
        return pa.concat_arrays(
            [get_vocab().decode(id_lists[chunk]) for chunk in chunks]
        )

    return df.withColumn(output, decode_batch(col("ids").try_cast("array<int>")))


def encode_and_decode(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add the ``ids`` from :func:`encode` and the round-tripped ``decoded`` text from :func:`decode`.

    Chaining the two functions would make Spark encode each text twice, once per output column.
    """
    get_vocab = cache_per_worker(
        docs.sparkSession, _load_definition(tokenizer_file), Vocabulary
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = get_vocab().encode(texts)
        return arrays.make_struct_array(ids=ids, decoded=get_vocab().decode(ids))

    result = map_texts(
        text_bytes(),
        round_trip,
        "struct<ids: array<int>, decoded: string>",
        2 * CHUNK_BYTES,
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
