"""Test BPE encoding and decoding against the Hugging Face tokenizers library."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from jobmill.llm import bpe
from jobmill.llm.corpus import read_tokenizer
from jobmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tests.llm.corpora import table
from tests.support import assert_same_rows, get_physical_plan, collect_rows

REFERENCE_TOKENIZER = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


def assert_matches_reference_encoding(texts):
    vocabulary = bpe.Vocabulary(read_tokenizer(BYTE_TOKENIZER))
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        ids = vocabulary.encode(pa.array(batch))
        assert ids.to_pylist() == [
            encoding.ids
            for encoding in REFERENCE_TOKENIZER.encode_batch(
                batch, add_special_tokens=False
            )
        ]
        assert vocabulary.decode(ids).to_pylist() == batch


def test_round_trip_digests_match_reference(spark, corpus):
    def build_expected_row(doc):
        ids = REFERENCE_TOKENIZER.encode(
            doc["text"] or "", add_special_tokens=False
        ).ids
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(
                REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }

    result_df = bpe_round_trip(spark, corpus.folder)
    assert_same_rows(
        collect_rows(result_df), map(build_expected_row, corpus["documents"])
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("by_chunk(") == 1
    )


def test_stored_ids_decode_to_original_text(spark, odd_corpus, out):
    docs = odd_corpus["documents"]
    stored_df = out.publish(
        "ids", bpe.encode(table(spark, docs), BYTE_TOKENIZER).select("doc_id", "ids")
    )
    expected = [{"doc_id": doc["doc_id"], "text": doc["text"] or ""} for doc in docs]
    assert_same_rows(
        collect_rows(bpe.decode(stored_df, BYTE_TOKENIZER).drop("ids")), expected
    )


def test_pre_tokenization_matches_reference():
    rng = random.Random(1)
    fragments = [
        *"  \n\t'''stdmlrev1.<\x1c\x85\xa0 é٣😀́",
        "'ll",
        "'re",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]
    assert_matches_reference_encoding(
        ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)]
    )


def test_character_classes_match_reference_across_unicode_planes():
    code_points = [
        code for code in range(0, 0x110000, 37) if not 0xD800 <= code < 0xE000
    ]
    assert_matches_reference_encoding(
        [f"a{chr(code)}1{chr(code)}! {chr(code)}" for code in code_points]
    )


def test_merges_match_reference_for_short_and_long_words():
    rng = random.Random(2)
    sizes = [*range(bpe.SHORT_WORD_BYTES - 2, bpe.SHORT_WORD_BYTES + 3), 1000, 100_000]
    alphabets = ("a", "the", "=-", " ")
    assert_matches_reference_encoding(
        [
            "".join(rng.choices(alphabet, k=size))
            for size in sizes
            for alphabet in alphabets
        ]
    )


def test_decode_handles_null_empty_and_invalid_ids(spark):
    cases = [
        (None, ""),
        ([], ""),
        ([64, None, -1, 10**6, 2**40, 50256], "a<|endoftext|>"),
        ([127, 64], "�a"),
    ]
    df = spark.createDataFrame(cases, "ids array<bigint>, expected string")
    assert [row["text"] for row in collect_rows(bpe.decode(df, BYTE_TOKENIZER))] == [
        text for _, text in cases
    ]


def test_encode_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(table(spark, []), WORD_TOKENIZER)
