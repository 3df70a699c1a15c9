"""Test that token IDs round-trip losslessly through the token store."""

import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from jobmill.llm.corpus import read_tokenizer
from jobmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, store_token_ids
from jobmill.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import in_order, make_documents, random_prose, table
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings

MANY_SHARDS_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_token_records(docs, tokenizer_file, eos_id):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    offset = 0
    for doc in in_order(docs):
        ids = [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            eos_id,
        ]
        yield {
            "doc_id": doc["doc_id"],
            "start": offset,
            "n_tokens": len(ids),
            "ids": struct.pack(f"<{len(ids)}I", *ids),
        }
        offset += len(ids)


def test_token_ids_round_trip_in_order(spark, corpus):
    expected = list(expected_token_records(corpus["documents"], WORD_TOKENIZER, 1))
    for row in expected:
        row["ids_crc32"] = zlib.crc32(row.pop("ids"))
    with settings(spark, MANY_SHARDS_CONF):
        assert_same_rows(collect_rows(store_token_ids(spark, corpus.folder)), expected)


@pytest.fixture(scope="module")
def short_documents(spark, tmp_path_factory):
    rng = random.Random(3)
    phrases = [random_prose(rng, 12) for _ in range(40)]
    docs = make_documents(" ".join(rng.sample(phrases, 3)) for _ in range(3000))
    store_dir = tmp_path_factory.mktemp("store")
    write_token_store(table(spark, docs), str(store_dir), BYTE_TOKENIZER, end_id=70_000)
    return docs, store_dir


def test_point_lookups_use_doc_id_index(spark, short_documents):
    docs, store_dir = short_documents
    fetched_df = read_token_store(spark, str(store_dir), [7, 2500, 9999])
    expected = [
        row
        for row in expected_token_records(docs, BYTE_TOKENIZER, 70_000)
        if row["doc_id"] in (7, 2500)
    ]
    assert_same_rows(collect_rows(fetched_df), expected)
    assert "LessThanOrEqual(first_doc_id,9999)" in get_physical_plan(fetched_df)


def test_dictionary_compresses_short_documents_below_one_byte_per_token(
    spark, short_documents
):
    blocks = collect_rows(spark.read.parquet(f"{short_documents[1]}/blocks"))
    assert sum(len(block["frames"]) for block in blocks) < sum(
        sum(block["n_tokens"]) for block in blocks
    )


def test_read_rejects_mismatched_dictionary(spark, short_documents, tmp_path):
    spark.read.parquet(f"{short_documents[1]}/blocks").write.parquet(
        f"{tmp_path}/blocks"
    )
    manifest_df = spark.read.parquet(f"{short_documents[1]}/manifest")
    manifest_df.selectExpr(
        "* EXCEPT (dictionary)", "X'0102' AS dictionary"
    ).write.parquet(f"{tmp_path}/manifest")
    with pytest.raises(Exception, match="another dictionary"):
        read_token_store(spark, str(tmp_path)).collect()


def test_write_fails_if_store_exists(spark, short_documents):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            table(spark, []), str(short_documents[1]), BYTE_TOKENIZER, end_id=1
        )
