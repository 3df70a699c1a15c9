"""Test fingerprint similarity estimates against exact Jaccard similarity."""

import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from jobmill.llm import minhash
from jobmill.llm.fingerprints import Fingerprinter, to_hex
from tests.llm.corpora import mutate_text, make_edge_case_documents, random_prose, table
from tests.llm.test_near_dedup import shingles
from tests.support import collect_rows


def compute_similarities(spark, fingerprinter, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(2)
    fingerprints_df = pairs_df.select(
        fingerprinter.fingerprint("a").alias("a"),
        fingerprinter.fingerprint("b").alias("b"),
    )
    return [
        row[0]
        for row in fingerprints_df.select(fingerprinter.likeness("a", "b")).collect()
    ]


@pytest.mark.parametrize("method", [Fingerprinter(), Fingerprinter(bins=1024, bits=1)])
def test_similarity_estimate_is_unbiased_for_short_and_long_texts(spark, method):
    rng = random.Random(11)
    texts = [random_prose(rng, rng.choice([30, 100, 2000])) for _ in range(300)]
    pairs = [
        (text, mutate_text(rng, text, rng.randint(1, len(text) // 50)))
        for text in texts
    ]
    exact_similarities = [
        len(shingles(a, 5) & shingles(b, 5)) / len(shingles(a, 5) | shingles(b, 5))
        for a, b in pairs
    ]
    errors = [
        estimate - exact
        for estimate, exact in zip(
            compute_similarities(spark, method, pairs), exact_similarities
        )
    ]
    assert abs(mean(errors)) < 0.01 and max(map(abs, errors)) < 0.15


def test_similarity_is_defined_for_edge_case_texts(spark):
    assert compute_similarities(
        spark, Fingerprinter(), [(None, ""), (" \n", ""), ("One  two", "one\ttwo")]
    ) == [1, 1, 1]
    unrelated_pairs = [
        ("", "a b c d e f"),
        *((f"left{i}", f"right{i}") for i in range(200)),
    ]
    assert all(
        0 <= similarity < 0.1
        for similarity in compute_similarities(spark, Fingerprinter(), unrelated_pairs)
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array(
        [(doc["text"] or "").encode() for doc in make_edge_case_documents()]
    )
    batched = minhash.compute_signatures(*minhash.shingle_hashes(texts, 5), 256)
    per_row = [
        minhash.compute_signatures(*minhash.shingle_hashes(texts[i : i + 1], 5), 256)
        for i in range(len(texts))
    ]
    assert (batched == np.concatenate(per_row)).all()


def test_every_row_gets_a_packed_fingerprint(spark):
    for docs in (make_edge_case_documents(), []):
        fingerprints_df = table(spark, docs).withColumn(
            "hash", Fingerprinter().fingerprint("text")
        )
        assert [
            len(row["hex"])
            for row in collect_rows(fingerprints_df.select(to_hex("hash").alias("hex")))
        ] == [256] * len(docs)
