"""Test near-duplicate connected components against a brute-force pairwise comparison."""

import random
from itertools import combinations, count, islice

import pyarrow as pa
import pytest

from jobmill.llm import near_dedup
from jobmill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from jobmill.llm.queries import near_duplicate_components
from tests.llm.corpora import mutate_text, in_order, make_documents, random_prose, table
from tests.support import assert_same_rows, collect_rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        hash(tuple(words[start : start + size]))
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def expected_components(docs, shingle_size):
    docs = in_order(docs)
    shingle_sets, labels = [shingles(doc["text"], shingle_size) for doc in docs], list(
        range(len(docs))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        is_candidate = left and 5 * min(len(left), len(right)) >= 4 * max(
            len(left), len(right)
        )
        if (
            is_candidate
            and labels[i] != labels[j]
            and 9 * len(left & right) >= 4 * (len(left) + len(right))
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    for doc, doc_shingles, label in zip(docs, shingle_sets, labels):
        component_id = docs[label]["doc_id"]
        yield {
            "doc_id": doc["doc_id"],
            "n_shingles": len(doc_shingles),
            "component_id": component_id,
            "kept": doc["doc_id"] == component_id,
        }


def test_components_match_brute_force(spark, corpus):
    assert_same_rows(
        collect_rows(near_duplicate_components(spark, corpus.folder)),
        expected_components(corpus["documents"], 2),
    )


def test_finds_edges_between_non_hub_documents(spark):
    """With one row per band, nearly all variants share every LSH bucket, but few are similar to the bucket's hub."""
    rng = random.Random(10)
    base_text = random_prose(rng, 150)
    variants = [mutate_text(rng, base_text, rng.randint(3, 25)) for _ in range(120)]
    chain = [base_text]
    for _ in range(12):
        chain.append(mutate_text(rng, chain[-1], 6))
    docs = make_documents(
        variants
        + [mutate_text(rng, text, rng.randint(5, 10)) for text in variants]
        + chain[::-1]
    )
    components_df = find_near_duplicates(
        table(spark, docs), SimilarityConfig(shingle_words=2, bands=12, band_rows=1)
    )
    assert_same_rows(collect_rows(components_df), expected_components(docs, 2))


def test_similarity_threshold_is_inclusive(spark):
    docs = make_documents(["a b c d e", "A b c d", "p q r s", "p q r"])
    rows = in_order(
        collect_rows(
            find_near_duplicates(table(spark, docs), SimilarityConfig(shingle_words=1))
        )
    )
    assert [row["component_id"] for row in rows] == [0, 0, 2, 3]


def test_keeps_one_row_per_component(spark, odd_corpus):
    docs = odd_corpus["documents"]
    kept_ids = {row["doc_id"] for row in expected_components(docs, 5) if row["kept"]}
    expected = {doc["doc_id"]: doc for doc in docs if doc["doc_id"] in kept_ids}
    assert_same_rows(
        collect_rows(drop_near_duplicates(table(spark, docs))), expected.values()
    )


@pytest.mark.parametrize("size", [1, 2, 5])
def test_long_pair_verification_matches_set_based_verification(monkeypatch, size):
    rng = random.Random(24)
    config = SimilarityConfig(shingle_words=size, percent=50)
    padded_words = (
        rng.choice(["a", "A", "é\xa0b"]) + rng.choice([" ", "\t\n", "\x0b"])
        for _ in count()
    )
    text_arrays = [
        pa.array(
            [
                " ".join(["", *islice(padded_words, rng.randint(1, 9))]).encode()
                for _ in range(500)
            ]
        )
        for _ in "ab"
    ]
    set_based_matches = config.confirm(*text_arrays)
    monkeypatch.setattr(near_dedup, "_LONG_PAIR_BYTES", 0)
    assert (
        config.confirm(*text_arrays) == set_based_matches
        and 0 < set_based_matches.true_count < 500
    )
