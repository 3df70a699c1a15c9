"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest

from jobmill.llm import suffix_sort
from jobmill.llm.queries import repeated_byte_removal
from jobmill.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import in_order, make_documents, random_prose, runs, table
from tests.support import assert_same_rows, collect_rows


def expected_dedup_results(docs, length):
    seen_hashes, results = set(), {}
    for doc in in_order(docs):
        data = (doc["text"] or "").encode()
        if doc["doc_id"] not in results:
            removed_mask = [False] * len(data)
            for start in range(len(data) - length + 1):
                if (window_hash := hash(data[start : start + length])) in seen_hashes:
                    removed_mask[start : start + length] = [True] * length
                seen_hashes.add(window_hash)
            kept_bytes = bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            )
            results[doc["doc_id"]] = {
                "doc_id": doc["doc_id"],
                "kept": kept_bytes,
                "removed_spans": runs(removed_mask),
            }
        yield len(data), results[doc["doc_id"]]


def test_removes_all_repeated_substrings(spark, corpus):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": n_bytes,
            "n_removed": n_bytes - len(row["kept"]),
            "n_spans": len(row["removed_spans"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for n_bytes, row in expected_dedup_results(corpus["documents"], 100)
    ]
    assert_same_rows(
        collect_rows(repeated_byte_removal(spark, corpus.folder)), expected
    )


def test_splitting_skewed_anchor_groups_preserves_results(spark):
    rng = random.Random(5)
    texts = [
        f"{random_prose(rng, 4)} a line that all share {random_prose(rng, 4)}"
        for _ in range(300)
    ]
    docs = make_documents(
        texts + ["".join(rng.choices("ab", k=200)) for _ in range(40)]
    )
    deduped_df = remove_repeated_bytes(
        table(spark, docs), length=14, anchor_bytes=3, max_group=4
    )
    assert_same_rows(
        collect_rows(deduped_df.select("doc_id", "kept", "removed_spans")),
        [row for _, row in expected_dedup_results(docs, 14)],
    )


def test_keeps_one_copy_of_shared_text_for_duplicate_doc_ids(spark):
    shared_text = random_prose(random.Random(6), 50)
    deduped_df = remove_repeated_bytes(
        table(spark, [{"doc_id": 1, "text": prefix + shared_text} for prefix in "XY"])
    )
    assert sorted(len(row["kept"]) for row in collect_rows(deduped_df)) == [
        1,
        1 + len(shared_text.encode()),
    ]


DATA = bytes(random.Random(8).choices(b"\x00\xff", k=3000))
SUFFIXES = np.arange(len(DATA) - 11)


def test_mergesort_builds_suffix_array():
    hashes = suffix_sort.PrefixHashes(np.frombuffer(DATA, np.uint8))
    suffix_array = suffix_sort.mergesort(
        hashes, SUFFIXES, np.array([0, len(SUFFIXES)]), 12
    )
    assert suffix_array.tolist() == sorted(
        SUFFIXES, key=lambda start: DATA[start : start + 12]
    )
    expected_lcp = [
        len(commonprefix([DATA[a : a + 12], DATA[b : b + 12]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert (
        hashes.common_extension(suffix_array[:-1], suffix_array[1:], 12).tolist()
        == expected_lcp
    )


@pytest.mark.parametrize("base", [1, 257])
def test_hash_collisions_do_not_affect_detected_repeats(base):
    """With base 1, all anagrams collide."""
    hashes = suffix_sort.PrefixHashes(np.frombuffer(DATA, np.uint8), base)
    repeats = suffix_sort.find_repeated_suffixes(
        hashes, SUFFIXES, np.zeros_like(SUFFIXES), 12
    )
    assert sorted(repeats) == [
        start for start in SUFFIXES if DATA.find(DATA[start : start + 12]) < start
    ]
