"""Test sentence deduplication against a brute-force search for repeated runs of any length."""

import random
import re

from jobmill.llm.queries import repeated_sentence_removal
from jobmill.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from tests.llm.corpora import (
    mutate_text,
    in_order,
    make_documents,
    random_prose,
    runs,
    table,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

SENTENCE_PATTERN = re.compile(
    r"""(?=\S).*?(?:[.!?]["')\]]?(?=\s)|。|！|？|(?=\n)|\Z)\s*""".encode()
)


def meets_run_threshold(rule, n_sentences, n_bytes):
    return (
        n_bytes >= rule.long_bytes
        or n_bytes >= rule.min_bytes
        and n_sentences >= rule.sentences
    )


def expected_dedup_results(docs, rule=SpanRule()):
    seen_sentence_runs = set()
    seen_word_runs = set()
    results = {}
    for doc in in_order(docs):
        if doc["doc_id"] not in results:
            data = (doc["text"] or "").encode()
            sentences, removed_mask = list(SENTENCE_PATTERN.finditer(data + b" ")), [
                False
            ] * (len(data) + 1)
            normalized = [re.sub(rb"\s+", b" ", sentence[0]) for sentence in sentences]
            for first in range(len(sentences)):
                run = b""
                for last in range(first, len(sentences)):
                    run += normalized[last]
                    if meets_run_threshold(rule, last - first + 1, len(run)):
                        if run.rstrip() in seen_sentence_runs:
                            start = sentences[first].start()
                            end = sentences[last].end()
                            removed_mask[start:end] = [True] * (end - start)
                        seen_sentence_runs.add(run.rstrip())
                    # Any longer run is covered by shorter runs that already meet the threshold.
                    if meets_run_threshold(
                        rule,
                        last - first - 1,
                        len(run) - len(normalized[first]) - len(normalized[last]),
                    ):
                        break
            words = list(re.finditer(rb"\S+\s*", data))
            for first, last in zip(words, words[rule.words - 1 :]):
                run = b" ".join(data[first.start() : last.end()].split())
                if run in seen_word_runs:
                    removed_mask[first.start() : last.end()] = [True] * (
                        last.end() - first.start()
                    )
                seen_word_runs.add(run)
            kept_bytes = bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            )
            counts = {
                "n_removed": len(data) - len(kept_bytes),
                "n_spans": len(runs(removed_mask)),
            }
            results[doc["doc_id"]] = {
                "doc_id": doc["doc_id"],
                "text": doc["text"] and kept_bytes.decode(),
                **counts,
            }
        yield results[doc["doc_id"]]


def test_removes_all_repeated_runs(spark, corpus):
    assert_same_rows(
        collect_rows(repeated_sentence_removal(spark, corpus.folder)),
        expected_dedup_results(corpus["documents"]),
    )


def test_applies_optional_byte_thresholds(spark, odd_corpus):
    docs = odd_corpus["documents"]
    rule = SpanRule(3, min_bytes=120, long_bytes=160)
    deduped_df = remove_repeated_sentences(table(spark, docs), rule).select(
        "doc_id", "text"
    )
    assert list(expected_dedup_results(docs, rule)) != list(
        expected_dedup_results(docs)
    )
    assert_same_rows(
        collect_rows(deduped_df),
        [
            {"doc_id": row["doc_id"], "text": row["text"]}
            for row in expected_dedup_results(docs, rule)
        ],
    )


def test_keeps_only_first_occurrence(spark):
    cases = [
        ('Intro. One two. "Three?" Four!\nEnd', 'Intro. One two. "Three?" Four!\nEnd'),
        ('Other.  One   two.\n"Three?"\tFour! More.', "Other.  More."),
        ('One two. "Three?" Five.', 'One two. "Three?" Five.'),
        ("甲。乙！丙？丁。", "甲。乙！丙？丁。"),
        ("戊。甲。乙！丙？", "戊。"),
        ("Go. Go. Go. Go. Go.", "Go. "),
    ]
    docs_df = table(spark, make_documents(text for text, _ in cases))
    deduped_df = remove_repeated_sentences(docs_df, SpanRule(3))
    assert [row["text"] for row in in_order(collect_rows(deduped_df))] == [
        expected for _, expected in cases
    ]
    assert deduped_df.columns == [*docs_df.columns, "removed_spans"]


def test_removes_repeated_runs_of_short_sentences(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_documents(
            ["A. B. C. D.", "A. B. C. D.", "E. A. B. C. D.", "A. B. C."]
        ),
    )
    rows = in_order(collect_rows(repeated_sentence_removal(spark, corpus_dir)))
    assert [row["text"] for row in rows] == ["A. B. C. D.", "", "E. ", "A. B. C."]


def test_keeps_one_copy_of_high_frequency_passage(spark):
    rng = random.Random(9)
    passage = random_prose(rng, 60)
    texts = (
        f"{random_prose(rng, 20)}\n{passage if i % 3 == 1 else ''}\n{random_prose(rng, 20)}"
        for i in range(900)
    )
    rows = collect_rows(remove_repeated_sentences(table(spark, make_documents(texts))))
    assert [row["doc_id"] for row in rows if passage in row["text"]] == [1]
    assert sum(bool(row["removed_spans"]) for row in rows) == 299


def test_removes_long_repeated_passage_regardless_of_sentence_count(spark, tmp_path):
    def make_passage(start, stop):
        return " ".join(
            f"w{i}." if i in (20, 45) else f"w{i}" for i in range(start, stop)
        )

    cases = [
        (f"Here {make_passage(0, 130)} ends.", f"Here {make_passage(0, 130)} ends."),
        (f"Quoted é {make_passage(0, 60)} in a sentence.", "Quoted é in a sentence."),
        (
            f"No stops {make_passage(60, 110)} at all".replace(" ", "\t "),
            "No\t stops\t at\t all",
        ),
        (
            f"Too short {make_passage(70, 119)} to count",
            f"Too short {make_passage(70, 119)} to count",
        ),
        (make_passage(0, 130), ""),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=make_documents(text for text, _ in cases)
    )
    rows = in_order(collect_rows(repeated_sentence_removal(spark, corpus_dir)))
    assert [row["text"] for row in rows] == [expected for _, expected in cases]


def test_removes_repeated_word_runs_without_sentence_boundaries(spark, tmp_path):
    rng = random.Random(4)
    words = (
        random_prose(rng, 3000).replace(".", "").split()
        + ["na"] * 120
        + ["la", "di", "da"] * 60
    )
    starts = [rng.randrange(len(words)) for _ in range(150)]
    docs = make_documents(
        mutate_text(
            rng, " ".join(words[start : start + rng.randint(40, 260)]), rng.randrange(4)
        )
        for start in starts
    )
    expected = list(expected_dedup_results(docs))
    assert sum(row["n_removed"] > 0 for row in expected) > 50
    assert_same_rows(
        collect_rows(
            repeated_sentence_removal(spark, write_corpus(tmp_path, documents=docs))
        ),
        expected,
    )
