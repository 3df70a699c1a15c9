"""Test the filter audit against a brute-force reference that applies every filter order to every document."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations, product

import pytest
from pyspark.sql.functions import col

from jobmill.llm.filter_audit import (
    QualityFilter,
    exact_duplicate_filter,
    store_failing_ids,
    min_words_filter,
)
from jobmill.llm.queries import filter_interactions
from tests.llm.corpora import in_order, make_documents, table, write_corpus
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings
from tests.test_query_plans import NO_BROADCAST_CONF, find_operators


def expected_filter_results(docs):
    first_id_by_text = {}
    for doc in in_order(docs):
        text = doc["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failures = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": first_id_by_text.setdefault(text, doc["doc_id"]) != doc["doc_id"],
        }
        yield doc.get("lang") or "", doc["doc_id"], {
            filter_name for filter_name, failed in failures.items() if failed
        }


def audit(docs, labels):
    good_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row.get(name) == 1} - {None}
        for name in ("quality", "toxic")
    )
    results_by_lang = defaultdict(list)
    rows = []
    removal_counts = Counter()
    for lang, *result in expected_filter_results(docs):
        results_by_lang[lang].append(result)
    for (lang, results), order in product(
        results_by_lang.items(), permutations("ABCDE")
    ):
        remaining = results
        for step, filter_name in enumerate(order, 1):
            removed_ids = [
                doc_id for doc_id, failures in remaining if filter_name in failures
            ]
            remaining = [result for result in remaining if filter_name not in result[1]]
            removal_counts[lang, filter_name] += len(removed_ids)
            counts = {
                "kept": len(remaining),
                "removed": len(removed_ids),
                "redundant": sum(filter_name in failures for _, failures in results)
                - len(removed_ids),
                "unique_fails": sum(
                    failures == {filter_name} for _, failures in results
                ),
                "good_lost": sum(doc_id in good_ids for doc_id in removed_ids),
                "toxic_lost": sum(doc_id in toxic_ids for doc_id in removed_ids),
            }
            rows.append(
                {"part": lang, "filter_order": "".join(order), "step": step, **counts}
            )
    return [
        {
            **row,
            "shapley": removal_counts[
                row["part"], row["filter_order"][row["step"] - 1]
            ],
        }
        for row in rows
    ]


def test_step_counts_match_reference_for_all_filter_orders(spark, corpus):
    assert_same_rows(
        collect_rows(filter_interactions(spark, corpus.folder)),
        audit(corpus["documents"], corpus["labels"]),
    )


def test_all_failure_combinations_at_threshold_boundaries(spark, tmp_path):
    rng, texts = random.Random(21), []
    for num_words, num_distinct, letter, symbol in product(
        (99, 100), (79, 80), "éE", ("", "|")
    ):
        text = (
            "\x0b".join(f"{letter}\xa0{i % num_distinct}" for i in range(num_words))
            + symbol
        )
        texts += [text] * rng.randint(2, 4)
    texts += ["Abcdefghij", "Abcdefghi", "A😀😀😀😀😀😀😀😀", None, ""]
    docs = [
        {**doc, "lang": rng.choice(["en", "EN", "", None])}
        for doc in make_documents(texts)
    ]
    labels = [
        {
            "doc_id": n // 2,
            "quality": rng.choice([0, 1, None]),
            "toxic": rng.choice([0, 1]),
        }
        for n in range(80)
    ]
    result_df = filter_interactions(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert_same_rows(collect_rows(result_df), audit(docs, labels))


def test_audits_custom_filters_without_shuffling_prefixes(spark):
    docs_df = table(spark, make_documents(["a b", "a b", "c", None]))
    failures = store_failing_ids(
        docs_df,
        {
            "s": min_words_filter(2),
            "c": exact_duplicate_filter(),
            "x": QualityFilter(col("text") == "c"),
        },
        "source",
    )
    assert {
        filter_name: ids_df.count() for filter_name, ids_df in failures.failing.items()
    } == {"s": 2, "c": 1, "x": 1}
    assert failures.audit().filter("step = 3").groupBy().sum("kept").first() == (6,)

    with settings(spark, NO_BROADCAST_CONF):
        survivors_df = failures.survivors(failures.documents)
        plan = get_physical_plan(survivors_df)
    assert [row.doc_id for row in survivors_df.filter("prefix = 'csx'").collect()] == [
        0
    ]
    assert "LeftAnti" in plan and not any(
        "prefix#" in shuffle for shuffle in find_operators(plan, "Exchange")
    )


def test_rejects_multi_letter_filter_names(spark):
    with pytest.raises(ValueError, match="one letter"):
        store_failing_ids(table(spark, []), {"short": min_words_filter(1)})
