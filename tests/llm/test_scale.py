"""Test physical plans, data skew handling and recovery from executor loss."""

import random
import re

import pytest
from pyspark.sql.functions import col

from jobmill.llm import near_dedup, queries, secret_scan
from jobmill.llm.corpus import document_key, bloom_filter_predicate
from jobmill.staging import Scratch, stage
from tests.llm.corpora import mutate_text, make_documents, random_prose, table
from tests.llm.test_sentence_dedup import expected_dedup_results
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings
from tests.test_resilience import SKEW_JOIN_CONF, simulate_executor_loss


@pytest.fixture
def staged_plans(monkeypatch):
    """Record the physical plan of every staged DataFrame."""
    plans, original_stage = [], Scratch.stage

    def record_plan_and_stage(scratch, df, *args):
        plans.append(get_physical_plan(df))
        return original_stage(scratch, df, *args)

    monkeypatch.setattr(Scratch, "stage", record_plan_and_stage)
    return plans


def test_secret_scan_uses_no_python_udfs(spark, odd_corpus, staged_plans):
    docs_df = spark.read.parquet(f"{odd_corpus.folder}/documents.parquet")
    result_plans = [
        get_physical_plan(scan(docs_df))
        for scan in (secret_scan.find_secrets, secret_scan.redact_secrets)
    ]
    assert staged_plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(staged_plans + result_plans)
    )


def test_skew_joins_and_executor_loss_do_not_change_results(
    spark, odd_corpus, monkeypatch
):
    original_stage = Scratch.stage

    def stage_with_executor_loss(*args):
        staged_df = original_stage(*args)
        simulate_executor_loss(spark)
        return staged_df

    monkeypatch.setattr(Scratch, "stage", stage_with_executor_loss)
    with settings(spark, SKEW_JOIN_CONF):
        rows = collect_rows(queries.repeated_sentence_removal(spark, odd_corpus.folder))
    assert_same_rows(rows, expected_dedup_results(odd_corpus["documents"]))


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = near_dedup._confirmed
    rng = random.Random(18)

    def count_and_confirm_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm_pairs)
    base_text = random_prose(rng, 200)
    docs = make_documents(
        [base_text] * 1000
        + [mutate_text(rng, base_text, rng.randint(1, 8)) for _ in range(3000)]
    )
    kept_count = (
        near_dedup.find_near_duplicates(table(spark, docs)).where("kept").count()
    )
    assert 1 < kept_count < 1500 and sum(pair_counts) < 20 * len(docs)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = (
        spark.range(60_000)
        .selectExpr("id AS doc_id", "'' AS text")
        .select(document_key())
    )
    members_df = stage(docs_df.where("document.doc_id < 10000"))
    matched_ids = [
        row.document.doc_id
        for row in docs_df.where(
            bloom_filter_predicate(members_df, col("document"))
        ).collect()
    ]
    assert set(range(10_000)) <= set(matched_ids) and len(matched_ids) < 11_000
