"""Test the physical plan properties that jobs rely on to scale to large, skewed inputs."""

import re
from hashlib import sha1

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from jobmill.operators import collectors, landing, liveness, lookups
from jobmill.operators.keyed import skew_join
from jobmill.plans import audits, enrichment, extraction, reports, sweeps
from jobmill.plans.ingest import build_ingest_readers
from jobmill.sources import registry
from jobmill.sources.captures import digest
from jobmill.sources.vocabulary import Vocabulary, load_vocabulary
from jobmill.warehouse import Warehouse
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    frame,
    find_operators,
    get_physical_plan,
    collect_rows,
    settings,
    write_tables,
)


@pytest.fixture
def source(spark, odd):
    return Warehouse(spark, odd.folder)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_against_aggregated_table(spark, how):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **small_partition_conf}):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
        skewed_df = spark.range(60_000, numPartitions=8).select(
            key.alias("key"), F.sha1(F.hex("id")).alias("payload")
        )
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
        aggregated_df = joined_df.groupBy("key").agg(F.max(struct("*")))
        aggregated_df.collect()
        assert "skew=true" in get_physical_plan(aggregated_df)


def test_default_session_splits_skewed_employer_partition(spark, tmp_path):
    rows = [
        {
            "posting_id": n,
            "url": sha1(str(n).encode()).hexdigest(),
            "cif": str(n % 3 and n % 3000),
        }
        for n in range(60_000)
    ]
    cifs = list(map(str, range(3000)))
    folder = write_tables(
        tmp_path,
        targets=[{"cif": cif} for cif in cifs],
        companies=[{"id": cif} for cif in cifs],
    )
    for name in ("jobs", "raw_postings"):
        Warehouse(spark, folder).publish(name, frame(spark, name, *rows).repartition(8))

    default_session = spark.newSession()
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "77",
    }
    with settings(default_session, {**NO_BROADCAST_CONF, **small_partition_conf}):
        for job in (reports.find_jobs, enrichment.to_job_model):
            result_df = job(default_session, folder)
            result_df.collect()
            assert "skew=true" in get_physical_plan(result_df)
        assert (
            default_session.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
            == "77"
        )
        assert "RocksDB" in default_session.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )


def test_window_group_limit_is_applied_before_shuffle(source):
    limits = find_operators(
        get_physical_plan(liveness.get_latest_checks(source.read("probes"))),
        "WindowGroupLimit",
    )
    assert any("Partial" in limit for limit in limits)


@pytest.mark.parametrize(
    "job",
    [
        extraction.parse_locations,
        extraction.parse_registry_records,
        extraction.collect_board_postings,
        extraction.collect_card_postings,
        audits.audit_directory_entries,
        sweeps.classify_by_content,
        sweeps.compare_liveness_policies,
    ],
)
def test_bodies_are_never_shuffled_and_all_joins_are_equi_joins(spark, odd, job):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(job(spark, odd.folder))
    shuffles = find_operators(plan, "Exchange")
    assert shuffles and not any("body#" in shuffle for shuffle in shuffles)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan)


@pytest.mark.parametrize(("per_file", "body_shuffles"), [(20, 1), (1, 2)])
def test_landing_shuffles_bodies_once_unless_duplicates_exceed_file_limit(
    source, odd, per_file, body_shuffles
):
    captures_df = source.read("captures")
    deliveries_df = landing.count_deliveries(captures_df)
    new_captures_df = landing.get_captures_to_land(
        captures_df, deliveries_df, deliveries_df.filter("capture_id < 100"), per_file
    )

    shuffles = find_operators(get_physical_plan(new_captures_df), "Exchange")
    assert (
        sum("body#" in shuffle or "first#" in shuffle for shuffle in shuffles)
        == body_shuffles
    )
    expected = {row["capture_id"] for row in odd["captures"]} - set(range(100))
    assert sorted(row.capture_id for row in new_captures_df.collect()) == sorted(
        expected
    )


def test_descriptions_are_tagged_before_deduplication(spark, odd):
    (shuffle,) = find_operators(
        get_physical_plan(enrichment.assemble_tags(spark, odd.folder)), "Exchange"
    )
    assert "description#" not in shuffle


def test_digest_scans_only_requested_bodies_without_shuffle(source):
    readers = build_ingest_readers(Vocabulary(skills_long=("sql",)))
    plan = get_physical_plan(digest(source.read("captures"), readers))
    body_scan_kinds = [
        re.search(r"EqualTo\(kind,(\w+)\)", scan)[1]
        for scan in find_operators(plan, "Scan")
        if "body" in scan
    ]
    assert body_scan_kinds == list(readers) and not find_operators(plan, "Exchange")


def test_filter_on_parsed_content_does_not_reparse(source):
    candidates_df = registry.explode_search_candidates(
        registry.parse_searches(source.read("captures"))
    )
    assert get_physical_plan(candidates_df).count("parseJson") == 1
    assert (
        len(
            find_operators(
                get_physical_plan(collectors.card_postings(source.read("captures"))),
                "ArrowEvalPython",
            )
        )
        == 1
    )


def test_status_policies_do_not_read_bodies(spark, odd):
    (scan,) = find_operators(
        get_physical_plan(sweeps.classify_by_status(spark, odd.folder)), "Scan"
    )
    assert "body" not in scan and "EqualTo(http_method,HEAD)" in scan


def test_lookup_predicates_are_pushed_down_to_scan(source, odd):
    jobs_df = lookups.select_jobs(
        source.read("jobs"), company="ACME SRL", status="verified"
    )
    assert "EqualTo(company,ACME SRL), EqualTo(status,verified)" in get_physical_plan(
        jobs_df
    )
    assert jobs_df.count() == sum(
        (job["company"], job["status"]) == ("ACME SRL", "verified")
        for job in odd["jobs"]
    )

    companies_df = lookups.select_companies(
        source.read("companies"), "id", "1000", prefix=True
    )
    assert (
        "StringStartsWith(id,1000)" in get_physical_plan(companies_df)
        and companies_df.count() == 6
    )
    assert lookups.select_companies(source.read("companies"), "id", "1000").isEmpty()


def test_large_vocabulary_does_not_grow_plan_or_change_tags(source):
    small_vocab = load_vocabulary(source.read("vocabulary"))
    large_vocab = Vocabulary(
        skills_long=(
            *(f"unheard-of {index}" for index in range(20_000)),
            *small_vocab.skills_long,
        )
    )
    small_vocab_df, large_vocab_df = (
        collectors.ats_postings(source.read("captures"), source.read("targets"), vocab)
        for vocab in (small_vocab, large_vocab)
    )
    assert len(get_physical_plan(large_vocab_df)) < 1.1 * len(
        get_physical_plan(small_vocab_df)
    )
    assert any(row["tags"] for row in collect_rows(small_vocab_df))
    assert_same_rows(collect_rows(large_vocab_df), collect_rows(small_vocab_df))
