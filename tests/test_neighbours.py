"""Test that nearest-neighbour title search is exact across blocks and that disk usage is linear in vector size."""

import math
import random

import numpy as np
import pytest

from jobmill import staging
from jobmill.models import families
from tests.support import settings


def make_title_inputs(spark, profiles):
    """Build the posting and profile DataFrames.

    Each title has exactly one posting with a description, so higher node IDs rank higher.
    """
    entries = [
        (node, str(term), False, weight, weight / math.hypot(*weights.values()))
        for node, weights in enumerate(profiles)
        for term, weight in weights.items()
    ]
    return (
        spark.range(len(profiles)).selectExpr("id AS node", "true AS described"),
        spark.createDataFrame(
            entries,
            "node long, term string, in_title boolean, mass double, value double",
        ),
    )


def brute_force_parents(profiles):
    vectors = np.zeros((len(profiles), max(map(max, profiles)) + 1))
    for vector, weights in zip(vectors, profiles):
        vector[list(weights)] = np.divide(
            list(weights.values()), math.hypot(*weights.values())
        )
    for node, vector in enumerate(vectors[:-1]):
        similarities = (
            np.floor(2 / 3 * vector * vectors[node + 1 :] * 1e9 + 0.5).sum(1) / 1e9
        )
        if similarities.max() >= families.MIN_SIMILARITY:
            yield node, node + 1 + similarities.argmax()


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return set(disk_manager.getAllFiles().mkString("\n").splitlines())


def test_shuffle_size_is_linear_in_term_count_when_all_titles_are_similar(
    spark, monkeypatch
):
    rng = random.Random(0)
    profiles = [
        {term: rng.uniform(1, 9) for term in rng.sample(range(40), 30)}
        for _ in range(500)
    ]
    monkeypatch.setattr(staging, "_RELEASE_SHUFFLES", {})
    existing_files = list_shuffle_files(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        parents = families._find_parent_titles(
            *make_title_inputs(spark, profiles)
        ).collect()
    bytes_written = sum(
        spark._jvm.java.io.File(path).length()
        for path in list_shuffle_files(spark) - existing_files
    )
    assert sorted(parents) == list(brute_force_parents(profiles))
    assert bytes_written < 200 * sum(map(len, profiles))


@pytest.mark.parametrize(("count", "block_terms"), [(900, 10**6), (900, 3000), (6, 20)])
def test_block_size_does_not_change_parents_with_duplicates_near_ties_and_rare_terms(
    spark, monkeypatch, count, block_terms
):
    rng, profiles = random.Random(1), []
    for _ in range(count // 3):
        weights = {
            term: rng.uniform(1, 9)
            for term in [*rng.sample(range(3), 2), *rng.sample(range(3, 900), 4)]
        }
        profiles += [
            weights,
            weights,
            {term: weight + rng.uniform(0, 1e-3) for term, weight in weights.items()},
        ]
    rng.shuffle(profiles)
    monkeypatch.setattr("jobmill.models.neighbours.BLOCK_TERMS", block_terms)
    assert sorted(
        families._find_parent_titles(*make_title_inputs(spark, profiles)).collect()
    ) == list(brute_force_parents(profiles))
