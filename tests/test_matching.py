"""Test graph algorithms, name matching and near-duplicate detection against brute force. All inputs are synthetic."""

import random
from itertools import pairwise, product

import pytest

from jobmill.operators import graph, names, similarity
from jobmill.operators.link_history import (
    group_checks_by_minute,
    link_states,
    summarize_minutes,
)
from jobmill.plans import matching
from tests.bruteforce import links, postings, reports
from tests.bruteforce.values import group_by
from tests.support import (
    FolderTables,
    assert_same_rows,
    day,
    frame,
    collect_rows,
    write_tables,
)


def test_connected_components_of_long_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(1000), 1000)),
        *pairwise(range(1000, 1500)),
        *((2000, leaf) for leaf in range(1500, 2001)),
        *((rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(300)),
    ]
    components = postings.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = graph.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_find_roots_handles_long_chains_and_cycles_with_tails(spark):
    rng = random.Random(0)
    cycle_with_tail = rng.sample(range(200), 200)
    chain = rng.sample(range(200, 400), 200)
    parents = {
        **dict(pairwise([*cycle_with_tail, cycle_with_tail[130]])),
        **dict(pairwise(chain)),
        **dict(pairwise(range(400, 500))),
        **{node: rng.randrange(500, 800) for node in range(500, 800)},
        999: 999,
    }
    expected = ((node, *reports.path_to_root(node, parents)) for node in parents)
    actual = graph.find_roots(
        spark.createDataFrame(list(parents.items()), "node int, parent int")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root, depth) for node, root, depth in expected if depth
    )


def test_matches_all_names_within_edit_distance_one(spark):
    spellings = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("ăb1", repeat=length)
    ]
    company_names = random.Random(0).sample(spellings, 30)
    tables = {
        "companies": [
            {"id": str(n), "company": company_names[n], "brand": company_names[n + 10]}
            for n in range(20)
        ],
        "raw_postings": [
            {"posting_id": n, "cif": str(n % 25), "company": name}
            for n, name in enumerate(spellings)
        ],
    }
    input_dfs = (
        frame(spark, name, *tables[name]) for name in ("raw_postings", "companies")
    )
    assert_same_rows(
        collect_rows(names.match_employer_names(*input_dfs)),
        postings.match_employer_names(tables),
    )


def test_link_streaks_and_revivals_span_minute_boundaries(spark):
    rng = random.Random(0)
    checks = [
        {
            "url": str(link_id),
            "probed_at": day(2, seconds=rng.randrange(0, 400, 20)),
            "probe_id": link_id * 100 + check_no,
            "verdict": rng.choices(
                ["active", "expired", "error"], [1 + link_id % 7 * 5, 2, link_id % 11]
            )[0],
        }
        for link_id in range(77)
        for check_no in range(30)
    ]
    states_df = link_states(
        summarize_minutes(
            group_checks_by_minute(spark.createDataFrame(checks + checks[::5]))
        )
    )
    assert_same_rows(
        collect_rows(states_df), map(links.link_state, group_by(checks, "url").values())
    )


@pytest.fixture(scope="module")
def edited_adverts(tmp_path_factory):
    """Return adverts with variants at and just below the similarity threshold, plus one text with many duplicates."""
    texts = []
    for text_id in range(150):
        words = [f"w{text_id}x{position}" for position in range(52)]
        texts += [
            " ".join(words),
            " ".join(words[:42]).upper(),
            "\xa0".join(words[11:]),
        ]
    texts += [texts[0]] * 12 + ["too short"] * 2
    rows = [
        {
            "posting_id": n * 2 + offset,
            "cif": cif,
            "url": f"job-{n}",
            "description": text,
        }
        for offset, cif in enumerate("12")
        for n, text in enumerate(texts)
    ]
    return FolderTables(
        write_tables(tmp_path_factory.mktemp("edited"), raw_postings=rows)
    )


def similarity_by_pair(rows):
    return {(row["cif"], row["url_a"], row["url_b"]): row["similarity"] for row in rows}


@pytest.mark.parametrize("dataset", ["edited_adverts", "odd", "sample", "empty"])
def test_near_duplicates_have_no_false_positives_and_high_recall(
    spark, request, monkeypatch, dataset
):
    monkeypatch.setattr(similarity, "_BLOCK_SIZE", 2)
    tables = request.getfixturevalue(dataset)
    rows = collect_rows(matching.near_duplicate_adverts(spark, tables.folder))
    actual = similarity_by_pair(rows)
    expected = similarity_by_pair(postings.near_duplicate_adverts(tables))

    assert len(rows) == len(actual) and actual.items() <= expected.items()
    missed_scores = [expected[pair] for pair in expected.keys() - actual.keys()]
    assert 1.0 not in missed_scores and len(missed_scores) <= 0.05 * sum(
        score < 1 for score in expected.values()
    )


def test_shared_boilerplate_does_not_make_every_pair_a_candidate(spark):
    boilerplate = " ".join(f"shared{position}" for position in range(84))
    unique_suffixes = [
        " ".join(f"own{text_id}x{position}" for position in range(18))
        for text_id in range(8000)
    ]
    texts = [
        f"{boilerplate} {suffix}"
        for suffix in [*unique_suffixes, f"{unique_suffixes[7]} edited"]
    ]
    rows = (
        {"posting_id": n, "cif": "1", "url": str(n), "description": text}
        for n, text in enumerate(texts)
    )
    shingled_df = similarity.shingle_advert_texts(
        frame(spark, "raw_postings", *rows)
    ).texts

    assert similarity.generate_candidate_pairs(shingled_df).count() < 10 * len(texts)
    (pair,) = similarity.find_similar_texts(shingled_df).collect()
    assert {pair.first_url_a, pair.first_url_b} == {"7", "8000"}


@pytest.mark.parametrize("dataset", ["edited_adverts", "odd", "empty"])
def test_clusters_are_connected_components_of_near_duplicate_pairs(
    spark, request, dataset
):
    tables = request.getfixturevalue(dataset)
    actual = collect_rows(matching.near_duplicate_texts(spark, tables.folder))
    edges = [
        ((cif, a), (cif, b))
        for cif, a, b in similarity_by_pair(postings.near_duplicate_adverts(tables))
    ]
    components = postings.connected_components(
        [(row["cif"], row["url"]) for row in actual], edges
    )
    expected = [
        {
            "cif": cif,
            "url": url,
            "representative": min(component)[1],
            "adverts": len(component),
        }
        for (cif, url), component in components.items()
    ]
    assert_same_rows(actual, expected)


def test_clusters_connected_by_a_single_edge_at_the_threshold_are_not_split(spark):
    texts = []
    for text_id in range(2000):
        words = [f"w{text_id}x{position}" for position in range(52)]
        texts += [" ".join(words), " ".join(words[:42])]
    rows = (
        {"posting_id": n, "cif": "1", "url": f"{n:04}", "description": text}
        for n, text in enumerate(texts)
    )
    assignments = similarity.cluster_near_duplicate_texts(
        frame(spark, "raw_postings", *rows)
    ).collect()
    misassigned_urls = [
        row.url
        for row in assignments
        if int(row.representative) != int(row.url) // 2 * 2
    ]
    assert len(assignments) == len(texts) and len(misassigned_urls) == 0


def test_large_cluster_takes_a_linear_number_of_comparisons(spark, monkeypatch):
    pair_counts = []
    original_confirmed = similarity._confirmed
    advert_count = 20_000

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(similarity, "_confirmed", spy_confirmed)
    text = " ".join(f"word{position}" for position in range(60))
    rows = (
        {
            "posting_id": n,
            "cif": "1",
            "url": f"{n:05}",
            "description": f"{text} edit{n}",
        }
        for n in range(advert_count)
    )
    clusters_df = similarity.cluster_near_duplicate_texts(
        frame(spark, "raw_postings", *rows)
    )
    assert clusters_df.groupBy("representative", "adverts").count().collect() == [
        ("00000", advert_count, advert_count)
    ]
    assert sum(pair_counts) < 5 * advert_count
