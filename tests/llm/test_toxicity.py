"""Test the CRF against brute-force enumeration of tag sequences, and the toxicity model on held-out documents."""

import random
import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from jobmill.llm import crf, toxicity
from jobmill.llm.queries import toxicity_scores, train_toxicity_model
from tests.llm.corpora import (
    mutate_text,
    in_order,
    make_documents,
    make_edge_case_documents,
    random_prose,
    table,
    write_corpus,
)
from tests.support import collect_rows

# Synthetic insults used as toxic tokens.
INSULTS = ["zorgface", "zorgbrain", "zorgnose", "blix", "quuxy"]


def make_small_problem():
    tokens = crf.Tokens.of(
        np.array([0, 5, 5, 6, 9]), pa.array("a B cc a dd b e a cc".split())
    )
    unique_features, feature_indices = np.unique(tokens.features, return_inverse=True)
    weights = np.random.default_rng(1).normal(0, 0.5, len(unique_features) + 2)
    weights[-1] = 1.5
    return (
        tokens._replace(features=feature_indices.reshape(tokens.features.shape)),
        weights,
    )


def test_forward_backward_matches_brute_force():
    tokens, weights = make_small_problem()
    posterior = crf.forward_backward(weights, tokens)
    tag_sequences = np.array(list(product([False, True], repeat=9)))
    pair_counts = (
        tag_sequences[:, :-1] & tag_sequences[:, 1:] & tokens.links()[1:-1]
    ).sum(axis=1)
    probs = np.exp(tag_sequences @ posterior.scores + weights[-1] * pair_counts)
    probs /= probs.sum()
    assert posterior.marginals == pytest.approx(probs @ tag_sequences)
    assert crf.loss_and_gradient(weights, tokens, tag_sequences[222])[
        0
    ] == pytest.approx(-np.log(probs[222]))


def test_gradient_matches_finite_differences():
    tokens, weights = make_small_problem()
    tags = np.array([0, 1, 1, 0, 1, 1, 0, 0, 1], bool)
    loss, gradient = crf.loss_and_gradient(weights, tokens, tags)
    perturbed_losses = [
        crf.loss_and_gradient(weights + step, tokens, tags)[0]
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_learns_context_dependent_spans_from_token_labels(spark, out):
    rng = random.Random(15)
    phrases = [
        ("rotten fool", True),
        ("rotten apple", False),
        ("april fool", False),
    ] * 60
    sequences = [
        (
            [
                *random_prose(rng, 6).split(),
                *phrase.split(),
                *random_prose(rng, 6).split(),
            ],
            [False] * 6 + [is_toxic] * 2 + [False] * 6,
        )
        for phrase, is_toxic in phrases
    ]
    model = toxicity.fit_tagger(
        spark.createDataFrame(sequences, "tokens array<string>, tags array<boolean>")
    )
    model = toxicity.ToxicityModel.from_table(
        out.publish("model", model.to_table(spark))
    )
    docs_df = table(
        spark,
        make_documents(
            ["😀 é lo, “Rotten fool” mi", "lo rotten apple mi april fool ka"]
        ),
    )
    spans = [
        row["toxicity"]["spans"]
        for row in in_order(collect_rows(toxicity.score_toxicity(docs_df, model)))
    ]
    assert spans == [[{"start": 9, "end": 20}], []]


def test_learns_from_document_labels_despite_near_duplicates(spark):
    rng = random.Random(16)

    def make_example(is_toxic):
        words = random_prose(rng, rng.randint(20, 200)).split(" ")
        for _ in range(is_toxic * (2 + len(words) // 50)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        return " ".join(words), is_toxic

    duplicated_text = make_example(True)[0]
    train_examples = [make_example(i % 8 == 0) for i in range(800)]
    train_examples += [(mutate_text(rng, duplicated_text, 1), True) for _ in range(400)]
    model = toxicity.train(
        spark.createDataFrame(
            [*train_examples, (None, True), ("x", None)], "text string, toxic boolean"
        )
    )
    held_out_examples = [make_example(i % 2 == 0) for i in range(200)]
    clean_docs = [
        doc for doc in make_edge_case_documents() if (doc["doc_id"] or 0) >= 0
    ]
    docs_df = table(
        spark,
        [
            *clean_docs,
            *(
                {"doc_id": -1 - is_toxic, "text": text}
                for text, is_toxic in held_out_examples
            ),
        ],
    )
    filtered_df = toxicity.drop_toxic(docs_df, model, 0.3)
    kept_ids = [row["doc_id"] for row in collect_rows(filtered_df)]
    assert (kept_ids.count(-2), len(kept_ids)) == (
        0,
        len(clean_docs) + 100,
    ) and filtered_df.columns == docs_df.columns


def test_every_row_is_scored(spark, corpus):
    rows = collect_rows(toxicity_scores(spark, corpus.folder))
    assert [row["doc_id"] for row in in_order(rows)] == [
        doc["doc_id"] for doc in in_order(corpus["documents"])
    ]
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["held_out"] == (
            row["doc_id"] is not None
            and zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
        )


def test_precision_and_recall_on_held_out_documents(spark, large_sample):
    labels = {label["doc_id"]: label["toxic"] for label in large_sample["labels"]}
    scored_rows = collect_rows(toxicity_scores(spark, large_sample.folder))
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives = sum(
        row["predicted"] * labels[row["doc_id"]] for row in held_out_rows
    )
    assert true_positives / sum(labels[row["doc_id"]] for row in held_out_rows) > 0.9
    assert true_positives / sum(row["predicted"] for row in held_out_rows) > 0.9


def test_scores_use_marginals_without_held_out_label_leakage(spark, tmp_path):
    rng = random.Random(25)
    texts = [
        f"{random_prose(rng, 3)} {rng.choice(INSULTS) * (doc_id % 3 == 0)} {random_prose(rng, 3)}"
        for doc_id in range(600)
    ]
    docs = make_documents(texts)
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(600)]

    def write_labelled_corpus(name, label_fn):
        (tmp_path / name).mkdir()
        labels = [
            {"doc_id": doc_id, "toxic": int(label_fn(doc_id))} for doc_id in range(600)
        ]
        return write_corpus(tmp_path / name, documents=docs, labels=labels)

    model = train_toxicity_model(
        spark, write_labelled_corpus("true", lambda doc_id: doc_id % 3 == 0)
    )
    flipped_corpus_dir = write_labelled_corpus(
        "flipped", lambda doc_id: (doc_id % 3 == 0) != is_held_out[doc_id]
    )

    def compute_brute_force_score(text):
        words = re.findall(r"\w+", text)
        unary_scores = crf.forward_backward(
            model.weights, crf.Tokens.of(np.array([0, len(words)]), pa.array(words))
        ).scores
        tag_sequences = np.array(list(product([False, True], repeat=len(words))))
        potentials = np.exp(
            tag_sequences @ unary_scores
            + model.weights[-1]
            * (tag_sequences[:, :-1] & tag_sequences[:, 1:]).sum(axis=1)
        )
        expected_toxic_count = potentials @ tag_sequences.sum(axis=1) / potentials.sum()
        features = [
            1,
            np.log1p(expected_toxic_count),
            expected_toxic_count / len(words),
            np.log1p(len(words) / 200),
        ]
        return 1 / (1 + np.exp(-np.dot(features, model.curve)))

    rows = in_order(collect_rows(toxicity_scores(spark, flipped_corpus_dir)))
    assert [row["score"] for row in rows] == pytest.approx(
        list(map(compute_brute_force_score, texts))
    )
    assert [row["predicted"] for row in rows] == [
        doc_id % 3 == 0 for doc_id in range(600)
    ]
