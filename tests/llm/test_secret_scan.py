"""Test the secret scanner against a Python regex reference implementation. All credentials here are fake."""

import random
import re
from hashlib import sha256
from operator import itemgetter

from jobmill.llm.queries import secret_findings
from jobmill.llm.secret_scan import LIVE_VERDICTS, find_secrets, redact_secrets
from tests.llm.corpora import in_order, make_documents, table, write_corpus
from tests.support import assert_same_rows, collect_rows

SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
OWN = "ghp_" + "m4d3Up0nlyF0rT3st"
COPIED = "ghp_" + "c0p13dFr0mD0csQz7"


def base_findings(doc):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, doc["text"] or "")
        if len(match[group]) >= min_length
    )
    counts = {
        f"n_{kind}": sum(span[2] == kind for span in spans) for kind in SECRET_RULES
    }
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return {
        "doc_id": doc["doc_id"],
        **counts,
        "base_sha256": sha256(serialized_spans.encode()).hexdigest(),
    }


def test_base_findings_match_reference(spark, corpus):
    findings_df = secret_findings(spark, corpus.folder).drop("spans", "verdicts")
    assert_same_rows(collect_rows(findings_df), map(base_findings, corpus["documents"]))


def test_dense_and_overlapping_matches_have_exact_offsets(spark, tmp_path):
    rng = random.Random(12)
    parts = ["token", "SeCret", "api_key", "paſſword", *" :=\"'\n😀é", "x.y"]
    parts += ["AKIA", "Q7" * 8, "ab12" * 3, "0f" * 12]
    texts = [
        "".join(rng.choices(parts, k=size)) for size in [*range(40)] * 20 + [60_000]
    ]
    docs = make_documents([*texts, "secret: token: abcdefgh"])
    findings_df = secret_findings(spark, write_corpus(tmp_path, documents=docs)).drop(
        "spans", "verdicts"
    )
    assert_same_rows(collect_rows(findings_df), map(base_findings, docs))


def make_documents_with_owners():
    tutorial_docs = [
        {
            "doc_id": n,
            "source": f"owner{n}",
            "text": f"use {COPIED} or token=t0k3nFr0mD0cs",
        }
        for n in range(12)
    ]
    single_owner_docs = [
        {"doc_id": n, "source": "owner0", "text": f"é {OWN}"} for n in range(20, 32)
    ]
    other_docs = [
        {
            "doc_id": 40,
            "source": None,
            "text": "😀 password: changeme, db://me:m4d3upPw9@host",
        },
        {
            "doc_id": 41,
            "source": "owner1",
            "text": 'token = "00a1b2c3d4e5f60718293a4b5c"!',
        },
        {"doc_id": 42, "source": "owner2", "text": "00a1b2c3d4e5f60718293a4b5c"},
        {"doc_id": 43, "source": "owner2", "text": None},
    ]
    return [*tutorial_docs, *single_owner_docs, single_owner_docs[0], *other_docs]


def test_owner_counts_distinguish_examples_from_credentials(spark):
    findings_by_doc_id = {
        row["doc_id"]: list(
            map(
                itemgetter("kind", "n_repositories", "n_owners", "verdict"),
                row["findings"],
            )
        )
        for row in collect_rows(
            find_secrets(table(spark, make_documents_with_owners()))
        )
    }
    assert findings_by_doc_id[0] == [("assign", 12, 12, "example")]
    assert findings_by_doc_id[20] == [("vendor", 12, 1, "credential")]
    assert findings_by_doc_id[40] == [
        ("assign", 1, 1, "weak"),
        ("url", 1, 1, "credential"),
    ]
    assert findings_by_doc_id[41] == [
        ("assign", 2, 2, "shared_credential"),
        ("hex", 2, 2, "shared_credential"),
    ]
    assert findings_by_doc_id[43] == []


def test_redacts_likely_live_credentials(spark):
    docs_df = table(spark, make_documents_with_owners())
    redacted_df = redact_secrets(docs_df, mask="#")
    texts = [row["text"] for row in in_order(collect_rows(redacted_df))]
    assert (
        texts[0] == make_documents_with_owners()[0]["text"]
        and texts[12:25] == ["é #"] * 13
    )
    assert texts[25:] == [
        "😀 password: changeme, db://me:#@host",
        'token = "#"!',
        "#",
        None,
    ]
    assert redacted_df.columns == docs_df.columns
    strict_redacted_df = redact_secrets(
        docs_df, mask="#", verdicts=[*LIVE_VERDICTS, "weak"]
    )
    assert (
        strict_redacted_df.filter("doc_id = 40").first().text
        == "😀 password: #, db://me:#@host"
    )


def test_does_not_redact_prose_code_or_commit_hashes(spark):
    commit, key = (sha256(word).hexdigest()[:40] for word in (b"commit", b"key"))
    clean_texts = [
        "Her secret: patience.",
        "token = tokenizer.next()",
        f"Fixed in {commit}.",
        "password: required",
    ]
    texts_with_secrets = [
        f"token={key}",
        f"Use {key} to log in.",
        "AKIA" + "MADEUPKEYFORTEST",
    ]
    rows = collect_rows(
        redact_secrets(
            table(spark, make_documents(clean_texts + texts_with_secrets)), mask="#"
        )
    )
    assert [row["text"] for row in in_order(rows)] == [
        *clean_texts,
        "token=#",
        "Use # to log in.",
        "#",
    ]


def test_spans_and_owner_counts_match_reference(spark):
    rng = random.Random(23)
    tokens = [f"ghp_m4d3Up{i:02d}F0rT3stQz" for i in range(40)]
    texts = [
        " é ".join(
            rng.choices(tokens, [1 / n**2 for n in range(1, 41)], k=rng.randrange(4))
        )
        for _ in range(600)
    ]
    docs = [
        {**doc, "source": rng.choice([None, *"abcdef"])}
        for doc in make_documents(texts)
    ]
    docs += docs[:50]

    def expected_findings(doc):
        for match in re.finditer(r"ghp_\w+", doc["text"]):
            matching_docs = [other for other in docs if match[0] in other["text"]]
            n_repositories, n_owners = (
                len({other[column] for other in matching_docs})
                for column in ("doc_id", "source")
            )
            if n_repositories < 10 or n_owners < 5:
                yield [
                    *match.span(),
                    n_repositories,
                    n_owners,
                    "credential" if n_owners == 1 else "shared_credential",
                ]

    get_fields = itemgetter("start", "end", "n_repositories", "n_owners", "verdict")
    rows = collect_rows(find_secrets(table(spark, docs)))
    expected = [[doc["doc_id"], *expected_findings(doc)] for doc in docs]
    assert {finding[-1] for _, *findings in expected for finding in findings} == set(
        LIVE_VERDICTS
    )
    assert_same_rows(
        ([row["doc_id"], *map(list, map(get_fields, row["findings"]))] for row in rows),
        expected,
    )
