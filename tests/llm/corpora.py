"""Small test corpora. All texts are synthetic."""

import random
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "document Document_ spans found_spans ids kept toxicity toxic host template node hash start owner "
    "_rank _key_hash id part prefix evidence terms index count number place offset crowded shard slot"
).split()


def random_prose(rng, num_words):
    """Generate sentences of words built from random syllables."""
    syllables = "ka lo mi ren tu sa ber no vi ße é an"
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 16 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def mutate_text(rng, text, num_edits):
    """Return the text with randomly chosen words replaced or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", f"edit{rng.randrange(10**6)}"]
        )
    return " ".join(words)


def make_documents(texts):
    """Build one document per text, with sequential IDs."""
    return [
        {"doc_id": doc_id, "text": text, "source": f"s{doc_id % 3}"}
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_documents():
    """Build documents with duplicates, shared passages, null/empty/very long texts and null/negative/repeated IDs."""
    rng = random.Random(7)
    base_texts = [random_prose(rng, rng.randint(1, 200)) for _ in range(30)]
    passage = random_prose(rng, 70)
    texts = [
        *base_texts,
        *base_texts[:4],
        *(mutate_text(rng, text, 2) for text in base_texts[:8]),
        *(
            f"{random_prose(rng, 30)} {passage} {random_prose(rng, 20)}"
            for _ in range(6)
        ),
        *(
            None,
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "\x00\x00",
            "ab" * 300,
            "a" * 101,
            "na " * 500,
        ),
        "He's said: 'll  we've x　 \n\n 12½ İ. 😀😀 é <|endoftext|> <|startoftext|>'s ΟΔΟΣ 日本語。",
        f"{passage}\n{passage}",
        random_prose(rng, 30_000),
    ]
    docs = make_documents(texts)
    docs += [
        docs[5],
        docs[31],
        {"doc_id": None, "text": base_texts[9]},
        {"doc_id": -5, "text": base_texts[10]},
    ]
    docs += [
        {"doc_id": 2**62 + offset, "text": random_prose(rng, 40)} for offset in range(3)
    ]
    rng.shuffle(docs)
    return docs


def make_edge_case_pages(docs):
    """Render documents as HTML articles on one of two hosts or no host, including pages with no HTML or no article."""
    urls = [
        "https://a.example/1",
        "HTTP://user@A.example:80",
        "//b.example",
        "no address",
        "",
        None,
    ]
    template = "<nav><a href=/>Home</a></nav><div class=ad>Buy</div>{}<footer>&copy; Us</footer>"
    articles = (
        doc["text"]
        and f"<article><p>{escape(doc['text']).replace('. ', '.<p>')}</article>"
        for doc in docs
    )
    html_pages = [
        *(article and template.format(article) for article in articles),
        template.format(""),
    ]
    page_ids = [*(doc["doc_id"] for doc in docs), -1]
    return [
        {"page_id": page_id, "url": urls[(page_id or 0) % 6], "html": html}
        for page_id, html in zip(page_ids, html_pages)
    ]


def in_order(docs):
    """Sort documents by ascending ID, nulls last."""
    return sorted(docs, key=lambda doc: (doc["doc_id"] is None, doc["doc_id"] or 0))


def to_arrow_table(name, rows):
    """Build an Arrow table with the named schema, plus extra columns with conflicting names."""
    table = pa.Table.from_pylist(list(rows), SCHEMAS[name])
    for column in CONFLICTING_COLUMNS:
        if column not in table.column_names:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
    return table


def table(spark, rows, name="documents"):
    """Create a DataFrame with up to three partitions from rows of the named table."""
    return spark.createDataFrame(to_arrow_table(name, rows)).coalesce(3)


def write_corpus(folder, **tables):
    """Write the input tables to a folder as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def runs(flags):
    """Return a half-open span for each maximal run of true flags."""
    boundaries = [
        index
        for index, pair in enumerate(zip([False, *flags], [*flags, False]))
        if pair[0] != pair[1]
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
