import pytest

from tests.llm.corpora import (
    in_order,
    make_edge_case_documents,
    make_edge_case_pages,
    write_corpus,
)
from tests.support import FolderTables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    docs = make_edge_case_documents()
    long_doc_words = [
        doc["text"].split(" ") for doc in in_order(docs)[:30] if len(doc["text"]) > 500
    ]
    excerpts = [
        " ".join(words[5 : 5 + size])
        for words, size in zip(long_doc_words, (3, 9, 10, 11, 40, 25))
    ]
    texts = [
        *excerpts,
        excerpts[4],
        "One",
        "na na na na na na na na na na na",
        None,
        "",
        "?!",
    ]
    items = [
        {"item_id": item_id, "text": text} for item_id, text in enumerate(texts, 5)
    ]
    labels = [
        {"doc_id": 1, "toxic": None},
        {"doc_id": None, "toxic": 1},
        *[{"doc_id": 4, "toxic": 0}] * 2,
    ]
    folder = tmp_path_factory.mktemp("odd_corpus")
    benchmark = [*items, items[0]]
    pages = make_edge_case_pages(docs)
    return FolderTables(
        write_corpus(
            folder, documents=docs, benchmark=benchmark, labels=labels, pages=pages
        )
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return FolderTables(write_corpus(tmp_path_factory.mktemp("empty_corpus")))


@pytest.fixture(params=["odd_corpus", "sample", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
