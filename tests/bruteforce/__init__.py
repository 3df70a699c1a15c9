"""Row-by-row reference implementations of the jobs in plain Python. They share no code with the library.

Each has the same name as its job, takes a mapping from table names to lists of rows, and yields rows.
"""

from tests.bruteforce import (
    employers,
    handed_in,
    links,
    pages,
    postings,
    reports,
    store,
)


def expected_rows(job, tables):
    """Run a job's reference implementation and return its rows."""
    (module,) = (
        m
        for m in (employers, handed_in, links, pages, postings, reports, store)
        if hasattr(m, job.__name__)
    )
    return list(getattr(module, job.__name__)(tables))
