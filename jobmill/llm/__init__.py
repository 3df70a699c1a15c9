"""Operators that turn a corpus of texts and web pages into training data for language models.

The operators read the ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- A text is never split across tasks. A Python worker needs memory of up to 32 times the longest text's size.
- Documents are ordered by ``doc_id``, nulls last. Rows with the same id and text count as one document and all
  receive its result. Different texts with the same id are separate documents, ordered by text hash.
- Extra columns are ignored or passed through. A column with the same name as an output column is overwritten.
- Empty input produces empty output.
- Corpus-wide operators scan their input several times, so it should be a materialized table.

Task code is pickled by value, so the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
