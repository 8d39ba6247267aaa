"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Text is never truncated. A task needs enough memory for a 1 MB batch or for its longest text.
- Rows with the same id and text are duplicates of one document, and each gets the same result.
  Rows that share only the id are different documents. Null ids sort last.
- Other columns are ignored, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
