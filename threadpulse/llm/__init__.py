"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and long text is never truncated;
- ``doc_id`` may be null or non-unique, and duplicate rows are treated as separate rows;
- other columns pass through unchanged, including nulls and regardless of their names, except that
  an output column replaces an input column of the same name;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
