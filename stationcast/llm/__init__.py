"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``, and share these conventions:

- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. Null text is treated as empty. Texts are never truncated.
- Rows with the same ``doc_id`` and ``text`` are one document and get the same result. Rows that
  share only the id are evaluated by their own text. A null id ranks last when choosing between
  documents.
- Empty input produces an empty result with the usual schema.
- Other columns never affect a result. Operators that return documents pass them through, but
  overwrite any whose name collides with an output column.
"""

from pyspark import cloudpickle

import stationcast

# Pickle task functions by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(stationcast)
