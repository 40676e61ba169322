"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. The following rules apply to
all operators, in addition to those in their own docstrings:

* Null text is treated as empty, and invalid UTF-8 bytes are decoded as replacement characters.
* Texts are never truncated, regardless of length.
* Empty input produces an empty result with the usual schema.
* Extra columns never affect the result, regardless of their names. Operators that report on documents ignore them,
  and operators that return documents pass them through.

Task code is pickled by value, so the library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
