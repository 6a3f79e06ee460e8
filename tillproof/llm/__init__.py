"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Shared conventions:

* Other columns are never read, regardless of their names. Columns added by an operator overwrite
  input columns with the same names.
* A null text has no words. Invalid UTF-8 bytes are decoded as U+FFFD.
* Texts are processed whole, so a task needs memory in proportion to its longest text.
* Rows with the same ``doc_id`` are treated as duplicates and get the same result.
* A row with a null ``doc_id`` is kept, but never compared with other rows.
* An empty corpus produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
