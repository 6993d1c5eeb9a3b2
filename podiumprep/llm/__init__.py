"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``, plus
``lang`` and ``source`` where stated. All operators follow these rules:

- Null text is treated as empty. A null ``lang`` or ``source`` is treated as a distinct value.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same ID are separate
  documents, ordered by text hash.
- Rows with the same ``doc_id`` and ``text`` count as one document and all receive the same result.
- Texts are never truncated, regardless of length. Empty input produces empty output.
- Extra columns never affect a result. Columns added by an operator overwrite input columns of the
  same name.

Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
