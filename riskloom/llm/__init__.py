"""Preparation of text corpora for language-model training: filtering, deduplication, scoring and mixing.

Nothing else in the library depends on this package. All document operators follow these conventions:

- `doc_id` is the document key. Rows with a null key are ignored, and rows with the same key count as one document.
- Null text is treated as an empty string. A null language or source forms its own group.
- Columns that an operator does not read are ignored, regardless of their names.
- Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
