"""Prepare a document corpus for language model training: filter, deduplicate, score, tokenize and shard it.

Operators take a DataFrame with ``doc_id`` and ``text`` and return one output row per input row. IDs are never used as
keys for a row's own result, so null and duplicate IDs are safe. Columns added by an operator overwrite input columns
of the same name; all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
