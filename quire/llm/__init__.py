"""Operators that prepare text and vectors for training language models.

Each module is one operator over a table of documents, pages or vectors:
quality rules, secret and personal-data scans, line and near-duplicate
removal, source mixing, piece encoding, archive deduplication, vector search
and n-gram scoring. ``quire.llm.jobs`` runs each over a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors are sent along, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
