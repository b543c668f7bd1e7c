"""Text preprocessing for LLM training: filtering, deduplication, scanning and packing.

Document operators read only the ``doc_id`` and ``text`` columns, so other columns may have any
name. Operators whose output is keyed by ``doc_id`` drop rows where it is null.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
