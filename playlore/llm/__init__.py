"""Prepare text corpora for language-model training: archive, filter, deduplicate and pack.

Document operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise, they:

- return one row per input row, so empty input produces empty output;
- process texts without truncation and treat null text as empty;
- pass other columns through unchanged, but overwrite any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
