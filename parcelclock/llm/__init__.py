"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of
their names. A word is a sequence of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
