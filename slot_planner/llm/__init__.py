"""Text corpus preprocessing for language model training: filter, deduplicate, score, mix and encode.

Document operators read the ``doc_id`` and ``text`` columns. This package's ``README.md``
describes each operator; ``queries`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
