"""Text corpus preprocessing for language model training.

Document operators read the `doc_id` and `text` columns. Operators that compute document features
return one row per input row. Those that filter or rewrite documents preserve all other columns,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
