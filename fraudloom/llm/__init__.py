"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

A *documents* table has an integer `doc_id` and a `text` column. A *word* is a run of characters other than ASCII
whitespace. Operators that transform or annotate rows pass all other columns through, and an output column replaces
any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
