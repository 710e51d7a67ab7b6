"""Operators that prepare text for training language models.

Unless documented otherwise, ``documents`` has an integer ``doc_id`` column and a ``text`` column, and:

- Null text is treated as empty. Text is never truncated.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Ids may be null or duplicated. Null ids sort last, and rows that share an id are distinguished by their text.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
