"""Operators that prepare a text corpus for language-model training.

Nothing else in the library imports this package. Its operators share these conventions:

- A documents DataFrame has an integer ``doc_id`` and a ``text`` column. Other columns are never read, so
  they can't cause name collisions. Functions that filter documents return all columns unchanged.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
