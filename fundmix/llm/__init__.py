"""Operators that turn raw pages and documents into training data for language models.

All operators follow these conventions:

- Null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, and input text is never truncated.
- Row-wise operators return every input row, including duplicates, with their result columns added.
  These replace input columns of the same name; other columns pass through, nulls included.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
