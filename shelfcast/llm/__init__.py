"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators share three conventions:

- Null text is treated as an empty string.
- Added columns overwrite existing columns of the same name; all other columns are preserved.
- Text positions are 0-based UTF-8 byte offsets, and a span's `end` is exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
