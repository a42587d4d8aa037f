"""Operators that turn raw documents and web pages into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- Operators that add columns overwrite columns of the same name and preserve all others.
- Intermediate results are checkpointed to `spark.checkpoint.dir` and survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
