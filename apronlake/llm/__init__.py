"""Operators that turn web pages and raw documents into training data for language models.

They share these conventions:

- Null text is treated as an empty string, and words are delimited by ASCII whitespace.
- Operators that add columns preserve all input rows, including duplicates, and all input columns
  except those overwritten by a new column with the same name.
- Data that is read more than once is first materialized under ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
