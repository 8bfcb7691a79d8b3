"""Operators that turn a table of raw documents into training data for language models.

Each operator takes a DataFrame and column names. Spark handles partitioning and shuffling. Within
a task, text is processed in Arrow batches of a few megabytes, so Python worker memory scales with
the batch size or the longest text, whichever is larger. Intermediate tables are written to
`spark.checkpoint.dir`, so losing an executor only reruns that executor's tasks.
"""

from pyspark import cloudpickle

import tallyhouse

# Pickle the package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(tallyhouse)
