"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

| Module | What it does |
| --- | --- |
| ``quality`` | Scores documents with a kernel classifier |
| ``lines`` | Removes exact and near-duplicate lines, keeping the first occurrence |
| ``simhash``, ``embeddings`` | Cluster near-duplicates by text or by embedding |
| ``decontamination`` | Detects benchmark items, including variants with different numbers, names and units |
| ``katz`` | Fits a trigram language model and scores documents with it |
| ``pieces`` | Encodes and decodes SentencePiece ids |
| ``chat`` | Converts conversations to training examples |
| ``sharding`` | Shuffles records into equal-sized shards |
| ``warc`` | Writes, normalises, indexes and reads web archives |
| ``queries``, ``stages`` | Apply the operators to a directory of tables, standalone or as pipeline stages |
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
