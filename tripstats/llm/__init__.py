"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator on DataFrames plus a ``run_*`` job of ``(spark, data_dir)``
that applies it to a whole table with production parameters.
"""

from tripstats.session import ship_by_value

ship_by_value(__name__)
