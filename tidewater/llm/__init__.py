"""Operators that prepare large text corpora for model training, and a pipeline's worth of them.

Each module holds one operator with its own general interface, plus a ready job
``(spark, data_dir) -> DataFrame`` that runs it over the ``documents`` (or ``embeddings``) table.
"""
