"""Predefined queries on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input tables are listed in ``sources.tables`` and are never modified. Queries that need a store,
a model location or an output table create a new one in the shared checkpoint directory.

The ``*_sql`` modules hold naive DuckDB SQL reference implementations. The tests compare the two.
"""
