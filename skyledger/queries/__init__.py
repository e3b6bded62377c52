"""Predefined queries over a directory of Parquet extracts. Each takes `(spark, data_dir)`.

Queries that write create a new lake in the shared scratch directory and return the stored rows; the extracts
are never modified. Each module has a `<module>_sql.py` counterpart with equivalent DuckDB SQL, which the
tests use as the reference.
"""
