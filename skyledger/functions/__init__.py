"""Column expressions built from native Spark functions, with no Python UDFs.

Every Column operation is a JVM call, which adds noticeable overhead to a short job or micro-batch.
Columns are immutable, so large static expressions are built once and cached throughout the library.
"""
