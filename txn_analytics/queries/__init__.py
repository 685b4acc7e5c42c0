"""Jobs and reports, each exposed as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables defined in ``schemas.INPUT_SCHEMAS``. Queries that save a model, scores or
an export accept a target ``warehouse``. If it is omitted, and for all other tables, a temporary warehouse in the
cluster's shared directory is used; ``plans`` and ``streaming`` use a persistent warehouse.

Constants ending in ``_SQL`` are DuckDB reference implementations of the adjacent queries, over the same
tables. They are written for clarity rather than scale, and the tests compare their results with Spark's.
"""
