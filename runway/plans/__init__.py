"""Ready-to-run jobs over a data folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily. Some jobs
also carry the SQL that states their result (module constants ending in
``_SQL``); the tests run that SQL in DuckDB over the same tables and compare.
"""
