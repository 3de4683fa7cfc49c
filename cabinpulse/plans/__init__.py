"""Named queries of the form ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``<table>.parquet`` file or directory per table. Queries that write output
take an optional ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module's companion ``*_sql`` module defines the DuckDB reference queries used by the tests.
"""
