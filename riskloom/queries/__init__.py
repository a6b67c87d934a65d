"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also save tables or reports accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB
reference SQL for the corresponding PySpark module, which the tests use to verify results.
"""
