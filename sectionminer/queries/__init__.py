"""Entry points that run each job against a directory of Parquet tables.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write files take an optional
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with reference implementations in DuckDB SQL. The tests compare the two.
"""
