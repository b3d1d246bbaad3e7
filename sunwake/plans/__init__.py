"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)``. Queries that write tables, reports or models
also take an ``output`` directory and overwrite previous results there; it defaults to a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide reference implementations
in plain DuckDB SQL, which the tests compare against.
"""
