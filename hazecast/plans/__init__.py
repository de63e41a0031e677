"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate results are written
to a new directory under ``spark.checkpoint.dir``. A ``*_SQL`` constant next to a query holds the
equivalent DuckDB SQL, over views named after the tables; the tests compare the two results.
"""
