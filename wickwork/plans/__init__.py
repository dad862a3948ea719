"""Predefined queries over a data directory containing one ``<table>.parquet`` per input table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new directory under ``spark.checkpoint.dir`` and never modify ``data_dir``.

Each module has a companion ``*_sql`` module with reference queries in plain DuckDB SQL, without
the Spark scalability optimizations. The tests verify that both produce the same results.
"""
