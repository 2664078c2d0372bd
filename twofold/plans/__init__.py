"""Predefined queries over a data directory, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. The companion ``<module>_sql``
modules define the same results in DuckDB SQL, as an independent reference implementation for the tests.
"""
