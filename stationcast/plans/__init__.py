"""Named queries: functions of ``(spark, data_dir)`` that read the standard tables.

Queries that can be expressed in plain SQL have a DuckDB reference implementation in the matching
``*_sql`` module, and the tests compare the two results.
"""
