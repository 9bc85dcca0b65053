"""Jobs and reports, organised into one package per domain.

In each package, ``queries`` and ``jobs`` contain the entry points, which take a SparkSession and
directory paths. The other modules contain DataFrame transformations that are independent of storage
location. ``sql`` provides independent DuckDB SQL reference implementations for the tests.
"""
