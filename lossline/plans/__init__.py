"""Predefined queries over a directory of the standard tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to scratch storage; call the job directly to persist it. The ``*_sql`` modules
contain the equivalent DuckDB SQL, which the tests use as reference implementations.
"""
