"""Predefined queries. Each takes a SparkSession and an input folder, and returns a DataFrame.

Queries that run a job use a temporary copy, so the input folder is never modified. The ``*_sql`` modules
provide reference implementations in plain DuckDB SQL, which the tests compare the queries against.
"""
