"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

The ``*_sql`` modules contain reference implementations in plain DuckDB SQL. They favour readability
over performance, and the tests compare every query against its reference SQL.
"""
