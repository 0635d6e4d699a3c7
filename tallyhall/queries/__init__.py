"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write tables use a new location in the cluster's shared directory. To persist the tables, call the
underlying job in ``plans`` or ``streaming`` with a ``Workspace``. Each module has a companion ``*_sql`` module with
reference implementations in plain DuckDB SQL. These are not optimized for scale, and the tests compare the two.
"""
