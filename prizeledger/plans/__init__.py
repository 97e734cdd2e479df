"""Predefined queries. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame.

Queries compose sources, operators and jobs, and return monetary values as doubles. Queries that write
data use a new directory under ``spark.checkpoint.dir``. If a query can be expressed in plain SQL, its
reference SQL is stored next to it in a ``.sql`` file of the same name.
"""
