"""Predefined queries over a directory of input tables.

Each takes a SparkSession and that directory and returns a DataFrame. Queries that write also take
``output_dir``, a new directory for their store and reports, which by default is created under the
shared directory. The input tables are never modified.
"""
