"""Built-in queries. Each takes a SparkSession and a data location, and returns a DataFrame.

The source is a directory of Parquet tables, a warehouse or a database. Queries that write tables
also take a ``warehouse``; if it is omitted, they do a trial run under ``spark.checkpoint.dir``.
"""
