"""Batch jobs. Each takes a SparkSession and a ``source`` of tables and returns a DataFrame.

Jobs that write results also take an ``output`` directory. It defaults to a temporary directory
that lasts until the application ends.
"""
