"""Predefined jobs. Each takes a SparkSession and a table directory, and returns a DataFrame.

Jobs only wire input tables to library functions; their keyword arguments are job options.
Jobs that write output accept ``folder``, which defaults to a new scratch directory.
Rerunning a job with the same folder resumes it. Each module has a companion
``<module>_sql`` that defines its expected results in plain DuckDB SQL for the tests.
"""
