"""Jobs and reports. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write results also take ``output_dir``. If it is omitted, they write to a scratch directory
that exists for the lifetime of the application.

Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module, used in tests.
"""
