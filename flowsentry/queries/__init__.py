"""Predefined reports and jobs that run on a directory of project tables. See the README for details.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write files also
take ``output_dir``; if omitted, they use a new directory in the Spark warehouse and log its path.

The ``*_sql`` modules provide independent reference implementations in DuckDB SQL. The tests
compare their results with the Spark output.
"""
