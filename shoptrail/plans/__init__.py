"""Job entry points: each takes a SparkSession and the input table directory, and returns its result.

Where a job can be expressed in SQL, a constant next to it holds the equivalent DuckDB query. These reference
queries are written for clarity rather than scale, and the tests compare job output against them.
"""
