"""End-to-end jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write data also accept an output directory, defaulting to a temporary directory that
lasts until the application exits. The `*_sql` modules contain DuckDB reference queries, written
independently of the operators, which the tests use to validate job output.
"""
