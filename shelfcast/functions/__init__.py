"""Spark SQL expression builders, plus a few NumPy kernels that run on executors.

The builders take and return SQL strings. The forecast has hundreds of derived columns, and a SQL
string needs one JVM call per column, whereas `Column` arithmetic needs several per operator.
"""
