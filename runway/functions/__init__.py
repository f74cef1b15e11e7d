"""Column functions: clock arithmetic, flight attributes, keyed randomness.

All are built from ``pyspark.sql.functions``, so they stay inside whole-stage
code generation; none is a Python UDF.
"""
