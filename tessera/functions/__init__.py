"""Column expressions shared by the jobs: number parsing, geometry, cells, bands.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own functions,
so it stays inside whole-stage code generation; there are no Python UDFs.
"""
