"""Table-level jobs: DataFrame in, DataFrame out, built from Spark primitives."""
