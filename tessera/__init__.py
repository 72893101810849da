"""tessera: ratings, fragmentation, place search and taxi hot-spot analytics on Spark.

Every job is a DataFrame -> DataFrame function built from Spark's own expressions,
joins, aggregations and windows. Input and output locations are always arguments.
"""

__version__ = "0.1.0"
