"""End-to-end jobs. Each named job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding one ``<table>.parquet`` dataset per table. Jobs that
must write (layouts, exports) write under ``out_dir`` when given, else under a new
folder inside the session's ``spark.checkpoint.dir``.
"""
