"""Jobs over a folder of stored tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

A job reads the tables it needs from ``<data_dir>/<table>.parquet``, composes operators, writes
what it is meant to store under the session's workspace folder, and returns its result lazily.
"""
