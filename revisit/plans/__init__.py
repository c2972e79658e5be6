"""Named queries: each takes ``(spark, data_dir)`` and runs a job or report end to end.

``data_dir`` holds the warehouse tables as ``<name>.parquet``. Jobs write to a new scratch
directory, so queries never modify production outputs. Queries that can be expressed in plain SQL
have a DuckDB statement of the same name alongside them; see ``statements``.
"""
