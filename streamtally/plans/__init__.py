"""Ready-to-run queries and jobs over a folder of landed tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds the
tables ``payment_messages``, ``log_messages``, ``offset_commits`` and ``error_log`` as
Parquet. Jobs that stream write under the session's shared checkpoint folder.
"""
