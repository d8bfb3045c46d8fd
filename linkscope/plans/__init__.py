"""Jobs: each takes ``(spark, data_dir)`` and returns the result DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` (``links``,
``snapshots``, ``index_pages``). Jobs that write do so under the session's
shared checkpoint folder and return what they wrote, read back.
"""
