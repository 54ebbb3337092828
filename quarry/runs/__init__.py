"""Runnable jobs: each function takes a session and a data folder of Parquet tables and returns a DataFrame.

Jobs that write land their output under the session's shared folder (``spark.checkpoint.dir``), one fresh
sub-folder per run, and return what they wrote, read back.
"""
