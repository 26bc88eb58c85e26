"""Batch jobs that write tables.

Each takes an output ``folder``. The default is a new folder under ``spark.checkpoint.dir``, which
suits one-off runs; scheduled jobs should pass the same folder on every run.
"""
