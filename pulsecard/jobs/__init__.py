"""Batch jobs that maintain persisted tables.

Each job takes an ``output`` folder and writes every table to a subfolder named after it. Without
one, the job does a trial run in a new folder under ``spark.checkpoint.dir``. Any interrupted job
can be safely rerun with the same arguments.
"""
