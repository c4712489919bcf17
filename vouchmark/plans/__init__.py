"""Batch jobs.

A job is a function ``job(spark, source, ...) -> DataFrame``. ``source`` is a directory of Parquet tables or a
mapping from table name to DataFrame. Jobs that publish files also take ``output_dir``; if it is omitted, they
write to a new directory under ``spark.checkpoint.dir``.
"""
