"""Job definitions, one package per domain.

A job is a function `job(spark, data_dir, ...)` that reads tables from `data_dir` and returns a
DataFrame. Jobs that also write tables, models or reports take an `output_dir`; if it is omitted,
they write to a new directory under `spark.checkpoint.dir`.
"""
