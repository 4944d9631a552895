"""Batch jobs. Each takes ``(spark, data_dir)``, reads its input tables from that directory and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a ``<module>_sql`` counterpart with the DuckDB reference queries that its jobs are tested against.
"""
