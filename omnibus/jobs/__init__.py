"""Ready-to-run analyses: each function takes ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet``. Jobs that store
results write them under the shared folder of ``spark.checkpoint.dir``.
"""
