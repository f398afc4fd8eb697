"""Jobs: each public function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the raw feeds as ``<name>.parquet``. Jobs that write tables
write below a fresh folder under the session's ``spark.checkpoint.dir``
unless a target location is passed.
"""
