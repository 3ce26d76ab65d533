"""Named jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the stored input tables as ``<name>.parquet``.  Jobs
that publish or write files do so under a new run folder inside the
session's shared work folder (``spark.checkpoint.dir``).
"""
