"""Streaming jobs: the stored tables are read as file streams."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sedimento.plans import catalog
from sedimento.plans.silver import LINEAGE_COLUMN
from sedimento.session import run_folder, small_splits_session
from sedimento.sources.tables import read_table, table_path
from sedimento.spec import LITERACY
from sedimento.streaming import archive_stream, silver_stream

SPEC = LITERACY


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType, batch_files: int | None = 100
) -> DataFrame:
    """A stored table, one file or a folder of files, read as a file stream.

    ``batch_files`` is the most files in a batch; with None all files that wait make one batch.
    """
    path = table_path(tables_dir, name)
    stream = spark.readStream.schema(schema)
    if batch_files is not None:
        stream = stream.option("maxFilesPerTrigger", batch_files)
    if any(f.endswith(f"/{name}.parquet") for f in spark.read.parquet(path).inputFiles()):
        # A stream reads folders, so a table of one file is picked by its name.
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return stream.parquet(path)


def silver_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``result_rows`` into silver until all landed rows are in; return the stored keys.

    A batch rewrites the years that it touches, so a backlog cut into many batches would rewrite
    the growing table once for each.  All files that wait are therefore merged at once, in small splits, since
    the tasks that read the rows sort them.
    """
    schema = read_table(spark, tables_dir, "result_rows").schema
    source = table_stream(small_splits_session(spark), tables_dir, "result_rows", schema, batch_files=None)
    root = run_folder(spark, "silver_stream_ingest")
    q = silver_stream.start_silver_stream(
        spark, source, lambda: read_table(spark, tables_dir, "sheet_headers"), SPEC, f"{root}/warehouse", f"{root}/checkpoint"
    )
    q.awaitTermination()
    state = silver_stream.stream_state(f"{root}/checkpoint")
    stored = catalog.read_published(spark, state["version"], StructType.fromJson(json.loads(state["schema"])))
    return stored.select(*SPEC.keys, F.col("_source_file").alias("workbook"), F.col(LINEAGE_COLUMN).alias("row_num"))


def archive_stream_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``archive_members`` into a new bronze root; return the distinct written members."""
    schema = read_table(spark, tables_dir, "archive_members").schema
    source = table_stream(spark, tables_dir, "archive_members", schema)
    root = run_folder(spark, "archive_stream_expand")
    q = archive_stream.start_archive_stream(spark, source, f"{root}/files", f"{root}/state")
    q.awaitTermination()
    return archive_stream.written_members(spark, f"{root}/state")
