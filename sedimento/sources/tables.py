"""Access to the stored input tables of a run: one Parquet dataset per table name."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sedimento.session import small_splits_session


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def in_small_splits(spark: SparkSession, read: Callable[[SparkSession], DataFrame]) -> DataFrame:
    """What ``read`` reads with the session given to it, in small splits, for rows that are sorted by the tasks that read them.

    A Parquet split grows many times over in memory, so by default the memory of such a task
    follows the size of the table up to splits of 128 MB.
    """
    view = f"rows_{uuid.uuid4().hex}"
    read(small_splits_session(spark)).createGlobalTempView(view)
    rows = spark.table(f"global_temp.{view}").select("*")
    spark.catalog.dropGlobalTempView(view)
    return rows


def read_rows(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``read_table`` in small splits."""
    return in_small_splits(spark, lambda session: read_table(session, tables_dir, name))
