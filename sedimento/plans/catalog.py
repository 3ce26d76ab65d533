"""Catalog sinks: namespaces, the DQ history table, and publishing tables.

Tables are external: each has an explicit location, so a new session sees
earlier data.  A published table is written in full to a new version folder
and only then pointed to by the catalog, so a failed or interrupted write
leaves the previous version in place and never mixes rows of two runs.
A merge writes only the partitions it touches, and the catalog points each
other partition at the folder that holds it already.
Version folders are kept; removing those that no partition points at is left
to a retention step of the operator's choice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from sedimento.operators.quality import DQ_COLUMNS, DQ_SCHEMA

# Where a table is stored: its version folder, or its partition folders if they lie in several versions.
Location = str | list[str]
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}")


def table_location(spark: SparkSession, table: str) -> str | None:
    """The storage location of a catalog table, or None when the table does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def ensure_dq_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the DQ history table ``table`` at ``location``, if there is no such table yet.

    An existing table is used where it is, whether managed or external, so the
    history of earlier runs carries on.  It is never dropped or moved.
    """
    if "." in table:
        ensure_namespace(spark, table.split(".", 1)[0])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(table)} ({DQ_SCHEMA}) USING parquet LOCATION '{location}'"
    )
    spark.catalog.refreshTable(table)


def history_instant(spark: SparkSession, table: str, at: dt.datetime) -> dt.datetime:
    """``at``, moved just past the latest recorded run when the clock is behind the history."""
    spark.catalog.refreshTable(table)
    latest = spark.table(quote(table)).agg(F.unix_micros(F.max("run_at"))).first()[0]
    at = at.astimezone(dt.timezone.utc)
    if latest is not None:
        latest = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest)
        if latest >= at:
            return latest + dt.timedelta(microseconds=1)
    return at


def has_run(spark: SparkSession, table: str, table_name: str, at: dt.datetime) -> bool:
    """Whether the DQ table already holds rows of ``table_name`` recorded at ``at``."""
    spark.catalog.refreshTable(table)
    rows = spark.table(quote(table)).where((F.col("table_name") == table_name) & (F.col("run_at") == F.lit(at)))
    return rows.limit(1).count() > 0


def append_dq(report: DataFrame, table: str, spark: SparkSession | None = None) -> None:
    """Append this run's DQ rows; earlier rows are never rewritten.

    The table is refreshed in the writing session and in ``spark`` (a
    streaming micro-batch writes through a session of its own), so later
    reads list the new files.
    """
    report.select(*DQ_COLUMNS).write.mode("append").format("parquet").insertInto(quote(table))
    for session in {id(s): s for s in (report.sparkSession, spark) if s is not None}.values():
        session.catalog.refreshTable(table)


def publish_table(
    df: DataFrame,
    table: str,
    table_root: str,
    partition_by: Sequence[str] = (),
    max_records_per_file: int = 5_000_000,
) -> str:
    """Write ``df`` to a new version folder under ``table_root`` and point ``table`` at it.

    The table's data and schema are both replaced.  Files hold at most
    ``max_records_per_file`` rows, so a large partition is split into
    several files.  Returns the version folder.
    """
    spark = df.sparkSession
    version = write_version(df, table_root, partition_by, max_records_per_file)
    register_table(spark, table, version, df.schema, partition_by)
    return version


def write_version(
    df: DataFrame, table_root: str, partition_by: Sequence[str] = (), max_records_per_file: int = 5_000_000
) -> str:
    """Write ``df`` to a new version folder under ``table_root`` and return that folder."""
    version = f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def register_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    elsewhere: Sequence[str] = (),
) -> None:
    """(Re)point ``table`` at ``location`` with the given schema.

    ``elsewhere`` holds folders of further partitions that lie outside ``location``; such a table has one partition column.

    A managed table of that name is renamed, not dropped, since dropping it would
    delete its data.  Between dropping the old catalog entry and creating the new one
    the name is briefly absent; the data of both versions stays in place.
    """
    if "." in table:
        ensure_namespace(spark, table.split(".", 1)[0])
    fields = [f for f in schema.fields if f.name not in partition_by]
    fields += [schema[p] for p in partition_by]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "MANAGED":
        spark.sql(f"ALTER TABLE {quote(table)} RENAME TO {quote(f'{table}_before_{uuid.uuid4().hex[:8]}')}")
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    spark.sql(f"CREATE TABLE {quote(table)} ({cols}) USING parquet{parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {quote(table)} RECOVER PARTITIONS")
    if elsewhere:
        added = " ".join(f"PARTITION ({_partition_value(f, schema)}) LOCATION '{f}'" for f in elsewhere)
        spark.sql(f"ALTER TABLE {quote(table)} ADD {added}")


def _partition_value(folder: str, schema: StructType) -> str:
    """``column = literal`` of a partition folder named ``column=value``."""
    column, value = (unquote(part) for part in partition_name(folder).split("=", 1))
    if value == NULL_PARTITION:
        return f"`{column}` = NULL"
    if isinstance(schema[column].dataType, NumericType):
        return f"`{column}` = {value}"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"`{column}` = '{escaped}'"


def partition_name(folder: str) -> str:
    return folder.rsplit("/", 1)[1]


def partition_folders(stored: DataFrame) -> list[str]:
    """Folders of the partitions of a stored table with one partition column, from the listing of its files."""
    return sorted({unquote(f.rsplit("/", 1)[0]) for f in stored.inputFiles() if "=" in f.rsplit("/", 2)[1]})


def read_published(spark: SparkSession, location: Location, schema: StructType) -> DataFrame:
    """Read a published table back with its declared schema (partition columns typed)."""
    if isinstance(location, str):
        return spark.read.schema(schema).parquet(location)
    versions = defaultdict(list)
    for folder in location:
        versions[folder.rsplit("/", 1)[0]].append(folder)
    parts = [spark.read.schema(schema).option("basePath", v).parquet(*folders) for v, folders in versions.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def partition_sizes(stored: DataFrame, partition_by: str) -> DataFrame:
    """``rows, files, bytes`` of each partition of a table read from its files.

    Only the files' own metadata and the partition column are read, no other column.
    """
    files = stored.select(partition_by, "_metadata.file_path", "_metadata.file_size").groupBy(partition_by, "file_path", "file_size")
    return files.agg(F.count(F.lit(1)).alias("n")).groupBy(partition_by).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write an unpartitioned Parquet snapshot at ``path``, which must not exist yet.

    A snapshot is the whole current state (no history accumulates in it), and
    each run writes its own: earlier snapshots are left as they are.
    """
    df.write.mode("errorifexists").parquet(path)
