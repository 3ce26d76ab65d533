"""Incremental upsert of new workbook rows into a published silver table.

A silver table built with lineage keeps each row's ``_source_file`` and
``_row_num``, so a key's row can be compared with a newly arrived row in
input order.  A merge keeps, per key, whichever of the stored row and the new
rows comes first, and inserts new keys: the result equals a full rebuild over
all rows seen.

Only the partitions (years) that the new rows touch are read, combined with the
new rows and written, to a new version folder.  The catalog then points these
partitions there and all others at the folders they have, so a merge costs what
its years hold, not what the table holds.  Files of earlier versions are never
changed or removed, and a failed merge leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sedimento.operators.dedup import first_per_key
from sedimento.plans import catalog
from sedimento.plans.silver import LINEAGE_COLUMN, Published, plan_silver
from sedimento.session import shuffle_tasks_for
from sedimento.sources.tables import in_small_splits
from sedimento.spec import TableSpec


def _aligned(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    have = set(df.columns)
    return df.select(*[F.col(c) if c in have else F.lit(None).cast(t).alias(c) for c, t in columns])


def _in_small_splits(spark: SparkSession, location: catalog.Location, schema: StructType) -> DataFrame:
    return in_small_splits(spark, lambda session: catalog.read_published(session, location, schema))


def merge_silver(
    spark: SparkSession,
    published: Published,
    new_rows: DataFrame,
    new_headers: DataFrame,
    spec: TableSpec,
    table_root: str,
    at: dt.datetime | None = None,
) -> Published:
    """Upsert ``new_rows`` into the published lineage table; returns the table as it is then.

    The touched partitions are written under ``table_root``.  The key columns include the partition column, so a
    new row can only replace one of its own partition.
    """
    part = spec.partition_by
    build = plan_silver(new_rows, new_headers, spec, at=at, lineage=True)
    # The new rows are built once: stored by partition, they also tell which partitions they touch.
    built = build.table(observed=True)
    with shuffle_tasks_for(new_rows):
        stored_rows = catalog.write_version(built, f"{table_root}/incoming", [part])
    incoming = _in_small_splits(spark, stored_rows, built.schema)
    touched = {catalog.partition_name(f) for f in catalog.partition_folders(incoming)}
    folders = catalog.partition_folders(catalog.read_published(spark, published.version, published.schema))
    replaced = [f for f in folders if catalog.partition_name(f) in touched]
    untouched = [f for f in folders if catalog.partition_name(f) not in touched]

    # Union schema: stored columns first, then any new ones, partition column last.
    cols = [(f.name, f.dataType.simpleString()) for f in published.schema.fields if f.name != part]
    cols += [(f.name, f.dataType.simpleString()) for f in built.schema.fields
             if f.name not in dict(cols) and f.name != part]
    cols.append((part, "bigint"))

    stored = _in_small_splits(spark, replaced, published.schema)
    candidates = _aligned(incoming, cols).unionByName(_aligned(stored, cols))
    order = ["_source_file", LINEAGE_COLUMN]
    payload = [c for c, _ in cols if c not in spec.keys and c not in order]
    merged = _aligned(first_per_key(candidates, spec.keys, order, payload), cols)
    with shuffle_tasks_for(candidates):
        version = catalog.write_version(merged, table_root, [part])
    catalog.register_table(spark, spec.table_name, version, merged.schema, [part], untouched)
    written = catalog.partition_folders(catalog.read_published(spark, version, merged.schema))
    location = sorted(written + untouched, key=catalog.partition_name)
    # Row count of the merged table, from Parquet footers.
    total = catalog.read_published(spark, location, merged.schema).count()
    dq = build.observed_dq_report(spark, records_checked=total)
    return Published(location, merged.schema, dq)
