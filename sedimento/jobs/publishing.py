"""Jobs that publish: the silver build, its DQ history, snapshots, reruns and merges.

Each job works in a new run folder under the session's shared work folder:
the catalog tables it writes are external tables located there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.jobs import results
from sedimento.jobs.sqlparts import WITH_SILVER
from sedimento.operators import dedup, history
from sedimento.operators.quality import DQ_COLUMNS
from sedimento.plans import catalog
from sedimento.plans.merge import merge_silver
from sedimento.plans.silver import (
    LINEAGE_COLUMN,
    Published,
    check_inputs,
    plan_silver,
    publish,
    read_silver,
    seed_dq_history,
)
from sedimento.session import run_folder, shuffle_tasks_for
from sedimento.sources.tables import read_rows, read_table
from sedimento.spec import LITERACY, TableSpec

SPEC = LITERACY
# A run over the editions published before this workbook name.
SHRINK_BEFORE = "indicadores_municipais_2026"
MERGE_FROM = "indicadores_municipais_2025"
QUARANTINE_TABLE = "quarantine.indicador_municipio_descartes"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_rows(spark, tables_dir, "result_rows"), read_table(spark, tables_dir, "sheet_headers")


def table_root(warehouse: str) -> str:
    """Folder holding the silver table's versions in a warehouse."""
    return f"{warehouse.rstrip('/')}/{SPEC.table_name.replace('.', '/')}"


def with_own_history() -> TableSpec:
    """The table's specification with a DQ table of its own, for a history that starts from given rows."""
    return replace(SPEC, dq_table=f"{SPEC.dq_table}_{uuid.uuid4().hex[:8]}")


def build_and_publish(
    spark: SparkSession,
    rows: DataFrame,
    headers: DataFrame,
    warehouse: str,
    lineage: bool = False,
    spec: TableSpec = SPEC,
    expected: Sequence[str] = (),
) -> Published:
    """Check inputs, then build and publish silver with its DQ rows under ``warehouse``.

    Every ``expected`` workbook must have rows, and every workbook with rows must have its header row decoded.
    """
    workbooks = rows.select("workbook").distinct()
    if expected:
        check_inputs(spark.createDataFrame([(name,) for name in expected], "workbook string"), workbooks)
    check_inputs(workbooks, headers.select("workbook").distinct())
    build = plan_silver(rows, headers, spec, lineage=lineage)
    with shuffle_tasks_for(rows):
        published = publish(spark, build, warehouse)
    published.columns = build.table().columns
    return published


def bronze_to_silver(spark: SparkSession, tables_dir: str, expected: Sequence[str] = ()) -> DataFrame:
    """Publish silver from all workbook rows and return the stored table.

    Fails before anything is published if one of the ``expected`` workbooks has no rows.
    """
    rows, headers = _inputs(spark, tables_dir)
    warehouse = run_folder(spark, "bronze_to_silver")
    published = build_and_publish(spark, rows, headers, warehouse, expected=expected)
    return read_silver(spark, published, SPEC, published.columns)


def silver_dq_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver and return the two DQ rows this run appended to the DQ table."""
    rows, headers = _inputs(spark, tables_dir)
    published = build_and_publish(spark, rows, headers, run_folder(spark, "silver_dq_report"))
    return published.dq


def dq_history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DQ table after a run over a table already holding earlier runs' rows."""
    rows, headers = _inputs(spark, tables_dir)
    warehouse = run_folder(spark, "dq_history_append")
    spec = with_own_history()
    seed_dq_history(spark, read_table(spark, tables_dir, "dq_history"), spec, warehouse)
    build_and_publish(spark, rows, headers, warehouse, spec=spec)
    return spark.table(catalog.quote(spec.dq_table)).select(*DQ_COLUMNS)


def dq_history_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the DQ table with its distinct rows, as a new version swapped into the catalog."""
    warehouse = run_folder(spark, "dq_history_clean")
    spec = with_own_history()
    seed_dq_history(spark, read_table(spark, tables_dir, "dq_history"), spec, warehouse)
    current = spark.table(catalog.quote(spec.dq_table))
    version = catalog.publish_table(
        history.distinct_history(current), spec.dq_table, f"{warehouse}/dq_results_clean"
    )
    return spark.read.schema(current.schema).parquet(version).select(*DQ_COLUMNS)


def publish_silver_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local-mode publish: two unpartitioned Parquet snapshots, silver and this run's DQ rows.

    Written in the run's own folder, so a snapshot holds exactly one run.
    """
    rows, headers = _inputs(spark, tables_dir)
    root = run_folder(spark, "publish_silver_snapshot")
    build = plan_silver(rows, headers, SPEC)
    silver_path, dq_path = f"{root}/indicador_municipio.parquet", f"{root}/dq_results.parquet"
    with shuffle_tasks_for(rows):
        catalog.write_snapshot(build.table(observed=True), silver_path)
    catalog.write_snapshot(build.observed_dq_report(spark), dq_path)
    counts = [
        spark.read.parquet(silver_path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("indicador_municipio").alias("dataset"), "rows"
        ),
        spark.read.parquet(dq_path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("dq_results").alias("dataset"), "rows"
        ),
    ]
    return counts[0].unionByName(counts[1])


def _stored_year_counts(spark: SparkSession) -> DataFrame:
    stored = spark.table(catalog.quote(SPEC.table_name))
    return stored.groupBy(SPEC.partition_by).agg(F.count(F.lit(1)).alias("rows"))


def published_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish, then count the stored table's rows per year partition (null year included)."""
    rows, headers = _inputs(spark, tables_dir)
    build_and_publish(spark, rows, headers, run_folder(spark, "published_year_counts"))
    return _stored_year_counts(spark)


def silver_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver, then measure the rows, files and bytes of each year partition of the stored version."""
    rows, headers = _inputs(spark, tables_dir)
    published = build_and_publish(spark, rows, headers, run_folder(spark, "silver_partition_sizes"))
    return catalog.partition_sizes(catalog.read_published(spark, published.version, published.schema), SPEC.partition_by)


def silver_overwrite_shrink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all workbooks, then republish fewer; the stored table holds only the second run."""
    rows, headers = _inputs(spark, tables_dir)
    warehouse = run_folder(spark, "silver_overwrite_shrink")
    build_and_publish(spark, rows, headers, warehouse)
    fewer = F.col("workbook") < F.lit(SHRINK_BEFORE)
    build_and_publish(spark, rows.where(fewer), headers.where(fewer), warehouse)
    return _stored_year_counts(spark)


def silver_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the build twice on the same rows; report silver and DQ-history row counts after each run."""
    rows, headers = _inputs(spark, tables_dir)
    warehouse = run_folder(spark, "silver_rerun")
    spec = with_own_history()
    seed_dq_history(spark, read_table(spark, tables_dir, "dq_history"), spec, warehouse)
    counts = []
    for run in (1, 2):
        build_and_publish(spark, rows, headers, warehouse, spec=spec)
        silver_rows = spark.table(catalog.quote(SPEC.table_name)).count()
        dq_rows = spark.table(catalog.quote(spec.dq_table)).count()
        counts.append((run, silver_rows, dq_rows))
    return spark.createDataFrame(counts, "run bigint, silver_rows bigint, dq_rows bigint")


def silver_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver from the editions before 2025, merge the later ones by key, return the stored keys."""
    rows, headers = _inputs(spark, tables_dir)
    warehouse = run_folder(spark, "silver_incremental_merge")
    early = F.col("workbook") < F.lit(MERGE_FROM)
    published = build_and_publish(spark, rows.where(early), headers.where(early), warehouse, lineage=True)
    merged = merge_silver(
        spark, published, rows.where(~early), headers.where(~early), SPEC, table_root(warehouse)
    )
    catalog.append_dq(merged.dq, SPEC.dq_table, spark)
    stored = catalog.read_published(spark, merged.version, merged.schema)
    return stored.select(*SPEC.keys, F.col("_source_file").alias("workbook"), F.col(LINEAGE_COLUMN).alias("row_num"))


def discarded_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by deduplication, each with the row it lost to, written to a quarantine table."""
    keyed = results.keyed_rows(spark, tables_dir)
    warehouse = run_folder(spark, "discarded_duplicates")
    with shuffle_tasks_for(keyed):
        discarded = dedup.discarded_rows(keyed, results.KEYS, results.ORDER)
        version = catalog.publish_table(discarded, QUARANTINE_TABLE, f"{warehouse}/quarantine")
    return spark.read.schema(discarded.schema).parquet(version)


# SQL stating what each job returns (DuckDB, with the input tables as views); tests compare the job with it.
PUBLISHED_YEAR_COUNTS_SQL = WITH_SILVER + "SELECT ANO, count(*) AS rows FROM silver GROUP BY ANO"
# Files and bytes depend on the writer.
PARTITION_ROWS_SQL = WITH_SILVER + "SELECT ANO, count(*) AS rows FROM silver GROUP BY ANO"
SILVER_OVERWRITE_SHRINK_SQL = (
    WITH_SILVER.replace("FROM result_rows", f"FROM result_rows WHERE workbook < '{SHRINK_BEFORE}'")
    + "SELECT ANO, count(*) AS rows FROM silver GROUP BY ANO"
)
PUBLISH_SILVER_SNAPSHOT_SQL = (
    WITH_SILVER + "SELECT 'indicador_municipio' AS dataset, count(*) AS rows FROM silver "
    "UNION ALL SELECT 'dq_results', 2"
)
SILVER_RERUN_SQL = (
    WITH_SILVER + "SELECT CAST(r AS BIGINT) AS run, (SELECT count(*) FROM silver) AS silver_rows, "
    "(SELECT count(*) FROM dq_history) + 2 * r AS dq_rows FROM range(1, 3) t(r)"
)
