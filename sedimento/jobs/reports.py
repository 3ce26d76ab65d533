"""Reports on the published literacy results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.functions import to_double
from sedimento.jobs.results import silver_rows, stored_result
from sedimento.jobs.sqlparts import WITH_SILVER_ROWS, as_double
from sedimento.operators.reporting import attained_targets, weighted_by_level
from sedimento.sources.tables import read_table

TARGETS = {year: f"META_FINAL_{year}" for year in range(2024, 2031)}


def target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's result per year and network against the target last published for that year."""
    silver = silver_rows(spark, tables_dir, ["PC_ALUNO_ALFABETIZADO", *TARGETS.values()])
    attained = attained_targets(silver, "ANO", ["CO_MUNICIPIO", "NO_TP_REDE"], "PC_ALUNO_ALFABETIZADO", TARGETS)
    return stored_result(spark, tables_dir, attained, "target_attainment")


def literacy_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literacy by year and network for each state, each region and the country, weighted by the pupils assessed."""
    silver = silver_rows(spark, tables_dir, ["CO_UF", "PC_ALUNO_ALFABETIZADO", "QT_ALUNOS_AVALIADOS"])
    states = read_table(spark, tables_dir, "states").select(F.col("id").alias("uf_id"), F.col("regiao.id").alias("region_id")).distinct()
    placed = silver.join(F.broadcast(states), F.col("CO_UF") == F.col("uf_id"), "left")  # 27 states
    levels = {"uf": F.col("uf_id"), "regiao": F.col("region_id"), "pais": F.lit(0).cast("bigint")}
    found = weighted_by_level(placed, ["ANO", "NO_TP_REDE"], levels, F.col("PC_ALUNO_ALFABETIZADO"), to_double("QT_ALUNOS_AVALIADOS"))
    return stored_result(spark, tables_dir, found.withColumnsRenamed({"weight": "pupils", "mean": "literate_pct"}), "literacy_by_region")


# SQL stating what each job returns (DuckDB, with the input tables as views); tests compare the job with it.
TARGET_ATTAINMENT_SQL = WITH_SILVER_ROWS + (
    ", named AS (" + " UNION ALL ".join(
        f"SELECT {y} AS y, CO_MUNICIPIO, NO_TP_REDE, ANO AS target_year, {c} AS target FROM silver WHERE ANO <= {y} AND {c} IS NOT NULL"
        for y, c in TARGETS.items()
    ) + "), latest AS (SELECT y, CO_MUNICIPIO, NO_TP_REDE, max(target_year) AS target_year, arg_max(target, target_year) AS target "
    "FROM named GROUP BY ALL) SELECT s.ANO, s.CO_MUNICIPIO, s.NO_TP_REDE, PC_ALUNO_ALFABETIZADO AS result, target, target_year, "
    "PC_ALUNO_ALFABETIZADO - target AS gap, PC_ALUNO_ALFABETIZADO >= target AS met FROM silver s LEFT JOIN latest l "
    "ON s.ANO = l.y AND s.CO_MUNICIPIO = l.CO_MUNICIPIO AND s.NO_TP_REDE = l.NO_TP_REDE WHERE s.ANO BETWEEN 2024 AND 2030 "
    "AND s.CO_MUNICIPIO IS NOT NULL AND s.NO_TP_REDE IS NOT NULL AND PC_ALUNO_ALFABETIZADO IS NOT NULL"
)
_PUPILS = f"CASE WHEN {as_double('QT_ALUNOS_AVALIADOS')} > 0 AND PC_ALUNO_ALFABETIZADO IS NOT NULL THEN {as_double('QT_ALUNOS_AVALIADOS')} END"
LITERACY_BY_REGION_SQL = WITH_SILVER_ROWS + (
    f", placed AS (SELECT s.*, st.id AS uf_id, st.regiao.id AS region_id, {_PUPILS} AS p FROM silver s LEFT JOIN (SELECT DISTINCT * FROM states) st ON s.CO_UF = st.id), "
    "levels AS (SELECT *, 'uf' AS level, uf_id AS area_id FROM placed UNION ALL SELECT *, 'regiao', region_id FROM placed "
    "UNION ALL SELECT *, 'pais', 0 FROM placed) SELECT ANO, NO_TP_REDE, level, area_id, count(*) AS rows, coalesce(sum(p), 0) AS pupils, "
    "sum(p * PC_ALUNO_ALFABETIZADO) / sum(p) AS literate_pct FROM levels WHERE area_id IS NOT NULL GROUP BY ALL"
)
