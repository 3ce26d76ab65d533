"""Jobs over the decoded workbook rows (``result_rows``): cleaning, profiling,
deduplication, data quality and summaries of the municipal literacy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.functions import to_bigint
from sedimento.jobs.sqlparts import KEYED, MEASURES, WITH_SILVER, WITH_SILVER_ROWS, as_bigint, as_double, code, is_number, trim
from sedimento.operators import clean, dedup, profile, quality, summary
from sedimento.plans import catalog
from sedimento.session import run_folder, shuffle_tasks_for
from sedimento.sources.tables import read_rows, read_table
from sedimento.spec import LITERACY

SPEC = LITERACY
KEYS = list(SPEC.keys)
ORDER = list(SPEC.order_columns)
EDITION_PATTERN = r"indicadores_municipais_([0-9]{4})"


def result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_rows(spark, tables_dir, "result_rows")


def keyed_rows(spark: SparkSession, tables_dir: str, null_text: str | None = None) -> DataFrame:
    """Input rows with cleaned key columns, plus the order columns."""
    rows = result_rows(spark, tables_dir).select(*ORDER, *KEYS)
    return clean.clean_keys(rows, SPEC, null_text=null_text)


def silver_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct cleaned keys: one per published silver row."""
    return dedup.distinct_keys(keyed_rows(spark, tables_dir), KEYS)


def silver_rows(spark: SparkSession, tables_dir: str, payload: list[str]) -> DataFrame:
    """The published row of each cleaned key, with its place in the input and the given cleaned columns."""
    rows = result_rows(spark, tables_dir)
    cells = [c for c in rows.columns if c not in ORDER]
    return dedup.first_rows(rows, SPEC, cells).select(*KEYS, *ORDER, *[c for c in payload if c not in KEYS])


def stored_result(spark: SparkSession, tables_dir: str, result: DataFrame, job: str) -> DataFrame:
    """``result``, a summary of ``silver_rows``, computed now and stored in the job's run folder.

    The number of tasks that sort whole rows follows the table only while the job controls the session's settings.
    """
    path = f"{run_folder(spark, job)}/result.parquet"
    with shuffle_tasks_for(result_rows(spark, tables_dir)):
        catalog.write_snapshot(result, path)
    return spark.read.schema(result.schema).parquet(path)


def coerce_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = result_rows(spark, tables_dir).select(*ORDER, *SPEC.integer_columns)
    return clean.coerce_integer(rows, SPEC.integer_columns)


def normalize_text_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = result_rows(spark, tables_dir).select(*ORDER, *SPEC.text_key_columns)
    return clean.normalize_text_keys(rows, SPEC.code_columns, SPEC.text_key_columns)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = result_rows(spark, tables_dir).select(*ORDER, *SPEC.measures)
    return clean.coerce_numeric(rows, SPEC.measures)


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a workbook restates for a year other than its edition year."""
    rows = result_rows(spark, tables_dir).select("workbook", "row_num", "ANO")
    edition = F.regexp_extract("workbook", EDITION_PATTERN, 1)
    out = rows.select(
        "workbook",
        "row_num",
        F.when(edition != "", edition.cast("bigint")).alias("edition"),
        to_bigint("ANO").alias("ANO"),
    )
    return out.where(F.col("ANO").isNotNull() & F.col("edition").isNotNull() & (F.col("ANO") != F.col("edition")))


def workbook_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_rows(spark, tables_dir).groupBy("workbook").agg(
        F.count(F.lit(1)).alias("rows"), F.min("row_num").alias("first_row"), F.max("row_num").alias("last_row")
    )


def unparseable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = result_rows(spark, tables_dir).select(*SPEC.integer_columns, *SPEC.measures)
    return profile.unparseable_values(rows, SPEC.integer_columns, SPEC.measures)


def mixed_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = result_rows(spark, tables_dir)
    columns = [c for c in rows.columns if c not in ORDER]
    return profile.mixed_type_profile(rows.select(*columns), columns)


def key_null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_null_count(
        keyed_rows(spark, tables_dir), KEYS, ["null_ano", "null_municipio", "null_rede"]
    )


def duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_key_count(keyed_rows(spark, tables_dir), KEYS)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.row_counts(quality.key_counts(keyed_rows(spark, tables_dir), KEYS))


def silver_dq_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two DQ rule rows of a build over all rows (without publishing)."""
    return quality.dq_report(keyed_rows(spark, tables_dir), KEYS, SPEC.table_name, clean.run_instant())


def reference_compatible_dq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DQ counts where missing text keys first become the text ``'nan'``, so only the year can be null."""
    return quality.dq_report(keyed_rows(spark, tables_dir, null_text="nan"), KEYS, None, None)


def dq_per_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_per_file(keyed_rows(spark, tables_dir), KEYS, "workbook")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.first_per_key(keyed_rows(spark, tables_dir), KEYS, ORDER)


def discarded_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.discarded_rows(keyed_rows(spark, tables_dir), KEYS, ORDER)


def duplicate_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.duplicate_key_groups(keyed_rows(spark, tables_dir), KEYS, ORDER)


def null_key_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows with at least one null key, with where they came from."""
    nulls = quality.null_key_values(KEYS)
    keyed = keyed_rows(spark, tables_dir).where(nulls > 0)
    return dedup.first_per_key(keyed, KEYS, ORDER).withColumn("null_keys", nulls)


def distinct_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.distinct_count(keyed_rows(spark, tables_dir), "ANO", include_null=False, name="years")


def distinct_years_with_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.distinct_count(keyed_rows(spark, tables_dir), "ANO", include_null=True, name="years")


def rows_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.rows_per_value(silver_keys(spark, tables_dir), "ANO", include_null=False, count_name="qtd")


def rows_per_year_with_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.rows_per_value(silver_keys(spark, tables_dir), "ANO", include_null=True, count_name="count")


def rows_per_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.rows_per_value(silver_keys(spark, tables_dir), "NO_TP_REDE", include_null=True, count_name="rows")


def silver_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.run_summary(silver_keys(spark, tables_dir), "ANO")


def silver_rows_per_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = dedup.first_per_key(keyed_rows(spark, tables_dir), KEYS, ORDER)
    return first.groupBy(F.col("workbook").alias("_source_file")).agg(F.count(F.lit(1)).alias("rows"))


def measure_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = summary.measure_completeness(silver_rows(spark, tables_dir, list(SPEC.measures)), SPEC.measures)
    return stored_result(spark, tables_dir, counts, "measure_completeness")


def silver_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 silver rows in key order, nulls first."""
    first = silver_rows(spark, tables_dir, ["PC_ALUNO_ALFABETIZADO"])
    top = summary.preview(first, KEYS, 20).select(*KEYS, F.col("workbook").alias("_source_file"), "PC_ALUNO_ALFABETIZADO")
    return summary.preview(stored_result(spark, tables_dir, top, "silver_preview"), KEYS, 20)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys (HyperLogLog++, about 1% error) and the exact row count.

    The key is hashed together with a mask of which parts are null, so that
    keys differing only in where their nulls are stay distinct.
    """
    rows = keyed_rows(spark, tables_dir)
    mask = sum(F.col(k).isNull().cast("int") * (1 << i) for i, k in enumerate(KEYS))
    h = F.xxhash64(*[F.col(k) for k in KEYS], mask)
    return rows.agg(
        F.approx_count_distinct(h, rsd=0.01).cast("double").alias("keys_est"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_municipalities_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct municipalities per year.

    Every key has exactly one silver row, so the municipalities of a year's
    silver rows are those of all its input rows: no deduplication is needed.
    """
    rows = keyed_rows(spark, tables_dir).where(F.col("ANO").isNotNull())
    return rows.groupBy("ANO").agg(
        F.approx_count_distinct("CO_MUNICIPIO", rsd=0.01).cast("double").alias("municipalities_est")
    )


def unknown_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver municipality codes that match no known municipality id, with their row counts.

    Codes are aggregated first, so the anti join sees one row per code on
    each side; Spark picks broadcast or shuffle from the sides' sizes.
    """
    codes = (
        silver_keys(spark, tables_dir)
        .where(F.col("CO_MUNICIPIO").isNotNull())
        .groupBy("CO_MUNICIPIO")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = read_table(spark, tables_dir, "municipalities").select(F.col("id").cast("string").alias("CO_MUNICIPIO"))
    return codes.join(known, "CO_MUNICIPIO", "left_anti")


# SQL stating what each job returns (DuckDB, with the input tables as views); tests compare the job with it.
_K = f"WITH {KEYED} "

COERCE_INTEGER_SQL = (
    f"SELECT workbook, row_num, {as_bigint('ANO')} AS ANO, {as_bigint('CO_UF')} AS CO_UF FROM result_rows"
)
NORMALIZE_TEXT_KEYS_SQL = (
    f"SELECT workbook, row_num, {code('CO_MUNICIPIO')} AS CO_MUNICIPIO, {trim('NO_TP_REDE')} AS NO_TP_REDE "
    "FROM result_rows"
)
COERCE_NUMERIC_SQL = (
    "SELECT workbook, row_num, " + ", ".join(f"{as_double(m)} AS {m}" for m in MEASURES) + " FROM result_rows"
)
LATE_ROWS_SQL = (
    "SELECT * FROM (SELECT workbook, row_num, "
    "CAST(NULLIF(regexp_extract(workbook, 'indicadores_municipais_([0-9]{4})', 1), '') AS BIGINT) AS edition, "
    f"{as_bigint('ANO')} AS ANO FROM result_rows) "
    "WHERE ANO IS NOT NULL AND edition IS NOT NULL AND ANO <> edition"
)
WORKBOOK_ROW_COUNTS_SQL = (
    "SELECT workbook, count(*) AS rows, min(row_num) AS first_row, max(row_num) AS last_row "
    "FROM result_rows GROUP BY workbook"
)
UNPARSEABLE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {f(c)} IS NULL) AS BIGINT) AS unparsed FROM result_rows"
    for c, f in [("ANO", as_bigint), ("CO_UF", as_bigint)] + [(m, as_double) for m in MEASURES]
)
_PROFILED = [
    "ANO", "CO_UF", "SG_UF", "CO_MUNICIPIO", "NO_MUNICIPIO", "NO_TP_REDE", "QT_MATRICULAS",
    "NU_PROFICIENCIA_MEDIA", *MEASURES[:-1], "PC_AVALIADOS_LP", "QT_ALUNOS_AVALIADOS", "TX_OBSERVACAO",
]
MIXED_TYPE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, non_null, numeric, non_null - numeric AS other, "
    "(numeric > 0 AND non_null > numeric) AS mixed FROM "
    f"(SELECT count({c}) AS non_null, CAST(count(*) FILTER (WHERE {is_number(c)}) AS BIGINT) AS numeric "
    "FROM result_rows)"
    for c in _PROFILED
)
KEY_NULL_COUNT_SQL = _K + (
    "SELECT *, null_ano + null_municipio + null_rede AS null_cells FROM (SELECT "
    "CAST(count(*) FILTER (WHERE ANO IS NULL) AS BIGINT) AS null_ano, "
    "CAST(count(*) FILTER (WHERE CO_MUNICIPIO IS NULL) AS BIGINT) AS null_municipio, "
    "CAST(count(*) FILTER (WHERE NO_TP_REDE IS NULL) AS BIGINT) AS null_rede FROM keyed)"
)
_DISTINCT = "(SELECT count(*) FROM (SELECT DISTINCT ANO, CO_MUNICIPIO, NO_TP_REDE FROM keyed))"
DUPLICATE_KEY_COUNT_SQL = _K + (
    f"SELECT (SELECT count(*) FROM keyed) - {_DISTINCT} AS duplicates, {_DISTINCT} AS distinct_keys"
)
ROW_COUNTS_SQL = _K + (
    f"SELECT (SELECT count(*) FROM keyed) AS rows_read, {_DISTINCT} AS rows_published, "
    f"(SELECT count(*) FROM keyed) - {_DISTINCT} AS rows_removed"
)
_NAN_CODE = "coalesce(CO_MUNICIPIO, 'nan')"
_NAN_REDE = "coalesce(NO_TP_REDE, 'nan')"
REFERENCE_COMPATIBLE_DQ_SQL = (
    f"WITH keyed AS (SELECT {as_bigint('ANO')} AS ANO, {code(_NAN_CODE)} AS CO_MUNICIPIO, "
    f"{trim(_NAN_REDE)} AS NO_TP_REDE FROM result_rows), "
    f"c AS (SELECT (SELECT count(*) FROM keyed) AS n, {_DISTINCT} AS d, "
    "(SELECT count(*) FROM keyed WHERE ANO IS NULL) AS nulls) "
    "SELECT 'completude_chaves' AS rule, CASE WHEN nulls = 0 THEN 'PASS' ELSE 'FAIL' END AS status, "
    "d AS records_checked, nulls AS failures FROM c UNION ALL "
    "SELECT 'unicidade_chave', CASE WHEN n - d = 0 THEN 'PASS' ELSE 'FAIL' END, d, n - d FROM c"
)
_NULLS = "((ANO IS NULL)::BIGINT + (CO_MUNICIPIO IS NULL)::BIGINT + (NO_TP_REDE IS NULL)::BIGINT)"
DQ_PER_WORKBOOK_SQL = _K + (
    f"SELECT workbook, count(*) AS rows, CAST(sum({_NULLS}) AS BIGINT) AS null_cells, "
    "count(*) - count(DISTINCT (ANO, CO_MUNICIPIO, NO_TP_REDE)) AS duplicates FROM keyed GROUP BY workbook"
)
DEDUP_KEEP_FIRST_SQL = WITH_SILVER + "SELECT ANO, CO_MUNICIPIO, NO_TP_REDE, workbook, row_num FROM silver"
DISCARDED_DUPLICATES_SQL = WITH_SILVER + (
    "SELECT r.workbook, r.row_num, r.ANO, r.CO_MUNICIPIO, r.NO_TP_REDE, s.workbook AS kept_workbook, "
    "s.row_num AS kept_row_num FROM ranked r JOIN silver s ON r.ANO IS NOT DISTINCT FROM s.ANO "
    "AND r.CO_MUNICIPIO IS NOT DISTINCT FROM s.CO_MUNICIPIO AND r.NO_TP_REDE IS NOT DISTINCT FROM s.NO_TP_REDE "
    "WHERE r.rk > 1"
)
DUPLICATE_KEY_GROUPS_SQL = WITH_SILVER + (
    "SELECT g.*, s.workbook AS winner_workbook, s.row_num AS winner_row_num FROM "
    "(SELECT ANO, CO_MUNICIPIO, NO_TP_REDE, count(*) AS rows, count(DISTINCT workbook) AS workbooks "
    "FROM keyed GROUP BY ALL HAVING count(*) >= 2) g JOIN silver s ON g.ANO IS NOT DISTINCT FROM s.ANO "
    "AND g.CO_MUNICIPIO IS NOT DISTINCT FROM s.CO_MUNICIPIO AND g.NO_TP_REDE IS NOT DISTINCT FROM s.NO_TP_REDE"
)
NULL_KEY_ROWS_SQL = WITH_SILVER + (
    f"SELECT ANO, CO_MUNICIPIO, NO_TP_REDE, workbook, row_num, {_NULLS} AS null_keys FROM silver "
    f"WHERE {_NULLS} > 0"
)
DISTINCT_YEARS_SQL = _K + "SELECT count(DISTINCT ANO) AS years FROM keyed"
DISTINCT_YEARS_WITH_NULL_SQL = _K + "SELECT count(*) AS years FROM (SELECT DISTINCT ANO FROM keyed)"
ROWS_PER_YEAR_SQL = WITH_SILVER + (
    "SELECT ANO, count(*) AS qtd FROM silver WHERE ANO IS NOT NULL GROUP BY ANO ORDER BY ANO"
)
ROWS_PER_YEAR_WITH_NULL_SQL = WITH_SILVER + (
    "SELECT ANO, count(*) AS count FROM silver GROUP BY ANO ORDER BY ANO NULLS FIRST"
)
ROWS_PER_NETWORK_SQL = WITH_SILVER + "SELECT NO_TP_REDE, count(*) AS rows FROM silver GROUP BY NO_TP_REDE"
SILVER_SUMMARY_SQL = WITH_SILVER + "SELECT count(*) AS records, count(DISTINCT ANO) AS years FROM silver"
SILVER_ROWS_PER_WORKBOOK_SQL = WITH_SILVER + (
    "SELECT workbook AS _source_file, count(*) AS rows FROM silver GROUP BY workbook"
)
MEASURE_COMPLETENESS_SQL = WITH_SILVER_ROWS + " UNION ALL ".join(
    f"SELECT '{c}' AS measure, count({c}) AS filled, count(*) - count({c}) AS missing FROM silver"
    for c in MEASURES
)
SILVER_PREVIEW_SQL = WITH_SILVER_ROWS + (
    "SELECT ANO, CO_MUNICIPIO, NO_TP_REDE, workbook AS _source_file, PC_ALUNO_ALFABETIZADO "
    "FROM silver ORDER BY ANO NULLS FIRST, CO_MUNICIPIO NULLS FIRST, NO_TP_REDE NULLS FIRST LIMIT 20"
)
UNKNOWN_MUNICIPALITIES_SQL = WITH_SILVER + (
    "SELECT CO_MUNICIPIO, count(*) AS rows FROM silver WHERE CO_MUNICIPIO IS NOT NULL "
    "AND CO_MUNICIPIO NOT IN (SELECT CAST(id AS VARCHAR) FROM municipalities) GROUP BY CO_MUNICIPIO"
)
