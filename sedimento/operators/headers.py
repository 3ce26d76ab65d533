"""Header rows of source workbooks: trimmed names, the unified schema, and conflicts.

Headers are read from sheet row 2 of each workbook as one row per cell
``(workbook, col_num, header)``.  Their number grows with the number of
workbooks times the sheet width, far below the number of data rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sedimento.functions import utrim


def trimmed_headers(headers: DataFrame, file_column: str = "workbook") -> DataFrame:
    """One row per (workbook, col_num): the trimmed name, blank names as ``Unnamed: k``,
    and repeated names within a workbook numbered ``.1``, ``.2`` in column order.

    A position listed with different header texts (a cell re-landed damaged)
    takes its smallest non-null text, so a real name beats a blank copy.
    """
    cells = headers.groupBy(file_column, "col_num").agg(F.min("header").alias("header"))
    name = utrim("header")
    base = F.when(name.isNull() | (name == ""), F.concat(F.lit("Unnamed: "), (F.col("col_num") - 1).cast("string")))
    named = cells.withColumn("_base", base.otherwise(name))
    # The window is per (workbook, name): a handful of cells each.
    seq = F.row_number().over(Window.partitionBy(file_column, "_base").orderBy("col_num")) - 1
    return named.select(
        file_column,
        "col_num",
        F.when(seq == 0, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit("."), seq.cast("string"))).alias("name"),
    )


def named_headers(headers: DataFrame, file_column: str = "workbook") -> DataFrame:
    """Header cells with a non-blank trimmed name."""
    return headers.select(file_column, "col_num", utrim("header").alias("name")).where(
        F.col("name").isNotNull() & (F.col("name") != "")
    )


def union_schema(headers: DataFrame, file_column: str = "workbook") -> DataFrame:
    """Unified column list: each distinct trimmed name, its rank by first appearance
    (workbooks by name, then column), and the number of workbooks using it."""
    named = named_headers(headers, file_column)
    per_name = named.groupBy("name").agg(
        F.min(F.struct(file_column, "col_num")).alias("_first"),
        F.count_distinct(file_column).alias("workbooks"),
    )
    # One row per distinct column name: bounded by the schema width, not the data.
    pos = F.row_number().over(Window.orderBy(F.col("_first")))
    return per_name.select("name", pos.cast("bigint").alias("position"), "workbooks")


def header_case_conflicts(headers: DataFrame, file_column: str = "workbook") -> DataFrame:
    """Trimmed names that share their lower-cased form with another distinct name."""
    named = named_headers(headers, file_column)
    per_name = named.groupBy("name").agg(F.count_distinct(file_column).alias("workbooks"))
    per_name = per_name.withColumn("folded", F.lower("name"))
    clash = per_name.groupBy("folded").agg(F.count(F.lit(1)).alias("_spellings")).where("_spellings > 1")
    return per_name.join(clash, "folded", "left_semi").select("name", "folded", "workbooks")


def resolved_schema(
    headers: DataFrame,
    integer_columns: Sequence[str],
    measures: Sequence[str],
    audit_columns: Sequence[tuple[str, str]],
    file_column: str = "workbook",
) -> DataFrame:
    """Published column types: integers, measures as double, audit columns, text otherwise."""
    names = named_headers(headers, file_column).select("name").distinct()
    typed = names.select(
        F.col("name").alias("column_name"),
        F.when(F.col("name").isin(*integer_columns), F.lit("bigint"))
        .when(F.col("name").isin(*measures), F.lit("double"))
        .otherwise(F.lit("string"))
        .alias("type"),
    )
    spark = headers.sparkSession
    audit = spark.createDataFrame(list(audit_columns), "column_name string, type string")
    return typed.join(audit, "column_name", "left_anti").unionByName(audit)
