"""Key completeness and uniqueness: the two data-quality rules of a refined table.

* ``completude_chaves`` counts null key *cells* before deduplication, so a
  row with two null keys counts twice.
* ``unicidade_chave`` counts rows beyond the first of each key
  (rows minus distinct keys, null equal to null).

Both rules report ``records_checked`` as the row count after deduplication.
All counts come from a single aggregation per key: the per-key row count
``n`` and the number of null key values give every figure, so the rules cost
one partial-aggregated shuffle on the key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPLETENESS = "completude_chaves"
UNIQUENESS = "unicidade_chave"

DQ_SCHEMA = (
    "table_name string, rule string, status string, records_checked bigint, "
    "failures bigint, run_at timestamp"
)
DQ_COLUMNS = ("table_name", "rule", "status", "records_checked", "failures", "run_at")


def null_key_values(keys: Sequence[str]) -> Column:
    """Number of null values among the key columns of a row."""
    return sum((F.col(k).isNull().cast("bigint") for k in keys), F.lit(0).cast("bigint"))


def key_group_counts(df: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct key (grouped also by ``extra``), with the key's null count."""
    return (
        df.groupBy(*extra, *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("null_keys", null_key_values(keys))
    )


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows``, ``distinct_keys`` and ``null_cells`` over the whole input.

    Zero on empty input: the counts are computed over the per-key groups.
    """
    groups = key_group_counts(df, keys)
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum(F.col("n") * F.col("null_keys")), F.lit(0)).cast("bigint").alias("null_cells"),
    )


def key_null_count(df: DataFrame, keys: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """One row of null counts per key column plus their sum ``null_cells``."""
    names = list(names or [f"null_{k}" for k in keys])
    counts = [F.count_if(F.col(k).isNull()).alias(n) for k, n in zip(keys, names)]
    total = sum((F.col(n) for n in names), F.lit(0).cast("bigint"))
    return df.agg(*counts).withColumn("null_cells", total)


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``duplicates`` (rows minus distinct keys) and ``distinct_keys``."""
    return key_counts(df, keys).select(
        (F.col("rows") - F.col("distinct_keys")).alias("duplicates"), "distinct_keys"
    )


def dq_rows_from_counts(
    counts: DataFrame, table_name: str | None, at: dt.datetime | None, records_checked: int | None = None
) -> DataFrame:
    """Turn one row of (rows, distinct_keys, null_cells) into the two rule rows.

    ``records_checked`` is the distinct key count unless given (a merge
    reports the size of the merged table).
    """
    checked = F.col("distinct_keys") if records_checked is None else F.lit(records_checked).cast("bigint")

    def rule(name: str, failures: Column) -> Column:
        return F.struct(
            F.lit(name).alias("rule"),
            F.when(failures == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
            checked.alias("records_checked"),
            failures.cast("bigint").alias("failures"),
        )

    rules = counts.select(
        F.inline(
            F.array(
                rule(COMPLETENESS, F.col("null_cells")),
                rule(UNIQUENESS, F.col("rows") - F.col("distinct_keys")),
            )
        )
    )
    cols = []
    if table_name is not None:
        cols.append(F.lit(table_name).alias("table_name"))
    cols += ["rule", "status", "records_checked", "failures"]
    if at is not None:
        cols.append(F.lit(at).cast("timestamp").alias("run_at"))
    return rules.select(*cols)


def dq_report(
    df: DataFrame, keys: Sequence[str], table_name: str | None, at: dt.datetime | None
) -> DataFrame:
    """The two DQ rule rows of one build of ``df`` deduplicated on ``keys``."""
    return dq_rows_from_counts(key_counts(df, keys), table_name, at)


def dq_per_file(df: DataFrame, keys: Sequence[str], file_column: str = "workbook") -> DataFrame:
    """Completeness and uniqueness measured inside each source file."""
    groups = key_group_counts(df, keys, extra=[file_column])
    return groups.groupBy(file_column).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.col("n") * F.col("null_keys")).cast("bigint").alias("null_cells"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicates"),
    )
