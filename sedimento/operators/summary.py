"""Run summaries of a refined table: counts per year, per network, per file.

Summaries that only need the *set* of silver keys work from the distinct
keys (a partial-aggregated shuffle) instead of materialising the first row
of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_per_value(
    silver_keys: DataFrame, column: str, include_null: bool, count_name: str = "count"
) -> DataFrame:
    """Silver rows per value of ``column``, ascending with null first when included."""
    df = silver_keys if include_null else silver_keys.where(F.col(column).isNotNull())
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name)).orderBy(
        F.col(column).asc_nulls_first()
    )


def distinct_count(df: DataFrame, column: str, include_null: bool, name: str) -> DataFrame:
    """Distinct values of ``column``; with ``include_null`` a null counts as one value."""
    if include_null:
        return df.select(column).distinct().agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count_distinct(column).alias(name))


def row_counts(key_counts: DataFrame) -> DataFrame:
    """Rows read, published (distinct keys) and removed, from ``quality.key_counts``."""
    return key_counts.select(
        F.col("rows").alias("rows_read"),
        F.col("distinct_keys").alias("rows_published"),
        (F.col("rows") - F.col("distinct_keys")).alias("rows_removed"),
    )


def run_summary(silver_keys: DataFrame, year_column: str) -> DataFrame:
    """Closing summary: silver record count and distinct non-null years."""
    return silver_keys.agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(year_column).alias("years")
    )


def measure_completeness(silver: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per measure: silver rows with a usable value (``filled``) and without (``missing``)."""
    present = [m for m in measures if m in silver.columns]
    counts = silver.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(m).alias(m) for m in present]
    )
    rows = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("filled")) for m in present]
    return counts.select(F.col("_rows"), F.inline(F.array(*rows))).select(
        "measure", "filled", (F.col("_rows") - F.col("filled")).alias("missing")
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in the given order, nulls first (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
