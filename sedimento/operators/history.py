"""Views over the append-only data-quality history.

A retried append can write a run's rows twice, identically, so every view
works over distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedimento.operators.quality import DQ_COLUMNS

PAIR = ("table_name", "rule")


def distinct_history(history: DataFrame) -> DataFrame:
    """One row per distinct history row, compared on all six columns."""
    return history.select(*DQ_COLUMNS).distinct()


def latest_status(history: DataFrame) -> DataFrame:
    """Per (table, rule): the row with the latest run_at (most failures on a tie) and the run count."""
    rows = distinct_history(history)
    latest = F.max(F.struct("run_at", "failures", "status", "records_checked")).alias("_l")
    per_pair = rows.groupBy(*PAIR).agg(latest, F.count_distinct("run_at").alias("runs"))
    return per_pair.select(
        *PAIR,
        F.col("_l.status").alias("status"),
        F.col("_l.records_checked").alias("records_checked"),
        F.col("_l.failures").alias("failures"),
        F.col("_l.run_at").alias("run_at"),
        "runs",
    )


def rule_trend(history: DataFrame) -> DataFrame:
    """Per (table, rule): runs, failed runs, first and last failure, largest failure count."""
    rows = distinct_history(history)
    fail_at = F.when(F.col("status") == "FAIL", F.col("run_at"))
    return rows.groupBy(*PAIR).agg(
        F.count_distinct("run_at").alias("runs"),
        F.count_distinct(fail_at).alias("failed_runs"),
        F.min(fail_at).alias("first_fail"),
        F.max(fail_at).alias("last_fail"),
        F.max("failures").alias("max_failures"),
    )
