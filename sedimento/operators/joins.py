"""Join helpers: broadcasting behind a size check, and salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unmarked, and the join falls back to a shuffle (or to adaptive execution's
    runtime choice).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _on(left: str, right: str, keys: Sequence[str], extra: Sequence[str] = ()) -> Column:
    """Null-safe equality of ``keys`` (and plain equality of ``extra``) between two aliases."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    for k in extra:
        cond = cond & (F.col(f"{left}.{k}") == F.col(f"{right}.{k}"))
    return cond


def join_per_key(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    weight: str,
    spread_by: Sequence[str],
    buckets: int | None = None,
    hot_fraction: float = 1e-4,
) -> DataFrame:
    """Attach to each row of ``rows`` the one row of ``per_key`` with its key (null equal to null).

    ``per_key`` carries ``weight``, the number of ``rows`` rows of each key.
    A key heavier than ``hot_fraction`` of all rows is hot: its rows are
    spread over ``buckets`` salts (hashed on ``spread_by``) and its
    ``per_key`` row is copied to every salt, so no join task receives a whole
    hot key.  At most ``1 / hot_fraction`` keys can be hot, which bounds the
    broadcast list of hot keys.  Other keys join unsalted.
    """
    spark = rows.sparkSession
    buckets = buckets or spark.sparkContext.defaultParallelism
    total = per_key.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    threshold = max(1, math.floor(total * hot_fraction))
    hot = F.broadcast(per_key.where(F.col(weight) > threshold).select(*keys).withColumn("_hot", F.lit(True)))

    r = rows.alias("_r").join(hot.alias("_h"), _on("_r", "_h", keys), "left")
    salted_rows = r.select(
        *[F.col(f"_r.{c}").alias(c) for c in rows.columns],
        F.when(F.col("_h._hot"), F.pmod(F.xxhash64(*[F.col(f"_r.{c}") for c in spread_by]), F.lit(buckets)))
        .otherwise(F.lit(0))
        .alias("_salt"),
    )
    k = per_key.alias("_p").join(hot.alias("_h"), _on("_p", "_h", keys), "left")
    copies = F.when(F.col("_h._hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_keys = k.select(*[F.col(f"_p.{c}").alias(c) for c in per_key.columns], F.explode(copies).alias("_salt"))
    joined = salted_rows.alias("_a").join(salted_keys.alias("_b"), _on("_a", "_b", keys, ["_salt"]), "inner")
    right_cols = [c for c in per_key.columns if c not in keys]
    return joined.select(*[F.col(f"_a.{c}") for c in rows.columns], *[F.col(f"_b.{c}") for c in right_cols])
