"""Reports on published rows: results against targets, and weighted means by area."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attained_targets(rows: DataFrame, year: str, groups: Sequence[str], result: str, targets: Mapping[int, str]) -> DataFrame:
    """Each result of a year that can have a target, with the target last published for that year.

    ``targets`` maps a year to the column that holds its target.  Rows are unique by ``year`` and ``groups``.  Of the
    rows of a group that name a target for a year, the latest one up to that year counts.  Returns
    ``year, groups, result, target, target_year, gap, met``, the last four null without a target.

    Every row sends its result and its targets to the years they are for, where one
    grouped maximum finds the latest: no join of rows with earlier rows, and no window over a group.
    """
    none = F.lit(None)
    entry = lambda y, value, own: F.struct(
        F.lit(y).cast("bigint").alias("for_year"),
        F.when(value.isNotNull(), F.struct(F.col(year).alias("target_year"), value.alias("target"))).alias("latest"),
        (own if own is not None else none.cast("double")).alias("result"),
    )
    named = [
        F.when(F.col(c).isNotNull() & (F.col(year) <= y), entry(y, F.col(c), None)) for y, c in targets.items()
    ]
    own = F.when(F.col(year).between(min(targets), max(targets)) & F.col(result).isNotNull(), F.struct(
        F.col(year).alias("for_year"), none.cast("struct<target_year: bigint, target: double>").alias("latest"), F.col(result).alias("result")
    ))
    known = [F.col(c).isNotNull() for c in (year, *groups)]
    entries = rows.where(F.array_min(F.array(*known))).select(*groups, F.explode(F.array_compact(F.array(own, *named))).alias("e"))
    met = entries.groupBy("e.for_year", *groups).agg(F.max("e.latest").alias("latest"), F.max("e.result").alias("result"))
    gap = F.col("result") - F.col("latest.target")
    return met.where(F.col("result").isNotNull()).select(
        F.col("for_year").alias(year), *groups, "result", "latest.target", "latest.target_year",
        gap.alias("gap"), (F.col("result") >= F.col("latest.target")).alias("met"),
    )


def weighted_by_level(rows: DataFrame, groups: Sequence[str], levels: Mapping[str, Column], value: Column, weight: Column) -> DataFrame:
    """Rows, weights and the weighted mean of ``value`` for each area of every level: ``groups, level, area_id, rows, weight, mean``.

    ``levels`` maps a level's name to the id of a row's area there; a row without one is left out of that level alone.
    A row counts towards the mean with a value and a weight above 0.  One aggregation over the finest areas feeds all levels.
    """
    counts = value.isNotNull() & (weight > 0)
    areas = {f"_area{i}": area for i, area in enumerate(levels.values())}
    finest = rows.withColumns(areas).groupBy(*groups, *areas).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.when(counts, weight)), F.lit(0.0)).alias("weight"),
        F.sum(F.when(counts, weight * value)).alias("total"),
    )
    at = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.col(a).alias("area_id")) for level, a in zip(levels, areas, strict=True)]))
    summed = finest.select(*groups, at.alias("at"), "rows", "weight", "total").where("at.area_id is not null").groupBy(*groups, "at.level", "at.area_id")
    return summed.agg(
        F.sum("rows").alias("rows"), F.sum("weight").alias("weight"), F.try_divide(F.sum("total"), F.sum("weight")).alias("mean")
    )
