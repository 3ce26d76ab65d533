"""Consolidating files whose columns differ: names trimmed, types reconciled, rows stacked by name.

These steps serve inputs that arrive as separate DataFrames (for example one
per yearly file) rather than as one decoded table.  Rows keep their file
order through ``_file_ord``, which the keep-first deduplication can use as
its first ordering column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


class NameConflictError(ValueError):
    """Column names of one input clash after trimming or differ only by case."""


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip outer whitespace from column names; case and inner spaces stay.

    Raises when two names become equal, or equal but for case (Spark
    resolves names case-insensitively by default).
    """
    names = [c.strip() for c in df.columns]
    folded = [n.lower() for n in names]
    if len(set(folded)) != len(folded):
        raise NameConflictError(f"column names clash after trimming: {names}")
    return df.toDF(*names)


def stringify_mixed(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast to text every column that ``profile`` (from ``mixed_type_profile``) flags as mixed."""
    flagged = {r["column_name"] for r in profile.where("mixed").select("column_name").collect()}
    return df.withColumns({c: F.col(f"`{c}`").cast("string") for c in df.columns if c in flagged})


def union_by_name(dfs: Sequence[DataFrame], order_column: str = "_file_ord") -> DataFrame:
    """Stack inputs by column name, absent columns as null, duplicates kept.

    A column whose type differs between inputs is cast to text in all of
    them first (Spark would otherwise widen text to a number and fail on
    values such as ``-`` at run time).  ``order_column`` numbers the inputs in
    the given order.
    """
    trimmed = [trim_column_names(d) for d in dfs]
    types: dict[str, set[str]] = {}
    for df in trimmed:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    conflicting = {name for name, ts in types.items() if len(ts) > 1}
    out = None
    for i, df in enumerate(trimmed):
        df = df.withColumns({c: F.col(f"`{c}`").cast(StringType()) for c in df.columns if c in conflicting})
        df = df.withColumn(order_column, F.lit(i))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
