"""Keep-first deduplication and its audits.

"First" is input order: the earlier source file wins, then the earlier sheet
row.  The winner of each key is found with a grouped ``min`` over a struct
that starts with the ordering columns.  Unlike a window ranked per key, a
grouped minimum is combined map-side before the shuffle, so a key that holds
a large share of all rows reaches the reducer as one partial row per map
task instead of as one oversized window partition.  Where rows must meet
their key's winner, hot keys are salted.  Null key values group
together (null equals null), as the key uniqueness rule requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sedimento.functions import packed_texts, unpacked_texts
from sedimento.operators.clean import clean_keys, clean_rows
from sedimento.operators.joins import join_per_key
from sedimento.spec import TableSpec


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("workbook", "row_num"),
    payload: Sequence[str] | None = None,
    count_column: str | None = None,
) -> DataFrame:
    """One row per distinct key: the key, ``order`` and ``payload`` columns of its first row.

    With ``count_column`` the number of input rows of the key is added too,
    which lets one aggregation feed both the table and its uniqueness checks.
    """
    payload = [c for c in (payload or []) if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in list(order) + payload])).alias("_first")
    aggs = [first]
    if count_column:
        aggs.append(F.count(F.lit(1)).alias(count_column))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in list(order) + payload]
    if count_column:
        cols.append(F.col(count_column))
    return grouped.select(*cols)


def first_rows(rows: DataFrame, spec: TableSpec, columns: Sequence[str], count_column: str | None = None) -> DataFrame:
    """The first of ``rows`` for each cleaned key, with ``columns`` cleaned.

    Rows at the same place of a workbook are told apart by their cells as written, left to
    right, null first; ``columns`` should therefore be all that a row has.  Only the winners are cleaned.

    Whole rows are sorted and shuffled here, so the text cells of a row travel packed in one text, which
    takes about a third less shuffle than a column for each.  The keys come from the grouping, which leaves
    the rows of a task in key order: a write partitioned by the first key need not sort them again.
    """
    texts = [c for c in columns if rows.schema[c].dataType == StringType()]
    others = [c for c in columns if c not in texts]
    row = F.struct(*spec.order_columns, packed_texts(texts).alias("_texts"), *others).alias("_row")
    keyed = clean_keys(rows.select(*spec.keys, row), spec).groupBy(*spec.keys)
    firsts = keyed.agg(F.min("_row").alias("_row"), F.count(F.lit(1)).alias(count_column or "_n"))
    count = [count_column] if count_column else []
    keys = {k: f"_key{i}" for i, k in enumerate(spec.keys)}
    cells = firsts.select(*[F.col(k).alias(name) for k, name in keys.items()], "_row.*", *count).withColumn("_texts", unpacked_texts("_texts"))
    named = {c: F.col("_texts")[i].alias(c) for i, c in enumerate(texts)}
    cleaned = clean_rows(cells.select(*keys.values(), *spec.order_columns, *[named.get(c, c) for c in columns if c not in keys], *count), spec)
    return cleaned.select(*spec.order_columns, *[F.col(keys.get(c, c)).alias(c) for c in columns], *count)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct keys, null equal to null (partial aggregation before the shuffle)."""
    return df.select(*keys).distinct()


def discarded_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("workbook", "row_num")
) -> DataFrame:
    """Every row that is not the first of its key, with the first row's order columns.

    Identical copies of a row collapse into one group with a multiplicity;
    the winning group keeps one copy and lists the rest, every other group
    lists all of its copies.  Groups meet their key's winner in a join that
    salts hot keys (``joins.join_per_key``), so a key holding a large share
    of the rows is split over many tasks.
    """
    groups = df.groupBy(*keys, *order).agg(F.count(F.lit(1)).alias("_copies"))
    firsts = first_per_key(groups, keys, order, count_column="_groups")
    # The winners are read three times (total weight, hot keys, join): computed once and
    # kept in the shared checkpoint folder.
    winners = firsts.select(*keys, *[F.col(c).alias(f"kept_{c}") for c in order], "_groups").checkpoint()
    joined = join_per_key(groups, winners, keys, "_groups", order)
    is_winner = None
    for c in order:
        t = F.col(c) == F.col(f"kept_{c}")
        is_winner = t if is_winner is None else is_winner & t
    lost = F.when(is_winner, F.col("_copies") - 1).otherwise(F.col("_copies"))
    out = joined.select(
        *order, *keys, *[f"kept_{c}" for c in order], lost.alias("_lost")
    ).where(F.col("_lost") > 0)
    # Re-expand the multiplicity so that each discarded copy is one row.
    return out.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_lost")))).drop("_i", "_lost")


def duplicate_key_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("workbook", "row_num")
) -> DataFrame:
    """Keys held by two or more rows: how many rows, in how many files, and the winning row.

    Two partial-aggregated steps: per (key, file) then per key, so the
    distinct-file count needs no separate distinct aggregation.
    """
    file_col, *rest = order
    per_file = df.groupBy(*keys, file_col).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*[F.col(c) for c in rest])).alias("_r")
    )
    per_key = per_file.groupBy(*keys).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("workbooks"),
        F.min(F.struct(F.col(file_col), F.col("_r"))).alias("_w"),
    )
    return per_key.where(F.col("rows") >= 2).select(
        *keys,
        "rows",
        "workbooks",
        F.col(f"_w.{file_col}").alias(f"winner_{file_col}"),
        *[F.col(f"_w._r.{c}").alias(f"winner_{c}") for c in rest],
    )
