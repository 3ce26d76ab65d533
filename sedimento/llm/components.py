"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, stored


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by a star around the least node of every component among them."""
    for batch in batches:
        parent: dict = {}

        def root(x):
            top = x
            while parent.setdefault(top, top) != top:
                top = parent[top]
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        stars = [(x, top) for x in list(parent) if (top := root(x)) != x]
        columns = [pa.array([s[i] for s in stars], batch.schema.field(i).type) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, ["node", "least"])


def components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``node, least``: for each linked node the least node of its component (which has no row itself).

    ``links`` has two columns of one comparable type.  Every round is stored, so
    that a lost executor costs no more than the round.
    """
    a, b = links.columns
    kind = links.schema[a].dataType.simpleString()
    stars = map_arrow(links.where(F.col(a) != F.col(b)), _contracted, f"node {kind}, least {kind}")
    stars = stored(stars.distinct(), "links")
    before = None
    for _ in range(most_rounds):
        # Large star: link each node's greater neighbours to the least node around it.
        both = stars.unionByName(stars.select(F.col("least").alias("node"), F.col("node").alias("least")))
        least = both.groupBy("node").agg(F.least(F.min("least"), F.col("node")).alias("top"))
        large = (
            both.join(least, "node").where(F.col("least") > F.col("node"))
            .select(F.col("least").alias("node"), F.col("top").alias("least")).distinct()
        )
        # Small star: link each node and its lesser neighbours to the least of them.
        least = large.groupBy("node").agg(F.min("least").alias("top"))
        small = (
            large.join(least, "node")
            .select(F.explode(F.array("node", "least")).alias("node"), F.col("top").alias("least"))
            .where(F.col("node") != F.col("least")).distinct()
        )
        stars = stored(small, "links")
        now = stars.agg(F.count("*"), F.count_distinct("node"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if now == before and now[0] == now[1]:
            return stars
        before = now
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")
