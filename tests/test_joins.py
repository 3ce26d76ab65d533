"""The hot-key salted join returns exactly what a plain null-safe key join returns."""

from pyspark.sql import functions as F

from sedimento.operators.joins import broadcast_if_small, join_per_key


def test_salted_join_equals_plain_join(spark):
    rows = spark.createDataFrame(
        [("hot", i) for i in range(2000)] + [(None, i) for i in range(300)] + [(f"k{i}", i) for i in range(500)],
        "k string, i bigint",
    ).repartition(7)
    per_key = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("i").alias("top"))
    got = join_per_key(rows, per_key, ["k"], "n", ["i"], buckets=5, hot_fraction=0.01)
    a, b = rows.alias("a"), per_key.alias("b")
    plain = a.join(b, F.col("a.k").eqNullSafe(F.col("b.k"))).select("a.k", "a.i", "b.n", "b.top")
    assert got.columns == ["k", "i", "n", "top"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_broadcast_only_after_the_size_check(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "ResolvedHint" in broadcast_if_small(small, 10)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in broadcast_if_small(big, 10)._jdf.queryExecution().analyzed().toString()
