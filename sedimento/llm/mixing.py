"""Mixing sources to target weights by a temperature.

A source with the share ``p`` of all tokens gets a weight proportional to
``p ** exponent``: 1 keeps the shares, 0 makes all sources equal.  The exponent is
found by bisection, as the one that just meets a target entropy or a limit on how
often a document repeats.

Weights become passes over a source's blocks.  Each pass takes the blocks in an order of
its own; the last one ends where the source's token budget does.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedimento.llm.common import own_names, plain_names, stored
from sedimento.operators.joins import broadcast_if_small
from sedimento.sources.tables import read_table

BLOCKS = 64


def weights(tokens: Sequence[float], exponent: float) -> list[float]:
    """Normalised weights of sources with so many tokens."""
    most = max(tokens)
    powers = [(t / most) ** exponent for t in tokens]
    return [p / sum(powers) for p in powers]


def entropy(shares: Sequence[float]) -> float:
    return -sum(p * math.log(p) for p in shares if p > 0)


def repeats(tokens: Sequence[float], exponent: float, budget: float | None = None) -> list[float]:
    """Passes over each source: within ``budget`` tokens, or so that none has fewer than one."""
    raw = [w / t for w, t in zip(weights(tokens, exponent), tokens, strict=True)]
    return [r * (budget or 1 / min(raw)) for r in raw]


def _least_exponent(fits: Callable[[float], bool]) -> float:
    """The least exponent of 0 to 1 that fits, if greater ones fit too; 1 if none does."""
    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def exponent_for(tokens: Sequence[float], most_repeats: float | None = 2.0, target_entropy: float | None = None, budget: float | None = None) -> float:
    """The flattest mix that meets the repetition limit, or the one with ``target_entropy`` (in nats)."""
    if not tokens:
        return 1.0
    if target_entropy is not None:
        return _least_exponent(lambda e: entropy(weights(tokens, e)) <= target_entropy)
    return _least_exponent(lambda e: max(repeats(tokens, e, budget)) <= most_repeats * (1 + 1e-12))


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def mix(
    docs: DataFrame, source: str = "source", doc_id: str = "doc_id", text: str = "text",
    most_repeats: float | None = 2.0, target_entropy: float | None = None, budget: int | None = None, seed: int = 0,
) -> DataFrame:
    """``docs`` with one row for each pass that a document is in, and ``mix_pass, mix_place``.

    Sorted by both, a source's rows are its blocks in the order of training.  Tokens
    are counted as words.  Without a ``budget`` (in words) the sources that are
    repeated least have one whole pass, so that no document is left out.  The
    last pass of a source takes whole blocks, and of the block that crosses its
    budget a share of the documents.

    Null sources form one source, null texts have no words, and repeated rows go
    together.  A source without any word has one pass.
    """
    docs = docs.drop("mix_pass", "mix_place")
    block = F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(BLOCKS)).cast("int")
    sizes = docs.groupBy(F.col(source).alias("_source"), block.alias("_block")).agg(F.sum(word_count(text)).alias("_words"))
    sizes = stored(sizes, "block-sizes")
    totals = sizes.groupBy("_source").agg(F.sum("_words").alias("_all")).collect()  # one row per source
    counted = [r for r in totals if r["_all"]]
    tokens = [float(r["_all"]) for r in counted]
    passes = repeats(tokens, exponent_for(tokens, most_repeats, target_entropy, budget), budget) if tokens else []
    planned = [(r["_source"], p) for r, p in zip(counted, passes, strict=True)] + [(r["_source"], 1.0) for r in totals if not r["_all"]]
    kind = docs.schema[source].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame(planned, f"_of {kind}, _passes double")
    return _realised(docs, sizes, plan, source, block, F.xxhash64(F.lit(seed + 1), doc_id, text))


def _realised(docs: DataFrame, sizes: DataFrame, plan: DataFrame, source: str, block: Column, draw: Column) -> DataFrame:
    """Repeat each block in as many passes as the plan gives its source."""
    each = sizes.join(F.broadcast(plan), F.col("_source").eqNullSafe(F.col("_of")))
    last = F.greatest(F.ceil(F.round("_passes", 9)), F.lit(1)) - 1
    each = each.withColumn("mix_pass", F.explode(F.sequence(F.lit(0), last.cast("int"))))
    order = Window.partitionBy("_source", "mix_pass").orderBy(F.xxhash64("_source", "_block", "mix_pass"), "_block")
    whole = Window.partitionBy("_source", "mix_pass")
    before = F.sum("_words").over(order) - F.col("_words")
    room = F.round(F.col("_passes") - F.col("mix_pass"), 9) * F.sum("_words").over(whole) - before
    share = F.when(F.col("_passes") - F.col("mix_pass") > 1 - 1e-9, 1.0).when(F.col("_words") > 0, room / F.col("_words")).otherwise(1.0)
    schedule = each.select("_source", "_block", "mix_pass", F.row_number().over(order).alias("mix_place"), share.alias("_share"))
    schedule = broadcast_if_small(schedule.where("_share > 0"), 100_000)
    placed = docs.withColumn("_here", block).withColumn("_draw", F.pmod(draw, F.lit(1 << 30)) / float(1 << 30))
    met = F.col(source).eqNullSafe(F.col("_source")) & (F.col("_here") == F.col("_block"))
    joined = placed.join(schedule, met).where(F.col("_draw") < F.col("_share"))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], "mix_pass", "mix_place")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document once for each pass over its source, with its place in the mix."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "source", "mix_pass", "mix_place", word_count("text").alias("n_words"))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The mixed rows of ``docs``, with all their columns unchanged, whatever their names."""
    plain, names = plain_names(docs)
    return own_names(mix(plain, names["source"], names["doc_id"], names["text"]), names)
