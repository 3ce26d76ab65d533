"""Packing of documents into training sequences of a fixed length.

Only the histogram of piece lengths reaches the driver, one count per length.  There,
patterns of two or three lengths that fill a sequence exactly are fitted to the
histogram by non-negative least squares, rounded, and repeated as far as pieces last;
best fit, decreasing by length, packs what is left.  The plan says which
sequence and offset the n-th piece of each length gets, so that placing the
pieces is a numbering and one small join.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, release_memory, slices, stored
from sedimento.llm.tokens import encoder, vocabulary
from sedimento.sources.tables import read_table

LENGTH = 2048
_BUCKETS = 256

Pattern = tuple[tuple[int, ...], int]  # lengths in a sequence, and how many such sequences


def exact_patterns(length: int) -> np.ndarray:
    """All patterns ``a >= b >= c``, with ``c`` perhaps 0, that sum to ``length`` and have two lengths at least."""
    a, b = np.meshgrid(np.arange(1, length), np.arange(1, length), indexing="ij")
    c = length - a - b
    return np.stack([x[(a >= b) & (b >= c) & (c >= 0)] for x in (a, b, c)], axis=1)


def fitted(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to ``histogram`` in the least-squares sense.

    Multiplicative updates keep counts non-negative and never raise the error.
    """
    target = histogram.astype(float)
    target[0] = 0
    size = len(target)
    real = patterns > 0
    pull = (target[patterns] * real).sum(axis=1)
    repeats = pull / max(1, len(patterns))
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), minlength=size)
        repeats *= pull / np.maximum((made[patterns] * real).sum(axis=1), 1e-12)
    return repeats


def packing_plan(histogram: np.ndarray) -> list[Pattern]:
    """Patterns that hold ``histogram[n]`` pieces of every length ``n`` up to ``len(histogram) - 1``."""
    length, left = len(histogram) - 1, histogram.copy()
    plan: list[Pattern] = [((length,), int(left[length]))] if left[length] else []
    left[length] = 0
    patterns = exact_patterns(length)
    patterns = patterns[((left[patterns] > 0) | (patterns == 0)).all(axis=1)]
    repeats = fitted(patterns, left)
    for k in np.argsort(-repeats, kind="stable"):
        lengths = [int(n) for n in patterns[k] if n]
        times = min(int(left[n]) // lengths.count(n) for n in lengths)
        if times:
            plan.append((tuple(lengths), times))
            for n in lengths:
                left[n] -= times
    return plan + best_fit(left)


def best_fit(histogram: np.ndarray) -> list[Pattern]:
    """Best fit by decreasing length, for all pieces of a length at once."""
    length = len(histogram) - 1
    open_: list[list[Pattern]] = [[] for _ in range(length + 1)]  # by free room
    for n in range(length, 0, -1):
        count = int(histogram[n])
        room = n
        while count:
            while room <= length and not open_[room]:
                room += 1
            if room > length:
                each = min(length // n, count)
                open_[length - each * n].append(((n,) * each, count // each))
                count %= each
                room = n
                continue
            lengths, times = open_[room].pop()
            each = min(room // n, count)
            used = min(times, count // each)
            if times > used:
                open_[room].append((lengths, times - used))
            open_[room - each * n].append((lengths + (n,) * each, used))
            count -= used * each
            room = n
    return [pattern for patterns in open_ for pattern in patterns]


def pieces(
    docs: DataFrame, content: str, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, frugal: bool = False
) -> DataFrame:
    """Token pieces of each row: ``doc_id, piece, start, length, ids_crc32``.

    A document is its token ids and a closing id 0.  One longer than ``length`` is cut, its first piece being the short one.
    ``frugal`` tasks take less memory and leave none of it in use, but need more time.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(content, frugal)
        release_memory()  # reading a vocabulary takes more than keeping it
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                row, rest = [], []
                for i, found in enumerate(part.column("text").to_pylist()):
                    ids = tokens.encode(found or "") + bytes(4)
                    n = len(ids) // 4
                    cuts = [0, *range((n - 1) % length + 1, n + 1, length)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        row.append(i)
                        rest.append((k, a, b - a, crc32(ids[4 * a : 4 * b])))
                columns = [pa.array([r[c] for r in rest], t) for c, t in enumerate((pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row, pa.int64())), *columns], names)

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_arrow(narrow, task, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def packed(cut: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``pieces``, which must be stored.

    No sequence holds more than ``length`` tokens, and its pieces lie without gaps from 0.
    """
    spark = cut.sparkSession
    histogram = np.zeros(length + 1, np.int64)
    for n, count in cut.groupBy("length").count().collect():  # one row per length
        histogram[n] = count
    slots, before, used = {}, 0, np.zeros(length + 1, np.int64)
    for lengths, times in packing_plan(histogram):
        offset = 0
        for n in lengths:
            slots.setdefault(n, []).append((int(used[n]), int(used[n]) + times, before, offset))
            used[n] += times
            offset += n
        before += times
    slot = "array<struct<low: bigint, high: bigint, first: bigint, offset: bigint>>"
    slots = F.broadcast(spark.createDataFrame(list(slots.items()), f"length bigint, slots {slot}"))

    # Number the pieces of each length; buckets keep a frequent length out of a single task.
    bucketed = cut.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_BUCKETS)))
    sizes = bucketed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")
    sizes = F.broadcast(sizes.select("length", "_bucket", earlier.alias("_before")))  # at most length * _BUCKETS rows
    place = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")) - 1
    numbered = bucketed.withColumn("_place", place).join(sizes, ["length", "_bucket"]).withColumn("_place", F.col("_place") + F.col("_before"))
    mine = F.filter("slots", lambda s: (s["low"] <= F.col("_place")) & (F.col("_place") < s["high"]))[0]
    return numbered.join(slots, "length").withColumn("_slot", mine).select(
        *cut.columns, (F.col("_slot.first") + F.col("_place") - F.col("_slot.low")).alias("sequence_id"), F.col("_slot.offset").alias("offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, frugal: bool = False) -> DataFrame:
    """Token pieces of all rows of ``docs``, each with its sequence and its offset there.

    ``tokenizer`` is the path of a ``tokenizers`` file (default: see ``tokens.vocabulary``).
    Null and empty texts are their closing token.  Rows without an id and repeated rows are packed
    like others.  Only ``doc_id`` and ``text`` are read.  For ``frugal`` see ``pieces``.
    """
    return packed(stored(pieces(docs, vocabulary(tokenizer), length=length, frugal=frugal), "pieces"), length)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
