"""Document quality scores learned from preference pairs (Bradley-Terry).

A labelled good document is preferred to a labelled bad one.  The chance of a preference
is the logistic function of the difference of two scores, so the model is fitted by logistic loss on
differences of text features.  A quantile of the fitted scores, at the share of
bad documents, becomes the threshold.

Every labelled document counts.  Their features and the pairs stay on the executors; each step of the
fit brings one small sum of each task to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, slices, stored
from sedimento.llm.quality_rules import count_batch
from sedimento.llm.words import text_bytes
from sedimento.operators.joins import broadcast_if_small
from sedimento.sources.tables import read_table

PAIRS = 200_000  # the least number of pairs: few documents meet several others each
MOST_BROADCAST = 5_000_000  # labels that every executor gets whole, about 100 MB; more are joined by a shuffle
THRESHOLD = 0.3  # the score at the threshold
FEATURES = (
    "log_words", "word_length", "symbols", "shouts", "repeats", "duplicate_lines", "upper", "digits",
    "punctuation", "spaces", "sentence_ends", "same_next_word", "no_words",
)


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; null counts as empty."""
    counts = count_batch(texts)
    data, offsets = text_bytes(texts)

    def share(characters: bytes) -> np.ndarray:
        member = np.zeros(256, bool)
        member[list(characters)] = True
        return np.diff(np.concatenate([[0], np.cumsum(member[data])])[offsets]) / np.maximum(np.diff(offsets), 1)

    words = np.maximum(counts["n_words"], 1)
    return np.stack([
        np.log1p(counts["n_words"]) / 5,
        np.minimum(counts["word_chars"] / words, 30) / 10,
        np.minimum(counts["n_symbols"] / words, 1),
        counts["n_shouts"] / words,
        counts["n_repeat_words"] / words,
        counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
        share(bytes(range(65, 91))),
        share(b"0123456789") * 5,
        share(b",;:'\"()-") * 5,
        share(b" \t\n\v\f\r"),
        share(b".?") * 10,
        counts["n_same_next"] / words,
        counts["n_words"] == 0,
    ], axis=1).astype(float)


@dataclass
class Model:
    """Weights of the features, and the score at the threshold."""

    weights: np.ndarray
    cut: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Scores of 0 to 1, which are ``THRESHOLD`` at the cut."""
        odds = np.clip(rows @ self.weights - self.cut, -30, 30) + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-odds))


def numbered(rows: DataFrame, buckets: int = 256) -> DataFrame:
    """``rows`` (``quality, features``) with a gapless ``place`` from 0 within each quality, in an order by hash."""
    hashed = rows.withColumn("_hash", F.xxhash64("features")).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    sizes = hashed.groupBy("quality", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("quality").orderBy("_bucket")) - F.col("_n")
    within = F.row_number().over(Window.partitionBy("quality", "_bucket").orderBy("_hash", "features")) - 1
    placed = hashed.withColumn("_within", within).join(F.broadcast(sizes.withColumn("_before", before)), ["quality", "_bucket"])
    return placed.select("quality", "features", (F.col("_before") + F.col("_within")).alias("place"))


def preferences(rows: DataFrame, good: int, bad: int, pairs: int = PAIRS) -> DataFrame:
    """Feature differences of at least ``pairs`` pairs of a good and a bad document, in which every document occurs.

    Each document of the more frequent kind meets the same number of the others, who take turns.
    """
    many, few = (1, 0) if good >= bad else (0, 1)
    times = -(-pairs // max(good, bad))
    placed = stored(numbered(rows), "labelled-places")
    turn = F.explode(F.transform(F.sequence(F.col("place") * times, F.col("place") * times + times - 1), lambda n: n % min(good, bad)))
    left = placed.where(F.col("quality") == many).select(F.col("features").alias("a"), turn.alias("place"))
    right = placed.where(F.col("quality") == few).select(F.col("features").alias("b"), "place")
    better, worse = ("a", "b") if many else ("b", "a")
    return left.join(right, "place").select(F.zip_with(better, worse, lambda x, y: x - y).alias("difference"))


def fit(differences: DataFrame, ridge: float = 1e-4, steps: int = 25) -> np.ndarray:
    """Weights by Newton's method on the stored ``preferences``."""
    size = len(FEATURES)
    weights = np.zeros(size)
    for _ in range(steps):

        def task(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + size + size * size)
            for batch in batches:
                rows = batch.column(0).flatten().to_numpy().reshape(-1, size)
                chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
                curve = (rows * (chance * (1 - chance))[:, None]).T @ rows
                total += np.concatenate([[len(rows)], rows.T @ (chance - 1), curve.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])

        total = np.sum([r.sums for r in map_arrow(differences, task, "sums array<double>").collect()], axis=0)
        slope = total[1 : 1 + size] / total[0] + ridge * weights
        change = np.linalg.solve(total[1 + size :].reshape(size, size) / total[0] + ridge * np.eye(size), slope)
        weights = weights - change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on all documents that ``labels`` (``doc_id, quality``) marks 1 or 0.

    Labels and ids that are null are not used.  If only one kind is labelled, every document scores alike.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    texts = docs.select("doc_id", "text").join(broadcast_if_small(labels, MOST_BROADCAST), "doc_id").select("quality", "text")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = pa.array(features(part.column("text")).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("quality").cast(pa.int32()), found], ["quality", "features"])

    rows = stored(map_arrow(texts, task, "quality int, features array<double>"), "labelled-features")
    counts = {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return Model(np.zeros(len(FEATURES)), -1.0 if good else 1.0)
    weights = fit(stored(preferences(rows, good, bad), "preferences"))
    score = sum(F.col("features")[i] * float(w) for i, w in enumerate(weights))
    ranks = [(bad - 0.5) / (good + bad), (bad + 0.5) / (good + bad)]  # the last score below the threshold, the first above
    return Model(weights, sum(rows.agg(F.percentile_approx(score, ranks, 1_000_000)).first()[0]) / 2)


def scored(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` with a ``score`` (0 to 1) in place of the text.  Null texts score like empty ones."""
    docs = docs.drop("score")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                score = pa.array(model.scores(features(part.column(text))))
                kept = [n for n in part.schema.names if n != text]
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in kept], score], [*kept, "score"])

    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != text]
    return map_arrow(docs, task, ", ".join([*fields, "score double"]))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = learn(docs, labels.where(~held_out()))
    found = scored(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
