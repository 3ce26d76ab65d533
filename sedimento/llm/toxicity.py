"""Toxicity scores by a factorization machine over hashed terms.

A document is the set of its terms: its words, and the beginnings of its words, so that forms of
a word that no label has shown still count.  The log-odds of toxicity are a sum of a weight for each term and of
the product of two short vectors for each pair of terms.  So a pair can tell what its
terms alone don't, such as an insult beside the mention of a group.

Terms are 64-bit hashes.  Only those that the labels tell apart best have weights; all others are neutral, which keeps
long documents comparable with short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, slices, stored
from sedimento.llm.words import byte_hashes, words_of
from sedimento.sources.tables import read_table

MOST_LABELLED = 20_000  # labelled documents that a model is fitted on
TERMS = 2048  # terms with a weight
LEAST_SEEN = 4  # labelled documents that have such a term
SURPRISE = 4.0  # standard errors between the toxic share of its documents and that of all
FACTORS = 8
THRESHOLD = 0.3  # the score at the threshold
PREFIXES = (4, 5, 6, 7, 8)  # bytes of the beginnings of words
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit hash of every term of the texts, with repeats; null counts as empty."""
    words = words_of(texts, lower=True, separators=_SEPARATORS)
    rows, found = [words.row], [words.hash]
    for size in PREFIXES:
        long = words.end - words.start > size
        start = words.start[long]
        rows.append(words.row[long])
        found.append(~byte_hashes(words.data, start, start + size))
    return np.concatenate(rows), np.concatenate(found)


class Terms:
    """Numbers the terms that have a weight."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes)
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self.hashes >> np.uint64(48)] = True

    def within(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of each such term that a text has, once for each text."""
        row, found = terms(texts)
        maybe = self._maybe[found >> np.uint64(48)]
        row, found = row[maybe], found[maybe]
        at = np.minimum(np.searchsorted(self.hashes, found), max(0, len(self.hashes) - 1))
        known = self.hashes[at] == found if len(self.hashes) else np.zeros(len(found), bool)
        both = np.unique(row[known] * max(1, len(self.hashes)) + at[known])
        return np.divmod(both, max(1, len(self.hashes)))


@dataclass
class Model:
    """A bias, a weight and a vector for each term, and the log-odds at the threshold."""

    terms: Terms
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    cut: float = 0.0

    def odds(self, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        """Log-odds of ``rows`` documents from the terms that they have."""
        out = self.bias + np.bincount(row, self.weights[term], minlength=rows)
        for vector in self.vectors.T:
            # The products of all pairs are half the square of the sum without the squares.
            one = vector[term]
            out += (np.bincount(row, one, minlength=rows) ** 2 - np.bincount(row, one**2, minlength=rows)) / 2
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores of 0 to 1, which are ``THRESHOLD`` at the cut."""
        odds = self.odds(*self.terms.within(texts), len(texts)) - self.cut
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30) - np.log(THRESHOLD / (1 - THRESHOLD))))


def fit(known: Terms, row: np.ndarray, term: np.ndarray, toxic: np.ndarray, rounds: int = 30, batch: int = 256) -> Model:
    """Fit by logistic loss (Adam) on four fifths of the documents; the last fifth sets the cut.

    Without both kinds of documents every one scores alike.
    """
    draw = np.random.default_rng(11)
    rows, size = len(toxic), len(known.hashes)
    model = Model(known, 0.0, np.zeros(size), draw.normal(0, 0.02, (size, FACTORS)))
    if toxic.all() or not toxic.any():
        model.vectors[:], model.cut = 0, (-1.0 if rows and toxic.all() else 1.0)
        return model
    has = np.zeros((rows, size), np.int8)  # MOST_LABELLED * TERMS bytes at most
    has[row, term] = 1
    order = draw.permutation(rows)
    learnt = order[rows // 5 :]
    model.bias = float(np.log(toxic.mean() / (1 - toxic.mean())))
    values = [np.array([model.bias]), model.weights, model.vectors]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(rounds):
        for some in np.array_split(draw.permutation(learnt), max(1, len(learnt) // batch)):
            x = has[some].astype(float)
            summed = x @ model.vectors
            odds = values[0] + x @ model.weights + (summed**2 - x @ model.vectors**2).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic[some]) / len(some)
            slopes = [
                np.array([error.sum()]),
                x.T @ error + 1e-4 * model.weights,
                x.T @ (error[:, None] * summed) - (x.T @ error)[:, None] * model.vectors + 1e-3 * model.vectors,
            ]
            step += 1
            for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model.bias = float(values[0][0])
    odds = model.odds(row, term, rows)
    model.cut = best_cut(odds[order[: rows // 5]], toxic[order[: rows // 5]])
    return model


def best_cut(odds: np.ndarray, toxic: np.ndarray) -> float:
    """The log-odds that part toxic documents from others with the fewest errors; 0 if one kind is missing."""
    if not len(odds) or toxic.all() or not toxic.any():
        return 0.0
    order = np.argsort(odds)
    sorted_ = np.concatenate([[-np.inf], odds[order], [np.inf]])
    wrong = np.concatenate([[0], np.cumsum(toxic[order])]) + np.concatenate([np.cumsum(~toxic[order][::-1])[::-1], [0]])
    places = np.flatnonzero(wrong == wrong.min())
    low, high = sorted_[places[0]], sorted_[places[-1] + 1]
    # Clean documents lie close together, toxic ones don't: stay nearer to the clean ones.
    return float((2 * max(low, -30) + min(high, 30)) / 3)


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """Fit on the documents that ``labels`` (``doc_id, toxic``) marks 1 or 0, ``most`` of them at most.

    Which ones is decided by a hash of the id.  Null labels and ids, and documents without a label, are not used; a
    document with several labels counts once for each.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, found = terms(part.column("text"))
                toxic = part.column("toxic").to_numpy(zero_copy_only=False)
                each, at = np.unique(found, return_inverse=True)
                row, at = np.divmod(np.unique(row * max(1, len(each)) + at), max(1, len(each)))
                n, bad = np.bincount(at, minlength=len(each)), np.bincount(at, toxic[row], minlength=len(each))
                columns = [each.view(np.int64), n.astype(np.int64), bad.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "n", "bad"])

    total = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    share = total["bad"] / max(1, total["n"])
    found = map_arrow(texts, counted, "term bigint, n bigint, bad bigint").groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    surprise = F.abs(F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
    telling = (F.col("n") >= LEAST_SEEN) & (surprise >= SURPRISE)
    best = found.where(telling).orderBy(surprise.desc(), "term").limit(TERMS).select("term").toPandas()
    known = Terms(best["term"].to_numpy(np.int64).view(np.uint64))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, term = known.within(part.column("text"))
                cuts = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32())
                has = pa.ListArray.from_arrays(cuts, pa.array(term, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("toxic"), has], ["toxic", "terms"])

    rows = map_arrow(texts, listed, "toxic int, terms array<int>").toArrow()
    has = rows.column("terms").combine_chunks()
    row = np.repeat(np.arange(len(rows)), has.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    return fit(known, row, has.flatten().to_numpy(zero_copy_only=False), rows.column("toxic").to_numpy() == 1)


def toxicity(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` (0 to 1, higher: more likely toxic) for each row of ``docs``.

    Null and empty texts have no terms and score alike.  Texts of any length are read whole, repeated
    rows score alike, null ids stay null, and an empty table gives an empty result.  Only the two named columns are read.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(part.column("text")))], ["doc_id", "score"])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_arrow(narrow, task, f"doc_id {kind}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "utf-8")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    found = toxicity(docs, learn(docs, labels.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
