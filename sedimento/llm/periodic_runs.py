"""Word sequences that repeat with a fixed period, and texts without the repeats.

A run is a stretch of consecutive words in which words one period apart are equal, as long
as its neighbours allow.  Boilerplate that a template has printed again and again shows up as
a few long runs.

Runs are found at several scales.  Each scale looks at sequences of ``size`` words and
keeps those whose hash is least in some window of neighbours.  Within a run the same sequence
comes back after one period and not before, and so does the choice: two equal neighbours among
the chosen are a period apart.  They are the seed of a run, which is then extended word by
word.  Periods too short for this are found by comparing all words at that distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, slices
from sedimento.llm.words import mixed, words_of

LEAST_WORDS = 24
LEAST_REPEATS = 3
DIRECT = 8  # longest period found by direct comparison
_NONE = np.uint64(2**64 - 1)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def scales(longest: int) -> Iterator[tuple[int, int]]:
    """Ranges of periods, from the least that is not compared directly to ``longest``."""
    low = DIRECT + 1
    while low <= longest:
        yield low, low * 3 // 2
        low = low * 3 // 2 + 1


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``size`` consecutive values."""
    n = len(values) - size + 1
    if size < 16:
        out, width = values, 1
        while width < size:
            step = min(width, size - width)
            out, width = best(out[:-step], out[step:]), width + step
        return out
    # Blocks of ``size``: each window is the end of one block and the beginning of the next.
    blocks = np.concatenate([values, np.repeat(values[-1:], -len(values) % size)]).reshape(-1, size)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[size - 1 : size - 1 + n])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes."""
    out = (left * np.uint64(0x9FB21C651E98DF25)) ^ right
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _seeds(words: np.ndarray, row: np.ndarray, low: int, high: int, doubled: list[np.ndarray]) -> np.ndarray:
    """``period, place`` of equal neighbours among the chosen sequences of ``high`` words, by period and place.

    ``doubled`` has the hashes of sequences of 1, 2, 4, ... words, and is continued as needed.
    """
    power = high.bit_length() - 1
    while len(doubled) <= power:
        half = 1 << (len(doubled) - 1)
        doubled.append(_joined(doubled[-1][:-half], doubled[-1][half:]))
    rest = high - (1 << power)
    key = mixed(_joined(doubled[power][: len(words) - high + 1], doubled[power][rest:]))
    key[row[: len(key)] != row[high - 1 :]] = _NONE
    window = 2 * low - high + 1  # it and the one a period later lie in a run of three periods
    if len(key) < window:
        return np.zeros((0, 2), np.int64)
    least = _sliding(key, window, np.minimum)
    around = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
    chosen = np.flatnonzero((_sliding(around, window, np.maximum) == key) & (key != _NONE))
    chosen = chosen[np.argsort(key[chosen], kind="stable")]
    one, two = chosen[:-1], chosen[1:]
    apart = two - one
    found = (key[one] == key[two]) & (row[one] == row[two]) & (apart >= low) & (apart <= high)
    found = np.stack([apart[found], one[found]], axis=1)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def _agreeing(one: np.ndarray, two: np.ndarray) -> int:
    """How many values are equal before the first that differ."""
    at, step, n = 0, 64, min(len(one), len(two))
    while at < n:
        differ = one[at : min(at + step, n)] != two[at : min(at + step, n)]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + len(differ), step * 4
    return n


def find_runs(words: np.ndarray, row: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """``start, end, period`` of all runs of ``least_words`` words and ``least_repeats`` (3 or more) periods at least.

    ``words`` are hashes, and ``row`` (ascending) says which of them belong together.  Runs come in
    order of start and period, with their smallest period.
    """
    found: list[tuple[int, int, int]] = []
    for period in range(1, min(DIRECT, len(words) - 1) + 1):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = (words[period:] == words[:-period]) & (row[period:] == row[:-period])
        edges = np.flatnonzero(np.diff(same))
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= max(least_words, least_repeats * period)
        found += [(s, e, period) for s, e in zip(start[long].tolist(), end[long].tolist(), strict=True)]

    first = np.flatnonzero(np.diff(row, prepend=-1))
    size = np.diff(np.append(first, len(row)))
    place, doubled = np.arange(len(words)), [words]
    for low, high in scales(int(size.max(initial=0)) // least_repeats):
        fits = size >= least_repeats * low
        if np.count_nonzero(fits) < len(size):  # go on with the rows that are long enough
            keep = np.repeat(fits, size)
            words, row, place, size = words[keep], row[keep], place[keep], size[fits]
            first, doubled = np.cumsum(size) - size, [words]
        before = (0, -1, -1)  # period, first and last place that the latest run covers
        for period, at in _seeds(words, row, low, high, doubled).tolist():
            if before[0] == period and before[1] <= at < before[2]:
                continue
            k = np.searchsorted(first, at, side="right") - 1
            a, b = int(first[k]), int(first[k] + size[k])
            start = at - _agreeing(words[a:at][::-1], words[a + period : at + period][::-1])
            end = at + period + _agreeing(words[at : b - period], words[at + period : b])
            before = (period, start, end - period)
            if end - start >= max(least_words, least_repeats * period):
                found.append((int(place[start]), int(place[start]) + end - start, period))
    # A run shows at multiples of its period too, over the same words.
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in found:
        smallest[start, end] = min(period, smallest.get((start, end), period))
    return np.array(sorted((s, p, e) for (s, e), p in smallest.items()), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _examined(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """For each text its runs, and its words but for the repeats of runs."""
    words = words_of(texts)
    runs = find_runs(words.hash, words.row)
    first = words.first()
    of_row = np.searchsorted(runs[:, 0], first)
    data = words.data.tobytes()
    collapsed = []
    for i in range(len(texts)):
        kept = data[words.offsets[i] : words.offsets[i + 1]].split()
        if of_row[i] < of_row[i + 1]:
            stays = np.ones(len(kept), bool)
            for start, end, period in (runs[of_row[i] : of_row[i + 1]] - [first[i], first[i], 0]).tolist():
                stays[start + period : end] = False
            kept = [kept[k] for k in np.flatnonzero(stays)]
        collapsed.append(b" ".join(kept))
    start = runs[:, 0] - first[words.row[runs[:, 0]]] if len(runs) else runs[:, 0]
    found = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, runs[:, 1] - runs[:, 0], runs[:, 2])], fields=list(_RUN))
    return pa.ListArray.from_arrays(pa.array(of_row, pa.int32()), found), pa.array(collapsed, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs``.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and ``period`` in words, by
    start and period.  Runs have ``LEAST_WORDS`` words and ``LEAST_REPEATS`` periods at least.  ``collapsed`` are
    the words of the text, joined by single spaces, without those that a run contains after its first period.

    Null and empty texts, and texts without words, have no runs and an empty ``collapsed``.  Texts of
    any length are examined whole.  Repeated rows give equal rows, null ids stay null, and an empty table gives
    an empty result.  Only the two named columns are read.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_examined(part.column("text"))], ["doc_id", "runs", "collapsed"])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_arrow(narrow, task, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """One row for each row of ``periodic_runs``: its most repeated run, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest ``length / period``; of equal ones it is the first, then that of the
    smallest period.  ``exponent_milli`` is that quotient in thousandths, rounded down.
    """
    longer = "r.length * best.period > best.length * r.period"
    best = F.expr(f"aggregate(slice(runs, 2, size(runs)), get(runs, 0), (best, r) -> if({longer}, r, best))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
