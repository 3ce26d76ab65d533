"""Removal of word passages that also stand earlier in the corpus.

A window is ``size`` consecutive words of one document.  A window that also
starts earlier (in a document with a smaller id, or before in its own) is a
repeat, and every word under a repeat goes.

Each window has an anchor: the least hash of the 4-word runs in it.  Equal windows have
equal anchors, and neighbouring windows mostly share one, so windows travel to the
task of their anchor in blocks, as eight bytes each.  Before that, each task drops
the windows that it has itself seen earlier.  A passage that stands in a third of all
documents therefore reaches its anchor's task once per block of text read, not once
per document.  The windows at its edges differ from text to text but share an anchor:
a crowded anchor, known from a sample, is split by the windows' hashes over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, row_key, slices, whole_groups
from sedimento.llm.words import mixed, windows, within_row, words_of
from sedimento.sources.tables import read_table

GRAM = 4
CROWDED = 1 << 22  # windows of an anchor that one task compares
SAMPLE = 64  # one in so many documents is read to find crowded anchors
_LAST = 2**63 - 1  # place of rows without an id: after all others
_RUNS = "place bigint, row_key bigint, start int, n int"


def _windows(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``size`` words its hash and its anchor."""
    gram = windows(hashes, min(GRAM, size))
    n, reach = len(hashes) - size + 1, size - min(GRAM, size) + 1
    least, width = gram, 1
    while 2 * width <= reach:
        least, width = np.minimum(least[: len(least) - width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[reach - width : reach - width + n])
    whole = np.full(n, size, np.uint64)
    for i in [*range(0, reach, GRAM), reach - 1]:
        whole = (whole ^ gram[i : i + n]) * np.uint64(0x9FB21C651E98DF25)
        whole ^= whole >> np.uint64(32)
    return whole, least


def _repeats(key: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which windows repeat an earlier one, given in order of place; ``owner`` and ``at`` tell one window from another."""
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], np.diff(key[order]) != 0])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    out = np.zeros(len(key), bool)
    out[order] = (owner[order] != owner[first]) | (at[order] != at[first])
    return out


def _runs(*same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs in which no array of ``same`` changes."""
    n = len(same[0])
    change = np.zeros(max(0, n - 1), bool)
    for s in same:
        change |= s[1:] != s[:-1]
    start = np.concatenate([[0], np.flatnonzero(change) + 1]) if n else np.zeros(0, np.int64)
    return start, np.diff(np.concatenate([start, [n]]))


def _owners(place: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A number for each distinct document of rows sorted by place and key."""
    return np.concatenate([[0], np.cumsum((np.diff(place) != 0) | (np.diff(key) != 0))]) if len(place) else place


def _blocks(docs: DataFrame, size: int, crowded: dict[int, int]) -> DataFrame:
    """Windows by anchor: ``_RUNS`` and the windows' hashes, which are null for repeats already found.

    ``crowded`` tells into how many parts to split an anchor.
    """
    split = np.array(sorted(crowded), np.int64)
    parts = np.array([crowded[a] for a in split.tolist()], np.uint64)

    def block(part: pa.RecordBatch) -> pa.RecordBatch:
        place, key = (part.column(c).to_numpy() for c in ("place", "row_key"))
        order = np.lexsort((key, place))
        place, key = place[order], key[order]
        words = words_of(part.column("text").take(pa.array(order)))
        at = np.arange(len(words.row)) - words.first()[words.row]
        inside = np.flatnonzero(within_row(words.row, size))
        whole, anchor = (x[inside] for x in _windows(words.hash, size)) if len(inside) else (np.zeros(0, np.uint64),) * 2
        if len(split) and len(anchor):
            place_of = np.minimum(np.searchsorted(split, anchor.astype(np.int64)), len(split) - 1)
            anchor = np.where(split[place_of] == anchor.astype(np.int64), mixed(anchor + whole % parts[place_of]), anchor)
        row, at = words.row[inside], at[inside]
        repeat = _repeats(whole, _owners(place, key)[row], at) if len(row) else np.zeros(0, bool)
        start, n = _runs(row, np.where(repeat, np.uint64(0), anchor), repeat, at - np.arange(len(at)))
        packed = whole.tobytes()
        packed = [None if r else packed[8 * s : 8 * (s + m)] for r, s, m in zip(repeat[start].tolist(), start.tolist(), n.tolist(), strict=True)]
        # Repeats need no comparison: they go anywhere, evenly.
        anchors = np.where(repeat[start], mixed(key[row[start]].astype(np.uint64) + start.astype(np.uint64)), anchor[start])
        columns = [anchors.astype(np.int64), place[row[start]], key[row[start]], at[start].astype(np.int32), n.astype(np.int32)]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(packed, pa.binary())], ["anchor", "place", "row_key", "start", "n", "windows"]
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                yield block(part)

    return map_arrow(docs, task, f"anchor bigint, {_RUNS}, windows binary")


def _crowded(docs: DataFrame, size: int) -> dict[int, int]:
    """Anchors with more than about ``CROWDED`` windows, and into how many parts to split each."""
    windows_of = _blocks(docs.where(F.pmod("row_key", F.lit(SAMPLE)) == 0), size, {}).where("windows is not null")
    found = windows_of.groupBy("anchor").agg((F.sum("n") * SAMPLE).alias("n")).where(F.col("n") > CROWDED)
    return {r.anchor: -(-r.n // CROWDED) for r in found.collect()}  # at most one for each CROWDED windows of the input


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the repeats among the blocks of each anchor; gives ``_RUNS`` of repeated windows."""
    for table in whole_groups(batches, "anchor"):
        known = table.column("windows").is_null()
        done = table.filter(known).select(["place", "row_key", "start", "n"]).to_batches()
        yield from done
        table = table.filter(pc.invert(known))
        if len(table) < 2:
            continue
        anchor, place, key, start, n = (table.column(c).to_numpy() for c in ("anchor", "place", "row_key", "start", "n"))
        order = np.lexsort((start, key, place))
        packed = table.column("windows").to_pylist()
        whole = np.frombuffer(b"".join([packed[i] for i in order]), np.uint64)
        anchor, place, key, start, n = (x[order] for x in (anchor, place, key, start, n))
        block = np.repeat(np.arange(len(n)), n)
        at = start[block] + np.arange(len(block)) - (np.cumsum(n) - n)[block]
        whole = mixed(anchor.astype(np.uint64)[block] ^ (whole * np.uint64(0x9E3779B97F4A7C15)))
        repeat = _repeats(whole, _owners(place, key)[block], at)
        begin, length = _runs(block, repeat)
        begin, length = begin[repeat[begin]], length[repeat[begin]]
        columns = [place[block[begin]], key[block[begin]], at[begin].astype(np.int32), length.astype(np.int32)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["place", "row_key", "start", "n"])


def _trimmed(part: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Cut the words under the windows of column ``runs`` and join the others by one space."""
    words = words_of(part.column("text"))
    first, runs = words.first(), part.column("runs")
    at, n = (runs.flatten().field(i).to_numpy() for i in (0, 1))
    row = np.repeat(np.arange(len(part)), runs.value_lengths().fill_null(0).to_numpy())
    change = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(change, first[row] + at, 1)
    np.add.at(change, first[row] + at + n + size - 1, -1)
    keep = np.cumsum(change)[:-1] == 0
    row = words.row[keep]
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start[keep]] += 1
    inside[words.end[keep]] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
    data = words.data.copy()
    gap = words.end[keep][:-1][row[1:] == row[:-1]]
    data[gap], inside[gap] = 32, True
    offsets = np.concatenate([[0], np.cumsum(inside)])[words.offsets].astype(np.int32)
    text = pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    total = np.diff(first)
    columns = [pa.array(total), pa.array(total - np.bincount(row, minlength=len(part))), text]
    return pa.RecordBatch.from_arrays([part.column("row_key"), *columns], ["row_key", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_removed, kept_text``.

    ``doc_id`` is a whole number that orders the documents.  Rows without one
    come last.  ``kept_text`` has the words that stay, joined by one space; null
    and empty texts give an empty one.  Rows that repeat both id and text are one
    document: none is earlier than the other.  Only the two named columns are read.
    """
    docs = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), row_key(doc_id, text).alias("row_key"), F.col(text).alias("text")
    )
    placed = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("place"), "row_key", "text")
    blocks = _blocks(placed, size, _crowded(placed, size))
    runs = map_arrow(blocks.repartition("anchor").sortWithinPartitions("anchor"), _compared, _RUNS)
    # A row that is repeated finds the same runs again.
    runs = runs.groupBy("row_key").agg(F.collect_set(F.struct("start", "n")).alias("runs"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                done = _trimmed(part, size)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *done.columns[1:]], ["doc_id", *done.schema.names[1:]])

    joined = docs.join(runs, "row_key", "left")
    return map_arrow(joined, task, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in 20-word passages seen earlier, and a digest of what stays."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
