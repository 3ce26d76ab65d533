"""Removal of lines that repeat an earlier line, exactly or but for one character.

Lines within one edit of each other are found through their deletion
neighbourhoods: two lines that differ by a substitution are equal once the same
place is deleted in both, and a line with an insertion is equal to the other once
the added character is deleted.  Each variant is a hashed key, equal keys join,
and the edit distance is verified on the text.

Only one half of a line can hold the edit.  So lines first meet by a half that
they share, and variants are made of the other half alone, and only where
different lines meet.  A crowded half is split again, by the same rule.

Short lines differ by one character by chance.  Of them only exact repeats go, found by
a hash of the whole line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, own_names, plain_names, row_key, slices, stored, whole_groups
from sedimento.operators.joins import broadcast_if_small
from sedimento.sources.tables import read_table

LEAST = 30  # characters of a line whose near copies go; of shorter ones only exact repeats do
LONG = 128  # characters of a text that is halved before variants are made of it
CROWDED = 20_000
MOST_SENT = 200_000  # documents with repeated lines whose line numbers are broadcast
_WHOLE, _SHORTER = -2, -3  # kinds of variants that are no deleted place; hash(-1) equals hash(-2)
_LAST = 2**63 - 1  # place of rows without an id: after all others
_ROWS = "key bigint, place bigint, row_key bigint, line int, rest string"
_NAMES = ["key", "place", "row_key", "line", "rest"]


def _half(length: int) -> int:
    """Characters of a half: a step function, so that neighbouring lengths mostly agree."""
    return 8 * (length // 16)


def halves(text: str, seed: int = 0) -> Iterator[tuple[int, str]]:
    """Keys of the halves of ``text``, each with the other half.

    Two texts within one edit of each other have an equal key, with others within one edit.
    """
    n = len(text)
    for size in {_half(n), _half(n - 1)}:  # the other text may be one shorter
        for side, half, rest in ((0, text[:size], text[size:]), (1, text[n - size :], text[: n - size])):
            hashed = xxhash.xxh64_intdigest(f"{side} {size} {half}".encode("utf-8", "surrogatepass"), seed & (2**64 - 1))
            yield hashed - 2**63, rest


def within_one(a: str, b: str) -> bool:
    """Whether at most one character is added, dropped or replaced between ``a`` and ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] and len(a) == len(b)


def near_earlier(texts: list[str]) -> list[bool]:
    """For each of some different texts, whether an earlier one is within one edit.

    Long ones meet by their halves first, again and again, so that variants are only made of short rests.
    """
    out = [False] * len(texts)
    short = [k for k, text in enumerate(texts) if len(text) <= LONG + 1]
    for k, near in zip(short, _near_variant([texts[k] for k in short]), strict=True):
        out[k] = near
    met: dict[int, list[tuple[int, str]]] = {}
    for k, text in enumerate(texts):
        for half, rest in halves(text) if len(text) > LONG else ():
            met.setdefault(half, []).append((k, rest))
    for members in met.values():
        if len(members) > 1:
            for (k, _), near in zip(members, near_earlier([rest for _, rest in members]), strict=True):
                out[k] |= near
    return out


def _near_variant(texts: list[str]) -> list[bool]:
    """``near_earlier`` by all variants of every text."""
    seen: dict[int, int] = {}
    out = []
    for k, text in enumerate(texts):
        shorter = [text[:i] + text[i + 1 :] for i in range(len(text))]
        # A variant meets the same variant of another text, or a whole text that is one shorter or longer.
        look = [hash((i, v)) for i, v in enumerate(shorter)] + [hash((_WHOLE, v)) for v in shorter] + [hash((_SHORTER, text))]
        keep = look[: len(text)] + [hash((_SHORTER, v)) for v in shorter] + [hash((_WHOLE, text))]
        out.append(any(key in seen and within_one(text, texts[seen[key]]) for key in look))
        for key in keep:
            seen.setdefault(key, k)
    return out


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _NAMES)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Halved lines of each document.  A line that this block of text has had before has no ``rest``."""
    for batch in batches:
        for part in slices(batch, "text", 1 << 21):
            seen, rows = {}, []
            docs = zip(*(part.column(c).to_pylist() for c in ("place", "row_key", "text")), strict=True)
            for place, key, text in sorted(docs, key=lambda d: d[:2]):
                for line, found in enumerate((text or "").split("\n")):
                    if not found.strip():
                        continue
                    if seen.setdefault(found, (place, key, line)) != (place, key, line):
                        if seen[found][:2] != (place, key) or seen[found][2] < line:
                            rows.append((key ^ line, place, key, line, None))
                    elif len(found) < LEAST:
                        rows.append((xxhash.xxh64_intdigest(f"= {found}".encode("utf-8", "surrogatepass")) - 2**63, place, key, line, ""))
                    else:
                        rows += [(half, place, key, line, rest) for half, rest in halves(found)]
            yield _batch(rows)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _batch([(half, row["place"], row["row_key"], row["line"], rest) for half, rest in halves(row["rest"], row["key"])])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that have an earlier line within one edit among those with their key."""
    for table in whole_groups(batches, "key"):
        keys, places, rows, lines, rests = (table.column(c).to_pylist() for c in _NAMES)
        out = set()
        i = 0
        while i < len(keys):
            j = i + 1
            while j < len(keys) and keys[j] == keys[i]:
                j += 1
            if rests[i] is None or j - i > 1:
                firsts: dict[str, tuple] = {}
                for place, row, line, rest in sorted(zip(places[i:j], rows[i:j], lines[i:j], rests[i:j], strict=True), key=lambda r: r[:3]):
                    if rest is None or firsts.setdefault(rest, (place, row, line)) != (place, row, line):
                        out.add((row, line))
                if len(firsts) > 1:
                    near = near_earlier(list(firsts))
                    out.update(first[1:] for first, repeat in zip(firsts.values(), near, strict=True) if repeat)
            i = j
        columns = [pa.array([r[k] for r in out], kind) for k, kind in ((0, pa.int64()), (1, pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["row_key", "line"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``row_key, lines``: numbers (from 0) of the lines of ``doc_id, row_key, text`` rows that have an earlier near copy."""
    lines = map_arrow(docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("place"), "row_key", "text"), _lines, _ROWS)
    rows, calm = lines, []
    while True:
        crowded = rows.where(F.length("rest") >= 16).groupBy("key").count().where(F.col("count") > CROWDED)
        crowded = stored(crowded.select("key"), "crowded-halves")
        if crowded.isEmpty():
            break
        calm.append(rows.join(crowded, "key", "left_anti").select(_NAMES))
        rows = stored(map_arrow(rows.join(crowded, "key", "left_semi").where("rest is not null").select(_NAMES), _split, _ROWS), "lines")
    rows = reduce(DataFrame.unionByName, [*calm, rows])
    found = map_arrow(rows.repartition("key").sortWithinPartitions("key"), _repeats, "row_key bigint, line int")
    return stored(found.groupBy("row_key").agg(F.collect_set("line").alias("lines")), "repeated-lines")


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that an earlier line equals but for one character at most.

    A line is earlier if its document has a smaller ``doc_id`` (a whole number), or
    if it stands before in the same document.  Lines are judged as they were in the
    input.  Lines of fewer than ``LEAST`` characters go only if an earlier one is equal,
    and blank lines always stay.

    Every row stays, a document of repeated lines alone with an empty text.  The
    column ``n_removed_lines`` is added (or replaced).  Null texts stay null, rows
    without an id come last, and rows that repeat both id and text are treated as
    one document.
    """
    docs = docs.drop("n_removed_lines", "_lines")
    keyed = docs.withColumn("_key", row_key(doc_id, text))
    found = repeated_lines(keyed.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col("_key").alias("row_key"), F.col(text).alias("text")))
    found = broadcast_if_small(found.select(F.col("row_key").alias("_key"), F.col("lines").alias("_lines")), MOST_SENT)
    joined = keyed.join(found, "_key", "left").drop("_key")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(text).to_pylist(), []
            for i, lines in enumerate(batch.column("_lines").to_pylist()):
                counts.append(len(lines or ()))
                if lines:
                    gone = set(lines)
                    texts[i] = "\n".join(x for k, x in enumerate(texts[i].split("\n")) if k not in gone)
            columns = [pa.array(texts, pa.string()) if n == text else batch.column(n) for n in batch.schema.names if n != "_lines"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], [*docs_columns, "n_removed_lines"])

    docs_columns = docs.columns
    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return map_arrow(joined, task, ", ".join([*fields, "n_removed_lines bigint"]))


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its repeated lines, and how many those were."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)


def keep_first_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; all other columns stay, whatever their names, and ``n_chars`` follows the text.

    A document of repeated lines alone is left out, since nothing of it remains.  One that had no words before stays.
    """
    plain, names = plain_names(docs)
    found = without_repeated_lines(plain, names["doc_id"], names["text"])
    found = found.where((F.col("n_removed_lines") == 0) | F.col(names["text"]).rlike(r"[^\x20\x09-\x0D]"))
    out = own_names(found, names)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
