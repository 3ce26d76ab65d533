"""Fingerprints that keep edit distance, by shared random walks over characters.

A walk reads a text one character at a time.  At every step, a random function that
all texts share decides from the current character whether to move on or to stay.
Two texts that differ by an insertion or deletion soon walk in step again, so the characters seen at
equal steps differ in few places: edit distance becomes Hamming distance.

A fingerprint holds the characters seen at sampled steps, at two scales: the power
of two below the text's length and the next one.  Texts whose lengths are within a factor of two share
a scale.

Links between texts within a few edits are found exactly, without fingerprints: of
``k + 1`` pieces of a text, ``k`` edits leave one whole, which moves by ``k`` places at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, slices, stored
from sedimento.sources.tables import read_table

SAMPLES = 64  # steps of each scale
_PERIOD = 1 << 12  # steps after which the random functions recur
_LAST = 2**63 - 1


def _moves() -> np.ndarray:
    """For each step and class of characters, whether the walk moves on.  Class 0, the end, holds it."""
    moves = np.random.default_rng(20).integers(0, 2, (_PERIOD, 256), np.uint8)
    moves[:, 0] = 0
    return moves


def _steps(scale: int) -> np.ndarray:
    """The sampled steps of a scale, among the 2 ** (scale + 1) that a walk of 2 ** scale characters takes."""
    return np.sort(np.random.default_rng(1000 + scale).integers(0, 2 << scale, SAMPLES))


def fingerprints(texts: list[str]) -> list[str]:
    """``scale:samples`` of each text, with one hexadecimal digit per sample; 0 is the end of the text."""
    codes = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    sizes = np.array([len(c) for c in codes], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    data = np.zeros(int(sizes.sum()) + len(texts), np.uint8)
    for c, end in zip(codes, ends.tolist(), strict=True):
        data[end - len(c) : end] = (c * np.uint32(0x9E3779B1) >> np.uint32(12)) % np.uint32(255) + np.uint32(1)
    scales = np.array([max(int(n), 1).bit_length() - 1 for n in sizes])
    seen = np.zeros((len(texts), 2 * SAMPLES), np.uint8)
    events = sorted((int(s), k, i) for k in range(int(scales.max(initial=0)) + 2) for i, s in enumerate(_steps(k)))
    moves, at, active, step = _moves(), ends - sizes, np.arange(len(texts)), 0
    for event, scale, place in [*events, (None, 0, 0)]:
        if event is None or not len(active):
            break
        while step < event:
            # Walks that have ended stay at the end, and are left out from time to time.
            if step % 128 == 0:
                on = at < ends[active]
                if not on.all():
                    active, at = active[on], at[on]
            at += moves[step % _PERIOD][data[at]]
            step += 1
        for part in (0, 1):
            mine = np.flatnonzero(scales[active] + part == scale)
            found = data[at[mine]]
            seen[active[mine], part * SAMPLES + place] = np.where(found == 0, 0, found % 15 + 1)
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[seen]
    return [f"{k}:{d.tobytes().decode()}" for k, d in zip(scales, digits, strict=True)]


def likeness(one: str, two: str) -> float:
    """Share of equal samples at the largest scale that both fingerprints have, of those before both ends (0 to 1)."""
    if one == two:
        return 1.0
    (a, x), (b, y) = one.split(":"), two.split(":")
    scale = min(int(a), int(b)) + 1
    if scale < max(int(a), int(b)):
        return 0.0
    x, y = (s[(scale - int(k)) * SAMPLES :][:SAMPLES] for k, s in ((a, x), (b, y)))
    pairs = [(p, q) for p, q in zip(x, y, strict=True) if p != "0" or q != "0"]
    return sum(p == q for p, q in pairs) / len(pairs) if pairs else 0.0


def fingerprinted(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``fingerprint`` to every row.  Null texts count as empty."""
    docs = docs.drop("fingerprint")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 1 << 22):
                found = fingerprints([t or "" for t in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], [*part.schema.names, "fingerprint"])

    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return map_arrow(docs, task, ", ".join([*fields, "fingerprint string"]))


def _pieces(size: int, most_edits: int) -> list[tuple[int, int]]:
    """Start and end of the ``most_edits + 1`` pieces of a text of ``size`` characters."""
    n = most_edits + 1
    return [(size * i // n, size * (i + 1) // n) for i in range(n)]


def piece_keys(text: str, most_edits: int) -> tuple[set[int], set[int]]:
    """Keys of the pieces of ``text``, and of all places in it where a piece of a text no longer than it can stand."""
    def key(size: int, i: int, piece: str) -> int:
        return xxhash.xxh64_intdigest(f"{size} {i} {piece}".encode("utf-8", "surrogatepass")) - 2**63

    n, found = len(text), set()
    for size in range(max(0, n - most_edits), n + 1):
        for i, (a, b) in enumerate(_pieces(size, most_edits)):
            for start in range(max(0, a - most_edits), min(a + most_edits, n - (b - a)) + 1):
                found.add(key(size, i, text[start : start + b - a]))
    return {key(n, i, text[a:b]) for i, (a, b) in enumerate(_pieces(n, most_edits))}, found


def edit_links(docs: DataFrame, most_edits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``a, b`` with ``a < b``: all pairs of different texts within ``most_edits`` edits, and every copy with the first.

    A text that several documents have is linked to others by its least id alone.  Null
    texts count as empty; rows without an id are left out.  A text has about ``2 * most_edits ** 3``
    keys, so this is meant for few edits.
    """
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType
    texts = stored(rows.groupBy("text").agg(F.min("id").alias("id")), "texts")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, one in enumerate(batch.column("text").to_pylist()):
                own, places = piece_keys(one, most_edits)
                keys = [*own, *places]
                columns = [batch.column("id").take(pa.array([i] * len(keys))), pa.array(keys, pa.int64()), pa.array([k < len(own) for k in range(len(keys))])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "key", "own"])

    keyed = stored(map_arrow(texts, task, f"id {kind.simpleString()}, key bigint, own boolean"), "pieces")
    own, places = keyed.where("own").select("key", F.col("id").alias("x")), keyed.where("not own").select("key", F.col("id").alias("y"))
    pairs = own.join(places, "key").where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    side = lambda c: texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(F.levenshtein("text_a", "text_b", most_edits) >= 0).select("a", "b")
    copies = rows.join(texts.select("text", F.col("id").alias("a")), "text").where("a < id").select("a", F.col("id").alias("b"))
    return near.unionByName(copies.distinct())


def _with_next(docs: DataFrame) -> DataFrame:
    """Deal ``place, doc_id, text`` out by ranges of ``place``, in order.

    After the last row of a range comes a copy of the next range's first row
    (``guest``), so that every row is followed by the next document.
    """
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    cuts = docs.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    part = F.array_size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("place"))) if cuts else F.lit(0)
    docs = docs.withColumn("part", part.cast("int"))
    firsts = docs.groupBy("part").agg(F.min("place").alias("first")).collect()  # one row per range
    firsts = sorted(tuple(r) for r in firsts)
    before = [(firsts[i - 1][0], f) for i, (_, f) in enumerate(firsts)]
    guests = F.broadcast(spark.createDataFrame(before, "host int, place bigint"))
    guests = docs.join(guests, "place").groupBy("host", "place").agg(F.min(F.struct("doc_id", "text")).alias("d"))
    guests = guests.select("place", "d.doc_id", "d.text", F.col("host").alias("part"), F.lit(True).alias("guest"))
    both = docs.withColumn("guest", F.lit(False)).unionByName(guests)
    return both.repartition(parts, "part").sortWithinPartitions("part", "guest", "place")


def edit_test(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from another one, for every document.

    The edited text has its last half replaced by the start of the next document (by
    ``doc_id``, a whole number; after the last comes the first).  Gives ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    Null texts count as empty; rows without an id come last.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_LAST)).alias("place"), F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))

    def compared(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        """Rows with the row that follows each; the last has none here."""
        texts = [r["text"] for r in rows]
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:], strict=False)]
        found = fingerprints(texts + edited)
        out = []
        for i, changed in enumerate(edited):
            if not rows[i]["guest"]:
                own, new = found[i], found[len(texts) + i]
                digest = sha256(changed.encode()).hexdigest()
                out.append((rows[i]["doc_id"], len(texts[i]), digest, own, new, likeness(own, new), likeness(own, found[i + 1])))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], k) for c, k in enumerate(kinds)], names)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for part in slices(batch.select(["doc_id", "text", "guest"]), "text", 1 << 22):
                rows = held + part.to_pylist()
                yield from compared(rows)
                held = rows[-1:]

    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_arrow(_with_next(rows), task, schema)


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return edit_test(read_table(spark, tables_dir, "documents"))
