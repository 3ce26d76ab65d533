"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its 5-word shingles, sketched by 128 minwise tokens of
one byte.  Each of several independent trees sends a document down a path of
chosen tokens: documents that agree on them meet in a node, where all are compared.
Links are then confirmed on the full shingle sets, and linked documents form
components.

Two documents with Jaccard similarity ``s`` agree on 4 tokens with probability
``s ** 4``, so 20 trees miss a pair of similarity 0.85 with probability below 1e-6.
A crowded node, in a large group of copies or of texts that share a template, is
only searched in part at first.  Its members meet again in a second round, with new
tokens.  By then most copies are in one component and need no comparison with each
other.  Where many different texts still meet, a node branches in several
directions at once, so that no pair gets lost however deep the tree becomes.

The second round names only which components have similar sketches, not all similar pairs.
Such components then meet once, with their texts, and the task that holds them gives
no more links than it takes to connect what is similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, own_names, plain_names, row_key, slices, stored, whole_groups
from sedimento.llm.components import components
from sedimento.llm.words import mixed, windows, words_of
from sedimento.operators.joins import broadcast_if_small
from sedimento.sources.tables import read_table

SHINGLE = 5
TOKENS = 128
FINE_TOKENS = 512  # of documents that may have a similar partner, for the second round
DEPTH = 4
DEEPEST = 32
MISSED = 1e-6  # chance that all trees miss a pair of the similarity asked for
LOST = 0.03  # chance that a pair gets lost below a node that branches again
CROWDED = 4096  # members of a node that one task compares with each other
FIRST = 256  # the same in the first round: small parts, so that copies find other partners in every tree
MOST_SENT = 1_000_000  # rows of 8 to 32 bytes that are broadcast instead of moving all texts
TEXT_SHARE = 16_384  # characters of a text that count like one more member, where texts are compared
SMALL = 32  # members that are compared in one step
# Share of equal tokens that a pair needs to be confirmed: 3.4 standard errors
# below the similarity asked for.
SLACK = 3.4


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = words_of(texts, lower=True)
    first = words.first()
    key = windows(words.hash, size)
    out = []
    for i in range(len(texts)):
        a, b = first[i], first[i + 1]
        if b - a >= size:
            out.append(np.unique(key[a : b - size + 1]))
        elif b > a:
            out.append(windows(words.hash[a:b], b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _sketches(sets: list[np.ndarray], tokens: int, skip: int = 0) -> np.ndarray:
    """The low byte of the least hash of each set under each of ``tokens`` hash functions, after the first ``skip``."""
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), tokens), np.uint8)
    filled = np.flatnonzero(sizes)
    if len(filled):
        values = np.concatenate([sets[i] for i in filled])
        starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
        seeds = mixed(np.arange(skip + 1, skip + tokens + 1, dtype=np.uint64)) | np.uint64(1)
        for t in range(tokens):
            least = np.minimum.reduceat((values ^ (seeds[t] >> np.uint64(7))) * seeds[t], starts)
            out[filled, t] = (mixed(least) & np.uint64(255)).astype(np.uint8)
    return out


def sketched(docs: DataFrame, text: str, keys: str, tokens: int = TOKENS, skip: int = 0) -> DataFrame:
    """Replace the text column, which comes last, by ``n_shingles, set_id, sketch``; ``keys`` is the DDL of the others."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                sets = shingle_sets(part.column(text))
                ids = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                columns = [
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([s.tobytes() for s in _sketches(sets, tokens, skip)], pa.binary()),
                ]
                names = [n for n in part.schema.names if n != text]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(n) for n in names], *columns], [*names, "n_shingles", "set_id", "sketch"]
                )

    return map_arrow(docs, task, f"{keys}, n_shingles bigint, set_id binary, sketch binary")


def _branches(percent: int, missed: float) -> int:
    """In how many directions to go by ``DEPTH`` tokens each, to miss a pair of similarity ``percent`` / 100 with a chance below ``missed``."""
    return ceil(log(missed) / log(1 - (1 - LOST) * (percent / 100) ** DEPTH))


def _path(level: int, tokens: int) -> Column:
    """Key of a document's node after ``DEPTH`` more of its ``tokens``; each tree takes others."""
    if level:
        place = lambda j: f"pmod(xxhash64(tree, {level}, {j}), {tokens})"
    else:
        place = lambda j: f"(tree * {DEPTH} + {j} * (1 + tree * {DEPTH} div {tokens})) % {tokens}"
    picks = [F.expr(f"substring(sketch, cast({place(j)} as int) + 1, 1)") for j in range(DEPTH)]
    return F.xxhash64("tree", "node", *picks)


def _planted(sets: DataFrame, trees: int) -> DataFrame:
    """``set_id, sketch, joined`` at the root of every tree."""
    tree = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(trees - 1).cast("bigint")))
    return sets.select("set_id", "sketch", "joined", tree.alias("tree"), F.lit(0).cast("bigint").alias("node"))


def _crowded(rows: DataFrame, most: int) -> DataFrame:
    """``node, n`` of the nodes with more than ``most`` members."""
    return stored(rows.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > most), "crowded-nodes")


def _first_nodes(sets: DataFrame, trees: int) -> tuple[DataFrame, DataFrame]:
    """Nodes that one task can hold, and the ``set_id`` of all members of crowded ones, which are cut at random here."""
    rows = _planted(sets, trees).withColumn("node", _path(0, TOKENS))
    none = sets.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("node"), F.lit(1).cast("bigint").alias("n"))
    crowded = broadcast_if_small(_crowded(rows, FIRST).unionByName(none), MOST_SENT)  # never empty: one plan for every input
    part = F.pmod(F.xxhash64("set_id", "tree"), F.ceil(F.col("n") / FIRST))
    cut = rows.join(crowded, "node", "left").withColumn("node", F.when(F.col("n").isNull(), F.col("node")).otherwise(F.xxhash64("node", part)))
    return cut.select(rows.columns), rows.join(crowded, "node", "left_semi").select("set_id").distinct()


def _all_nodes(sets: DataFrame, trees: int, branches: int) -> DataFrame:
    """Nodes that one task can hold, in which all similar sets with different ``joined`` meet."""
    rows, ready = _planted(sets, trees), []
    for level in range(DEEPEST // DEPTH):
        rows = rows.withColumn("node", _path(level, FINE_TOKENS))
        names, crowded = rows.columns, _crowded(rows, CROWDED)
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, [*ready, rows])
        crowded = broadcast_if_small(crowded, MOST_SENT)
        ready.append(rows.join(crowded, "node", "left_anti").select(names))
        rows = stored(rows.join(crowded, "node", "left_semi").select(names), "crowded-rows")
        # A node of one component has nothing left to link.
        sizes = rows.groupBy("node", "joined").count().groupBy("node")
        sizes = sizes.agg(F.sum("count").alias("n"), F.max(F.struct("count", "joined")).alias("most")).where("n > most.count")
        rows = rows.join(broadcast_if_small(stored(sizes, "crowded-nodes"), MOST_SENT), "node")
        few = F.col("n") - F.col("most.count") <= CROWDED
        last = level == DEEPEST // DEPTH - 1
        ready.append(_blocks(rows if last else rows.where(few), few).select(names))
        ways = F.explode(F.sequence(F.lit(0), F.lit(branches - 1)))
        rows = rows.where(~few).withColumn("way", ways).withColumn("tree", F.col("tree") * branches + F.col("way")).select(names)
    return reduce(DataFrame.unionByName, ready)


def _blocks(rows: DataFrame, few: Column) -> DataFrame:
    """Cut crowded nodes into blocks in which all members of different components meet.

    With ``few`` members outside its largest component, a node is cut along that one, and
    the others go to every block; else any two parts of it meet in a block.
    """
    parts = F.ceil(F.when(few, F.col("most.count")).otherwise(F.col("n")) / CROWDED)
    own, each = F.pmod(F.xxhash64("set_id"), parts), F.sequence(F.lit(0).cast("bigint"), parts - 1)
    block = (
        F.when(few & (F.col("joined") == F.col("most.joined")), F.array(own)).when(few, each)
        .otherwise(F.transform(each, lambda other: F.least(own, other) * parts + F.greatest(own, other)))
    )
    return rows.withColumn("block", F.explode(block)).withColumn("node", F.xxhash64("node", "block"))


def _equal(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many tokens each sketch of ``one`` shares with each of ``two``."""
    if len(two) <= SMALL:
        return (one[:, None] == two[None]).sum(axis=2)
    out, columns = np.zeros((len(one), len(two)), np.uint16), np.ascontiguousarray(two.T)
    for start in range(0, len(columns), 128):
        part = np.zeros(out.shape, np.uint8)
        for t in range(start, min(start + 128, len(columns))):
            part += (one[:, t, None] == columns[t]).view(np.uint8)
        out += part
    return out


def _nearest(sketch: np.ndarray, least_equal: int) -> Iterator[tuple[int, int]]:
    """Each member of a node with its most similar partner, if they share ``least_equal`` tokens."""
    for start in range(0, len(sketch), 256):
        some = sketch[start : start + 256]
        at = np.arange(len(some))
        equal = _equal(some, sketch)
        equal[at, start + at] = 0
        best = equal.argmax(axis=1)
        near = at[equal[at, best] >= least_equal]
        yield from zip((start + near).tolist(), best[near].tolist(), strict=True)


def _across(sketch: np.ndarray, joined: np.ndarray, least_equal: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs ``i < j`` of different ``joined`` that share ``least_equal`` tokens, some at a time, by ``i``."""
    if (joined == joined[0]).all():
        return
    for start in range(0, len(sketch), 256):
        some = sketch[start : start + 256]
        apart = joined[start : start + len(some), None] != joined[start:]
        i, j = np.nonzero((_equal(some, sketch[start:]) >= least_equal) & apart)
        yield start + i[i < j], start + j[i < j]


class _Forest:
    """Which of ``size`` things are connected."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def top(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def connect(self, a: int, b: int) -> bool:
        """Connect two things; False if they were."""
        a, b = self.top(a), self.top(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def _numbered(column: pa.ChunkedArray) -> tuple[np.ndarray, list[bytes]]:
    """A number for each value of a binary column, and the value of each number."""
    coded = column.combine_chunks().dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def _two_columns(pairs: set[tuple[bytes, bytes]] | list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], ["a", "b"])


def _members(table: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Rows and sketches of each node with several members."""
    node = table.column("node").to_numpy()
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(node), -1)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(node)) + 1, [len(node)]])
    for k in np.flatnonzero(np.diff(cuts) > 1):
        rows = slice(int(cuts[k]), int(cuts[k + 1]))
        yield rows, sketch[rows]


def _met(nodes: DataFrame, columns: list[str], compared: Callable[[pa.Table], pa.RecordBatch]) -> DataFrame:
    """Distinct pairs ``a, b`` that ``compared`` finds among whole nodes."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(compared, whole_groups(batches, "node"))

    by_node = nodes.select("node", *columns).repartition("node").sortWithinPartitions("node")
    return map_arrow(by_node, task, "a binary, b binary").distinct()


def _least_equal(percent: int, tokens: int) -> int:
    """How many of ``tokens`` two sketches share at least, but for ``SLACK`` standard errors, at a similarity of ``percent`` / 100."""
    equal = percent / 100 + (1 - percent / 100) / 256
    return int(tokens * equal - SLACK * (tokens * equal * (1 - equal)) ** 0.5)


def _candidates(nodes: DataFrame, least_equal: int) -> DataFrame:
    """Distinct pairs ``a < b``: each set with its most similar partner in every node, if they share ``least_equal`` tokens."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        ids, found = table.column("set_id").to_pylist(), set()
        for rows, sketch in _members(table):
            for i, j in _nearest(sketch, least_equal):
                one, two = ids[rows.start + i], ids[rows.start + j]
                found.add((one, two) if one < two else (two, one))
        return _two_columns(found)

    return _met(nodes, ["set_id", "sketch"], compared)


def _neighbours(nodes: DataFrame, least_equal: int) -> DataFrame:
    """Pairs of components (``joined``) that connect all those with similar sketches in a node."""

    def compared(table: pa.Table) -> pa.RecordBatch:
        (joined, names), found = _numbered(table.column("joined")), []
        for rows, sketch in _members(table):
            forest, own = _Forest(len(names)), joined[rows]
            for i, j in _across(sketch, own, least_equal):
                for one, two in np.unique(np.stack([own[i], own[j]], axis=1), axis=0).tolist():
                    if forest.connect(one, two):
                        found.append((names[one], names[two]))
        return _two_columns(found)

    return _met(nodes, ["sketch", "joined"], compared)


def _links_within(groups: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of different ``joined`` within each ``node``, judged on their full texts.

    ``groups`` has ``node, set_id, sketch, joined, text``.  Large nodes are cut into blocks.
    """
    weight = F.sum(1 + F.length("text") / TEXT_SHARE)
    sizes = groups.groupBy("node", "joined").agg(weight.alias("count")).groupBy("node")
    sizes = sizes.agg(F.sum("count").alias("n"), F.max(F.struct("count", "joined")).alias("most"))
    sized = groups.join(broadcast_if_small(stored(sizes, "group-sizes"), MOST_SENT), "node")
    least_equal = _least_equal(percent, FINE_TOKENS)

    def compared(table: pa.Table) -> pa.RecordBatch:
        (joined, names), ids, found = _numbered(table.column("joined")), table.column("set_id").to_pylist(), []
        for rows, sketch in _members(table):
            sets = shingle_sets(table.column("text")[rows].combine_chunks())
            forest, own = _Forest(len(names)), joined[rows]
            for i, j in _across(sketch, own, least_equal):
                each, first = np.unique(i, return_index=True)
                for one, partners in zip(each.tolist(), np.split(j, first[1:]), strict=True) if len(i) else ():
                    others = [k for k in partners.tolist() if forest.top(own[k]) != forest.top(own[one])]
                    for two in _similar(sets, one, others, percent):
                        if forest.connect(own[one], own[two]):
                            found.append((ids[rows.start + one], ids[rows.start + two]))
        return _two_columns(found)

    return _met(_blocks(sized, F.col("n") - F.col("most.count") <= CROWDED), ["set_id", "sketch", "joined", "text"], compared)


def _similar(sets: list[np.ndarray], one: int, others: list[int], percent: int) -> list[int]:
    """Those of ``others`` whose sets have ``100 * intersection >= percent * union`` with that of ``one``."""
    if not others:
        return []
    sizes, values = np.array([len(sets[k]) for k in others]), np.concatenate([sets[k] for k in others])
    at = np.minimum(np.searchsorted(sets[one], values), len(sets[one]) - 1)
    common = np.add.reduceat((sets[one][at] == values).astype(np.int64), np.cumsum(sizes) - sizes)
    return [k for k, near in zip(others, 100 * common >= percent * (len(sets[one]) + sizes - common), strict=True) if near]


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have ``100 * intersection >= percent * union``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a", 1 << 20):
                codes, sets = [], []
                for name in ("text_a", "text_b"):
                    coded = part.column(name).dictionary_encode()
                    codes.append(coded.indices.to_numpy())
                    sets.append(shingle_sets(coded.dictionary))
                keep = []
                for i, j in zip(*codes, strict=True):
                    one, two = sets[0][i], sets[1][j]
                    common = len(one) + len(two) - len(np.union1d(one, two))
                    keep.append(100 * common >= percent * (len(one) + len(two) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: texts.select(F.col("set_id").alias(c), F.col("text").alias(f"text_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return map_arrow(both, task, "a binary, b binary")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85, trees: int | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, row_key, n_shingles, component_id, kept``.

    Documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100 are linked; ``component_id`` is the least id that links
    reach, and ``kept`` marks the document that has it.  ``row_key`` is
    ``common.row_key`` of id and text.

    Null and empty texts, and texts without words, have no shingles and are
    linked with nothing.  Repeated rows get equal results.  A row without an id
    takes the least id of its component, and is kept only if no row there has
    one.  Only the two named columns are read.  ``trees`` are as many as ``MISSED`` asks for by default.
    """
    return _grouped(docs, doc_id, text, percent, trees).drop("group")


def _grouped(docs: DataFrame, doc_id: str, text: str, percent: int, trees: int | None = None) -> DataFrame:
    """``near_duplicates`` with ``group``, a key of the component that does not need an id; null for texts without shingles."""
    trees = trees or _branches(percent, MISSED)
    docs = docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(sketched(docs, "text", f"doc_id {kind}, row_key bigint"), "sketches")
    sets = rows.where("set_id is not null").groupBy("set_id")

    sketches = sets.agg(F.first("sketch").alias("sketch"), F.min("row_key").alias("row_key"))
    nearest = sketches.withColumn("joined", F.lit(None).cast("binary"))
    nodes, crowd = _first_nodes(nearest, trees)
    nearest = stored(_candidates(nodes, _least_equal(percent, TOKENS)), "candidates")

    ends = nearest.select(F.explode(F.array("a", "b")).alias("set_id"))
    ends = ends.unionByName(crowd).distinct()
    partnered = stored(sketches.select("set_id", "row_key").join(ends, "set_id"), "partnered")
    texts = docs.select("row_key", "text").join(broadcast_if_small(partnered.select("set_id", "row_key"), MOST_SENT), "row_key")
    texts = stored(texts.groupBy("set_id").agg(F.first("text").alias("text")), "candidate-texts")
    groups = components(_confirmed(nearest, texts, percent))

    fine = sketched(texts.select(F.col("set_id").alias("node"), "text"), "text", "node binary", FINE_TOKENS, skip=TOKENS)
    rest = fine.join(groups, "node", "left").select("set_id", "sketch", F.coalesce("least", "set_id").alias("joined"))
    rest = stored(rest, "sketches")
    nodes = _all_nodes(rest, trees, _branches(percent, LOST))
    near = components(_neighbours(nodes, _least_equal(percent, FINE_TOKENS)))
    near = near.unionByName(near.select(F.col("least").alias("node"), "least").distinct())
    met = rest.join(near.select(F.col("node").alias("joined"), F.xxhash64("least").alias("node")), "joined").join(texts, "set_id")
    links = _links_within(met, percent).unionByName(groups.select(F.col("node").alias("a"), F.col("least").alias("b")))
    groups = components(links)

    firsts = sets.agg(F.min("doc_id").alias("first")).join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    firsts = firsts.select("set_id", "first", F.coalesce("least", "set_id").alias("least"))
    of_group = firsts.groupBy("least").agg(F.min("first").alias("component_id"))
    named = firsts.join(of_group, "least").select("set_id", "component_id", F.col("least").alias("group"))
    columns = ["doc_id", "row_key", "n_shingles", "component_id", "group"]
    linked = rows.join(named, "set_id").select(columns)
    alone = rows.where("set_id is null").withColumn("component_id", F.col("doc_id")).withColumn("group", F.col("set_id")).select(columns)
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component, that of the least id, with its columns unchanged.

    Rows that repeat both id and text are one document, of which one row stays.
    Rows without an id stay only where no row of the component has one.
    """
    docs, names = plain_names(docs)
    rows = _grouped(docs, names["doc_id"], names["text"], percent).withColumn("group", F.coalesce("group", F.encode(F.col("row_key").cast("string"), "utf-8")))
    rows = rows.groupBy("group", "row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("times"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key", "times"))
    kept = stored(rows.groupBy("group").agg(first.alias("d")).select(F.col("d.row_key").alias("_kept_key"), "d.times"), "kept")

    def rows_of(some: DataFrame) -> DataFrame:
        some = broadcast_if_small(some.select("_kept_key"), MOST_SENT)
        return docs.withColumn("_row_key", row_key(names["doc_id"], names["text"])).join(some, F.col("_row_key") == F.col("_kept_key"), "left_semi")

    once, repeated = rows_of(kept.where("times = 1")), kept.where("times > 1")
    return own_names(once if repeated.isEmpty() else once.unionByName(rows_of(repeated).dropDuplicates(["_row_key"])), names)
