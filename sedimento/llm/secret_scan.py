"""Secrets in texts, told from copied examples by who owns them.

Patterns give candidates.  Each candidate value is hashed and counted over the
whole corpus by distinct repositories and owners: a value that many owners have, or that
one owner has copied into many repositories, is a published example or a default.  One
that stays with few of both looks live.  Loose
candidates (long mixed tokens without a telling context) count as secrets only then.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.llm.common import map_arrow, row_key, slices, stored
from sedimento.llm.spans import count_of, listed
from sedimento.operators.joins import join_per_key
from sedimento.sources.tables import read_table

KINDS = ("assign", "access", "hex", "token")
LOOSE = KINDS.index("token")
FEW_OWNERS = 2
FEW_REPOSITORIES = 10

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"[A-Za-z0-9_-]{24,}")
_SPAN = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("value", pa.int64())])


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``start, rank, end, value`` of every candidate of ``text``."""
    out = []
    if "=" in text or ":" in text:
        out += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    out += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    taken, i, reach = sorted((s, e) for s, _, e, _ in out), 0, 0
    for m in _TOKEN.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():  # reach: where the spans that start before this end
            i, reach = i + 1, max(reach, taken[i][1])
        mixed = all(re.search(c, m[0]) for c in ("[a-z]", "[A-Z]", "[0-9]")) and len(set(m[0])) >= 12
        if mixed and reach <= m.start():
            out.append((m.start(), LOOSE, m.end(), m[0]))
    return out


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            found = [
                [(s, r, e, xxhash.xxh64_intdigest(v) - 2**63) for s, r, e, v in candidates(t or "")]
                for t in part.column("text").to_pylist()
            ]
            spans = pa.array([[dict(zip(("start", "rank", "end", "value"), f, strict=True)) for f in x] for x in found], pa.list_(_SPAN))
            names = [n for n in part.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], spans], [*names, "spans"])


def secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text", few_owners: int = FEW_OWNERS, few_repositories: int = FEW_REPOSITORIES) -> DataFrame:
    """One row per row of ``docs``: its ``repository`` column, ``spans`` and ``live``.

    ``spans`` holds ``struct<start, rank, end, value>`` (code points, end
    exclusive; ``KINDS[rank]``; ``value`` is a hash), ``live`` those whose value
    at most ``few_owners`` owners and ``few_repositories`` repositories have.  Loose tokens are in ``spans`` only if live.
    Null texts have no spans.  A null owner or repository counts as none, and
    repeated rows add no owner.
    """
    kind = docs.schema[repository].dataType.simpleString()
    rows = docs.select(
        F.col(repository).alias("repository"), F.xxhash64(owner).alias("owner"), F.col(owner).isNotNull().alias("owned"),
        row_key(repository, owner, text).alias("row_key"), F.col(text).alias("text"),
    )
    schema = f"repository {kind}, owner bigint, owned boolean, row_key bigint, spans array<struct<start: int, rank: int, end: int, value: bigint>>"
    rows = stored(map_arrow(rows, _scanned, schema), "secret-candidates")

    values = rows.select("row_key", "repository", F.when(F.col("owned"), F.col("owner")).alias("owner"), F.inline("spans"))
    use = values.groupBy("value").agg(
        F.count("*").alias("uses"), F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")
    )
    known = join_per_key(values.select("row_key", "start", "rank", "end", "value"), use, ["value"], "uses", ["row_key", "start"])
    live = known.where((F.col("owners") <= few_owners) & (F.col("repositories") <= few_repositories)).groupBy("row_key").agg(F.collect_set(F.struct("start", "rank", "end", "value")).alias("live"))
    joined = rows.join(live, "row_key", "left")
    none = F.array().cast("array<struct<start: int, rank: int, end: int, value: bigint>>")
    found = joined.select(F.col("repository").alias(repository), "spans", F.coalesce("live", none).alias("live"))
    sure = F.filter("spans", lambda s: (s["rank"] != LOOSE) | F.array_contains("live", s))
    return found.withColumn("spans", sure)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document, and how many of them look live."""
    found = secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["rank"] != LOOSE)
    return found.select(
        "doc_id", *[count_of("spans", i).alias(f"n_{k}") for i, k in enumerate(KINDS[:LOOSE])],
        F.sha2(listed(base, KINDS), 256).alias("base_sha256"), listed("spans", KINDS).alias("spans"),
        F.size("live").cast("bigint").alias("n_live"),
    )
