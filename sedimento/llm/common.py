"""Steps that the corpus operators share: stored intermediates and Arrow maps."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimento.session import checkpoint_root, ship_code


BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python tasks about ``BATCH_BYTES`` of rows at a time while the block runs.

    By default a batch has 10,000 rows.  With long texts these are tens of
    megabytes, which the JVM and the Python worker of every core hold more than once.
    """
    before = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: if an executor is lost, later steps reread the
    files.  The folder is new for every call.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/sedimento-llm/{name}-{uuid.uuid4().hex}"
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` that also works where this package is not installed on executors."""
    ship_code()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return df.mapInArrow(whole, schema)


def release_memory() -> None:
    """Return freed memory to the system: idle Python workers stay on an executor between stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's identity and content; rows that repeat a row share its key."""
    return F.xxhash64(*columns)


def plain_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with the columns ``c0, c1, ...``, and the new name of each old one.

    Steps that add columns of their own can't clash with the names of a caller's table this way.
    """
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def own_names(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns of ``plain_names`` alone, under their old names."""
    return df.select([F.col(new).alias(old) for old, new in names.items()])


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose texts hold about ``limit`` bytes, one row at least."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield batch.slice(start)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by ``column`` (a number), whose groups may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(column).to_numpy()
        if held and held[-1].column(column)[-1].as_py() != key[0]:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        last = int(np.searchsorted(key, key[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
