"""Whole rows on their way through the keep-first step: packed texts and small splits."""

from __future__ import annotations

import os
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from sedimento.functions import packed_texts, unpacked_texts
from sedimento.operators.dedup import first_rows
from sedimento.plans import merge
from sedimento.sources.tables import read_rows, read_table
from sedimento.spec import LITERACY


def test_packed_texts_sort_like_their_columns_and_come_back(spark):
    # Made-up texts with the control characters that the packing itself uses.
    texts = [None, "", "\x00", "\x01", "\x02", "\x03", "a", "\x00\x01", "\x02\x05", "\x02\x02\x03", "b\x00", "ab"]
    rows = spark.createDataFrame(list(product(texts, texts)), "a string, b string")
    packed = rows.select("a", "b", packed_texts(["a", "b"]).alias("p")).select("a", "b", "p", unpacked_texts("p").alias("u"))
    found = packed.orderBy("p").collect()
    assert all(r.u == [r.a, r.b, ""] for r in found)
    assert [(r.a, r.b) for r in found] == [tuple(r) for r in rows.orderBy("a", "b").collect()]


def test_text_cells_are_shuffled_as_one_column(spark):
    columns = ["ANO", "CO_MUNICIPIO", "NO_TP_REDE", *(f"c{i}" for i in range(20))]
    rows = spark.createDataFrame([("w", 3, "2023", "1", "M", *["x"] * 20), ("w", 3, "2023", "1", "M", None, *["y"] * 19)],
                                 "workbook string, row_num bigint, " + ", ".join(f"{c} string" for c in columns))
    firsts = first_rows(rows, LITERACY, columns)
    assert firsts.select("c0", "c1").collect() == [(None, "y")]
    exchange = next(x for x in firsts._jdf.queryExecution().sparkPlan().treeString().split("\n") if "partial_min" in x)
    assert "c19" not in exchange


def test_rows_are_read_in_small_splits(spark, scratch):
    os.makedirs(f"{scratch}/wide.parquet")
    for i in range(64):  # Spark counts every file as 4 MB at least
        pq.write_table(pa.table({"n": [i]}), f"{scratch}/wide.parquet/{i:02d}.parquet")
    small, usual = read_rows(spark, scratch, "wide"), read_table(spark, scratch, "wide")
    assert sorted(r.n for r in small.collect()) == list(range(64))
    assert small.rdd.getNumPartitions() >= 16 > usual.rdd.getNumPartitions()
    assert small.sparkSession is spark


def test_a_backlog_is_merged_into_silver_in_one_batch(spark, scratch):
    from sedimento.jobs import streams

    names = ["ANO", "CO_MUNICIPIO", "NO_TP_REDE"]
    for table in ("result_rows", "sheet_headers"):
        os.makedirs(f"{scratch}/{table}.parquet")
    pq.write_table(pa.table({"workbook": ["w"] * 3, "col_num": [1, 2, 3], "header": names}), f"{scratch}/sheet_headers.parquet/0.parquet")
    for i in range(101):
        row = {"workbook": ["w"], "row_num": [i + 3], "ANO": ["2023"], "CO_MUNICIPIO": [str(i % 100)], "NO_TP_REDE": ["M"]}
        pq.write_table(pa.table(row), f"{scratch}/result_rows.parquet/{i:03d}.parquet")
    batches, splits = [], set()
    handler = streams.silver_stream._batch_handler

    def counted(*args):
        handle = handler(*args)

        def seen(batch, batch_id):
            batches.append(batch_id)
            splits.add(batch.sparkSession.conf.get("spark.sql.files.maxPartitionBytes"))
            handle(batch, batch_id)

        return seen

    streams.silver_stream._batch_handler = counted
    try:
        stored = streams.silver_stream_ingest(spark, scratch)
    finally:
        streams.silver_stream._batch_handler = handler
    assert stored.count() == 100
    assert batches == [0]
    assert splits == {str(16 << 20)}


def test_first_rows_need_no_sort_for_a_write_by_year(spark):
    rows = spark.createDataFrame([("w", i, str(i % 3), str(i), "M", "x") for i in range(9)], "workbook string, row_num int, ANO string, CO_MUNICIPIO string, NO_TP_REDE string, c string")
    firsts = first_rows(rows, LITERACY, ["ANO", "CO_MUNICIPIO", "NO_TP_REDE", "c"])
    sorts = [df._jdf.queryExecution().executedPlan().toString().count("Sort [") for df in (firsts, firsts.sortWithinPartitions("ANO"))]
    assert sorts[0] == sorts[1]


def test_merges_read_stored_years_in_small_splits(spark, scratch):
    for i in range(64):
        os.makedirs(f"{scratch}/v-1/ANO={i}")
        pq.write_table(pa.table({"n": [i]}), f"{scratch}/v-1/ANO={i}/0.parquet")
    folders = [f"{scratch}/v-1/ANO={i}" for i in range(64)]
    stored = merge._in_small_splits(spark, folders, spark.read.parquet(f"{scratch}/v-1").schema)
    assert sorted(r.ANO for r in stored.collect()) == list(range(64))
    assert stored.rdd.getNumPartitions() >= 16
    assert len(merge.catalog.partition_folders(stored)) == 64
