"""Publishing: reruns replace silver and extend DQ history; a shrinking rerun drops years and columns;
snapshots replace themselves; streaming equals a batch build, also across a restart."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from sedimento.jobs.results import DEDUP_KEEP_FIRST_SQL
from sedimento.plans import catalog
from sedimento.spec import LITERACY
from sedimento.streaming import silver_stream
from tests.oracle import compare, duckdb_over


@pytest.fixture(autouse=True)
def new_history(spark):
    """Let each test start a DQ history of its own: forget the entry of an external table that an earlier one made."""
    spark.sql(f"DROP TABLE IF EXISTS {catalog.quote(LITERACY.dq_table)}")


def test_a_managed_table_keeps_its_data(spark, scratch):
    name = "silver.managed_before"
    catalog.ensure_namespace(spark, "silver")
    spark.range(3).write.mode("overwrite").saveAsTable(name)
    catalog.publish_table(spark.range(5), name, f"{scratch}/new")
    kept = [t.name for t in spark.catalog.listTables("silver") if t.name.startswith("managed_before_before_")]
    assert spark.table(name).count() == 5 and any(spark.table(f"silver.{t}").count() == 3 for t in kept)


def test_stream_equals_batch_and_survives_restart(spark, sf01, scratch):
    # Split the stored rows into several files arriving in an order unlike input order.
    rows = spark.read.parquet(f"{sf01}/result_rows.parquet")
    landing = f"{scratch}/landing"
    parts = rows.withColumn("_p", F.pmod(F.xxhash64("row_num"), F.lit(4)))
    for i in (2, 0):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(landing)
    heads = spark.read.parquet(f"{sf01}/sheet_headers.parquet")
    schema = rows.schema
    checkpoint, warehouse = f"{scratch}/ckpt", f"{scratch}/wh"

    def run():
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        silver_stream.start_silver_stream(spark, source, lambda: heads, LITERACY, warehouse, checkpoint).awaitTermination()

    run()
    for i in (3, 1):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(landing)
    run()
    run()
    state = silver_stream.stream_state(checkpoint)
    from pyspark.sql.types import StructType
    import json

    stored = catalog.read_published(spark, state["version"], StructType.fromJson(json.loads(state["schema"])))
    got = stored.select(*LITERACY.keys, F.col("_source_file").alias("workbook"), F.col("_row_num").alias("row_num"))
    ok, msg = compare(got, duckdb_over(sf01), DEDUP_KEEP_FIRST_SQL)
    assert ok, msg
    batches = len(glob.glob(os.path.join(checkpoint, "commits", "*")))
    assert spark.table(catalog.quote(LITERACY.dq_table)).count() == 2 * batches


def test_stream_resumes_after_a_failed_batch(spark, sf001, scratch, monkeypatch):
    import pytest

    from pyspark.sql.types import StructType
    import json

    import sedimento.streaming.silver_stream as stream_module

    rows = spark.read.parquet(f"{sf001}/result_rows.parquet")
    heads = spark.read.parquet(f"{sf001}/sheet_headers.parquet")
    landing = f"{scratch}/landing"
    parts = rows.withColumn("_p", F.pmod(F.xxhash64("row_num"), F.lit(3)))
    for i in (1, 0, 2):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(landing)
    checkpoint, warehouse = f"{scratch}/ckpt", f"{scratch}/wh"
    real_append = stream_module.catalog.append_dq
    calls = {"n": 0}

    def append_then_fail(report, table, session=None):
        calls["n"] += 1
        real_append(report, table, session)
        if calls["n"] == 1:
            raise RuntimeError("stop after the DQ append (made up for the test)")

    def run():
        source = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        silver_stream.start_silver_stream(spark, source, lambda: heads, LITERACY, warehouse, checkpoint).awaitTermination()

    monkeypatch.setattr(stream_module.catalog, "append_dq", append_then_fail)
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(stream_module.catalog, "append_dq", real_append)
    run()
    state = silver_stream.stream_state(checkpoint)
    stored = catalog.read_published(spark, state["version"], StructType.fromJson(json.loads(state["schema"])))
    got = stored.select(*LITERACY.keys, F.col("_source_file").alias("workbook"), F.col("_row_num").alias("row_num"))
    ok, msg = compare(got, duckdb_over(sf001), DEDUP_KEEP_FIRST_SQL)
    assert ok, msg
    spark.catalog.refreshTable(LITERACY.dq_table)
    dq = spark.table(catalog.quote(LITERACY.dq_table))
    assert dq.count() == 6 and dq.select("run_at").distinct().count() == 3


def test_archive_stream_writes_each_member_once(spark, scratch):
    from sedimento.streaming import archive_stream

    members = spark.createDataFrame(
        [("bronze/a.zip", "D/x.csv", 3, b"1;2"), ("bronze/a.zip", "../up.txt", 1, b"!"), ("bronze/a.zip", "D/", 0, b"")],
        "archive string, member string, length bigint, content binary",
    )
    landing = f"{scratch}/members"
    members.coalesce(1).write.parquet(landing)
    dest, state = f"{scratch}/files", f"{scratch}/state"

    def run():
        source = spark.readStream.schema(members.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        archive_stream.start_archive_stream(spark, source, dest, state).awaitTermination()

    run()
    target = os.path.join(dest, "bronze/a/D/x.csv")
    first = os.stat(target).st_mtime_ns
    members.where("member = 'D/x.csv'").coalesce(1).write.mode("append").parquet(landing)
    run()
    assert os.stat(target).st_mtime_ns == first
    written = archive_stream.written_members(spark, state).collect()
    assert [(r["member"], r["dest_path"]) for r in written] == [("D/x.csv", "bronze/a/D/x.csv")]
    quarantined = spark.read.parquet(f"{state}/quarantine").select("member", "reason").distinct().collect()
    assert [tuple(r) for r in quarantined] == [("../up.txt", "parent")]
    assert not os.path.exists(os.path.join(dest, "up.txt"))


def test_stream_jobs_read_tables_stored_as_folders(spark, sf001, scratch):
    from sedimento.jobs import streams

    for name in ("result_rows", "sheet_headers", "archive_members"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.silver_stream_ingest, streams.archive_stream_expand):
        one, many = (sorted(map(str, job(spark, d).collect())) for d in (sf001, scratch))
        assert one and one == many


def test_stream_batch_waits_for_the_headers_of_its_workbooks(spark, scratch):
    import json

    import pytest
    from pyspark.sql.types import StructType

    columns = "workbook string, row_num bigint, ANO string, CO_MUNICIPIO string, NO_TP_REDE string, TX_OBSERVACAO string"
    head = "workbook string, col_num bigint, header string"
    names = ["ANO", "CO_MUNICIPIO", "NO_TP_REDE", "TX_OBSERVACAO"]
    spark.createDataFrame([("b.xlsx", 3, "2023", "1", "Total", "kept")], columns).write.parquet(f"{scratch}/rows")
    spark.createDataFrame([("a.xlsx", 1, "ANO")], head).write.parquet(f"{scratch}/heads")

    def run():
        source = spark.readStream.schema(columns).parquet(f"{scratch}/rows")
        silver_stream.start_silver_stream(
            spark, source, lambda: spark.read.parquet(f"{scratch}/heads"), LITERACY, f"{scratch}/wh", f"{scratch}/ckpt"
        ).awaitTermination()

    with pytest.raises(Exception, match="b.xlsx"):
        run()
    late = [("b.xlsx", i + 1, n) for i, n in enumerate(names)]
    spark.createDataFrame(late, head).write.mode("append").parquet(f"{scratch}/heads")
    run()
    state = silver_stream.stream_state(f"{scratch}/ckpt")
    stored = catalog.read_published(spark, state["version"], StructType.fromJson(json.loads(state["schema"])))
    assert [r["TX_OBSERVACAO"] for r in stored.collect()] == ["kept"]
