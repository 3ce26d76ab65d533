"""Expand archives as their members land, as a stream.

Every micro-batch writes its safe members (skipping a member whose file
exists, so a replayed batch writes nothing twice), quarantines unsafe member
paths, and records what it wrote in a log keyed by batch id.  A replayed
batch whose log was completed does not write it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sedimento.session import local_path
from sedimento.sources import archives


def _write_once(df: DataFrame, path: str) -> None:
    """Write a batch's log folder unless a completed write of it exists (a replayed batch)."""
    if os.path.exists(os.path.join(local_path(path), "_SUCCESS")):
        return
    df.write.mode("append").parquet(path)


def _batch_handler(dest_root: str, log_dir: str, quarantine_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        written = archives.write_members(batch, local_path(dest_root))
        _write_once(written, f"{log_dir}/batch={batch_id}")
        _write_once(archives.unsafe_members(batch), f"{quarantine_dir}/batch={batch_id}")

    return handle


def start_archive_stream(
    spark: SparkSession, members: DataFrame, dest_root: str, state_root: str, available_now: bool = True
) -> StreamingQuery:
    """Start expanding the streaming frame ``members`` under ``dest_root``."""
    handler = _batch_handler(dest_root, f"{state_root}/written", f"{state_root}/quarantine")
    writer = members.writeStream.foreachBatch(handler).option("checkpointLocation", f"{state_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def written_members(spark: SparkSession, state_root: str) -> DataFrame:
    """Distinct members written so far, from the batch log."""
    log = spark.read.schema(archives.WRITTEN_SCHEMA + ", batch bigint").parquet(f"{state_root}/written")
    return log.select("archive", "member", "dest_path", "length").dropDuplicates(["archive", "member"])
