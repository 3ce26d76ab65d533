"""Ingest workbook rows as a stream into the silver table.

Each micro-batch is upserted into silver with the same keep-first merge as
an incremental publish, so after every completed batch the table equals a
full build over all rows received so far, whatever the batch split or the
arrival order (a late row that comes earlier in input order replaces the
kept one).  The silver table is the stream's state: no state store holds
the rows.

Progress is kept in the stream checkpoint.  A batch replayed after a stop is
merged again (a no-op) and its DQ rows are appended only if they are not
already in the DQ table, so a restart neither loses nor repeats rows.

The published columns come from the workbooks' headers, which are read anew for
every batch.  A batch with rows of a workbook whose headers have not arrived
fails, since its columns are not known; it is taken up again by the next start.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sedimento.operators.clean import run_instant
from sedimento.plans import catalog
from sedimento.plans.merge import merge_silver
from sedimento.plans.silver import Published, check_inputs, plan_silver, publish
from sedimento.session import local_path, shuffle_tasks_for
from sedimento.spec import TableSpec


class _State:
    """The stream's published table, one small file per completed batch beside the checkpoint.

    Files are only ever added: ``pending-<batch>.json`` fixes the run instant of
    a batch before it is processed (a replay reuses it) and ``done-<batch>.json``
    records the table version after it.
    """

    def __init__(self, folder: str):
        self.folder = os.path.join(local_path(folder), "silver_state")

    def _write_new(self, name: str, state: dict) -> None:
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, name)
        if os.path.exists(path):
            return
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        with open(tmp, "w") as fh:
            json.dump(state, fh)
        os.rename(tmp, path)

    def _read(self, name: str) -> dict | None:
        path = os.path.join(self.folder, name)
        if not os.path.exists(path):
            return None
        with open(path) as fh:
            return json.load(fh)

    def latest(self) -> dict:
        if not os.path.isdir(self.folder):
            return {}
        done = sorted(n for n in os.listdir(self.folder) if n.startswith("done-") and n.endswith(".json"))
        return self._read(done[-1]) if done else {}

    def pending_at(self, batch_id: int) -> dt.datetime:
        name = f"pending-{batch_id:012d}.json"
        saved = self._read(name)
        if saved is None:
            self._write_new(name, {"at": run_instant().isoformat()})
            saved = self._read(name)
        return dt.datetime.fromisoformat(saved["at"])

    def done(self, batch_id: int, state: dict) -> None:
        self._write_new(f"done-{batch_id:012d}.json", state)


def _batch_handler(
    spark: SparkSession, read_headers: Callable[[], DataFrame], spec: TableSpec, warehouse: str, state_dir: str
):
    state = _State(state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = state.latest()
        if s.get("done", -1) >= batch_id:
            return
        at = state.pending_at(batch_id)
        headers = read_headers()
        workbooks = batch.select("workbook").distinct()
        check_inputs(workbooks, headers)
        batch_headers = headers.join(workbooks, "workbook", "left_semi")
        if "version" not in s:
            build = plan_silver(batch, batch_headers, spec, at=at, lineage=True)
            with shuffle_tasks_for(batch):
                published = publish(spark, build, warehouse, replay_safe=True)
        else:
            current = Published(s["version"], StructType.fromJson(json.loads(s["schema"])), None)
            table_root = f"{warehouse.rstrip('/')}/{spec.table_name.replace('.', '/')}"
            published = merge_silver(spark, current, batch, batch_headers, spec, table_root, at=at)
            if not catalog.has_run(spark, spec.dq_table, spec.table_name, at):
                catalog.append_dq(published.dq, spec.dq_table, spark)
        spark.catalog.refreshTable(spec.table_name)
        state.done(batch_id, {"version": published.version, "schema": published.schema.json(), "done": batch_id})

    return handle


def start_silver_stream(
    spark: SparkSession,
    source: DataFrame,
    read_headers: Callable[[], DataFrame],
    spec: TableSpec,
    warehouse: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting the streaming frame ``source`` (decoded workbook rows) into silver.

    ``read_headers`` returns the header cells known at the time of the call.
    """
    writer = source.writeStream.foreachBatch(
        _batch_handler(spark, read_headers, spec, warehouse, checkpoint)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_state(checkpoint: str) -> dict:
    """The latest completed batch's table version and schema."""
    return _State(checkpoint).latest()
