"""Session helpers: the shared work folder and recommended settings.

Jobs that persist intermediate tables, publish catalog tables or expand
files need a folder every executor can reach.  That folder is the one the
cluster names in ``spark.checkpoint.dir``; it is read from the session.  Only
a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings for a job of this package: adaptive execution (coalescing, skew-join
# splitting, broadcast conversion from runtime sizes) and UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of the session.

    A local-mode session without the setting gets a new temporary folder,
    which is also set as its checkpoint folder.  Any other session must name
    one, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="sedimento-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared work folder."""
    root = checkpoint_root(spark)
    path = f"{root}/sedimento/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


# Settings a file-reading child session takes over from the caller's session.
_CARRIED_CONF = (
    "spark.sql.session.timeZone",
    "spark.sql.shuffle.partitions",
    "spark.sql.ansi.enabled",
    "spark.sql.adaptive.enabled",
)


def _child_session(spark: SparkSession, setting: str, value: str) -> SparkSession:
    """A session with the same context and catalog, whose file scans are planned with another ``setting``."""
    child = spark.newSession()
    for key in _CARRIED_CONF:
        carried = spark.conf.get(key, None)
        if carried is not None:
            child.conf.set(key, carried)
    child.conf.set(setting, value)
    return child


def small_splits_session(spark: SparkSession) -> SparkSession:
    """A child session whose file scans put at most 16 MB of files in a task."""
    return _child_session(spark, "spark.sql.files.maxPartitionBytes", str(16 << 20))


_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"


@contextmanager
def shuffle_tasks_for(rows: DataFrame) -> Iterator[None]:
    """Shuffle to at least as many tasks as read ``rows``, for all that is executed while the block runs.

    A task that sorts rows after a shuffle holds its share of them in memory, and spills what does not fit.  With a
    fixed number of tasks that share grows with the table; here it stays about what a reading task has.
    """
    conf = rows.sparkSession.conf
    before = conf.get(_SHUFFLE_SETTING)
    conf.set(_SHUFFLE_SETTING, str(max(int(before), rows.rdd.getNumPartitions())))
    try:
        yield
    finally:
        conf.set(_SHUFFLE_SETTING, before)


def one_file_per_task_session(spark: SparkSession) -> SparkSession:
    """A child session (same context and catalog) whose file scans put every file in its own task.

    File splits are planned with the settings of the session that created the
    relation, so a huge per-file open cost here keeps files apart without a
    shuffle and without changing the caller's settings.
    """
    return _child_session(spark, "spark.sql.files.openCostInBytes", str(1 << 40))


def ship_code() -> None:
    """Send this package's executor-side functions by value with each task.

    Steps that run Python on executors (file decoding, downloads, writes) then
    work whether or not the package is installed on the executors.
    """
    import sedimento
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sedimento)


def local_path(path: str) -> str:
    """A path usable by Python file IO on executors (a ``file:`` URI without its scheme).

    Raises for any other scheme: Python would take ``hdfs://...`` for a
    relative folder name and write to the machine's own disk.
    """
    bare = path.removeprefix("file://").removeprefix("file:")
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", bare):
        raise ValueError(f"files can only be written through a mounted path, not {path}")
    return bare
