"""Session settings and shared storage locations.

Jobs that write intermediate or final datasets place them under the shared
folder named by the session's ``spark.checkpoint.dir`` so that every executor
can read what another wrote, and so that lineage can be cut with
``DataFrame.checkpoint()``.  A local-mode session without that setting gets a
fresh folder of its own; a cluster session must configure it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: What a Python worker gets at once.  Spark's own limit of 64 MB is held several times over by each running task.
BATCH_BYTES = 4 << 20


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    context).  Only a local-mode session with neither gets a new folder, which
    is then also registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="playmart-")
    spark.conf.set(_CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    shared_dir(spark)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base}/playmart/{label}-{uuid.uuid4().hex[:12]}"


def keep(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, for several uses: written to a fresh shared folder and read back.

    Unlike a checkpoint, which stores rows as they lie in memory, this takes compressed columns.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_package(spark: SparkSession) -> None:
    """Let the executors' Python workers import this package.

    Sends its modules once per application, as ``spark-submit --py-files`` would,
    so that functions running there need no installed copy.  Batches sent to them are
    kept small, unless the application was started with a limit of its own.
    """
    sc = spark.sparkContext
    if sc.getConf().get(_BATCH_CONF) is None:
        spark.conf.set(_BATCH_CONF, BATCH_BYTES)
    name = f"playmart-{sc.applicationId}.zip"
    if name in sc._python_includes:
        return
    package = Path(__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="playmart-")) / name
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    sc.addPyFile(str(archive))
