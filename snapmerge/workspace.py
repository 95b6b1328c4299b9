"""Shared scratch folders for jobs that write intermediate files or tables.

Scratch space lives under the session's checkpoint folder (``spark.checkpoint.dir`` or the folder
set with ``setCheckpointDir``), which a cluster points at storage every executor can reach. Where the
session names none, a local run gets a temporary folder as its checkpoint folder; on a cluster that is an
error, because executors would each write to their own disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _temporary_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(f"set spark.checkpoint.dir to a folder that all executors share; {master} is not a local run")
    return tempfile.mkdtemp(prefix="snapmerge-ckpt-")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local temporary folder only when unset.

    Sessions without a ``SparkContext`` handle (Spark Connect) use the ``spark.checkpoint.dir``
    setting.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        return (configured or _temporary_folder(spark.conf.get("spark.master", "a remote session"))).rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or _temporary_folder(sc.master))
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint folder (not created here)."""
    safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in label)
    return f"{checkpoint_root(spark)}/snapmerge/{safe}-{uuid.uuid4().hex[:12]}"


def unique_tag(length: int = 8) -> str:
    """A short random tag for run-specific catalog names."""
    return uuid.uuid4().hex[:length]
