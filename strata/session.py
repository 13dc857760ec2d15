"""Session helpers: the shared folder used for lineage cuts and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

_local_roots: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting points at storage every executor can reach, and this function only reads it.
    When it is unset in a local session (as in tests) one local folder is created per application and used as
    the checkpoint folder too, so ``DataFrame.checkpoint`` works; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    app = sc.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="strata-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_local_roots[app])
    return _local_roots[app]


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one job run; nothing else is written there."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
