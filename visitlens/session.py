"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: timestamps are read in UTC, casts fail loudly
# on bad text, and adaptive execution re-plans joins and skewed shuffles.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library's semantics depend on to a session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# Private folders of sessions that name no shared folder, by application.
_PRIVATE_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Folder for stored tables and lineage cuts.

    This is the folder named by ``spark.checkpoint.dir``, or else the checkpoint directory
    set on the context. Only a local session without either gets a private folder, made
    once per application; on a cluster, executors could not see it, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session: the server names the shared folder
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share") from None
        return root
    root = root or _PRIVATE_ROOTS.get(sc.applicationId) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = _PRIVATE_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="visitlens-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the shared folder; reruns overwrite it."""
    return os.path.join(shared_root(spark), *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(tables_dir: str, name: str, kind: str = "parquet") -> str:
    return os.path.join(tables_dir, f"{name}.{kind}")
