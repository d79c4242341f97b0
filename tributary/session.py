"""Session settings every job relies on, and the shared scratch area for writes.

Jobs never build their own SparkSession; they take the caller's and only adjust
what results depend on (the session time zone) or what workers need (this package
on their Python path).
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every timestamp in the data model is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    master = _conf(spark, "spark.master") or ""
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` as the cluster sets it. Only a local session
    without that setting gets a fresh private folder, which is then registered as
    the checkpoint directory so ``DataFrame.checkpoint()`` works too.
    """
    base = _conf(spark, "spark.checkpoint.dir")
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        base = tempfile.mkdtemp(prefix="tributary-")
        spark.sparkContext.setCheckpointDir(base)
    elif _needs_context_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def _needs_context_checkpoint_dir(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.getCheckpointDir() is None
    except Exception:
        return False


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, once per SparkContext.

    Pandas UDFs and grouped-map functions defined here are pickled by reference,
    so every executor needs the package; this is what ``--py-files`` does at submit.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tributary-pyfiles-")
    archive = os.path.join(out_dir, "tributary.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
