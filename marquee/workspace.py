"""Shared working folders for jobs that write intermediate or output tables.

Jobs write under the cluster's checkpoint folder (``spark.checkpoint.dir``), which
is shared storage every executor and the driver can reach. A machine-local
temporary folder is only used when Spark runs in local mode and no checkpoint
folder is configured, as in tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only in local mode."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so jobs can "
            "write intermediate tables that survive the loss of an executor")
    local = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder path for one run of a job (not yet created)."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per application).

    Jobs that run Python inside tasks (Pandas UDFs) need the package on every
    executor. When it is not installed there, a zip of it is staged on the
    driver and distributed with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="marquee-package-")
    archive = os.path.join(staging, "marquee.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(app)
