"""Where a job keeps the files it writes, and how it reads its source tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkRootError(RuntimeError):
    """No shared folder is configured for the files a job writes."""


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for targets, staging and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own (then also used for checkpoints); on a cluster a
    machine-local folder would not be visible to the executors, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise WorkRootError("set spark.checkpoint.dir to a folder on a file system all executors share")
        root = tempfile.mkdtemp(prefix="flowload-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, below the work root."""
    return f"{work_root(spark)}/flowload/{name}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    context = spark.sparkContext
    where = context._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(context._jsc.hadoopConfiguration()), where


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(join_path(source_dir, f"{name}.parquet"))


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a local-mode session.

    The package is zipped once per application into the (local) work root and added with
    ``addPyFile``. On a cluster the package is installed on the executors or passed with
    ``--py-files`` when the application is submitted, so nothing is shipped from here.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not is_local(spark):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = work_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, f"flowload-{app}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
