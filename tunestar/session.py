"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """All calendar logic is defined in UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it, so executors on every
    node can read them back. Only a local-mode session without that setting
    gets a private temporary folder (as in unit tests); on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    configured = tempfile.mkdtemp(prefix="tunestar-")
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base + "/rdd")
    return base


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run below the shared folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base}/tunestar/{label}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    That cuts its lineage, survives lost executors, and lets Spark plan with its true size.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable in executor Python workers, as ``--py-files`` would.

    Python that runs inside tasks (pandas UDFs, ``mapInPandas``) is pickled by
    reference, so workers must import its module. The package's ``.py`` files
    are zipped once per application on the driver and distributed by Spark.
    """
    if package_dir is None:
        package_dir = os.path.dirname(os.path.abspath(__file__))
    package_dir = os.path.abspath(package_dir)
    sc = spark.sparkContext
    key = (sc.applicationId, package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tunestar-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def prepare(spark: SparkSession) -> None:
    """Settings every entry point relies on."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    ship_package(spark)
