"""Session helpers: reading tables by name and a shared folder for cutting lineage."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the running context or ``spark.checkpoint.dir``. Only a local-mode session
    without either gets a fresh folder of its own, since a single machine is its own cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that cut lineage need a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="callscribe-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint folder for one run's intermediate tables."""
    base = checkpoint_dir(spark)
    local = base[len("file:"):] if base.startswith("file:") else base
    if "://" in local:
        import uuid

        return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    os.makedirs(local, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{label}-", dir=local)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it without its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Actions inside hand rows to Python 4 MB at a time, not 64 MB, unless the session sets a size itself.

    For rows that hold whole files: every worker has a batch in memory several times over.
    """
    if spark.conf.get(BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers (once per Spark application).

    Pandas UDFs defined in the package are pickled by reference, so workers need the package
    itself. It is zipped from the driver's copy and distributed with ``addPyFile``.
    """
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="callscribe-pkg-"), "callscribe.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
