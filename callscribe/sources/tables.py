"""Stored tables that can be replaced without a window in which they are unreadable.

Spark's plain Parquet overwrite deletes the old files before the new ones are complete, so a
failed job leaves an empty folder. Here every write goes into a new version folder inside the
table folder, and a small commit marker, written only after the job succeeded, makes it
current. Readers take the version named by the latest marker. Old versions stay until an
operator removes them. Where Delta Lake is installed, ``fmt="delta"`` uses it instead.

All file operations go through Hadoop's FileSystem API, so the table folder may live on any
storage the cluster can write (HDFS, object stores, shared mounts).
"""

from __future__ import annotations

import json
import threading
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"

# Local disks look for the new name and rename in two steps; threads of one application take turns.
_RENAMING = threading.Lock()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, target: str) -> list[str]:
    """The committed versions, oldest first."""
    fs, commits = _fs(spark, f"{target.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(commits)]
    return sorted(n[: -len(".commit")] for n in names if n.endswith(".commit"))


def _latest_version(spark: SparkSession, target: str) -> str | None:
    return next(reversed(_versions(spark, target)), None)


def _marker(spark: SparkSession, target: str, version: str) -> dict:
    fs, marker = _fs(spark, f"{target.rstrip('/')}/{COMMITS}/{version}.commit")
    stream = fs.open(marker)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    content = json.loads(text) if text else [version]
    return content if isinstance(content, dict) else {"parts": content}


def _parts(spark: SparkSession, target: str, version: str) -> list[str]:
    """Folders making up a committed version: those its marker lists, below additions since the last full list."""
    parts: list[str] = []
    for name in reversed([v for v in _versions(spark, target) if v <= version]):
        marker = _marker(spark, target, name)
        parts = marker["parts"] + parts
        if not marker.get("adds"):
            break
    return parts


def _commit(spark: SparkSession, target: str, version: str, parts: list[str], **more) -> bool:
    """Make a version current; False if that version has been committed already.

    The marker is written under another name and renamed, so readers never see half of it.
    """
    jvm = spark.sparkContext._jvm
    commits = f"{target.rstrip('/')}/{COMMITS}"
    fs, draft = _fs(spark, f"{commits}/{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps({"parts": parts, **more}).encode("utf-8")))
    finally:
        stream.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    never_replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        with _RENAMING:
            files.rename(draft, jvm.org.apache.hadoop.fs.Path(f"{commits}/{version}.commit"), never_replace)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def _new_version() -> str:
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def _version_after(version: str | None) -> str:
    """The one name for a merge into ``version``: of two such merges, only the first can be committed."""
    return f"v{int(version[1:16]) + 1 if version else 0:015d}-merged"


def table_exists(spark: SparkSession, target: str, fmt: str = "parquet") -> bool:
    """True when ``target`` holds a committed table."""
    if fmt == "delta":
        fs, path = _fs(spark, f"{target.rstrip('/')}/_delta_log")
        return bool(fs.exists(path))
    return _latest_version(spark, target) is not None


def write_table(df: DataFrame, target: str, fmt: str = "parquet") -> str:
    """Replace the rows and schema of the table at ``target`` with ``df``.

    The previous contents stay readable until the new version is complete. Returns the
    version folder written (or ``target`` for Delta).
    """
    if fmt == "delta":
        df.write.format("delta").mode("overwrite").option("overwriteSchema", "true").save(target)
        return target
    spark = df.sparkSession
    version = _new_version()
    folder = f"{target.rstrip('/')}/{version}"
    df.write.format(fmt).mode("errorifexists").save(folder)
    _commit(spark, target, version, [version])
    return folder


def append_table(df: DataFrame, target: str, fmt: str = "parquet") -> str:
    """Add ``df``'s rows to the table at ``target`` without rewriting the rows already there.

    The new rows become visible together, when their commit marker is written. The marker lists only
    what it adds, so writers that append at the same time lose none of each other's rows.
    """
    if fmt == "delta":
        df.write.format("delta").mode("append").save(target)
        return target
    spark = df.sparkSession
    version = _new_version()
    folder = f"{target.rstrip('/')}/{version}"
    df.write.format(fmt).mode("errorifexists").save(folder)
    _commit(spark, target, _new_version(), [version], adds=True)
    return folder


def read_table(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read the current version of a table written by :func:`write_table`."""
    if fmt == "delta":
        return spark.read.format("delta").load(target)
    version = _latest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no committed table at {target}")
    folders = [f"{target.rstrip('/')}/{part}" for part in _parts(spark, target, version)]
    if not folders:
        raise FileNotFoundError(f"the committed table at {target} has no rows")
    return spark.read.format(fmt).load(folders)


BUCKET_COLUMN = "_bucket"


def _bucket_of(part: str) -> int | None:
    marker = f"/{BUCKET_COLUMN}="
    return int(part.rsplit(marker, 1)[1]) if marker in part else None


def merge_by_key(updates: DataFrame, target: str, key: str, merge, buckets: int = 64) -> str:
    """Merge ``updates`` into the table at ``target``, rewriting only the key buckets they touch.

    The table is kept as ``buckets`` hash buckets of ``key``, the unit that a merge rewrites. The count is
    fixed when the table is first written and recorded with it; later merges use the recorded count.
    However large a bucket is, Spark spreads its rows over as many tasks as their size asks for. ``merge(current, updates)``
    receives the current rows of the touched buckets (or None for a new table) and the updates,
    and returns those buckets' new rows; untouched buckets are carried into the new version by
    reference. The new version becomes current only when its commit marker is written. If another merge
    was committed in the meantime, this one starts again from that merge's result, so neither is lost.
    """
    while True:
        folder = _try_merge(updates, target, key, merge, buckets)
        if folder:
            return folder


def _try_merge(updates: DataFrame, target: str, key: str, merge, buckets: int) -> str | None:
    spark = updates.sparkSession
    current_version = _latest_version(spark, target)
    marker = _marker(spark, target, current_version) if current_version else {"parts": []}
    parts = _parts(spark, target, current_version) if current_version else []
    buckets = marker.get("buckets") or buckets
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    bucketed = [p for p in parts if _bucket_of(p) is not None]
    if current_version and (len(bucketed) != len(parts) or not marker.get("buckets")):
        raise ValueError(f"{target} is not stored in key buckets; rewrite it with merge_by_key first")
    touched = {r[0] for r in updates.select(bucket.alias("b")).distinct().collect()}
    keep = [p for p in bucketed if _bucket_of(p) not in touched]
    rewrite = [f"{target.rstrip('/')}/{p}" for p in bucketed if _bucket_of(p) in touched]
    current = spark.read.parquet(*rewrite) if rewrite else None
    merged = merge(current, updates).withColumn(BUCKET_COLUMN, bucket)
    version = _new_version()
    folder = f"{target.rstrip('/')}/{version}"
    merged.hint("rebalance", BUCKET_COLUMN).write.partitionBy(BUCKET_COLUMN).mode("errorifexists").parquet(folder)
    fs, root = _fs(spark, folder)
    if not keep and not any(status.isDirectory() for status in fs.listStatus(root)):
        # Without any row there is no bucket; an empty one keeps the schema readable.
        merged.drop(BUCKET_COLUMN).limit(0).write.parquet(f"{folder}/{BUCKET_COLUMN}=0")
    written = [
        f"{version}/{status.getPath().getName()}"
        for status in fs.listStatus(root)
        if status.getPath().getName().startswith(f"{BUCKET_COLUMN}=")
    ]
    committed = _commit(spark, target, _version_after(current_version), sorted(keep + written), buckets=buckets)
    return folder if committed else None
