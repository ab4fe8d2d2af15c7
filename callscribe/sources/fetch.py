"""Downloading the files named in a manifest into a folder, with a result row per file.

Names are checked first (see :func:`callscribe.operators.corpus.manifest_validation`); only
rows whose status is ``ok`` are fetched. Each fetch has a timeout and a few retries, and a
failure is recorded in the row's ``error`` instead of failing the job. Files go through the
same stage-then-publish path as exports, so a retried task leaves no partial or duplicate file.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscribe.operators.corpus import manifest_validation
from callscribe.session import ship_package
from callscribe.sources.export import Staging, new_staging, publish

FILES_PER_TASK = 100
#: Files that a task downloads at once: it mostly waits for hosts. Each is held in memory until it is written.
AT_ONCE = 16

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("out_path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("written", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def fetch_bytes(url: str, timeout: float, retries: int) -> bytes:
    """The bytes at ``url``, retrying transient failures with a short backoff."""
    last: Exception | None = None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read()
        except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as exc:
            last = exc
            if isinstance(exc, urllib.error.HTTPError) and exc.code < 500:
                break
            if isinstance(exc, (FileNotFoundError, ValueError, http.client.InvalidURL)):
                break
            if attempt < retries:
                time.sleep(min(2**attempt, 8) * 0.1)
    raise OSError(str(last) or type(last).__name__)


def _fetch(batches, staging: str, timeout: float, retries: int):
    folder = Staging(staging)

    def fetch(name: str, url: str) -> dict:
        try:
            data = fetch_bytes(url, timeout, retries)
            folder.write(name, data)
            return dict(name=name, url=url, out_path=name, length=len(data), written=True, error=None)
        except OSError as exc:
            return dict(name=name, url=url, out_path=None, length=None, written=False, error=str(exc))

    with ThreadPoolExecutor(AT_ONCE) as pool:
        for batch in batches:
            yield pd.DataFrame(pool.map(fetch, batch["name"], batch["url"]), columns=[f.name for f in FETCH_SCHEMA.fields])


def fetch_manifest(manifest: DataFrame, target: str, timeout: float = 10.0, retries: int = 2,
                   partitions: int | None = None) -> DataFrame:
    """Download every valid manifest entry into ``target``.

    Output per distinct (name, url): ``name, url, status, out_path, length, written, error``.
    Rows that fail validation are not fetched and keep their status. URLs are dealt
    round-robin over tasks of ``FILES_PER_TASK`` files, so slow hosts do not pile up in one task
    and a lost worker has few files to fetch again. A task waits for ``AT_ONCE`` files at a time.
    """
    spark = manifest.sparkSession
    ship_package(spark)
    checked = manifest_validation(manifest)
    ok = checked.where(F.col("status") == "ok").select("name", "url")
    n = partitions or max(spark.sparkContext.defaultParallelism, ok.count() // FILES_PER_TASK)
    root, staging = new_staging(target)
    fetched = ok.repartition(n).mapInPandas(lambda it: _fetch(it, staging, timeout, retries), FETCH_SCHEMA)
    done = publish(fetched, staging, root)
    return checked.join(done, ["name", "url"], "left").select(
        "name", "url", "status", "out_path", "length", F.coalesce("written", F.lit(False)).alias("written"), "error"
    )
