"""Bookkeeping over the recordings and the stored transcripts.

Which transcripts are current, which recordings still need a run, which rows are repeats, and
which recordings are byte-identical copies. The hot always-on line holds a large share of the
transcript rows, so every per-path step here aggregates with a map-side partial combine or joins
on the full file-version key (path, time, length), which spreads that line's rows over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscribe.operators.transcripts import latest_per_path
from callscribe.schemas import BRONZE_COLUMNS
from callscribe.session import cut_lineage

VERSION_KEY = ["path", "modificationTime", "length"]


def file_name(path: str = "path"):
    """The name after the last ``/`` of a path column."""
    return F.regexp_extract(F.col(path), r"([^/]*)$", 1)


def transcript_dedup(stored: DataFrame) -> DataFrame:
    """One row per distinct stored row, all columns compared (arrays element by element)."""
    return stored.select(*BRONZE_COLUMNS).dropDuplicates()


def upsert_latest(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``target`` keyed by path, keeping each path's latest row.

    A row wins when its (modificationTime, transcribed_at) is later, so the result does not
    depend on row order or on how the updates were split into batches, and merging the same
    rows again changes nothing.
    """
    rows = updates.select(*BRONZE_COLUMNS)
    if target is not None:
        rows = target.select(*BRONZE_COLUMNS).unionByName(rows)
    return latest_per_path(rows)


def audio_candidates(recordings: DataFrame) -> DataFrame:
    """Recordings a transcription run would take: ``.wav`` in any case, not hidden, not empty."""
    name = file_name()
    return recordings.where(
        F.lower(name).endswith(".wav") & ~name.startswith("_") & ~name.startswith(".") & (F.col("length") > 0)
    )


def untranscribed(recordings: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate recordings whose current version has no stored transcript.

    ``seen_before`` tells whether some transcript exists for another version of the same path.
    """
    candidates = audio_candidates(recordings).select(*VERSION_KEY)
    versions = stored.select(*VERSION_KEY).dropDuplicates()
    paths = stored.select("path").dropDuplicates().withColumn("seen_before", F.lit(True))
    todo = candidates.join(versions, VERSION_KEY, "left_anti")
    return todo.join(paths, "path", "left").select(
        *VERSION_KEY, F.coalesce("seen_before", F.lit(False)).alias("seen_before")
    )


def stale_transcripts(recordings: DataFrame, stored: DataFrame) -> DataFrame:
    """Files present in both tables whose transcripts all describe another file version."""
    current = recordings.select(*VERSION_KEY)
    per_path = stored.groupBy("path").agg(
        F.max("modificationTime").alias("transcribed_version"), F.count(F.lit(1)).alias("transcripts")
    )
    matching = stored.select(*VERSION_KEY).dropDuplicates().join(current, VERSION_KEY, "left_semi").select("path")
    return (
        current.join(per_path, "path")
        .join(matching, "path", "left_anti")
        .select(
            "path",
            "transcribed_version",
            F.col("modificationTime").alias("current_version"),
            F.col("length").alias("current_length"),
            F.col("transcripts").cast("bigint").alias("transcripts"),
        )
    )


def distinct_paths_estimate(stored: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct transcribed paths."""
    return stored.agg(F.approx_count_distinct("path", rsd=relative_error).cast("bigint").alias("paths"))


def duplicate_recordings(recordings: DataFrame) -> DataFrame:
    """Recordings whose non-empty content equals another recording's, byte for byte.

    Content is read and hashed once; the small (path, hash) table is materialized and used by
    both the grouping and the join, so only hashes cross a shuffle, never bytes. A content
    group holding a large share of the files is split by adaptive skew-join handling.
    """
    hashed = cut_lineage(
        recordings.where(F.col("length") > 0).select("path", F.sha2("content", 256).alias("content_sha256"))
    )
    groups = hashed.groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path")
    ).where(F.col("copies") >= 2)
    return hashed.join(groups, "content_sha256").select(
        "path", "content_sha256", F.col("copies").cast("int").alias("copies"), "first_path"
    )


SAFE_SCHEMES = r"(?i)^(https?|file)://"


def manifest_validation(manifest: DataFrame) -> DataFrame:
    """Distinct (name, url) pairs of a download manifest with their copies and a status.

    Status is the first of ``missing_url``, ``unsafe_name``, ``bad_scheme``, ``conflict``
    (the name is listed with another URL) and ``ok``.
    """
    cleaned = manifest.select("name", F.regexp_replace(F.col("url"), r"^\s+|\s+$", "").alias("url"))
    pairs = cleaned.groupBy("name", "url").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    present = F.col("url").isNotNull() & (F.col("url") != "")
    urls_per_name = (
        pairs.where(present).groupBy("name").agg(F.count(F.lit(1)).alias("_urls"))
    )
    name = F.col("name")
    unsafe = (name == "") | name.isin(".", "..") | name.contains("/") | name.contains("\\")
    status = (
        F.when(~F.coalesce(present, F.lit(False)), F.lit("missing_url"))
        .when(unsafe, F.lit("unsafe_name"))
        .when(~F.col("url").rlike(SAFE_SCHEMES), F.lit("bad_scheme"))
        .when(F.coalesce(F.col("_urls"), F.lit(0)) > 1, F.lit("conflict"))
        .otherwise(F.lit("ok"))
    )
    return pairs.join(urls_per_name, "name", "left").select("name", "url", "copies", status.alias("status"))
