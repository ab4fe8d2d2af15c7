"""Recordings that are copies of each other: byte-identical, or another recording with its
beginning cut off, and the families these links form.

A trim B of an original A equals A from some frame k to A's end, so k = frames(A) - frames(B).
Candidates are found with content-defined anchors: a rolling hash over 256-frame windows marks
about one position in 4,096, skipping windows that do not change. Anchors depend only on the
window's content, so every anchor of B is also an anchor of A. Each recording publishes its
distinct anchor keys; a possible copy looks up only its first anchor, which lies in its own
beginning, so recordings that merely share an ending (silence, a closing prompt) do not pair
up. Byte-identical contents are collapsed before any join, and every candidate is verified
exactly by hashing A's samples from frame k on. Copies too short to hold an anchor fall back to
a key on their last 1,000 frames.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscribe.functions import wav
from callscribe.operators.corpus import duplicate_recordings
from callscribe.operators.components import connected_components
from callscribe.session import cut_lineage, ship_package

MIN_COPY_FRAMES = 1000
ANCHOR_WINDOW = 256
ANCHOR_SPACING = 4096
BROADCAST_ROWS = 100_000
BROADCAST_PROBES = 1_000_000

_FP_SCHEMA = (
    "path string, coding string, frames bigint, sample_rate int, tail string, data_sha string, "
    "probe bigint, anchors array<bigint>"
)

_U64 = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer that spreads every input bit over the output (splitmix64's)."""
    x = x + _U64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def anchor_keys(raw: bytes, frame_bytes: int) -> np.ndarray:
    """Keys of the anchor windows of one recording's sample bytes, in position order.

    A key holds the window's content and its distance from the recording's end, which trimming the
    beginning leaves unchanged. Calls that merely open alike therefore have different keys.
    """
    frames = len(raw) // frame_bytes
    if frames < ANCHOR_WINDOW:
        return np.empty(0, dtype=np.int64)
    a = np.frombuffer(raw, dtype=np.uint8, count=frames * frame_bytes).reshape(frames, frame_bytes)
    with np.errstate(over="ignore"):
        weights = _mix(np.arange(1, frame_bytes + 1, dtype=np.uint64))
        v = _mix((a.astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64))
        c = np.concatenate(([_U64(0)], np.cumsum(v, dtype=np.uint64)))
        sums = c[ANCHOR_WINDOW:] - c[:-ANCHOR_WINDOW]
        keys = _mix(sums)
    changed = np.concatenate(([0], np.any(a[1:] != a[:-1], axis=1).astype(np.int64)))
    cc = np.cumsum(changed)
    # Window ending at p (p >= W-1) changes inside when cc[p] - cc[p-W+1] > 0.
    moving = (cc[ANCHOR_WINDOW - 1 :] - cc[: frames - ANCHOR_WINDOW + 1]) > 0
    hits = np.flatnonzero((keys % _U64(ANCHOR_SPACING) == 0) & moving)
    with np.errstate(over="ignore"):
        placed = _mix(keys[hits] ^ _mix((frames - hits).astype(np.uint64)))
    return placed.view(np.int64)


def _fingerprint(batches):
    cols = ["path", "coding", "frames", "sample_rate", "tail", "data_sha", "probe", "anchors"]
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            if content is None:
                continue
            buf = bytes(content)
            info = wav.parse_header(buf)
            if isinstance(info, str):
                continue
            fb = info.frame_bytes
            raw = buf[info.data_offset : info.data_offset + info.frames * fb]
            tail = hashlib.sha256(raw[-MIN_COPY_FRAMES * fb :]).hexdigest() if info.frames >= MIN_COPY_FRAMES else None
            keys = anchor_keys(raw, fb)
            coding = f"{info.codec}/{info.sample_rate}/{info.channels}/{info.bits_per_sample}"
            out.append(dict(path=path, coding=coding, frames=info.frames, sample_rate=info.sample_rate, tail=tail,
                            data_sha=hashlib.sha256(raw).hexdigest(), probe=int(keys[0]) if len(keys) else None,
                            anchors=sorted(set(int(k) for k in keys))))
        frame = pd.DataFrame(out, columns=cols)
        # With a null among them, pandas would hold the 64-bit keys as floats and round them.
        frame["probe"] = pd.array([row["probe"] for row in out], dtype="Int64")
        yield frame


def _suffix_hashes(batches):
    for batch in batches:
        out = []
        for path, content, offsets in zip(batch["path"], batch["content"], batch["offsets"]):
            buf = bytes(content)
            info = wav.parse_header(buf)
            fb = info.frame_bytes
            raw = buf[info.data_offset : info.data_offset + info.frames * fb]
            for k in offsets:
                out.append(dict(path=path, k=int(k), suffix_sha=hashlib.sha256(raw[int(k) * fb :]).hexdigest()))
        yield pd.DataFrame(out, columns=["path", "k", "suffix_sha"])


def fingerprints(recordings: DataFrame) -> DataFrame:
    """Per decodable recording: coding, frames, content hashes, first anchor and anchor keys."""
    ship_package(recordings.sparkSession)
    return recordings.select("path", "content").mapInPandas(_fingerprint, _FP_SCHEMA)


def trimmed_copies(recordings: DataFrame) -> DataFrame:
    """Pairs (original A, copy B) where B equals A from frame k > 0 to its end (B >= 1,000 frames)."""
    fp = cut_lineage(fingerprints(recordings))
    contents = cut_lineage(
        fp.groupBy("coding", "data_sha").agg(
            F.min("path").alias("rep"),
            F.first("frames").alias("frames"),
            F.first("sample_rate").alias("sample_rate"),
            F.first("tail").alias("tail"),
            F.first("probe").alias("probe"),
            F.first("anchors").alias("anchors"),
        )
    )
    originals = contents.select(
        "coding", F.col("data_sha").alias("a_sha"), F.col("frames").alias("a_frames"), F.col("rep").alias("a_rep"),
        "sample_rate", "tail", "anchors",
    )
    copies_ = contents.where(F.col("frames") >= MIN_COPY_FRAMES).select(
        "coding", F.col("data_sha").alias("b_sha"), F.col("frames").alias("b_frames"), "probe", "tail"
    )
    probes = copies_.where(F.col("probe").isNotNull()).select("coding", "b_sha", "b_frames", F.col("probe").alias("key"))
    # The anchor index holds one row per anchor of every recording; the probes one row per
    # distinct content. Broadcasting the probes, when their count is checked to be small enough,
    # keeps the much larger anchor index from being shuffled.
    if probes.count() <= BROADCAST_PROBES:
        probes = F.broadcast(probes)
    by_anchor = originals.select(
        "coding", "a_sha", "a_frames", "a_rep", "sample_rate", F.explode("anchors").alias("key")
    ).join(probes, ["coding", "key"])
    by_tail = copies_.where(F.col("probe").isNull() & F.col("tail").isNotNull()).select("coding", "b_sha", "b_frames", "tail").join(
        originals.where(F.col("tail").isNotNull()).select("coding", "a_sha", "a_frames", "a_rep", "sample_rate", "tail"),
        ["coding", "tail"],
    )
    cols = ["a_sha", "a_rep", "a_frames", "sample_rate", "b_sha", "b_frames"]
    candidates = (
        by_anchor.select(*cols)
        .unionByName(by_tail.select(*cols))
        .where(F.col("a_frames") > F.col("b_frames"))
        .dropDuplicates(["a_sha", "b_sha"])
        .withColumn("k", F.col("a_frames") - F.col("b_frames"))
    )
    candidates = cut_lineage(candidates)
    wanted = candidates.groupBy("a_rep").agg(F.array_distinct(F.collect_list("k")).alias("offsets"))
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    sources = recordings.select("path", "content").join(wanted, recordings["path"] == wanted["a_rep"]).select(
        "path", "content", "offsets"
    )
    ship_package(recordings.sparkSession)
    hashed = sources.mapInPandas(_suffix_hashes, "path string, k bigint, suffix_sha string")
    verified = candidates.join(hashed.withColumnRenamed("path", "a_rep"), ["a_rep", "k"]).where(
        F.col("suffix_sha") == F.col("b_sha")
    )
    members_a = fp.select(F.col("path").alias("original_path"), F.col("data_sha").alias("a_sha"))
    members_b = fp.select(F.col("path").alias("copy_path"), F.col("data_sha").alias("b_sha"))
    pairs = verified.join(members_a, "a_sha").join(members_b, "b_sha")
    return pairs.select(
        "original_path",
        "copy_path",
        F.col("k").cast("bigint").alias("offset_frames"),
        (F.col("k") / F.col("sample_rate")).alias("offset_s"),
    ).dropDuplicates(["original_path", "copy_path"])


def recording_families(recordings: DataFrame) -> DataFrame:
    """Recordings linked by identical content or by trimming, through any chain of links.

    Identical contents link each copy to the least path of its group (a star, never all pairs).
    """
    dup = duplicate_recordings(recordings).where(F.col("path") != F.col("first_path")).select(
        F.col("path").alias("src"), F.col("first_path").alias("dst")
    )
    trims = trimmed_copies(recordings).select(F.col("original_path").alias("src"), F.col("copy_path").alias("dst"))
    families = connected_components(dup.unionByName(trims), "src", "dst")
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return families.join(sizes, "component").where(F.col("members") >= 2).select(
        F.col("node").alias("path"), F.col("component").alias("family"), F.col("members").cast("int").alias("members")
    )
