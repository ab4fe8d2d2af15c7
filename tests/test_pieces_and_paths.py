"""Transcription by path and in pieces, exports to storage, appends and slices, on audio made up here."""

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscribe.functions import wav
from callscribe.models.recognizers import RecognizerSpec
from callscribe.operators.pieces import quiet_cuts, transcribe_pieces
from callscribe.operators.transcribe import transcribe
from callscribe.plans.transcribe_jobs import transcribe_incremental, transcribe_stereo_path_list
from callscribe.schemas import AUDIO_FILE_SCHEMA
from callscribe.sources import tables

RATE = 8000
SPEC = RecognizerSpec(backend="energy", sample_rate=RATE)
T0 = dt.datetime(2026, 1, 1)


def call(seconds, *bursts, channels=2):
    """A recording with a tone on (channel, start, end)."""
    t = np.arange(int(seconds * RATE)) / RATE
    samples = np.zeros((len(t), channels))
    for channel, start, end in bursts:
        samples[:, channel] += np.where((t >= start) & (t < end), 8000 * np.sin(2 * np.pi * 440 * t), 0)
    return wav.encode_pcm16(samples.round(), RATE)


CALLS = {
    "long.wav": call(35, (0, 1, 3), (1, 4, 8), (0, 12, 15), (1, 21, 22), (0, 30, 34)),
    "mono.wav": call(12, (0, 2, 4), (0, 10.5, 11.5), channels=1),
    "short.wav": call(1, (0, 0.2, 0.6)),
    "silent.wav": call(0),
    "broken.wav": b"not audio",
}


@pytest.fixture(scope="module")
def recordings(spark):
    rows = [(f"file:/r/{name}", T0 + dt.timedelta(days=i), len(data), data) for i, (name, data) in enumerate(CALLS.items())]
    return spark.createDataFrame(rows, AUDIO_FILE_SCHEMA)


def times(text):
    return [t for s in json.loads(text)["segments"] for t in (s["start"], s["end"])]


def test_pieces_join_to_the_whole(recordings):
    whole = {r.path: r.t for r in recordings.select("path", transcribe("content", SPEC).alias("t")).collect()}
    got = {r.path: r for r in transcribe_pieces(recordings, SPEC, piece_seconds=10).collect()}
    assert got.keys() == whole.keys()
    for path, pair in whole.items():
        row = got[path]
        if pair is None:
            assert row.cuts is None and row.transcription is None
            continue
        for a, b in zip(pair, row.transcription):
            assert times(b) == pytest.approx(times(a), abs=0.05)
            assert [s["id"] for s in json.loads(b)["segments"]] == list(range(len(times(b)) // 2))
    cuts = got["file:/r/long.wav"].cuts
    assert len(cuts) >= 3 and all(b - a <= 10 for a, b in zip([0, *cuts], [*cuts, 35]))
    assert got["file:/r/short.wav"].cuts == got["file:/r/silent.wav"].cuts == []


def test_cuts_without_a_quiet_moment_or_room():
    loud = [np.ones(1000)]
    for longest, window in ((100, 7), (1, 1), (3, 50), (999, 1), (1000, 1)):
        edges = [0, *quiet_cuts(loud, longest, window), 1000]
        assert all(0 < b - a <= longest for a, b in zip(edges, edges[1:]))


def test_either_side_by_path(spark, recordings, scratch):
    for name, data in CALLS.items():
        with open(os.path.join(scratch, name), "wb") as out:
            out.write(data)
    paths = spark.createDataFrame([(f"{scratch}/{name}",) for name in [*CALLS, "missing.wav", "long.wav"]], "path string")
    whole = {os.path.basename(r.path): r.t for r in recordings.select("path", transcribe("content", SPEC).alias("t")).collect()}
    whole["missing.wav"] = None
    for side, keep in (("both", (True, True)), ("left", (True, False)), ("right", (False, True))):
        rows = transcribe_stereo_path_list(paths, SPEC, side).collect()
        want = {name: pair and [t if kept else None for t, kept in zip(pair, keep)] for name, pair in whole.items()}
        assert len(rows) == len(want) and {os.path.basename(r.path): r.transcription for r in rows} == want


def test_appends_at_the_same_time_keep_all_rows(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    target = os.path.join(scratch, "t")
    tables.write_table(spark.range(1), target)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: tables.append_table(spark.range(i, i + 1), target), range(1, 9)))
    assert sorted(r.id for r in tables.read_table(spark, target).collect()) == list(range(9))


def test_merges_at_the_same_time_keep_all_rows(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    def add(current, updates):
        return updates if current is None else current.select("id").unionByName(updates)

    target = os.path.join(scratch, "t")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: tables.merge_by_key(spark.range(i, i + 1), target, "id", add, buckets=2), range(8)))
    assert sorted(r.id for r in tables.read_table(spark, target).collect()) == list(range(8))
    assert not [n for n in os.listdir(os.path.join(target, "_commits")) if "draft" in n]


def test_slices_stay_small_when_all_files_share_one_time(spark, recordings, scratch):
    target = os.path.join(scratch, "bronze")
    one = recordings.where("path LIKE '%mono%'")
    same_time = one.select(F.explode(F.sequence(F.lit(1), F.lit(40))).alias("n"), "*").withColumn(
        "path", F.concat(F.lit("file:/r/"), F.col("n").cast("string"), F.lit(".wav"))).drop("n")
    assert transcribe_incremental(same_time, target, SPEC, slice_files=5).count() == 40
    commits = os.path.join(target, "_commits")
    sizes = [spark.read.parquet(os.path.join(target, v)).count() for v in os.listdir(target) if v.startswith("v")]
    assert sum(sizes) == 40 and max(sizes) <= 15
    before = sorted(os.listdir(commits))
    assert transcribe_incremental(same_time, target, SPEC).count() == 0 and sorted(os.listdir(commits)) == before


def test_incremental_run_in_slices_continues_after_a_stop(spark, recordings, scratch):
    target = os.path.join(scratch, "bronze")
    first = transcribe_incremental(recordings.where("path like '%mono%'"), target, SPEC)
    assert first.count() == 1
    rest = transcribe_incremental(recordings, target, SPEC, slice_files=1)
    assert rest.count() == len(CALLS) - 1
    assert len(os.listdir(os.path.join(target, "_commits"))) >= 4
    assert transcribe_incremental(recordings, target, SPEC).count() == 0
    assert sorted(r.path for r in tables.read_table(spark, target).collect()) == sorted(f"file:/r/{n}" for n in CALLS)
