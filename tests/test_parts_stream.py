"""Calls joined from parts: the same result for any order of arrival, batches and restarts."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from callscribe.functions import wav
from callscribe.streaming import jobs, parts

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def made_up_call(seed, seconds):
    rng = np.random.default_rng(seed)
    return wav.encode_pcm16(rng.integers(-9000, 9000, (seconds * 800, 2)), 800)


def cut(path, call, mark=True, missing=()):
    """Parts of one second, delivered a second apart."""
    info = wav.parse_header(call)
    step = info.sample_rate * info.frame_bytes
    raw = call[info.data_offset :]
    pieces = [raw[a : a + step] for a in range(0, len(raw), step)]
    return [
        (path, k + 1, T0 + dt.timedelta(seconds=k), mark and k == len(pieces) - 1, wav.encode_same_coding(info, piece))
        for k, piece in enumerate(pieces) if k + 1 not in missing
    ]


CALLS = {f"call-{k}": made_up_call(k, k + 1) for k in range(5)}


@pytest.mark.parametrize("seed,files,restart", [(1, 1, False), (2, 4, True), (3, 7, True)])
def test_order_batches_and_restarts_change_nothing(spark, scratch, seed, files, restart):
    rows = [p for name, call in CALLS.items() for p in cut(name, call)]
    rows += cut("unmarked", CALLS["call-4"], mark=False) + cut("gap", CALLS["call-4"], missing=(2,))
    pick = random.Random(seed)
    rows += pick.sample(rows, 8)  # delivered twice
    pick.shuffle(rows)
    folder, sink, checkpoint = (os.path.join(scratch, n) for n in ("parts", "calls", "checkpoint"))

    def arrive(some):
        spark.createDataFrame(some, parts.PART_SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    def run():
        stream = jobs.table_stream(spark, folder, spark.createDataFrame([], parts.PART_SCHEMA).schema, max_files=1)
        jobs.run_to_end(parts.calls_from_parts(stream, sink, checkpoint))
        return {r.path: r for r in spark.read.parquet(sink).collect()}

    for k in range(files):
        arrive(rows[k::files])
        if restart:
            found = run()
            assert all(r.complete for r in found.values())
    assert set(run()) == set(CALLS)  # given out while the stream goes on
    parts.end_of_parts(spark).write.mode("append").parquet(folder)
    found = run()
    assert set(found) == {*CALLS, "unmarked", "gap"} and spark.read.parquet(sink).count() == 7
    for name, call in CALLS.items():
        r = found[name]
        assert (r.parts, r.complete, r.sample_rate, r.channels, r.frames) == (len(cut(name, call)), True, 800, 2, wav.parse_header(call).frames)
        assert bytes(r.content) == call
    assert (found["unmarked"].complete, bytes(found["unmarked"].content)) == (False, CALLS["call-4"])
    assert (found["gap"].complete, found["gap"].parts, found["gap"].frames) == (False, 4, 3200)
