"""Properties: codings round-trip, trims add up, resampling keeps lengths, and results do not
depend on how rows are partitioned."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from callscribe.functions import wav
from callscribe.functions.resample import output_frames, resample

samples = st.lists(st.integers(-32768, 32767), min_size=0, max_size=400)


@given(samples, st.integers(1, 3), st.sampled_from([8000, 16000, 44100]))
@settings(max_examples=60, deadline=None)
def test_pcm16_round_trip(values, channels, rate):
    frames = len(values) // channels
    s = np.array(values[: frames * channels], dtype=np.int32).reshape(frames, channels)
    buf = wav.encode_pcm16(s, rate)
    info = wav.parse_header(buf)
    assert (info.sample_rate, info.channels, info.frames) == (rate, channels, frames)
    assert np.array_equal(wav.samples16(buf, info), s)


@given(samples, st.integers(0, 500), st.integers(0, 500))
@settings(max_examples=60, deadline=None)
def test_trims_add_up(values, a, b):
    buf = wav.encode_pcm16(np.array(values, dtype=np.int32), 8000)
    info = wav.parse_header(buf)
    once = wav.trim_frames(buf, info, a + b)
    first = wav.trim_frames(buf, info, a)
    twice = wav.trim_frames(first, wav.parse_header(first), b)
    assert once == twice
    assert wav.parse_header(once).frames == max(0, len(values) - a - b)


@given(st.integers(0, 3000), st.sampled_from([(8000, 16000), (44100, 16000), (48000, 16000), (16000, 8000)]))
@settings(max_examples=40, deadline=None)
def test_resample_length(frames, rates):
    src, dst = rates
    y = resample(np.zeros(frames), src, dst)
    assert len(y) == output_frames(frames, src, dst) == -(-frames * dst // src)


@given(st.binary(min_size=0, max_size=200))
@settings(max_examples=200, deadline=None)
def test_header_parser_never_crashes(data):
    result = wav.parse_header(data)
    assert isinstance(result, (str, wav.WavInfo))
    if isinstance(result, wav.WavInfo):
        assert result.frames * result.frame_bytes <= len(data)


def test_flattening_independent_of_partitioning(spark, tables_dir):
    from callscribe.operators import transcripts as tr
    from callscribe.session import read_table

    stored = read_table(spark, f"{tables_dir}/sf0.01", "transcriptions")

    def rows(df):
        return sorted(map(repr, tr.conversation(tr.latest_per_path(df), keep=("path",)).collect()))

    assert rows(stored.repartition(1)) == rows(stored.repartition(7, "transcribed_at"))


intervals = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 6)), min_size=1, max_size=6)


@given(intervals, intervals)
@settings(max_examples=25, deadline=None)
def test_crosstalk_sweep_matches_brute_force(spark, left, right):
    import datetime as dt
    import json

    from callscribe.operators.analytics import crosstalk_overlaps
    from callscribe.schemas import BRONZE_SCHEMA

    def side(spans):
        segs = [{"id": i, "start": float(a), "end": float(a + d), "text": ""} for i, (a, d) in enumerate(spans)]
        return json.dumps({"text": "", "segments": segs, "language": "en"})

    t0 = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([("p", t0, 1, [side(left), side(right)], None, t0)], BRONZE_SCHEMA)
    row = crosstalk_overlaps(df).first()
    ls = [(a, a + d) for a, d in left]
    rs = [(a, a + d) for a, d in right]
    pairs = sum(1 for a in ls for b in rs if min(a[1], b[1]) - max(a[0], b[0]) > 0)
    both = sum(1 for t in range(0, 40) if any(a <= t + 0.5 < b for a, b in ls) and any(a <= t + 0.5 < b for a, b in rs))
    assert row.overlapping_pairs == pairs
    assert row.overlap_seconds == both


keyed_rows = st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 5), st.integers(0, 50)), min_size=1, max_size=80)


@given(keyed_rows, st.sampled_from([1, 4]))
@settings(max_examples=15, deadline=None)
def test_number_within_ranks_like_python(spark, rows, partitions):
    from pyspark.sql import functions as F

    from callscribe.operators.ranking import number_within

    df = spark.createDataFrame(rows, "path string, end int, id int")
    order = [F.col("end").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = {}
    for r in number_within(df, "path", order, "seq", num_partitions=partitions).collect():
        got.setdefault(r.path, []).append((r.seq, r.end, r.id))
    for path, items in got.items():
        assert [s for s, _e, _i in sorted(items)] == list(range(1, len(items) + 1))
        assert [(e, i) for _s, e, i in sorted(items)] == sorted((e, i) for p, e, i in rows if p == path)


times = st.one_of(st.none(), st.sampled_from([float("nan"), 0.0, 1.0, 1.5, 2.0]))
segments_st = st.lists(st.tuples(times, times, st.sampled_from(["a", "b", None])), min_size=0, max_size=5)


@given(segments_st, segments_st)
@settings(max_examples=20, deadline=None)
def test_conversation_order_with_null_and_nan_times(spark, left, right):
    import datetime as dt
    import json
    import math

    from callscribe.operators import transcripts as tr
    from callscribe.schemas import BRONZE_SCHEMA

    def side(segs):
        items = []
        for i, (s, e, text) in enumerate(segs):
            item = {"id": i, "text": text}
            if s is not None:
                item["start"] = s
            if e is not None:
                item["end"] = e
            items.append(item)
        return json.dumps({"text": "", "segments": items, "language": "en"})

    def key(v):
        # Ascending with nulls first and NaN after every number.
        if v is None:
            return (0, 0.0)
        return (2, 0.0) if isinstance(v, float) and math.isnan(v) else (1, v)

    t0 = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([("p", t0, 1, [side(left), side(right)], None, t0)], BRONZE_SCHEMA)
    got = [(r.who, r.id) for r in tr.conversation(df).orderBy("seq").collect()]
    rows = [("left", i, s, e, t) for i, (s, e, t) in enumerate(left)] + [("right", i, s, e, t) for i, (s, e, t) in enumerate(right)]
    want = sorted(rows, key=lambda r: (key(r[3]), key(r[2]), r[0], r[1], (r[4] is not None, r[4] or "")))
    assert got == [(w, i) for w, i, _s, _e, _t in want]
