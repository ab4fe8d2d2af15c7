"""Transcript flattening, ordering and analytics, checked against plain-Python versions.

The stored rows are made up for the tests, including the odd ones the jobs must survive.
"""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from callscribe.functions.validation import transcript_status
from callscribe.operators import analytics, corpus
from callscribe.operators import transcripts as tr
from callscribe.operators.ranking import number_within
from callscribe.schemas import BRONZE_SCHEMA


def seg(i, start, end, text, **kw):
    return {"id": i, "seek": 0, "start": start, "end": end, "text": text, "tokens": kw.get("tokens", [1, 2]),
            "temperature": 0.0, "avg_logprob": kw.get("lp", -0.2), "compression_ratio": kw.get("cr", 1.0),
            "no_speech_prob": kw.get("ns", 0.1)}


def tj(segments, language="en"):
    return json.dumps({"text": "".join(s["text"] for s in segments), "segments": segments, "language": language})


T0 = dt.datetime(2026, 3, 1, 12, 0)

ROWS = [
    # A nested interjection and equal end times on both sides.
    ("a.wav", T0, 10, [tj([seg(0, 0.0, 5.0, " long"), seg(1, 6.0, 7.0, " tail")]),
                       tj([seg(0, 1.0, 2.0, " short"), seg(1, 3.0, 7.0, " same end")], "es")], "base", T0),
    # An older version of a.wav: never chosen as current.
    ("a.wav", T0 - dt.timedelta(days=1), 9, [tj([seg(0, 0.0, 1.0, " old")]), tj([])], "base", T0),
    # Odd rows: one element, null element, malformed text, NaN and -Infinity, unknown keys.
    ("b.wav", T0, 5, ['{"text": " x", "segments": [{"id": 0, "start": NaN, "end": -Infinity, "text": " x", "words": []}]}'],
     None, T0),
    ("c.wav", T0, 5, [None, '{"text": "broken", "segments": [{"id": 0'], None, T0),
    ("d.wav", T0, 5, None, None, T0),
    ("e.wav", T0, 5, [tj([seg(0, 0.5, 1.5, " hi", tokens=None)]), tj([seg(0, 1.0, 2.0, " HI  there", lp=float("-inf"))]),
                      "ignored third"], "medium", T0),
]


@pytest.fixture()
def stored(spark):
    return spark.createDataFrame(ROWS, BRONZE_SCHEMA)


def python_segments(rows):
    out = []
    for path, _m, _l, pair, _model, at in rows:
        for k, who in enumerate(("left", "right")):
            text = pair[k] if pair is not None and len(pair) > k else None
            try:
                obj = json.loads(text) if text else None
            except ValueError:
                obj = None
            if not isinstance(obj, dict) or not isinstance(obj.get("segments"), list):
                continue
            for s in obj["segments"]:
                out.append((path, at, who, s.get("id"), s.get("start"), s.get("end"), s.get("text")))
    return out


def test_segments_one_pass_matches_python(stored):
    got = tr.segments(stored, keep=("path", "transcribed_at")).select(
        "path", "transcribed_at", "who", "id", "start", "end", "text"
    ).collect()
    expected = python_segments(ROWS)

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, map(tuple, got)), key=repr) == sorted(map(key, expected), key=repr)


def test_conversation_order_within_current_row(stored):
    rows = tr.conversation(tr.latest_per_path(stored), keep=("path",)).where("path = 'a.wav'").orderBy("seq").collect()
    assert [(r.who, r.id) for r in rows] == [("right", 0), ("left", 0), ("right", 1), ("left", 1)]
    assert [r.seq for r in rows] == [1, 2, 3, 4]
    assert {r.language for r in rows if r.who == "right"} == {"es"}


def test_latest_per_path_picks_latest_version(stored):
    latest = {r.path: r.length for r in tr.latest_per_path(stored).collect()}
    assert latest["a.wav"] == 10 and len(latest) == 5


def test_number_within_matches_sorted_rank(spark):
    data = [("hot", float(i % 7), i) for i in range(400)] + [("cold", 1.0, 1), ("cold", 0.5, 2)]
    df = spark.createDataFrame(data, "path string, end double, id int")
    order = [F.col("end").asc_nulls_first(), F.col("id").asc_nulls_first()]
    for partitions in (1, 5):
        got = number_within(df, "path", order, "seq", partitions)
        by_path = {}
        for r in got.collect():
            by_path.setdefault(r.path, []).append((r.seq, r.end, r.id))
        for path, rows in by_path.items():
            assert [seq for seq, _e, _i in sorted(rows)] == list(range(1, len(rows) + 1))
            assert [(e, i) for _s, e, i in sorted(rows)] == sorted((e, i) for _s, e, i in rows)


def test_crosstalk_matches_brute_force(spark):
    segs_l = [seg(0, 0.0, 2.0, "a"), seg(1, 3.0, 6.0, "b"), seg(2, 4.0, 5.0, "c"), seg(3, 8.0, 8.0, "d")]
    segs_r = [seg(0, 1.0, 3.5, "x"), seg(1, 2.0, 2.0, "y"), seg(2, 5.5, 9.0, "z")]
    df = spark.createDataFrame([("p", T0, 1, [tj(segs_l), tj(segs_r)], None, T0)], BRONZE_SCHEMA)
    row = analytics.crosstalk_overlaps(df).collect()[0]
    pairs = sum(1 for a in segs_l for b in segs_r if min(a["end"], b["end"]) - max(a["start"], b["start"]) > 0)

    def covered(segs, t):
        return any(s["start"] <= t < s["end"] for s in segs)

    step = 0.001
    overlap = sum(step for i in range(10000) if covered(segs_l, i * step + step / 2) and covered(segs_r, i * step + step / 2))
    assert row.overlapping_pairs == pairs
    assert abs(row.overlap_seconds - overlap) < 0.01


def test_talk_time_and_silence(stored):
    current = tr.latest_per_path(stored)
    talk = {(r.path, r.who): r for r in analytics.speaker_talk_time(current).collect()}
    assert talk[("a.wav", "left")].segments == 2 and talk[("a.wav", "left")].talk_seconds == pytest.approx(6.0)
    assert talk[("e.wav", "left")].tokens == 0
    silent = {r.path: r.silent for r in analytics.silent_sides(current).collect()}
    assert silent == {"b.wav": "right", "c.wav": "both", "d.wav": "both"}


def test_flags_and_phrase_search(stored):
    current = tr.latest_per_path(stored)
    flags = {(r.path, r.who): r for r in analytics.low_confidence_segments(current).collect()}
    assert flags[("e.wav", "right")].low_logprob
    found = analytics.phrase_search(current, "hi   THERE").collect()
    assert [(r.path, r.who) for r in found] == [("e.wav", "right")]


def test_json_object_detection(spark):
    texts = ['{"a": NaN}', '{"a": 1', "[1]", "", "  ", "null", None, ' {"segments": []} ']
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    assert [r.v for r in df.select(tr.is_json_object("j").alias("v")).collect()] == [True, False, False, False, False, False, False, True]


def test_round_trip_json_keeps_parsed_value(stored):
    rows = tr.sides(stored, keep=("path",)).where(tr.is_json_object("json"))
    again = rows.select(tr.parse("json").alias("a"), tr.parse(tr.to_json_text(tr.parse("json"))).alias("b"))
    for r in again.collect():
        assert repr(r.a) == repr(r.b)


def test_dedup_and_upsert_idempotent(spark, stored):
    doubled = stored.unionByName(stored)
    assert corpus.transcript_dedup(doubled).count() == len(ROWS)
    once = corpus.upsert_latest(None, stored)
    twice = corpus.upsert_latest(once, stored)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_response_latency_matches_brute_force(spark):
    left = [seg(0, 0.0, 2.0, "a"), seg(1, 5.0, 6.0, "b"), seg(2, 6.5, 7.0, "c"), seg(3, 9.0, 8.0, "reversed")]
    right = [seg(0, 2.5, 4.0, "x"), seg(1, 5.5, 8.0, "y"), seg(2, 10.0, 11.0, "z")]
    df = spark.createDataFrame([("p", T0, 1, [tj(left), tj(right)], None, T0)], BRONZE_SCHEMA)
    got = {r.who: r for r in analytics.response_latency(df).collect()}
    timed = sorted(
        [(s["start"], s["end"], "left", s["id"]) for s in left if s["end"] >= s["start"]]
        + [(s["start"], s["end"], "right", s["id"]) for s in right if s["end"] >= s["start"]]
    )
    lat = {"left": [], "right": []}
    for a, b in zip(timed, timed[1:]):
        if a[2] != b[2]:
            lat[b[2]].append(b[0] - a[1])
    for who, values in lat.items():
        row = got[who]
        assert row.responses == len(values)
        assert row.mean_latency_s == pytest.approx(sum(values) / len(values))
        assert row.median_latency_s == pytest.approx(sorted(values)[(len(values) + 1) // 2 - 1])
        assert (row.min_latency_s, row.max_latency_s) == pytest.approx((min(values), max(values)))
        assert row.interruptions == sum(v < 0 for v in values)


def test_normalization_fast_path_matches_python(spark):
    from callscribe.functions.text import normalize, with_normalized

    # Made-up texts covering ASCII, German sharp s, decomposed accents and odd spacing.
    texts = ["  Account  NUMBER\t", "Straße", "Café au lait", "e\u0301te\u0301", "\x1cspaced\x1f out ", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    for collapse in (True, False):
        got = {r.i: r.n for r in with_normalized(df, "text", "n", collapse).collect()}
        assert got == {i: normalize(t, collapse) for i, t in enumerate(texts)}


def test_long_pauses_match_brute_force(spark):
    left = [seg(0, 0.0, 2.0, "a"), seg(1, 9.0, 10.0, "b"), seg(2, 3.0, 7.5, "c")]
    right = [seg(0, 1.0, 3.0, "x"), seg(1, 13.0, 14.0, "y"), seg(2, 14.5, 15.0, "z")]
    df = spark.createDataFrame([("p", T0, 1, [tj(left), tj(right)], None, T0)], BRONZE_SCHEMA)
    got = sorted((r.pause_start, r.pause_s, r.resumed_by) for r in analytics.long_pauses(df, 1.0).collect())
    spans = sorted([(s["start"], s["end"], "left") for s in left] + [(s["start"], s["end"], "right") for s in right])
    want, latest = [], None
    for start, end, who in spans:
        if latest is not None and start - latest >= 1.0:
            want.append((latest, start - latest, who))
        latest = end if latest is None else max(latest, end)
    assert got == sorted(want) and len(want) == 2


def test_speaker_dominance_matches_brute_force(spark):
    left = [seg(0, 0.0, 2.0, "a"), seg(1, 5.0, 9.5, "b"), seg(2, 9.0, 8.0, "reversed")]
    right = [seg(0, 2.0, 4.0, "x"), seg(1, 10.0, 11.0, "y")]
    df = spark.createDataFrame([("p", T0, 1, [tj(left), tj(right)], None, T0)], BRONZE_SCHEMA)
    row = analytics.speaker_dominance(df).first()
    lt = sum(s["end"] - s["start"] for s in left if s["end"] >= s["start"])
    rt = sum(s["end"] - s["start"] for s in right)
    assert (row.left_talk_s, row.right_talk_s) == pytest.approx((lt, rt))
    assert row.left_share == pytest.approx(lt / (lt + rt)) and row.dominant == "left"
    assert (row.longest_segment_s, row.longest_segment_who) == (4.5, "left")


def test_hot_path_is_spread_over_tasks_and_numbered_exactly(spark):
    from callscribe.operators import ranking

    # Made-up segments: one always-on path holds a third of the rows.
    rows = [("hot", float(i % 997), i % 3, i) for i in range(6000)]
    rows += [(f"call{i % 400}", float(i % 50), i % 2, i) for i in range(12000)]
    df = spark.createDataFrame(rows, "path string, end double, who int, id int")
    order = [F.col("end").asc_nulls_first(), F.col("who").asc_nulls_first(), F.col("id").asc_nulls_first()]
    numbered = ranking.number_within(df, "path", order, "seq", num_partitions=8)
    hot = numbered.where("path = 'hot'")
    got = [r.id for r in hot.orderBy("seq").collect()]
    assert got == [i for _e, _w, i in sorted((float(i % 997), i % 3, i) for i in range(6000))]
    assert sorted(r.seq for r in hot.collect()) == list(range(1, 6001))
    spread = df.repartitionByRange(8, "path", *order).where("path = 'hot'").select(F.spark_partition_id().alias("p"))
    assert spread.distinct().count() > 1
    latest = tr.latest_per_path(spark.createDataFrame(
        [("hot", T0 + dt.timedelta(seconds=i), i, None, None, T0) for i in range(3000)], BRONZE_SCHEMA))
    assert latest.first().length == 2999


def test_texts_that_only_begin_like_a_transcript_have_no_segments(spark):
    # Made-up corrupted texts: what follows the object makes the whole text unreadable.
    good = tj([seg(0, 0.0, 1.0, " a")])
    texts = [good, " \n" + good + "\n", good + "] more text", good + ", {}", good + "}", good[:-1], "[" + good + "]", "5", '"x"', "[]", "",
             "[" * 5000, '{"segments": [{"id": 0, "text": NaN, "start": 1.5}], "text": NaN, "language": "en"}',
             '{"segments": [{"id": 0, "text": "\\"NaN\\"", "start": "NaN"}]}']
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", tr.parse("t").alias("p"), transcript_status("t").alias("s"))
    found = {r.k: r for r in rows.collect()}
    assert [k for k, r in found.items() if r.p is not None] == [0, 1, 12, 13]
    assert [k for k, r in found.items() if r.s in ("malformed", "blank")] == list(range(2, 12))
    assert found[0].p == found[1].p and found[0].p.segments[0].text == " a"
    odd = found[12].p
    assert (odd.text, odd.segments[0].text, odd.segments[0].start, odd.language) == (None, None, 1.5, "en")
    assert (found[13].p.segments[0].text, found[13].p.segments[0].start) == ('"NaN"', None)
