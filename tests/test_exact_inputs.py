"""Inputs on which a shortcut would lose or change rows."""

import datetime as dt
import json
import math

from callscribe.models.recognizers import RecognizerSpec
from callscribe.operators import transcripts as tr
from callscribe.operators.components import connected_components
from callscribe.schemas import BRONZE_SCHEMA
from callscribe.sources import tables
from callscribe.streaming import jobs

T0 = dt.datetime(2026, 3, 1, 12, 0)


def _parsed(spark, text):
    return spark.createDataFrame([(text,)], "j string").select(tr.parse("j").alias("p")).first().p


def test_values_of_another_type_are_null(spark):
    # Made-up transcripts with values that the schema doesn't allow.
    odd = '{"text": 7, "language": {"k": 1}, "segments": [{"id": 1, "start": "NaN", "end": NaN, "text": "a"}, 5, {"id": 2, "text": true}]}'
    p = _parsed(spark, odd)
    assert p.text is None and p.language is None and len(p.segments) == 3
    first, second, third = p.segments
    assert (first.id, first.start, first.text) == (1, None, "a") and math.isnan(first.end)
    assert second is None and (third.id, third.text) == (2, None)


def test_digits_in_a_string_stay_text(spark):
    p = _parsed(spark, '{"text": "7", "language": "en", "segments": [{"id": 0, "text": "-1 {"}]}')
    assert (p.text, p.segments[0].text) == ("7", "-1 {")


def test_an_object_followed_by_text_is_unparsable(spark):
    for text in ('{"segments": [{"id": 1}]} x', '{"segments": []}{"a": 1}', '{"segments": []},{"a": 1}', '{"segments": [', "[1]", ""):
        assert _parsed(spark, text) is None, text
    df = spark.createDataFrame([('{"a": 1} ',), ('{"a": 1} x',), (None,)], "j string")
    assert [r[0] for r in df.select(tr.is_json_object("j")).collect()] == [True, False, False]


def test_numbers_without_a_value_are_written_bare(spark):
    text = '{"text":"\\"start\\":\\"NaN\\"","segments":[{"id":0,"start":NaN,"end":-Infinity,"text":"NaN"}],"language":null}'
    out = spark.createDataFrame([(text,)], "j string").select(tr.to_json_text(tr.parse("j"))).first()[0]
    assert '"start":NaN,"end":-Infinity,"text":"NaN"' in out
    assert json.loads(out)["text"] == '"start":"NaN"'


def test_components_follow_a_long_chain(spark):
    links = [(k, k + 1) for k in range(700)] + [(900, 900), (801, 800), (800, 801), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(701), 0), 800: 800, 801: 800, 900: 900}


def test_stored_rows_that_differ_by_microseconds_are_distinct(spark, scratch):
    rows = [("a", T0, 1, ["x", None], None, T0 + dt.timedelta(microseconds=m)) for m in (0, 800, 800)]
    spark.createDataFrame(rows, BRONZE_SCHEMA).write.parquet(f"{scratch}/in")
    stream = jobs.table_stream(spark, f"{scratch}/in", BRONZE_SCHEMA)
    jobs.run_to_end(jobs.bronze_stream_dedup(stream, f"{scratch}/out", f"{scratch}/state"))
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_merging_nothing_gives_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    tables.merge_by_key(empty, f"{scratch}/t", "path", lambda current, updates: updates)
    assert tables.read_table(spark, f"{scratch}/t").count() == 0


def test_a_missing_recognizer_is_not_replaced(monkeypatch):
    monkeypatch.delenv("CALLSCRIBE_RECOGNIZER")
    assert RecognizerSpec().resolved().backend == "whisper"
    assert RecognizerSpec(uri="models:/m/1").resolved().backend == "mlflow"
    monkeypatch.setenv("CALLSCRIBE_RECOGNIZER", "energy")
    assert RecognizerSpec().resolved().backend == "energy"


def test_calls_that_only_open_alike_share_no_anchor():
    import numpy as np

    from callscribe.operators.copies import anchor_keys

    rng = np.random.default_rng(1)
    greeting = rng.integers(0, 256, 60_000, dtype=np.uint8).tobytes()  # made-up samples
    calls = [greeting + rng.integers(0, 256, 20_000 + 2 * k, dtype=np.uint8).tobytes() for k in range(6)]
    keys = [set(anchor_keys(call, 2).tolist()) for call in calls]
    assert all(keys) and not any(a & b for k, a in enumerate(keys) for b in keys[:k])
    assert set(anchor_keys(calls[0][8_000:], 2).tolist()) <= keys[0]


def test_unusable_manifest_entries_go_to_quarantine(spark, scratch):
    from callscribe.plans.transcript_jobs import manifest_validation

    rows = [("a.wav", "https://h/a"), ("b.wav", None), ("../c.wav", "https://h/c")]
    spark.createDataFrame(rows, "name string, url string").write.parquet(f"{scratch}/manifest.parquet")
    manifest_validation(spark, scratch, f"{scratch}/quarantine")
    assert {r.name for r in tables.read_table(spark, f"{scratch}/quarantine").collect()} == {"b.wav", "../c.wav"}


def test_a_copy_is_found_beside_recordings_without_anchors(spark, tables_dir):
    from callscribe.operators.copies import trimmed_copies

    recordings = spark.read.parquet(f"{tables_dir}/sf0.001/recordings.parquet").coalesce(1)
    assert trimmed_copies(recordings).count() == 1
