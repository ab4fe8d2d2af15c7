"""Audio operators, table store and transcription on recordings built in the test."""

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscribe.functions import wav
from callscribe.models.recognizers import EnergySegmenter, RecognizerSpec
from callscribe.operators import audio, copies
from callscribe.operators import transcripts as tr
from callscribe.operators.transcribe import transcribe
from callscribe.plans.transcribe_jobs import write_bronze
from callscribe.schemas import AUDIO_FILE_SCHEMA
from callscribe.sources import tables

T0 = dt.datetime(2026, 3, 1)


def square_and_dc(rate, duration_ms, amp, dc):
    frames = rate * duration_ms // 1000
    left = np.where((np.arange(frames) // 5) % 2 == 0, amp, -amp)
    right = np.full(frames, dc)
    return np.stack([left, right], axis=1)


def bursts(rate, spans, seconds, freq=440.0):
    """Tone bursts at the given (start, end) seconds, silence elsewhere."""
    t = np.arange(int(rate * seconds)) / rate
    x = np.zeros_like(t)
    for a, b in spans:
        on = (t >= a) & (t < b)
        x[on] = 12000 * np.sin(2 * np.pi * freq * t[on])
    return x


@pytest.fixture()
def recordings(spark):
    # Recordings made up for the tests: closed-form signals, tone bursts, a copy, a trim,
    # a hidden and an empty file and a text note.
    stereo = wav.encode_pcm16(square_and_dc(8000, 1000, 1200, -250), 8000)
    mono = wav.encode_pcm16(np.arange(-50, 50) * 100, 16000)
    call = wav.encode_pcm16(np.stack([bursts(8000, [(0.5, 1.5)], 3.0), bursts(8000, [(1.0, 2.5)], 3.0)], axis=1), 8000)
    original = call
    info = wav.parse_header(original)
    trimmed = wav.trim_frames(original, info, 4000)
    rows = [
        ("file:/r/0001.wav", T0, len(stereo), stereo),
        ("file:/r/0002.wav", T0, len(mono), mono),
        ("file:/r/4801.wav", T0, len(call), call),
        ("file:/r/48/copy.wav", T0, len(call), call),
        ("file:/r/trim.wav", T0, len(trimmed), trimmed),
        ("file:/r/_hidden.wav", T0, len(stereo), stereo),
        ("file:/r/empty.wav", T0, 0, b""),
        ("file:/r/note.txt", T0, 5, b"hello"),
    ]
    return spark.createDataFrame(rows, AUDIO_FILE_SCHEMA)


def test_probe_and_stats_closed_form(recordings):
    probe = {r.path: r for r in audio.probe(recordings).collect()}
    assert probe["file:/r/0001.wav"].frames == 8000 and probe["file:/r/0001.wav"].channels == 2
    assert probe["file:/r/note.txt"].reason is not None and probe["file:/r/empty.wav"].reason == "empty file"
    stats = {(r.path, r.channel): r for r in audio.stats(recordings.where("path = 'file:/r/0001.wav'")).collect()}
    left, right = stats[("file:/r/0001.wav", 1)], stats[("file:/r/0001.wav", 2)]
    assert left.min_level == pytest.approx(-1200 / 32768) and left.dc_offset == pytest.approx(0.0)
    assert left.zero_crossings == 8000 // 5 - 1
    assert right.max_level == pytest.approx(-250 / 32768) and right.zero_crossings == 0
    assert stats[("file:/r/0001.wav", 0)].samples == 16000


def test_split_interleave_identity_and_downmix(recordings):
    src = recordings.where("path = 'file:/r/0001.wav'")
    sides = {r.who: r.content for r in audio.split_channels(src).collect()}
    left = wav.samples16(sides["left"], wav.parse_header(sides["left"]))[:, 0]
    right = wav.samples16(sides["right"], wav.parse_header(sides["right"]))[:, 0]
    original = square_and_dc(8000, 1000, 1200, -250)
    assert np.array_equal(np.stack([left, right], axis=1), original)
    mixed = audio.downmix(src).first().content
    m = wav.samples16(mixed, wav.parse_header(mixed))[:, 0]
    assert np.all(np.abs(m - original.mean(axis=1)) <= 1)
    mono = recordings.where("path = 'file:/r/0002.wav'")
    assert audio.downmix(mono).first().content == mono.first().content


def test_decode_lengths_and_trim(recordings):
    rows = {r.path: r for r in audio.decode(recordings, "mix", 16000).collect()}
    assert rows["file:/r/0001.wav"].frames == 16000
    assert rows["file:/r/note.txt"].waveform is None
    trimmed = {r.path: r for r in audio.trim(recordings, 0.5).collect()}
    assert trimmed["file:/r/0001.wav"].frames == 8000 - 4000
    assert trimmed["file:/r/0002.wav"].frames == 0


def test_trimmed_copies_and_families(recordings):
    pairs = {(r.original_path, r.copy_path, r.offset_frames) for r in copies.trimmed_copies(recordings).collect()}
    assert pairs == {("file:/r/4801.wav", "file:/r/trim.wav", 4000), ("file:/r/48/copy.wav", "file:/r/trim.wav", 4000)}
    fam = {r.path: (r.family, r.members) for r in copies.recording_families(recordings).collect()}
    assert fam["file:/r/trim.wav"] == ("file:/r/48/copy.wav", 3)
    assert fam["file:/r/4801.wav"] == ("file:/r/48/copy.wav", 3)
    assert fam["file:/r/0001.wav"] == ("file:/r/0001.wav", 2)


def test_energy_segmenter_finds_bursts():
    result = EnergySegmenter(16000).transcribe((bursts(16000, [(0.5, 1.5), (2.0, 2.4)], 3.0) / 32768).astype(np.float32))
    spans = [(s["start"], s["end"]) for s in result["segments"]]
    assert [s["id"] for s in result["segments"]] == [0, 1]
    assert spans[0] == pytest.approx((0.5, 1.5), abs=0.03) and spans[1] == pytest.approx((2.0, 2.4), abs=0.03)


def test_stereo_equals_left_right_and_bronze_flow(spark, recordings, scratch):
    spec = RecognizerSpec(backend="energy")
    src = recordings.where("path = 'file:/r/4801.wav'")
    row = src.select(
        transcribe("content", spec, "stereo").alias("pair"),
        transcribe("content", spec, "left").alias("l"),
        transcribe("content", spec, "right").alias("r"),
    ).first()
    assert row.pair == [row.l, row.r]
    left = json.loads(row.l)["segments"][0]
    assert (left["start"], left["end"]) == pytest.approx((0.5, 1.5), abs=0.03)

    bronze = write_bronze(recordings, os.path.join(scratch, "bronze"), spec)
    by_path = {r.path: r for r in bronze.collect()}
    assert by_path["file:/r/4801.wav"].error is None and by_path["file:/r/0002.wav"].error is None
    assert "file:/r/_hidden.wav" not in by_path
    conv = tr.conversation(bronze.where("path = 'file:/r/4801.wav'"), keep=("path",)).orderBy("seq").collect()
    assert [(r.who, r.seq) for r in conv] == [("left", 1), ("right", 2)]


def test_one_python_evaluation_per_file(recordings):
    spec = RecognizerSpec(backend="energy")
    pairs = recordings.select("path", transcribe("content", spec, "stereo").alias("transcription"))
    plan = tr.conversation(pairs, keep=("path",)).where("seq > 0")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_table_replace_append_and_failed_write(spark, scratch):
    target = os.path.join(scratch, "t")
    tables.write_table(spark.range(3), target)
    tables.append_table(spark.range(10, 12), target)
    assert sorted(r.id for r in tables.read_table(spark, target).collect()) == [0, 1, 2, 10, 11]
    failing = spark.range(5).select(F.assert_true(F.col("id") < 2).alias("x"))
    with pytest.raises(Exception):
        tables.write_table(failing, target)
    assert sorted(r.id for r in tables.read_table(spark, target).collect()) == [0, 1, 2, 10, 11]
    tables.write_table(spark.range(2).withColumnRenamed("id", "other"), target)
    assert tables.read_table(spark, target).columns == ["other"]


def test_anchors_of_a_trim_are_anchors_of_its_original():
    rng = np.random.default_rng(5)
    original = rng.integers(-3000, 3000, size=(40000, 2)).astype("<i2").tobytes()
    keys = set(copies.anchor_keys(original, 4).tolist())
    for k in (1, 777, 12345):
        trimmed = copies.anchor_keys(original[k * 4 :], 4)
        assert len(trimmed) > 0 and set(trimmed.tolist()) <= keys
    silence = np.zeros((40000, 2), dtype="<i2").tobytes()
    assert len(copies.anchor_keys(silence, 4)) == 0


def test_shared_endings_are_not_copies(spark):
    rng = np.random.default_rng(9)
    ending = rng.integers(-2000, 2000, size=(16000, 1))
    rows = []
    for i in range(5):
        call = np.concatenate([rng.integers(-2000, 2000, size=(12000 + 100 * i, 1)), ending])
        content = wav.encode_pcm16(call, 8000)
        rows.append((f"file:/r/{i}.wav", T0, len(content), content))
    last = rows[-1][3]
    cut = wav.trim_frames(last, wav.parse_header(last), 5000)
    rows.append(("file:/r/cut.wav", T0, len(cut), cut))
    pairs = {(r.original_path, r.copy_path, r.offset_frames) for r in copies.trimmed_copies(spark.createDataFrame(rows, AUDIO_FILE_SCHEMA)).collect()}
    assert pairs == {("file:/r/4.wav", "file:/r/cut.wav", 5000)}


def test_merge_by_key_rewrites_only_touched_buckets(spark, scratch):
    from callscribe.operators.corpus import upsert_latest
    from callscribe.schemas import BRONZE_SCHEMA

    target = os.path.join(scratch, "latest")
    first = [(f"p{i}", T0, i, ["{}"], "m", T0) for i in range(50)]
    tables.merge_by_key(spark.createDataFrame(first, BRONZE_SCHEMA), target, "path", upsert_latest, buckets=8)
    before = set(tables._parts(spark, target, tables._latest_version(spark, target)))
    later = T0 + dt.timedelta(hours=1)
    update = [("p3", T0, 999, ["{}"], "m", later), ("p3", T0, 5, ["{}"], "m", T0 - dt.timedelta(days=1))]
    tables.merge_by_key(spark.createDataFrame(update, BRONZE_SCHEMA), target, "path", upsert_latest, buckets=99)
    after = set(tables._parts(spark, target, tables._latest_version(spark, target)))
    assert len(after - before) == 1 and len(before - after) == 1
    rows = {r.path: r.length for r in tables.read_table(spark, target).collect()}
    assert len(rows) == 50 and rows["p3"] == 999 and rows["p7"] == 7
    assert "_bucket" not in tables.read_table(spark, target).columns


def test_models_in_one_pass_and_unloadable_model(spark, recordings):
    from callscribe.operators.transcribe import transcribe_with_models

    good = RecognizerSpec(backend="energy", uri="models:/good/1")
    narrow = RecognizerSpec(backend="energy", sample_rate=8000, uri="models:/narrow/1")
    broken = RecognizerSpec(backend="factory", factory="no_such_module:Nothing", uri="models:/broken/1")
    rows = transcribe_with_models(recordings.where("path = 'file:/r/4801.wav'"), [good, narrow, broken]).collect()
    by_model = {r.model_uri: r.transcription for r in rows}
    assert set(by_model) == {"models:/good/1", "models:/narrow/1", "models:/broken/1"}
    assert by_model["models:/broken/1"] == [None, None]
    assert json.loads(by_model["models:/narrow/1"][0])["segments"][0]["start"] == pytest.approx(0.5, abs=0.03)


def test_incremental_run_then_rerun_adds_nothing(spark, recordings, scratch):
    from callscribe.plans.transcribe_jobs import transcribe_incremental
    from callscribe.schemas import BRONZE_SCHEMA

    bronze = os.path.join(scratch, "bronze")
    seed = [("file:/r/0001.wav", T0, recordings.where("path = 'file:/r/0001.wav'").first().length, ["{}", "{}"], "base", T0)]
    tables.write_table(spark.createDataFrame(seed, BRONZE_SCHEMA), bronze)
    spec = RecognizerSpec(backend="energy")
    added = {r.path for r in transcribe_incremental(recordings, bronze, spec).collect()}
    assert "file:/r/0001.wav" not in added and "file:/r/_hidden.wav" not in added
    assert {"file:/r/4801.wav", "file:/r/empty.wav"} <= added
    assert transcribe_incremental(recordings, bronze, spec).count() == 0
    assert tables.read_table(spark, bronze).count() == 1 + len(added)


def test_unknown_model_fails_before_audio(spark):
    from callscribe.plans.transcribe_jobs import model_spec

    models = spark.createDataFrame([("models:/a/1", "a", "base", 16000, None, None)],
                                   "model_uri string, name string, size string, sample_rate int, device string, registered_at timestamp")
    assert model_spec(models, "models:/a/1").sample_rate == 16000
    with pytest.raises(KeyError):
        model_spec(models, "models:/missing/9")


def test_probe_reads_headers_past_the_prefix(spark):
    # A made-up file whose LIST chunk holds the bytes "data" and pushes the real data chunk
    # past the first 64 KiB.
    samples = np.arange(100, dtype=np.int16).reshape(50, 2)
    base = wav.encode_pcm16(samples, 8000)
    info = wav.parse_header(base)
    listing = b"LIST" + (70000).to_bytes(4, "little") + b"data" + b"\x00" * 69996
    body = base[12 : info.data_offset - 8] + listing + base[info.data_offset - 8 :]
    buf = b"RIFF" + (len(body) + 4).to_bytes(4, "little") + b"WAVE" + body
    assert wav.parse_header(buf).frames == 50
    df = spark.createDataFrame([("file:/r/long.wav", T0, len(buf), buf)], AUDIO_FILE_SCHEMA)
    row = audio.probe(df).first()
    assert (row.codec, row.frames, row.reason) == ("pcm_s16", 50, None)


def test_bronze_keeps_audio_only_on_request(spark, recordings, scratch):
    spec = RecognizerSpec(backend="energy")
    plain = write_bronze(recordings, os.path.join(scratch, "plain"), spec)
    assert "content" not in plain.columns
    kept = write_bronze(recordings, os.path.join(scratch, "kept"), spec, keep_content=True)
    row = kept.where("path = 'file:/r/4801.wav'").first()
    assert row.content == recordings.where("path = 'file:/r/4801.wav'").first().content


def test_time_bounds_flags_each_problem(spark, recordings):
    from callscribe.operators.analytics import time_bounds_check
    from callscribe.schemas import BRONZE_SCHEMA

    call = recordings.where("path = 'file:/r/4801.wav'").first()

    def tj(*segs):
        return json.dumps({"text": "", "language": "en", "segments": [
            {"id": i, "start": a, "end": b, "text": ""} for i, (a, b) in enumerate(segs)]})

    # Made-up stored transcripts for the 3-second test call; the second row names another version.
    stored = spark.createDataFrame([
        (call.path, call.modificationTime, call.length, [tj((-0.5, 1.0), (2.0, 1.0)), tj((1.0, 3.4), (0.5, 2.0))], "m", T0),
        (call.path, call.modificationTime, call.length + 1, [tj((-1.0, 9.0))], "m", T0),
    ], BRONZE_SCHEMA)
    durations = spark.createDataFrame([(call.path, call.modificationTime, call.length, 3.0)],
                                      "path string, modificationTime timestamp, length bigint, duration_s double")
    got = sorted((r.who, r.id, r.problem) for r in time_bounds_check(stored, durations).collect())
    assert got == [("left", 0, "negative_start"), ("left", 1, "reversed"), ("right", 0, "past_end")]


def test_headerless_clips_and_their_transcripts(spark):
    from callscribe.plans.transcribe_jobs import DEFAULT_SPEC

    samples = (np.arange(-8, 8) * 1000).astype("<i2").tobytes()
    wav_file = wav.encode_pcm16(np.zeros(10), 16000)
    # Made-up clips: good samples, nothing, no bytes, an odd byte count and a whole WAV file.
    clips = spark.createDataFrame(
        [("c/ok.raw", samples), ("c/null.raw", None), ("c/empty.raw", b""), ("c/odd.raw", samples + b"\x01"), ("c/wav.raw", wav_file)],
        "path string, content binary",
    )
    got = {r.path: r for r in audio.pcm_to_float(clips).collect()}
    assert got["c/ok.raw"].frames == 16 and got["c/ok.raw"].waveform[0] == pytest.approx(-8000 / 32768)
    assert (got["c/null.raw"].frames, got["c/null.raw"].error) == (None, None)
    assert (got["c/empty.raw"].frames, got["c/empty.raw"].waveform) == (0, [])
    assert got["c/odd.raw"].error == "odd_length" and got["c/wav.raw"].error == "riff_header"
    spec = RecognizerSpec(backend="energy", size=DEFAULT_SPEC.size)
    texts = {r.path: r.transcription for r in clips.select("path", transcribe("content", spec, "pcm").alias("transcription")).collect()}
    assert json.loads(texts["c/empty.raw"])["segments"] == [] and texts["c/ok.raw"] is not None
    assert texts["c/null.raw"] is None and texts["c/odd.raw"] is None and texts["c/wav.raw"] is None


def test_sql_functions_match_the_column_api(spark, recordings):
    from callscribe.operators.transcribe import register_sql

    spec = RecognizerSpec(backend="energy")
    names = register_sql(spark, spec, RecognizerSpec(backend="energy", sample_rate=8000))
    assert names == ["transcribe_udf", "transcribe_left", "transcribe_right", "transcribe_lr", "transcribe_from_model"]
    recordings.where("path = 'file:/r/4801.wav'").createOrReplaceTempView("calls_for_sql")
    row = spark.sql(
        "SELECT transcribe_udf(content) AS m, transcribe_left(content) AS l, transcribe_right(content) AS r, "
        "transcribe_lr(content) AS lr, transcribe_from_model(content) AS fm FROM calls_for_sql"
    ).first()
    assert row.lr == [row.l, row.r]
    direct = recordings.where("path = 'file:/r/4801.wav'").select(transcribe("content", spec, "mix").alias("m")).first()
    assert row.m == direct.m and len(row.fm) == 2
