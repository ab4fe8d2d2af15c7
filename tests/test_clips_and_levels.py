"""Leakage between channels, loudness by day, clips of segments, and silenced speech, against plain loops."""

import datetime as dt
import json
import math
import os

import numpy as np
import pytest

from callscribe.functions import wav
from callscribe.operators import audio, clips, levels
from callscribe.schemas import AUDIO_FILE_SCHEMA, BRONZE_SCHEMA

T0 = dt.datetime(2026, 3, 31, 12)
RATE = 8000


def files(spark, sounds, times=None):
    rows = [(p, (times or {}).get(p, T0), len(c or b""), c) for p, c in sounds.items()]
    return spark.createDataFrame(rows, AUDIO_FILE_SCHEMA)


def noise(seed, frames, channels=2, scale=3000):
    return np.round(np.random.default_rng(seed).normal(scale=scale, size=(frames, channels)))


def likeness(left, right, delay):
    a, b = left - left.mean(), right - right.mean()
    n = len(a)
    x, y = (a[: n - delay], b[delay:]) if delay >= 0 else (a[-delay:], b[: n + delay])
    return abs(float(x @ y)) / math.sqrt(float(a @ a) * float(b @ b)) if len(x) else 0.0


# --- leakage ----------------------------------------------------------------------------------


@pytest.mark.parametrize("block", [64, 1000, 1 << 17])
def test_likeness_equals_trying_every_delay(monkeypatch, block):
    monkeypatch.setattr(audio, "BLOCK_FRAMES", block)
    for seed, frames in enumerate([1, 2, 7, 500, 3001]):
        s = noise(seed, frames) + 40
        found = audio.greatest_likeness(s[:, 0], s[:, 1], 50)
        if frames == 1:
            assert found is None
            continue
        every = {k: likeness(s[:, 0], s[:, 1], k) for k in range(-min(50, frames), min(50, frames) + 1)}
        assert found[0] == pytest.approx(max(every.values()), rel=1e-6)
        assert every[found[1]] == pytest.approx(max(every.values()), rel=1e-6)


def test_planted_leakage_is_found_to_the_frame(spark):
    left, right = noise(1, 20000)[:, 0], noise(2, 20000)[:, 0]
    late = np.roll(left, 123)
    late[:123] = 0
    sounds = {
        "late": np.stack([left, np.round(right * 0.5 + late * 0.3)], axis=1),
        "early": np.stack([np.round(right * 0.5 + late * 0.3), left], axis=1),
        "inverted": np.stack([left, -left], axis=1),
        "one silent": np.stack([left, np.full(20000, 7)], axis=1),
        "no frames": np.zeros((0, 2)),
        "six channels": np.stack([left, left, right, right, right, right], axis=1),
        "mono": left,
    }
    table = files(spark, {p: wav.encode_pcm16(s, RATE) for p, s in sounds.items()} | {"text": b"hello", "empty": b"", "none": None})
    rows = {r.path: r for r in audio.channel_leakage(table).collect()}
    assert set(rows) == set(sounds) - {"mono"}
    assert rows["late"].delay_frames == 123 and rows["early"].delay_frames == -123
    assert rows["late"].delay_s == 123 / RATE and rows["late"].strength == pytest.approx(rows["early"].strength)
    for same in ("inverted", "six channels"):
        assert rows[same].delay_frames == 0 and rows[same].strength == pytest.approx(1)
    for nothing in ("one silent", "no frames"):
        assert list(rows[nothing])[1:] == [None, None, None]


# --- levels -----------------------------------------------------------------------------------


def profile_rows(spark, store):
    return {(r.span, r.first_day, r.who, r.q): (r.seconds, r.level_db) for r in levels.profiles(spark, store).collect()}


def test_profiles_from_merged_days_equal_one_run_and_sorted_seconds(spark, scratch):
    rng = np.random.default_rng(5)
    times = {f"c{i}": T0 + dt.timedelta(days=int(rng.integers(3))) for i in range(9)}
    sounds = {p: noise(i, RATE * (i + 1) + 100, 1 + i % 2) * rng.uniform(0.001, 1) for i, p in enumerate(times)}
    sounds["c0"] *= 0
    encoded = {p: wav.encode_pcm16(s, RATE) for p, s in sounds.items()} | {"bad": b"hello", "under a second": wav.encode_pcm16(noise(1, 100), RATE)}
    table = files(spark, encoded, times)
    whole, bit_by_bit = os.path.join(scratch, "whole"), os.path.join(scratch, "parts")
    assert levels.add_recordings(table, whole) == 11
    assert levels.add_recordings(table.where("path < 'c4'"), bit_by_bit) == 5
    assert levels.add_recordings(table, bit_by_bit) == 6
    assert levels.add_recordings(table, bit_by_bit) == 0
    found = profile_rows(spark, whole)
    assert found == profile_rows(spark, bit_by_bit)

    seconds = {}
    for path, time in times.items():
        s = wav.samples16(encoded[path], wav.parse_header(encoded[path])) / 32768
        for who, channel in (("left", 0), ("right", s.shape[1] - 1)):
            for at in range(0, len(s) - RATE + 1, RATE):
                rms = math.sqrt(float(np.mean(s[at : at + RATE, channel] ** 2)))
                level = max(-100.0, 20 * math.log10(rms)) if rms else -100.0
                for span, day in (("day", time.date()), ("month", time.date().replace(day=1))):
                    seconds.setdefault((span, day, who), []).append(level)
    assert set(found) == {(*group, q) for group in seconds for q in (0.1, 0.5, 0.9)}
    for (*group, q), (n, level) in found.items():
        all_levels = sorted(seconds[tuple(group)])
        assert n == len(all_levels)
        assert level == pytest.approx(all_levels[math.ceil(q * n - 1e-9) - 1], abs=0.0051)


def test_profiles_of_no_recordings(spark, scratch):
    store = os.path.join(scratch, "none")
    assert levels.add_recordings(spark.createDataFrame([], AUDIO_FILE_SCHEMA), store) == 0
    assert levels.profiles(spark, store).count() == 0


# --- clips and silenced speech ------------------------------------------------------------------

# Made up for the test: what two people say, with times in seconds.
LEFT = [(0, 0.1, 0.5, " My Account is"), (1, 0.4, 0.4, " empty"), (2, 0.9, 99.0, " accounts")]
RIGHT = [(0, 0.00006, 0.2, " Yes"), (1, 0.3, 0.6, None), (2, 2.0, 3.0, " number")]


def transcript(segments, **more):
    rows = [{"id": i, "start": s, "end": e, "text": t, "tokens": [7, 8]} for i, s, e, t in segments]
    return json.dumps({"text": "".join(t or "" for *_, t in segments), "segments": rows, "language": "en", **more})


@pytest.fixture()
def calls(spark):
    sounds = {
        "stereo": noise(1, RATE), "mono": noise(2, RATE, 1), "untimed": noise(3, RATE), "unreadable": noise(4, RATE),
        "older version": noise(5, RATE), "no transcript": noise(6, RATE),
    }
    encoded = {p: wav.encode_pcm16(s, RATE) for p, s in sounds.items()} | {"bad": b"hello"}
    pair = [transcript(LEFT, words=["account"]), transcript(RIGHT)]
    pairs = {
        "stereo": pair, "mono": pair, "older version": pair, "bad": pair,
        "untimed": [transcript([(0, None, 0.5, " number")]), transcript([(0, 0.5, 0.1, " the number")])],
        "unreadable": ['{"text": "account', transcript([])],
    }
    stored = [(p, T0, len(encoded[p]) + (p == "older version"), t, "m", T0) for p, t in pairs.items()]
    stored.append(("stereo", T0 - dt.timedelta(1), len(encoded["stereo"]), [None, None], "m", T0))
    return files(spark, encoded), spark.createDataFrame(stored, BRONZE_SCHEMA), encoded


def samples(content):
    return wav.samples16(bytes(content), wav.parse_header(bytes(content)))


def test_clips_hold_the_segments_own_side(calls):
    recordings, stored, encoded = calls
    rows = clips.segment_clips(recordings, stored).collect()
    expected = {
        ("stereo", " Yes"): (1, 0, 1600), ("stereo", " My Account is"): (0, 800, 4000), ("stereo", None): (1, 2400, 4800),
        ("stereo", " accounts"): (0, 7200, 8000),
    }
    expected |= {("mono", text): (0, *frames) for (_, text), (_, *frames) in expected.items()}
    assert {(r.path, r.text) for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        channel, first, last = expected[r.path, r.text]
        assert r.frames == last - first and r.sample_rate == RATE
        assert (samples(r.content)[:, 0] == samples(encoded[r.path])[first:last, channel]).all()
    assert [r.seq for r in sorted(rows, key=lambda r: r.seq) if r.path == "stereo"] == [1, 3, 4, 6]


def test_halves_of_a_frame_are_rounded_up():
    assert [clips.frame_at(t, 2, 10) for t in (0.25, 0.75, 0.2, -1.0, 1e300)] == [1, 2, 0, 0, 10]


def test_sensitive_segments_are_silent_and_blank(calls):
    recordings, stored, encoded = calls
    words = ("Account", "number")
    rows = {r.path: r for r in clips.muted(recordings, stored, words).collect()}
    assert set(rows) == {"stereo", "mono", "untimed", "unreadable"}
    silent = {"stereo": ([(800, 4000)], [(2400, 4800)]), "untimed": ([(0, RATE)], [(0, RATE)]), "unreadable": ([(0, RATE)], [])}
    silent["mono"] = silent["stereo"]
    for path, sides in silent.items():
        want = samples(encoded[path]).copy()
        for side, spans in enumerate(sides):
            for first, last in spans:
                want[first:last, min(side, want.shape[1] - 1)] = 0
        assert (samples(rows[path].content) == want).all()
        assert [rows[path].muted_left, rows[path].muted_right] == [sum(b - a for a, b in spans) for spans in sides]

    blanked = {r.path: r.transcription for r in clips.blanked_transcripts(recordings, stored, words).collect()}
    assert set(blanked) == set(rows) and blanked["unreadable"][0] is None
    left, right = map(json.loads, blanked["stereo"])
    assert left["text"] == " empty accounts" and right["text"] == " Yes"
    assert [(s["text"], s["tokens"]) for s in left["segments"]] == [(None, []), (" empty", [7, 8]), (" accounts", [7, 8])]
    assert "ccount " not in "".join(t or "" for pair in blanked.values() for t in pair)
    assert '"words"' not in blanked["stereo"][0]
