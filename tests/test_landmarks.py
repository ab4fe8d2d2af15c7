"""Recordings of the same sound against correlating every pair at every offset."""

import itertools

import numpy as np
import pytest

from callscribe.functions import wav
from callscribe.functions.resample import resample
from callscribe.operators import landmarks


def made_up_speech(seed, seconds, rate=8000):
    """Tones that change several times a second, over some noise."""
    rng = np.random.default_rng(seed)
    t = np.arange(rate // 8) / rate
    tones = [sum(np.sin(2 * np.pi * f * t) for f in rng.uniform(200, 3200, 3)) * rng.uniform(0, 1) for _ in range(seconds * 8)]
    return np.concatenate(tones) * 3000 + rng.normal(size=seconds * rate) * 20


def greatest_likeness(a, b):
    """The greatest correlation over all offsets, and where: measured at the 200 with the largest mean product."""
    size = 1 << (len(a) + len(b)).bit_length()
    shifts = np.arange(-len(b) + 3 * 8000, len(a) - 3 * 8000 + 1)
    products = np.fft.irfft(np.fft.rfft(a, size) * np.conj(np.fft.rfft(b, size)), size)[shifts]
    shared = np.minimum(len(a), len(b) + shifts) - np.maximum(0, shifts)
    best = (0.0, 0)
    for shift in shifts[np.argsort(-np.abs(products) / shared)[:200]].tolist():
        x, y = a[max(0, shift) : len(b) + shift], b[max(0, -shift) : len(a) - shift]
        if min(x.std(), y.std()) >= 0.001:
            best = max(best, (abs(np.corrcoef(x, y)[0, 1]), shift))
    return best


def test_the_same_sound_is_found_and_no_other(spark):
    one, two = made_up_speech(1, 6), made_up_speech(2, 5)
    sounds = {
        "a": wav.encode_pcm16(np.round(one), 8000),
        "b": wav.encode_pcm16(np.round(one[12345:] / 3), 8000),
        "c": wav.encode_pcm16(np.round(resample(one, 8000, 11025)), 11025),
        "d": wav.encode_pcm16(np.round(np.stack([two, two], axis=1)), 8000),
        "e": wav.encode_pcm16(np.round(two), 8000),
        "f": wav.encode_pcm16(np.round(np.concatenate([made_up_speech(3, 2), two[: 4 * 8000]])), 8000),
        "g": wav.encode_pcm16(np.round(made_up_speech(4, 5)), 8000),
        "short": wav.encode_pcm16(np.round(one[:16000]), 8000),
        "silent": wav.encode_pcm16(np.zeros(40000), 8000),
        "silent too": wav.encode_pcm16(np.zeros(40000), 8000),
        "empty": b"", "text": b"hello", "none": None,
    }
    recordings = spark.createDataFrame([(p, c, "clash") for p, c in sounds.items()], "path string, content binary, id string")
    found = {(r.path, r.other_path): r.offset_s for r in landmarks.same_sound(recordings).collect()}
    waves = {p: x for p, c in sounds.items() if c and len(x := landmarks.decoded_sound(c)) >= 3 * 8000}
    for pair in itertools.combinations(sorted(waves), 2):
        likeness, shift = greatest_likeness(*(waves[p] for p in pair))
        assert (pair in found) == (likeness >= landmarks.LEAST_LIKENESS), (pair, likeness)
        if pair in found:
            assert found[pair] == pytest.approx(shift / 8000, abs=0.001)
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c"), ("d", "e"), ("d", "f"), ("e", "f")}
    assert landmarks.same_sound(recordings.limit(0)).count() == 0


def test_outlines_never_rule_out_a_match():
    one, other = (made_up_speech(seed, 8) / 32768 for seed in (5, 6))
    hum = np.sin(np.arange(64000) * 0.08) * 0.1  # most of the sound lies in the low frequencies that outlines keep
    for a, b, at in ((one, one[4096:] / 2, 4096), (one + hum, one[4096:] + hum[4096:], 4096), (one[4096:], one, -4096), (one, one[:25000], 0)):
        found, _ = landmarks.likeness(a, b, at + 256, 512)
        assert found > 0.99 and landmarks.most_likeness(landmarks.outline(a), landmarks.outline(b), at + 256, 512) >= found - 0.01
    low, low_too = (np.repeat(np.random.default_rng(seed).normal(size=1000), 64) * 0.1 for seed in (7, 8))
    assert landmarks.most_likeness(landmarks.outline(low), landmarks.outline(low_too), 0, 512) < 0.5
    assert landmarks.most_likeness(landmarks.outline(one), landmarks.outline(other), 50000, 512) == 0
    assert len(landmarks.outline(one).tobytes()) * 15 < one.size * 2 * 1.01


def test_chance_candidates_are_compared_without_their_samples(spark, monkeypatch):
    """Many calls over the same hum share landmarks, but only the two that match are compared sample by sample."""
    seen = []
    cut = landmarks.cut_lineage

    def kept(df):
        done = cut(df)
        if "offsets" in df.columns:
            seen.append(done.count())
        return done

    monkeypatch.setattr(landmarks, "cut_lineage", kept)
    monkeypatch.setattr(landmarks, "LEAST_VOTES", 1)
    low = [np.repeat(made_up_speech(20 + k, 1)[:5000], 8) for k in range(7)]  # tones an eighth as high
    calls = [np.concatenate([x, low[6][:16000]]) for x in low[:6]]
    calls.append(calls[0][8000:] / 2)
    rows = [(f"{k}", wav.encode_pcm16(np.round(x), 8000)) for k, x in enumerate(calls)]
    found = landmarks.same_sound(spark.createDataFrame(rows, "path string, content binary")).collect()
    assert [(r.path, r.other_path) for r in found] == [("0", "6")] and seen == [1]
