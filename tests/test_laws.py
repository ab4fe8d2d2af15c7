"""Laws the jobs promise, checked on the sample tables: approximate answers stay within their
error bounds, and transcripts are well formed for their audio."""

import json
import os

import numpy as np
import pandas as pd

from callscribe.functions import wav
from callscribe.plans import audio_jobs, transcribe_jobs, transcript_jobs


def _rank_ok(values, q, answer, slack=0.01):
    values = np.sort(np.asarray(values))
    n = len(values)
    assert answer in set(values.tolist())
    lo = np.searchsorted(values, answer, side="left") + 1
    hi = np.searchsorted(values, answer, side="right")
    target = q * n
    assert lo - slack * n - 1 <= target <= hi + slack * n + 1


def test_segment_duration_quantiles_are_actual_lengths_within_rank(spark, tables_dir):
    base = os.path.join(tables_dir, "sf0.1")
    got = transcript_jobs.segment_duration_quantiles(spark, base).collect()
    segs = transcript_jobs.bronze_to_conversation(spark, base).toPandas()
    timed = segs[segs.start.notna() & segs["end"].notna() & (segs["end"] >= segs.start)]
    lengths = (timed["end"] - timed.start).groupby(timed.language.fillna("<null>"))
    for r in got:
        _rank_ok(lengths.get_group(r.language if r.language is not None else "<null>").values, r.q, r.seconds)


def test_corpus_duration_quantiles_and_distinct_estimate(spark, tables_dir):
    base = os.path.join(tables_dir, "sf0.1")
    rec = pd.read_parquet(os.path.join(base, "recordings.parquet"))
    durations = []
    for content in rec.content:
        info = wav.parse_header(bytes(content))
        if not isinstance(info, str):
            durations.append(info.frames / info.sample_rate)
    for r in audio_jobs.corpus_duration_quantiles(spark, base).collect():
        _rank_ok(durations, r.q, r.seconds)
    exact = pd.read_parquet(os.path.join(base, "transcriptions.parquet")).path.nunique()
    estimate = transcript_jobs.distinct_paths_estimate(spark, base).first().paths
    assert abs(estimate - exact) <= 0.05 * exact


def test_transcripts_are_well_formed_for_their_audio(spark, tables_dir):
    base = os.path.join(tables_dir, "sf0.01")
    durations = {}
    for r in pd.read_parquet(os.path.join(base, "recordings.parquet")).itertuples():
        info = wav.parse_header(bytes(r.content))
        if not isinstance(info, str):
            durations[r.path] = info.duration_s
    rows = transcribe_jobs.transcribe_stereo(spark, base).collect()
    assert {r.path for r in rows if r.transcription is not None} == set(durations)
    for r in rows:
        if r.transcription is None:
            continue
        assert len(r.transcription) == 2
        for side in r.transcription:
            t = json.loads(side)
            assert set(t) >= {"text", "segments", "language"}
            assert [s["id"] for s in t["segments"]] == list(range(len(t["segments"])))
            assert t["text"] == "".join(s["text"] for s in t["segments"])
            for s in t["segments"]:
                assert 0 <= s["start"] <= s["end"] <= durations[r.path] + 0.5
                assert set(s) == {"id", "seek", "start", "end", "text", "tokens", "temperature", "avg_logprob",
                                  "compression_ratio", "no_speech_prob"}


def test_word_counts_match_a_python_count(spark, tables_dir):
    import unicodedata

    import regex

    base = os.path.join(tables_dir, "sf0.1")
    segs = transcript_jobs.bronze_to_conversation(spark, base).select("path", "text").toPandas()
    word = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:'[\p{L}\p{M}\p{N}]+)*")
    occurrences, calls = {}, {}
    for path, text in zip(segs.path, segs.text):
        if text is None:
            continue
        for w in word.findall(unicodedata.normalize("NFC", text).casefold()):
            occurrences[w] = occurrences.get(w, 0) + 1
            calls.setdefault(w, set()).add(path)
    want = {w: (n, len(calls[w])) for w, n in occurrences.items()}
    got = {r.word: (r.occurrences, r.calls) for r in transcript_jobs.transcript_word_counts(spark, base).collect()}
    assert got == want


def _ideal(x, src, dst):
    """Band-limited resampling of a periodic signal: zero-padded spectrum, then decimation."""
    from math import gcd

    g = gcd(src, dst)
    up, down = dst // g, src // g
    n = len(x)
    spectrum = np.fft.rfft(x)
    cutoff = int(n * min(src, dst) / (2 * src))
    spectrum[cutoff + 1 :] = 0
    fine = np.fft.irfft(spectrum, n * up) * up
    return fine[::down]


def test_resampling_real_recordings_is_close_to_ideal(tables_dir):
    from callscribe.functions.resample import resample

    rec = pd.read_parquet(os.path.join(tables_dir, "sf0.01", "recordings.parquet"))
    checked = set()
    for content in rec.content:
        info = wav.parse_header(bytes(content))
        if isinstance(info, str) or info.sample_rate == 16000 or info.sample_rate in checked or info.frames < info.sample_rate:
            continue
        checked.add(info.sample_rate)
        x = wav.samples16(bytes(content), info)[: 2 * info.sample_rate, 0].astype(np.float64)
        y = resample(x, info.sample_rate, 16000)
        ideal = _ideal(x, info.sample_rate, 16000)[: len(y)]
        edge = int(0.02 * 16000)
        err = np.sqrt(np.mean((y[edge:-edge] - ideal[edge:-edge]) ** 2)) / 32768
        assert err <= 0.01, (info.sample_rate, err)
    assert checked


def test_pcm_samples_match_the_standard_wave_reader(tables_dir):
    import io
    import wave

    compared = 0
    for scale in ("sf0.01", "sf0.1", "odd"):
        for content in pd.read_parquet(os.path.join(tables_dir, scale, "recordings.parquet")).content:
            buf = bytes(content)
            info = wav.parse_header(buf)
            if isinstance(info, str) or info.codec not in ("pcm_u8", "pcm_s16") or info.truncated:
                continue
            try:
                with wave.open(io.BytesIO(buf)) as w:
                    raw = w.readframes(w.getnframes())
                    width, channels = w.getsampwidth(), w.getnchannels()
            except (wave.Error, EOFError):
                continue
            if width == 1:
                ref = (np.frombuffer(raw, dtype=np.uint8).astype(np.int32) - 128) * 256
            else:
                ref = np.frombuffer(raw, dtype="<i2").astype(np.int32)
            ref = ref[: len(ref) // channels * channels].reshape(-1, channels)
            assert np.array_equal(wav.samples16(buf, info), ref)
            compared += 1
    assert compared > 5


def test_audio_jobs_keep_their_promises_on_real_recordings(spark, tables_dir):
    from callscribe.functions.resample import output_frames
    from callscribe.operators import audio
    from callscribe.session import read_table

    base = os.path.join(tables_dir, "sf0.01")
    recordings = read_table(spark, base, "recordings")
    source = {}
    for r in pd.read_parquet(os.path.join(base, "recordings.parquet")).itertuples():
        info = wav.parse_header(bytes(r.content))
        if not isinstance(info, str):
            source[r.path] = (bytes(r.content), info)

    for r in audio.resample_audio(recordings, 16000).collect():
        buf, info = source[r.path]
        out = wav.parse_header(bytes(r.content))
        assert r.frames == out.frames == output_frames(info.frames, info.sample_rate, 16000)
        if info.sample_rate == 16000:
            assert np.array_equal(wav.samples16(bytes(r.content), out), wav.samples16(buf, info))

    for r in audio.split_channels(recordings).collect():
        buf, info = source[r.path]
        mono = wav.samples16(bytes(r.content), wav.parse_header(bytes(r.content)))[:, 0]
        col = 0 if r.who == "left" or info.channels == 1 else 1
        assert np.array_equal(mono, wav.samples16(buf, info)[:, col])

    for r in audio.downmix(recordings).collect():
        buf, info = source[r.path]
        mono = wav.samples16(bytes(r.content), wav.parse_header(bytes(r.content)))[:, 0]
        assert np.all(np.abs(mono - wav.samples16(buf, info).mean(axis=1)) <= 1)

    for r in audio.trim(recordings, 0.5).collect():
        buf, info = source[r.path]
        out = wav.parse_header(bytes(r.content))
        skip = int(round(0.5 * info.sample_rate))
        assert out.codec == info.codec and r.frames == max(0, info.frames - skip)
        assert np.array_equal(wav.samples16(bytes(r.content), out), wav.samples16(buf, info)[skip:])


def test_audio_stats_match_direct_formulas(spark, tables_dir):
    from callscribe.operators import audio
    from callscribe.session import read_table

    base = os.path.join(tables_dir, "sf0.01")
    got = {(r.path, r.channel): r for r in audio.stats(read_table(spark, base, "recordings")).collect()}
    checked = 0
    for r in pd.read_parquet(os.path.join(base, "recordings.parquet")).itertuples():
        buf = bytes(r.content)
        info = wav.parse_header(buf)
        if isinstance(info, str):
            continue
        x = wav.samples_full_scale(buf, info)
        crossings = [int(np.sum(x[1:, c] * x[:-1, c] < 0)) for c in range(info.channels)]
        for c in range(info.channels + 1):
            v = x.reshape(-1) if c == 0 else x[:, c - 1]
            row = got[(r.path, c)]
            assert row.samples == v.size
            assert row.dc_offset == np.float64(v.mean()) or abs(row.dc_offset - v.mean()) < 1e-12
            assert (row.min_level, row.max_level) == (v.min(), v.max())
            rms = np.sqrt(np.mean(v * v))
            assert (row.rms_db is None) == (rms == 0)
            if rms:
                assert abs(row.rms_db - 20 * np.log10(rms)) < 1e-9
            assert row.zero_crossings == (sum(crossings) if c == 0 else crossings[c - 1])
        checked += 1
    assert checked > 5


def test_json_round_trip_on_all_stored_transcripts(spark, tables_dir):
    from pyspark.sql import functions as F

    from callscribe.operators import transcripts as tr

    base = os.path.join(tables_dir, "sf0.1")
    out = transcript_jobs.transcript_to_json(spark, base)
    stored = tr.sides(spark.read.parquet(os.path.join(base, "transcriptions.parquet")), keep=("path", "transcribed_at"))
    joined = out.join(stored.where(tr.is_json_object("json")).withColumnRenamed("json", "src"), ["path", "transcribed_at", "who"])
    pairs = joined.select(F.to_json(tr.parse("src")).alias("a"), F.to_json(tr.parse("json")).alias("b")).collect()
    assert len(pairs) >= out.count() > 0
    assert all(p.a == p.b for p in pairs)
    assert all("words" not in r.json and "duration" not in r.json for r in out.collect())
