"""Spark's binaryFile source through the library: selection rules on real files, and a stream."""

import http.client
import io
import os

import numpy as np
import pandas as pd
import pytest
from pyarrow import fs

from callscribe.functions import wav
from callscribe.models.recognizers import RecognizerSpec
from callscribe.streaming import jobs


def burst_call():
    # A made-up two-second stereo call: a tone on the left, then on the right.
    t = np.arange(16000) / 8000
    x = np.zeros((16000, 2))
    x[2000:6000, 0] = 10000 * np.sin(2 * np.pi * 300 * t[2000:6000])
    x[9000:13000, 1] = 10000 * np.sin(2 * np.pi * 500 * t[9000:13000])
    return wav.encode_pcm16(np.round(x), 8000)


def make_folder(root):
    os.makedirs(os.path.join(root, "48"))
    call = burst_call()
    for name in ("4801.wav", "0001.wav", "_hidden.wav", "48/inside.wav", "note.txt"):
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(call if name.endswith(".wav") else b"hello")
    open(os.path.join(root, "empty.wav"), "wb").close()


def test_audio_stream_transcribes_arriving_files(spark, scratch):
    root = os.path.join(scratch, "incoming")
    make_folder(root)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    stream = jobs.audio_stream(spark, root, "*.wav")
    jobs.run_to_end(jobs.transcribe_stream_to_segments(stream, sink, checkpoint, RecognizerSpec(backend="energy")))
    rows = spark.read.parquet(sink).collect()
    assert {r.path.rsplit("/", 1)[1] for r in rows} == {"4801.wav", "0001.wav"}
    by_file = {}
    for r in rows:
        by_file.setdefault(r.path, []).append((r.seq, r.who))
    for segs in by_file.values():
        assert [who for _seq, who in sorted(segs)] == ["left", "right"]


def test_transcribe_path_list_reads_files_by_path(spark, scratch):
    from callscribe.plans.transcribe_jobs import transcribe_path_list

    root = os.path.join(scratch, "by-path")
    make_folder(root)
    paths = [f"file:{root}/4801.wav", f"{root}/0001.wav", f"file:{root}/4801.wav", f"file:{root}/missing.wav",
             f"file:{root}/note.txt"]
    rows = {r.path: r for r in transcribe_path_list(spark.createDataFrame([(p,) for p in paths], "path string"),
                                                     RecognizerSpec(backend="energy"), partitions=3).collect()}
    assert len(rows) == 4
    assert rows[f"file:{root}/4801.wav"].transcription is not None and rows[f"{root}/0001.wav"].transcription is not None
    assert rows[f"file:{root}/missing.wav"].transcription is None and rows[f"file:{root}/note.txt"].transcription is None
    assert all(r.started_at is not None for r in rows.values())


def test_fetch_manifest_downloads_and_records_failures(spark, scratch):
    from callscribe.sources.fetch import fetch_manifest

    src = os.path.join(scratch, "mirror")
    os.makedirs(src)
    call = burst_call()
    with open(os.path.join(src, "a.wav"), "wb") as fh:
        fh.write(call)
    # A made-up manifest: a good entry listed twice (once with blanks), a dead link, an unsafe
    # name, an odd scheme and a name listed with two URLs.
    rows = [
        ("a.wav", f"file://{src}/a.wav"), ("a.wav", f"  file://{src}/a.wav "), ("gone.wav", f"file://{src}/gone.wav"),
        ("../evil.wav", f"file://{src}/a.wav"), ("ftp.wav", "ftp://host/x.wav"),
        ("twice.wav", f"file://{src}/a.wav"), ("twice.wav", f"file://{src}/other.wav"), ("none.wav", None),
        ("blank.wav", "http://calls.invalid/a b.wav"),
    ]
    target = os.path.join(scratch, "corpus")
    got = {(r.name, r.url): r for r in fetch_manifest(spark.createDataFrame(rows, "name string, url string"), target, timeout=2).collect()}
    good = got[("a.wav", f"file://{src}/a.wav")]
    assert good.status == "ok" and good.written and good.length == len(call)
    with open(good.out_path, "rb") as fh:
        assert fh.read() == call
    assert got[("gone.wav", f"file://{src}/gone.wav")].status == "ok" and not got[("gone.wav", f"file://{src}/gone.wav")].written
    assert got[("gone.wav", f"file://{src}/gone.wav")].error
    spaced = got[("blank.wav", "http://calls.invalid/a b.wav")]
    assert spaced.status == "ok" and not spaced.written and spaced.error
    assert got[("../evil.wav", f"file://{src}/a.wav")].status == "unsafe_name"
    assert got[("ftp.wav", "ftp://host/x.wav")].status == "bad_scheme"
    assert got[("twice.wav", f"file://{src}/a.wav")].status == "conflict"
    assert got[("none.wav", None)].status == "missing_url"
    assert sorted(os.listdir(target)) == ["a.wav"]


def test_a_download_cut_short_is_an_error_of_its_file(monkeypatch):
    from callscribe.sources import fetch

    class Cut(io.BytesIO):
        def read(self):
            raise http.client.IncompleteRead(b"half")

    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout: Cut())
    with pytest.raises(OSError, match="IncompleteRead"):
        fetch.fetch_bytes("http://calls.invalid/a.wav", timeout=1, retries=1)
