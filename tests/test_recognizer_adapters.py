"""How the Whisper and MLflow adapters call their packages, checked with stand-in modules.

These stand-ins are made up for the test; they verify the calling contract only, not the real
packages (which are not installed here).
"""

import json
import os
import sys
import types

import numpy as np
import pytest

from callscribe.models import recognizers as rec


class FakeModel:
    def __init__(self):
        self.calls = []

    def transcribe(self, waveform, fp16=False):
        self.calls.append((len(waveform), fp16))
        seg = {"id": 0, "seek": 0, "start": 0.0, "end": 1.0, "text": " hi", "tokens": [1], "temperature": 0.0,
               "avg_logprob": -0.1, "compression_ratio": 1.2, "no_speech_prob": 0.01, "words": [{"w": "hi"}]}
        return {"text": " hi", "segments": [seg], "language": "en", "duration": 1.0}


def test_whisper_adapter_loads_by_size_and_keeps_schema_keys(monkeypatch):
    loaded = {}
    model = FakeModel()

    def load_model(size, device=None):
        loaded["args"] = (size, device)
        return model

    monkeypatch.setitem(sys.modules, "whisper", types.SimpleNamespace(load_model=load_model))
    monkeypatch.setattr(rec, "_CACHE", {})
    spec = rec.RecognizerSpec(size="base", backend="whisper", device="cpu")
    r = rec.load(spec)
    assert rec.load(spec) is r and loaded["args"] == ("base", "cpu")
    out = r.transcribe(np.zeros(16000, dtype=np.float32))
    assert model.calls == [(16000, False)]
    assert set(out) == {"text", "segments", "language"} and "words" not in out["segments"][0]


def test_mlflow_adapter_unwraps_the_stored_model(monkeypatch):
    model = FakeModel()
    wrapper = types.SimpleNamespace(model=model)
    loaded = types.SimpleNamespace(unwrap_python_model=lambda: wrapper)
    fake = types.SimpleNamespace(pyfunc=types.SimpleNamespace(load_model=lambda uri: loaded))
    monkeypatch.setitem(sys.modules, "mlflow", fake)
    monkeypatch.setattr(rec, "_CACHE", {})
    r = rec.load(rec.RecognizerSpec(backend="mlflow", uri="models:/asr/3"))
    assert r.transcribe(np.zeros(8000, dtype=np.float32))["language"] == "en"
    assert rec.RecognizerSpec(backend="mlflow", uri="models:/asr/3").label() == "models:/asr/3"


def test_a_model_in_a_folder_is_loaded_from_there_or_the_job_fails(monkeypatch, scratch):
    monkeypatch.delenv("CALLSCRIBE_RECOGNIZER", raising=False)
    monkeypatch.setattr(rec, "_CACHE", {})
    spec = rec.RecognizerSpec(size="tiny", uri=f"file:{scratch}/asr%20tiny")
    assert spec.resolved().backend == "folder" and spec.label() == spec.uri
    with pytest.raises(FileNotFoundError):
        rec.load(spec)
    folder = os.path.join(scratch, "asr tiny")
    os.makedirs(folder)
    with open(os.path.join(folder, "recognizer.json"), "w") as file:
        json.dump({"factory": "callscribe.models.recognizers:RecognizerSpec"}, file)
    assert rec.load(spec).size.uri == spec.uri  # the factory was called with the spec
    with open(os.path.join(folder, "recognizer.json"), "w") as file:
        json.dump({"checkpoint": "tiny.pt"}, file)
    loaded = []
    monkeypatch.setitem(sys.modules, "whisper", types.SimpleNamespace(load_model=lambda name, device: loaded.append(name)))
    monkeypatch.setattr(rec, "_CACHE", {})
    rec.load(rec.RecognizerSpec(uri=spec.uri, device="cpu"))
    assert loaded == [os.path.join(folder, "tiny.pt")]
    with pytest.raises(ValueError, match="ftp"):
        rec.RecognizerSpec(uri="ftp://models/asr").resolved()
