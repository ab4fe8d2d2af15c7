"""Speech recognizers: a small picklable spec, backends, and a per-process model cache.

UDFs capture only a :class:`RecognizerSpec`; each Python worker builds the recognizer the first
time it needs it and keeps it for later tasks, so a model is loaded once per worker process.

Backends:

* ``whisper``: the Whisper model of the spec's size (imported lazily on the worker).
* ``mlflow``: a stored model addressed by a ``runs:/`` or ``models:/`` URI.
* ``folder``: a stored model in a folder that all workers reach, addressed by a ``file:`` URI. The
  folder holds a model that MLflow has written, or ``recognizer.json`` with either ``checkpoint``
  (the name of a Whisper checkpoint beside it) or ``factory`` (see below).
* ``energy``: voice-activity segmentation by frame energy. It finds when each channel speaks
  and emits timed segments without words. It needs no model weights.
* ``factory``: any recognizer of your own, named as ``"module:callable"`` in ``factory``; the
  callable receives the spec and returns an object with ``transcribe(waveform) -> dict``. The
  module must be importable on the workers.
* ``auto`` (default): ``factory``, ``mlflow`` or ``folder`` if the spec names such a recognizer, otherwise
  ``whisper``. If its package or model is missing on a worker, the job fails. The environment variable
  CALLSCRIBE_RECOGNIZER asks for another backend by name, such as ``energy``.
"""

from __future__ import annotations

import importlib
import json
import os
from dataclasses import dataclass, replace
from urllib.parse import urlsplit
from urllib.request import url2pathname

import numpy as np

# Whisper model sizes a spec may name.
MODEL_SIZES = ("tiny", "base", "small", "medium", "large", "large-v2")


@dataclass(frozen=True)
class RecognizerSpec:
    size: str = "large-v2"
    backend: str = "auto"
    sample_rate: int = 16000
    device: str | None = None
    uri: str | None = None
    factory: str | None = None

    def resolved(self) -> RecognizerSpec:
        """The spec with ``auto`` replaced by the backend that its other fields ask for.

        What is installed plays no part: a worker without the backend's package fails. Only the
        environment variable CALLSCRIBE_RECOGNIZER, read where the job is started, names another one.
        """
        if self.backend != "auto":
            return self
        if self.factory:
            return replace(self, backend="factory")
        if chosen := os.environ.get("CALLSCRIBE_RECOGNIZER"):
            return replace(self, backend=chosen)
        if not self.uri:
            return replace(self, backend="whisper")
        for schemes, backend in ((("runs:/", "models:/"), "mlflow"), ("file:", "folder")):
            if self.uri.startswith(schemes):
                return replace(self, backend=backend)
        raise ValueError(f"no way to load the stored model {self.uri!r}")

    def label(self) -> str:
        """How the transcripts were made: the URI or size, and the backend when not Whisper."""
        spec = self.resolved()
        name = spec.uri or (spec.factory if spec.backend == "factory" else spec.size)
        return name if spec.backend in ("whisper", "mlflow", "folder", "factory") else f"{name} ({spec.backend})"


class EnergySegmenter:
    """Timed speech segments from frame energy: active 20 ms frames, gaps under 0.3 s bridged."""

    frame_s = 0.02
    bridge_s = 0.3
    min_segment_s = 0.1
    floor = 0.01

    def __init__(self, sample_rate: int):
        self.sample_rate = sample_rate

    def transcribe(self, waveform: np.ndarray) -> dict:
        hop = max(1, int(round(self.frame_s * self.sample_rate)))
        n = len(waveform) // hop
        segments: list[dict] = []
        if n:
            frames = np.asarray(waveform[: n * hop], dtype=np.float64).reshape(n, hop)
            rms = np.sqrt((frames * frames).mean(axis=1))
            threshold = max(self.floor, 3.0 * float(np.percentile(rms, 10)))
            active = np.flatnonzero(rms > threshold)
            runs: list[list[int]] = []
            bridge = int(round(self.bridge_s / self.frame_s))
            for i in active:
                if runs and i - runs[-1][1] <= bridge:
                    runs[-1][1] = i
                else:
                    runs.append([i, i])
            duration = len(waveform) / self.sample_rate
            for first, last in runs:
                start = first * hop / self.sample_rate
                end = min((last + 1) * hop / self.sample_rate, duration)
                if end - start < self.min_segment_s:
                    continue
                segments.append(
                    dict(id=len(segments), seek=0, start=round(start, 3), end=round(end, 3), text="", tokens=[],
                         temperature=0.0, avg_logprob=0.0, compression_ratio=0.0, no_speech_prob=0.0)
                )
        return {"text": "", "segments": segments, "language": None}


_SCHEMA_KEYS = ("id", "seek", "start", "end", "text", "tokens", "temperature", "avg_logprob", "compression_ratio",
                "no_speech_prob")


class WhisperRecognizer:
    def __init__(self, size: str, device: str | None, sample_rate: int):
        import whisper

        if device is None:
            import torch

            device = "cuda" if torch.cuda.is_available() else "cpu"
        self.device = device
        self.sample_rate = sample_rate
        self.model = whisper.load_model(size, device=device)

    def transcribe(self, waveform: np.ndarray) -> dict:
        result = self.model.transcribe(waveform, fp16=self.device != "cpu")
        return {
            "text": result.get("text"),
            "segments": [{k: s.get(k) for k in _SCHEMA_KEYS} for s in result.get("segments", [])],
            "language": result.get("language"),
        }


class MlflowRecognizer(WhisperRecognizer):
    def __init__(self, uri: str, device: str | None, sample_rate: int):
        import mlflow

        wrapped = mlflow.pyfunc.load_model(uri).unwrap_python_model()
        model = getattr(wrapped, "model", wrapped)
        if not hasattr(model, "transcribe"):
            raise TypeError(f"stored model {uri} has no transcribe method")
        self.device = device or "cpu"
        self.sample_rate = sample_rate
        self.model = model


def load_folder(spec: RecognizerSpec):
    """The recognizer stored in the folder that the spec's ``file:`` URI names."""
    folder = url2pathname(urlsplit(spec.uri).path)
    if os.path.exists(os.path.join(folder, "MLmodel")):
        return MlflowRecognizer(spec.uri, spec.device, spec.sample_rate)
    with open(os.path.join(folder, "recognizer.json"), encoding="utf-8") as file:
        stored = json.load(file)
    if "factory" in stored:
        return from_factory(replace(spec, factory=stored["factory"]))
    # Whisper takes the path of a checkpoint in place of a size.
    return WhisperRecognizer(os.path.join(folder, stored["checkpoint"]), spec.device, spec.sample_rate)


def from_factory(spec: RecognizerSpec):
    module, _, attr = (spec.factory or "").partition(":")
    return getattr(importlib.import_module(module), attr)(spec)


_CACHE: dict[RecognizerSpec, object] = {}
#: Models a process keeps: a query may use two, and a job that goes through many must not hold them all.
KEPT_MODELS = 2


def load(spec: RecognizerSpec):
    """The recognizer for ``spec``, built once per process while few models are in use."""
    spec = spec.resolved()
    model = _CACHE.get(spec)
    if model is None:
        if spec.backend == "whisper":
            model = WhisperRecognizer(spec.size, spec.device, spec.sample_rate)
        elif spec.backend == "mlflow":
            model = MlflowRecognizer(spec.uri, spec.device, spec.sample_rate)
        elif spec.backend == "energy":
            model = EnergySegmenter(spec.sample_rate)
        elif spec.backend == "folder":
            model = load_folder(spec)
        elif spec.backend == "factory":
            model = from_factory(spec)
        else:
            raise ValueError(f"unknown recognizer backend {spec.backend!r}")
        while len(_CACHE) >= KEPT_MODELS:
            _CACHE.pop(next(iter(_CACHE)))
        _CACHE[spec] = model
    return model


def to_json(result: dict) -> str:
    """Transcript as JSON text (NaN and infinities written as JSON's common extensions)."""
    return json.dumps(result, ensure_ascii=False)


SILENT_TRANSCRIPT = {"text": "", "segments": [], "language": None}
