"""Transcription as Spark column functions.

One factory builds every variant: channel mix, left, right, the ``[left, right]`` pair, and raw
PCM clips. Each is a scalar-iterator pandas UDF that captures only a recognizer spec; the
model is loaded once per worker process, each file is decoded once (both sides are sliced from
one decode), and the recognizer runs once per file and channel. The UDFs are marked
nondeterministic so that Spark never evaluates them twice for the same row (for example when
a filter or a second branch of the plan refers to their result).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscribe.functions import wav
from callscribe.models.recognizers import SILENT_TRANSCRIPT, RecognizerSpec, load, to_json
from callscribe.operators.audio import side_waveforms, waveform
from callscribe.session import ship_package

MODES = ("mix", "left", "right", "stereo", "pcm")
ERROR_MODES = ("null", "record", "raise")

RESULT_TYPES = {
    "mix": T.StringType(),
    "left": T.StringType(),
    "right": T.StringType(),
    "stereo": T.ArrayType(T.StringType()),
    "pcm": T.StringType(),
}


class UndecodableAudio(ValueError):
    pass


def _pair(sides: list[np.ndarray], model) -> list[str]:
    """``[left, right]`` transcripts; the one channel of a mono file is transcribed once for both."""
    texts = [to_json(model.transcribe(w)) for w in sides]
    return [texts[0], texts[-1]]


def _decode_and_transcribe(content, mode: str, spec: RecognizerSpec, model):
    """Transcript JSON (or the pair for ``stereo``) of one file's bytes."""
    if content is None:
        raise UndecodableAudio("null content")
    buf = bytes(content)
    if mode == "pcm":
        if buf[:4] == b"RIFF":
            raise UndecodableAudio("riff_header")
        if len(buf) % 2:
            raise UndecodableAudio("odd_length")
        if not buf:
            return to_json(SILENT_TRANSCRIPT)
        w = np.frombuffer(buf, dtype="<i2").astype(np.float32) / np.float32(32768.0)
        return to_json(model.transcribe(w))
    info = wav.parse_header(buf)
    if isinstance(info, str):
        raise UndecodableAudio(info)
    if mode == "stereo":
        return _pair(side_waveforms(buf, info, spec.sample_rate), model)
    return to_json(model.transcribe(waveform(buf, info, mode, spec.sample_rate)))


def _udf(spec: RecognizerSpec, mode: str, on_error: str):
    result_type = RESULT_TYPES[mode]
    if on_error == "record":
        return_type = T.StructType(
            [T.StructField("transcription", result_type, True), T.StructField("error", T.StringType(), True)]
        )
    else:
        return_type = result_type
    resolved = spec.resolved()

    def results(contents: pd.Series):
        model = load(resolved)
        values, errors = [], []
        for content in contents:
            try:
                values.append(_decode_and_transcribe(content, mode, resolved, model))
                errors.append(None)
            except UndecodableAudio as exc:
                if on_error == "raise":
                    raise
                values.append(None)
                errors.append(str(exc))
        return values, errors

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for contents in batches:
            yield pd.Series(results(contents)[0])

    def run_recorded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for contents in batches:
            values, errors = results(contents)
            yield pd.DataFrame({"transcription": values, "error": errors})

    fn = run_recorded if on_error == "record" else run
    return F.pandas_udf(fn, return_type).asNondeterministic()


def transcriber(spec: RecognizerSpec | None = None, mode: str = "stereo", on_error: str = "null",
                spark: SparkSession | None = None):
    """A pandas UDF transcribing a binary column.

    ``mode``: ``mix`` (all channels averaged), ``left``, ``right``, ``stereo`` (the pair
    ``[left, right]``) or ``pcm`` (headerless 16-bit mono at the spec's rate).
    ``on_error``: ``null`` gives null for undecodable input, ``record`` returns a struct
    ``(transcription, error)``, ``raise`` fails the task.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if on_error not in ERROR_MODES:
        raise ValueError(f"on_error must be one of {ERROR_MODES}")
    ship_package(spark)
    return _udf(spec or RecognizerSpec(), mode, on_error)


def transcribe(content: str | Column, spec: RecognizerSpec | None = None, mode: str = "stereo",
               on_error: str = "null") -> Column:
    """Column of transcripts of the audio bytes in ``content``."""
    c = F.col(content) if isinstance(content, str) else content
    return transcriber(spec, mode, on_error)(c)


# Names under which the functions are known to notebook users, and what each does.
SQL_FUNCTIONS = {
    "transcribe_udf": "mix",
    "transcribe_left": "left",
    "transcribe_right": "right",
    "transcribe_lr": "stereo",
}


def register_sql(spark: SparkSession, spec: RecognizerSpec | None = None, model_spec: RecognizerSpec | None = None) -> list[str]:
    """Register the transcription functions for SQL; ``transcribe_from_model`` uses ``model_spec``."""
    spec = spec or RecognizerSpec()
    names = []
    for name, mode in SQL_FUNCTIONS.items():
        spark.udf.register(name, transcriber(spec, mode, spark=spark))
        names.append(name)
    spark.udf.register("transcribe_from_model", transcriber(model_spec or spec, "stereo", spark=spark))
    names.append("transcribe_from_model")
    return names


def _with_model(batches, spec: RecognizerSpec):
    model, error = None, None
    try:
        model = load(spec)
    except Exception as exc:  # a model that cannot be loaded gives rows with an error, not a failed job
        error = f"{type(exc).__name__}: {exc}"
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            buf = bytes(content) if content is not None else None
            if buf is None or isinstance(info := wav.parse_header(buf), str):
                continue
            pair = [None, None] if model is None else _pair(side_waveforms(buf, info, spec.sample_rate), model)
            out.append((path, spec.uri, pair, error))
        yield pd.DataFrame(out, columns=["path", "model_uri", "transcription", "error"])


def transcribe_with_models(recordings: DataFrame, specs: Sequence[RecognizerSpec]) -> DataFrame:
    """Every decodable recording's ``[left, right]`` pair from each of ``specs``, in one job.

    Each task runs one model over its share of the recordings, so a worker never holds all of them.
    Output: ``path, model_uri, transcription, error``; a model that can't be loaded gives null
    transcripts and says why.
    """
    ship_package(recordings.sparkSession)
    audio = recordings.select("path", "content")
    schema = "path string, model_uri string, transcription array<string>, error string"
    by_model = [audio.mapInPandas(partial(_with_model, spec=spec.resolved()), schema) for spec in specs]
    return reduce(DataFrame.unionByName, by_model)
