"""Transcribing files by path: only paths cross into the workers, which read the audio themselves."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscribe.functions import wav
from callscribe.models.recognizers import RecognizerSpec, load, to_json
from callscribe.operators.audio import side_waveforms, waveform
from callscribe.schemas import SIDES
from callscribe.session import cut_lineage, ship_package
from callscribe.sources.export import storage

WHAT = ("mix", "both", *SIDES)
#: Files per task: enough to make up for a task's start, few enough to redo after a lost worker.
FILES_PER_TASK = 100


def _read_file(path: str) -> bytes:
    files, inner = storage(path)
    with files.open_input_stream(inner) as stream:
        return stream.read()


def _transcript(path: str, what: str, model, rate: int) -> str | list[str | None] | None:
    """The file's transcript (``mix``) or pair of them; null if it can't be read or decoded."""
    try:
        buf = _read_file(path)
        info = wav.parse_header(buf)
        if isinstance(info, str):
            return None
        if what == "mix":
            waveforms = [waveform(buf, info, "mix", rate)]
        elif what == "both":
            waveforms = side_waveforms(buf, info, rate)
        else:
            waveforms = [waveform(buf, info, what, rate)]
    except (OSError, ValueError):
        return None
    texts = [to_json(model.transcribe(w)) for w in waveforms]
    if what == "mix":
        return texts[0]
    return [texts[0] if what != "right" else None, texts[-1] if what != "left" else None]


def transcribe_files(paths: DataFrame, spec: RecognizerSpec, what: str = "both", partitions: int | None = None) -> DataFrame:
    """Transcribe each distinct file named in ``paths.path``: its path, when that began, the transcription.

    ``what`` is ``mix`` (one transcript of all channels), ``both`` (the pair ``[left, right]``; a mono
    file's channel serves both), ``left`` or ``right`` (the pair with the other side null). Each file is
    decoded once and each channel asked for transcribed once. Paths are dealt evenly over tasks, by
    number and not by bytes.
    """
    if what not in WHAT:
        raise ValueError(f"what must be one of {WHAT}")
    ship_package(paths.sparkSession)
    resolved = spec.resolved()
    distinct = paths.select("path").where(F.col("path").isNotNull()).dropDuplicates()
    if partitions is None:
        distinct = cut_lineage(distinct)
        partitions = max(paths.sparkSession.sparkContext.defaultParallelism, -(-distinct.count() // FILES_PER_TASK))

    def run(batches):
        model = load(resolved)
        for batch in batches:
            rows = []
            for path in batch["path"]:
                started = dt.datetime.now(dt.timezone.utc)
                rows.append((path, started, _transcript(path, what, model, resolved.sample_rate)))
            yield pd.DataFrame(rows, columns=["path", "started_at", "transcription"])

    kind = T.StringType() if what == "mix" else T.ArrayType(T.StringType())
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("started_at", T.TimestampType()), T.StructField("transcription", kind)
    ])
    return distinct.repartition(partitions).mapInPandas(run, schema)
