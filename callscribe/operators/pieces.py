"""Transcribing long recordings in pieces, so that one of them keeps many workers busy.

A recording is decoded once and cut into short pieces at quiet moments, the same for both sides. The
pieces are spread over the workers by a shuffle, transcribed, and joined again in order, with times
counted from the recording's start.
"""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscribe.functions import wav
from callscribe.models.recognizers import RecognizerSpec, load, to_json
from callscribe.operators.audio import side_waveforms
from callscribe.session import ship_package

#: A piece ends at the quietest moment of its last fifth; loudness is measured over so many seconds.
QUIET_SHARE, QUIET_SECONDS = 0.2, 0.02
PIECE = "path string, piece int, start double, seconds double, left binary, right binary"
HEARD = "path string, piece int, start double, seconds double, left string, right string"


def quiet_cuts(sides: list[np.ndarray], longest: int, window: int) -> list[int]:
    """Samples at which to cut, so that no piece is longer than ``longest`` samples."""
    cuts, start, n = [], 0, len(sides[0])
    while n - start > longest:
        first = start + max(1, int(longest * (1 - QUIET_SHARE)))
        frames = max(0, (start + longest - first) // window)
        cut = start + longest
        if frames:
            loudness = sum(
                np.square(s[first : first + frames * window].astype(np.float64)).reshape(frames, window).sum(axis=1) for s in sides
            )
            cut = first + int(np.argmin(loudness)) * window + window // 2
        cuts.append(cut)
        start = cut
    return cuts


def _cut(batches, piece_seconds: float, rate: int):
    columns = [field.split()[0] for field in PIECE.split(", ")]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            buf = None if content is None else bytes(content)
            info = "no content" if buf is None else wav.parse_header(buf)
            if isinstance(info, str):
                yield pd.DataFrame([(path, 0, None, None, None, None)], columns=columns)
                continue
            sides = side_waveforms(buf, info, rate)
            cuts = quiet_cuts(sides, max(1, int(piece_seconds * rate)), max(1, int(QUIET_SECONDS * rate)))
            edges = [0, *cuts, len(sides[0])]
            for number, (a, b) in enumerate(zip(edges, edges[1:])):
                # Waveforms are 16-bit samples over 32768, so this loses nothing.
                audio = [(s[a:b] * 32768).astype("<i2").tobytes() for s in sides]
                yield pd.DataFrame(
                    [(path, number, a / rate, (b - a) / rate, audio[0], audio[1] if len(audio) > 1 else None)], columns=columns
                )


def _hear(batches, spec: RecognizerSpec):
    model = load(spec)

    def transcript(audio) -> str | None:
        if audio is None:
            return None
        return to_json(model.transcribe(np.frombuffer(bytes(audio), dtype="<i2").astype(np.float32) / np.float32(32768)))

    for batch in batches:
        yield batch.assign(left=batch["left"].map(transcript), right=batch["right"].map(transcript))


def joined_transcript(pieces: list[tuple[float, float, str]]) -> str:
    """One transcript from consecutive (start, seconds, transcript) pieces, timed from the first one's start.

    Segments are numbered anew and end with their piece at the latest. The language is the one that most
    pieces have.
    """
    segments, languages = [], Counter()
    for start, seconds, text in pieces:
        heard = json.loads(text)
        if heard.get("language"):
            languages[heard["language"]] += 1
        for segment in heard.get("segments") or []:
            times = {key: start + min(max(segment[key], 0.0), seconds) for key in ("start", "end")}
            seek = (segment.get("seek") or 0) + round(start * 100)
            segments.append({**segment, "id": len(segments), "seek": seek, **times})
    language = languages.most_common(1)[0][0] if languages else None
    return to_json({"text": "".join(s.get("text") or "" for s in segments), "segments": segments, "language": language})


@F.pandas_udf(T.ArrayType(T.StringType()))
def _joined(recordings: pd.Series) -> pd.Series:
    def pair(pieces) -> list[str] | None:
        if pieces[0]["left"] is None:
            return None
        left = joined_transcript([(p["start"], p["seconds"], p["left"]) for p in pieces])
        if pieces[0]["right"] is None:
            return [left, left]
        return [left, joined_transcript([(p["start"], p["seconds"], p["right"]) for p in pieces])]

    return pd.Series([pair(pieces) for pieces in recordings], dtype=object)


def transcribe_pieces(recordings: DataFrame, spec: RecognizerSpec, piece_seconds: float = 10.0) -> DataFrame:
    """Per recording (``path`` must be unique): the cuts in seconds and the pair ``[left, right]``.

    No piece is longer than ``piece_seconds``. Each channel of each piece is transcribed once; a mono
    recording's channel serves both sides. What can't be decoded has null cuts and a null transcription.
    """
    ship_package(recordings.sparkSession)
    resolved = spec.resolved()
    cut = recordings.select("path", "content").mapInPandas(lambda it: _cut(it, piece_seconds, resolved.sample_rate), PIECE)
    heard = cut.repartition("path", "piece").mapInPandas(lambda it: _hear(it, resolved), HEARD)
    whole = heard.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("piece", "start", "seconds", "left", "right"))).alias("_p")
    )
    starts = F.slice(F.col("_p")["start"], 2, F.greatest(F.size("_p") - 1, F.lit(0)))
    return whole.select(
        "path", F.when(F.col("_p")[0]["start"].isNotNull(), starts).alias("cuts"), _joined("_p").alias("transcription")
    )
