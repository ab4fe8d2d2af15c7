"""Sound and words of the same speech: segments cut out of their recordings, or silenced in both.

Transcripts meet their recordings in one join on the path, with all segments of a call in one row, so
each recording is shuffled and decoded once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscribe.functions import wav
from callscribe.functions.text import WORD_PATTERN, normalize
from callscribe.operators import audio, corpus
from callscribe.operators import transcripts as tr
from callscribe.schemas import SIDES
from callscribe.session import ship_package

# Rows handed back to Spark at a time.
FLUSH_ROWS = 64


def paired(recordings: DataFrame, stored: DataFrame) -> DataFrame:
    """Recordings with the latest transcript of their path, where that was made from this version of the file."""
    return recordings.join(tr.latest_per_path(stored), corpus.VERSION_KEY)


def frame_at(seconds: float, rate: int, frames: int) -> int:
    """The frame nearest to a time, halves rounded up, within the recording."""
    exact = min(max(seconds * rate, 0.0), float(frames))
    whole = math.floor(exact)
    return whole + (exact - whole >= 0.5)


def _finite(time: Column) -> Column:
    return time.isNotNull() & ~F.isnan(time) & (F.abs(time) != float("inf"))


# --- clips ------------------------------------------------------------------------------------


_CLIP_COLS = ["path", "seq", "who", "start", "end", "text", "sample_rate", "frames", "content"]


def _clips_of(path, content, segments):
    info = wav.parse_header(bytes(content)) if content is not None else "null content"
    if isinstance(info, str):
        return
    samples = wav.samples16(bytes(content), info)
    for seq, who, start, end, text in segments:
        first, last = (frame_at(t, info.sample_rate, info.frames) for t in (start, end))
        if last > first:
            clip = wav.encode_pcm16(samples[first:last, wav.channel_index(info, who)], info.sample_rate)
            yield path, seq, who, start, end, text, info.sample_rate, last - first, clip


def _clip_batches(batches):
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            for clip in _clips_of(row.path, row.content, zip(row.seq, row.who, row.start, row.end, row.text)):
                out.append(clip)
                if len(out) == FLUSH_ROWS:
                    yield pd.DataFrame(out, columns=_CLIP_COLS)
                    out = []
        if out:
            yield pd.DataFrame(out, columns=_CLIP_COLS)


def segment_clips(recordings: DataFrame, stored: DataFrame) -> DataFrame:
    """A mono 16-bit WAV of each transcribed segment, from the segment's own side of the recording.

    ``seq`` is the segment's place in the conversation. Segments without finite times, or outside the
    recording, have no clip.
    """
    ship_package(recordings.sparkSession)
    ordered = tr.ordered_segments(paired(recordings.select(*corpus.VERSION_KEY, "content"), stored), keep=("path", "content"), extra=())
    numbered = F.transform(
        "_segs", lambda s, i: F.struct((i + 1).cast("int").alias("seq"), s["who"], s["start"], s["end"], s["text"])
    )
    timed = F.filter(numbered, lambda s: _finite(s["start"]) & _finite(s["end"])).alias("_timed")
    calls = ordered.select("path", "content", timed).where(F.size("_timed") > 0)
    fields = [F.col("_timed")[name].alias(name) for name in ("seq", "who", "start", "end", "text")]
    return calls.select("path", "content", *fields).mapInPandas(
        _clip_batches,
        "path string, seq int, who string, start double, end double, text string, sample_rate int, frames bigint, content binary",
    )


# --- sensitive speech -------------------------------------------------------------------------


@F.pandas_udf(T.ArrayType(T.StringType()))
def _normalize_each(texts: pd.Series) -> pd.Series:
    return texts.map(lambda each: None if each is None else [normalize(t, False) for t in each])


def _marked(pairs: DataFrame, words: Sequence[str], *keep: str) -> DataFrame:
    """``keep`` and, per side, its parsed transcript and which of its segments are sensitive."""
    ship_package(pairs.sparkSession)
    sought = F.array(*[F.lit(normalize(w)) for w in words]).cast("array<string>")
    parsed = pairs.select(*keep, *[tr.parse(tr.side_element("transcription", side)).alias(side) for side in SIDES])
    texts = [_normalize_each(F.col(side)["segments"]["text"]).alias(f"{side}_texts") for side in SIDES]
    said = F.lit(WORD_PATTERN), F.lit(0)
    flags = [
        F.transform(f"{side}_texts", lambda t: t.isNull() | F.arrays_overlap(F.regexp_extract_all(t, *said), sought))
        .alias(f"{side}_sensitive")
        for side in SIDES
    ]
    return parsed.select("*", *texts).select(*keep, *SIDES, *flags)


def _blanked(side: str) -> Column:
    parsed = F.col(side)
    segments = F.zip_with(
        parsed["segments"], f"{side}_sensitive",
        lambda s, sensitive: F.when(
            sensitive, s.withField("text", F.lit(None).cast("string")).withField("tokens", F.array().cast("array<int>"))
        ).otherwise(s),
    )
    blanked = parsed.withField("segments", segments).withField("text", F.array_join(segments["text"], ""))
    return F.when(parsed["segments"].isNotNull(), tr.to_json_text(blanked))


def blanked_transcripts(recordings: DataFrame, stored: DataFrame, words: Sequence[str]) -> DataFrame:
    """Transcripts of decodable recordings without the words and tokens of sensitive segments.

    A segment is sensitive if its text is unknown or contains one of ``words``. The full text is joined anew
    from the other segments. A side whose segments can't be read becomes null, since nothing shows what it says.
    """
    decodable = audio.probe(recordings).where("reason IS NULL").select("path")
    pairs = paired(recordings.select(*corpus.VERSION_KEY), stored).join(decodable, "path", "left_semi")
    others = ("model", "transcribed_at")
    marked = _marked(pairs, words, *corpus.VERSION_KEY, *others)
    return marked.select(*corpus.VERSION_KEY, F.array(*[_blanked(side) for side in SIDES]).alias("transcription"), *others)


_MUTED_COLS = ["path", "sample_rate", "channels", "frames", "muted_left", "muted_right", "content"]


def _muted_row(row):
    info = wav.parse_header(bytes(row.content)) if row.content is not None else "null content"
    if isinstance(info, str):
        return None
    samples = wav.samples16(bytes(row.content), info)
    muted = []
    for side in SIDES:
        silent = np.full(info.frames, bool(getattr(row, f"{side}_whole")))
        if not silent.all():
            for start, end in zip(getattr(row, f"{side}_start"), getattr(row, f"{side}_end")):
                silent[frame_at(start, info.sample_rate, info.frames) : frame_at(end, info.sample_rate, info.frames)] = True
        muted.append(silent)
    for side, silent in zip(SIDES, muted):
        samples[silent, wav.channel_index(info, side)] = 0
    counts = [int(np.count_nonzero(silent)) for silent in muted]
    return row.path, info.sample_rate, info.channels, info.frames, *counts, wav.encode_pcm16(samples, info.sample_rate)


def _muted_batches(batches):
    for batch in batches:
        for row in batch.itertuples(index=False):
            muted = _muted_row(row)
            if muted:
                yield pd.DataFrame([muted], columns=_MUTED_COLS)


def muted(recordings: DataFrame, stored: DataFrame, words: Sequence[str]) -> DataFrame:
    """Recordings as 16-bit WAVs with the sensitive segments silenced, each on its own side.

    A whole side is silenced if its segments can't be read, or if a sensitive one has no usable times.
    """
    marked = _marked(paired(recordings.select(*corpus.VERSION_KEY, "content"), stored), words, "path", "content")
    columns = []
    for side in SIDES:
        times = F.zip_with(
            F.col(side)["segments"], f"{side}_sensitive",
            lambda s, sensitive: F.struct(s["start"].alias("start"), s["end"].alias("end"), sensitive.alias("sensitive")),
        )
        spoken = F.filter(times, lambda s: s["sensitive"])
        untimed = F.exists(spoken, lambda s: ~(_finite(s["start"]) & _finite(s["end"])) | (s["end"] < s["start"]))
        columns += [
            F.coalesce(untimed, F.lit(True)).alias(f"{side}_whole"),
            spoken["start"].alias(f"{side}_start"),
            spoken["end"].alias(f"{side}_end"),
        ]
    return marked.select("path", "content", *columns).mapInPandas(
        _muted_batches,
        "path string, sample_rate int, channels int, frames bigint, muted_left bigint, muted_right bigint, content binary",
    )
