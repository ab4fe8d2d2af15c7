"""Audio operators on a table of recordings (``path``, ``content`` and, for headers, ``length``).

Each operator is one ``mapInPandas`` stage: Spark partitions the files, Arrow hands a batch of
rows to Python, and numpy decodes one file at a time, so no more than one decoded recording per
task is held in memory. Nothing shuffles. Keep Arrow batches small for long recordings
(``spark.sql.execution.arrow.maxRecordsPerBatch``).
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscribe.functions import wav
from callscribe.functions.resample import output_frames, resample
from callscribe.session import cut_lineage, ship_package

HEADER_PREFIX = 65536

PROBE_SCHEMA = (
    "path string, length bigint, codec string, sample_rate int, channels int, bits_per_sample int, frames bigint, "
    "duration_s double, truncated boolean, reason string"
)


def _map(df: DataFrame, columns: Sequence[str], fn, schema: str) -> DataFrame:
    ship_package(df.sparkSession)
    return df.select(*columns).mapInPandas(fn, schema)


# Output rows handed back to Spark at a time: decoded audio can be larger than its input, so
# results are not held for a whole input batch (whose size Spark already bounds).
FLUSH_ROWS = 16


def _rows(batches: Iterator[pd.DataFrame], per_row, columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out: list[dict] = []
        for values in zip(*[batch[c] for c in batch.columns]):
            out.extend(per_row(*values))
            if len(out) >= FLUSH_ROWS:
                yield pd.DataFrame(out, columns=list(columns))
                out = []
        if out:
            yield pd.DataFrame(out, columns=list(columns))


def _bytes(content) -> bytes | None:
    if content is None or (isinstance(content, float) and math.isnan(content)):
        return None
    return bytes(content)


# --- probe -----------------------------------------------------------------------------------


_PAST_PREFIX = "header beyond the first 64 KiB"


def _probe_row(path, length, prefix, content):
    head = _bytes(prefix) or b""
    info = wav.parse_header(head, int(length))
    if info == wav.NEED_MORE:
        full = _bytes(content)
        info = wav.parse_header(full, int(length)) if full is not None else _PAST_PREFIX
    if isinstance(info, str):
        return [dict(path=path, length=length, codec=None, sample_rate=None, channels=None, bits_per_sample=None, frames=None,
                     duration_s=None, truncated=None, reason=info)]
    return [dict(path=path, length=length, codec=info.codec, sample_rate=info.sample_rate, channels=info.channels,
                 bits_per_sample=info.bits_per_sample, frames=info.frames, duration_s=info.duration_s,
                 truncated=info.truncated, reason=None)]


_PROBE_COLS = ["path", "length", "codec", "sample_rate", "channels", "bits_per_sample", "frames", "duration_s", "truncated", "reason"]
BROADCAST_ROWS = 100_000


def _probe_batches(batches):
    return _rows(batches, _probe_row, _PROBE_COLS)


def probe(recordings: DataFrame) -> DataFrame:
    """Coding, rate, channels, bits, frames, duration and truncation from each file's header.

    Only the first 64 KiB of each file crosses into Python, plus the whole file when no
    ``data`` chunk marker occurs in those bytes. Files whose header still turns out to run
    past 64 KiB (a marker appeared inside another chunk) are probed again from their full
    content in a second pass. ``reason`` says why an undecodable file is undecodable.
    """
    prefix = F.substring("content", 1, HEADER_PREFIX)
    header_inside = (F.col("length") <= HEADER_PREFIX) | F.contains(prefix, F.lit(b"data"))
    src = recordings.select(
        "path", "length", prefix.alias("prefix"), F.when(~header_inside, F.col("content")).alias("content")
    )
    first = cut_lineage(_map(src, ["path", "length", "prefix", "content"], _probe_batches, PROBE_SCHEMA))
    again = first.where(F.col("reason") == _PAST_PREFIX).select("path")
    n = again.count()
    if n == 0:
        return first
    wanted = F.broadcast(again) if n <= BROADCAST_ROWS else again
    full = recordings.join(wanted, "path").select("path", "length", F.col("content").alias("prefix"), F.col("content"))
    redone = _map(full, ["path", "length", "prefix", "content"], _probe_batches, PROBE_SCHEMA)
    return first.where(F.col("reason").isNull() | (F.col("reason") != _PAST_PREFIX)).unionByName(redone)


# --- decode to a waveform ---------------------------------------------------------------------


def to_mono16(s: np.ndarray, info: wav.WavInfo, channel: str) -> np.ndarray:
    """One channel (``left``/``right``) of 16-bit samples, or the mean of all (``mix``), as float64."""
    if channel == "mix":
        return s.mean(axis=1)
    return s[:, wav.channel_index(info, channel)].astype(np.float64)


def waveform(buf: bytes, info: wav.WavInfo, channel: str, rate: int) -> np.ndarray:
    """Mono float32 waveform at ``rate``: 16-bit samples, rounded after mixing and resampling, / 32768."""
    return _waveform(wav.samples16(buf, info), info, channel, rate)


def side_waveforms(buf: bytes, info: wav.WavInfo, rate: int) -> list[np.ndarray]:
    """Waveforms of the real channels among left and right, from one decode: one if the file is mono."""
    samples = wav.samples16(buf, info)
    return [_waveform(samples, info, side, rate) for side in ("left", "right")[: info.channels]]


def _waveform(samples: np.ndarray, info: wav.WavInfo, channel: str, rate: int) -> np.ndarray:
    mono = to_mono16(samples, info, channel)
    if info.sample_rate != rate:
        mono = resample(mono, info.sample_rate, rate)
    return (np.clip(np.round(mono), -32768, 32767) / 32768.0).astype(np.float32)


def _decode_row(path, content, channel, rate):
    buf = _bytes(content)
    info = wav.parse_header(buf) if buf is not None else "null content"
    if isinstance(info, str):
        return [dict(path=path, sample_rate=rate, frames=None, waveform=None)]
    w = waveform(buf, info, channel, rate)
    return [dict(path=path, sample_rate=rate, frames=len(w), waveform=w)]


def _decode_batches(batches, channel, rate):
    return _rows(batches, functools.partial(_decode_row, channel=channel, rate=rate), ["path", "sample_rate", "frames", "waveform"])


def decode(recordings: DataFrame, channel: str = "mix", rate: int = 16000) -> DataFrame:
    """Each recording as a mono float waveform at ``rate`` (null for undecodable files)."""
    if channel not in ("mix", "left", "right"):
        raise ValueError(f"channel must be mix, left or right, got {channel!r}")
    fn = functools.partial(_decode_batches, channel=channel, rate=int(rate))
    return _map(recordings, ["path", "content"], fn, "path string, sample_rate int, frames bigint, waveform array<float>")


# --- channel selection, split, downmix ----------------------------------------------------------


def _mono_rows(path, content, whos):
    buf = _bytes(content)
    info = wav.parse_header(buf) if buf is not None else "null content"
    if isinstance(info, str):
        return []
    s = wav.samples16(buf, info)
    out = []
    for who in whos:
        if who == "mix":
            mono = s[:, 0] if info.channels == 1 else np.round(s.mean(axis=1))
        else:
            mono = s[:, wav.channel_index(info, who)]
        out.append(dict(path=path, who=who, sample_rate=info.sample_rate, frames=info.frames,
                        content=wav.encode_pcm16(mono, info.sample_rate)))
    return out


def _mono_batches(batches, whos):
    return _rows(batches, functools.partial(_mono_rows, whos=whos), ["path", "who", "sample_rate", "frames", "content"])


_MONO_SCHEMA = "path string, who string, sample_rate int, frames bigint, content binary"


def select_channel(recordings: DataFrame, channel: str) -> DataFrame:
    """The ``left`` or ``right`` channel of each decodable recording as a mono 16-bit WAV."""
    if channel not in ("left", "right"):
        raise ValueError(f"channel must be left or right, got {channel!r}")
    return _map(recordings, ["path", "content"], functools.partial(_mono_batches, whos=(channel,)), _MONO_SCHEMA)


def split_channels(recordings: DataFrame) -> DataFrame:
    """Two mono 16-bit WAVs per decodable recording: ``left`` (channel 1) and ``right`` (channel 2)."""
    return _map(recordings, ["path", "content"], functools.partial(_mono_batches, whos=("left", "right")), _MONO_SCHEMA)


def downmix(recordings: DataFrame) -> DataFrame:
    """All channels mixed to one (rounded mean) as a mono 16-bit WAV."""
    mixed = _map(recordings, ["path", "content"], functools.partial(_mono_batches, whos=("mix",)), _MONO_SCHEMA)
    return mixed.drop("who")


# --- resample ---------------------------------------------------------------------------------


def _resample_row(path, content, rate):
    buf = _bytes(content)
    info = wav.parse_header(buf) if buf is not None else "null content"
    if isinstance(info, str):
        return []
    s = wav.samples16(buf, info)
    if info.sample_rate != rate:
        s = np.clip(np.round(resample(s.astype(np.float64), info.sample_rate, rate)), -32768, 32767)
    return [dict(path=path, sample_rate=rate, channels=info.channels, frames=int(s.shape[0]),
                 content=wav.encode_pcm16(s, rate))]


def _resample_batches(batches, rate):
    return _rows(batches, functools.partial(_resample_row, rate=rate), ["path", "sample_rate", "channels", "frames", "content"])


def resample_audio(recordings: DataFrame, rate: int = 16000) -> DataFrame:
    """Each decodable recording at ``rate`` Hz, all channels kept, as a 16-bit WAV."""
    return _map(
        recordings,
        ["path", "content"],
        functools.partial(_resample_batches, rate=int(rate)),
        "path string, sample_rate int, channels int, frames bigint, content binary",
    )


# --- trim -------------------------------------------------------------------------------------


def _trim_rows(path, content, offsets):
    buf = _bytes(content)
    info = wav.parse_header(buf) if buf is not None else "null content"
    if isinstance(info, str):
        return []
    out = []
    for offset in offsets:
        skip = int(round(offset * info.sample_rate))
        out.append(dict(path=path, offset_s=float(offset), sample_rate=info.sample_rate, channels=info.channels,
                        frames=max(0, info.frames - skip), content=wav.trim_frames(buf, info, skip)))
    return out


def _trim_batches(batches, offsets):
    return _rows(batches, functools.partial(_trim_rows, offsets=offsets),
                 ["path", "offset_s", "sample_rate", "channels", "frames", "content"])


_TRIM_SCHEMA = "path string, offset_s double, sample_rate int, channels int, frames bigint, content binary"


def trim_variants(recordings: DataFrame, offsets: Sequence[float] = (0.5, 1.0, 2.0)) -> DataFrame:
    """One copy of each decodable recording per offset, its first ``offset`` seconds dropped."""
    offs = tuple(float(o) for o in offsets)
    if any(o < 0 for o in offs):
        raise ValueError("offsets must be >= 0")
    return _map(recordings, ["path", "content"], functools.partial(_trim_batches, offsets=offs), _TRIM_SCHEMA)


def trim(recordings: DataFrame, start: float = 10.0) -> DataFrame:
    """Each decodable recording without its first ``start`` seconds, all channels, same coding."""
    return trim_variants(recordings, (start,)).drop("offset_s")


def _side_and_trim_rows(path, content, start):
    sides = _mono_rows(path, content, ("left", "right"))
    rows = [{**r, "variant": r["who"], "channels": 1} for r in sides]
    return rows + [{**r, "variant": "trim"} for r in _trim_rows(path, content, (start,))]


_VARIANT_COLS = ["path", "variant", "sample_rate", "channels", "frames", "content"]


def _side_and_trim_batches(batches, start):
    return _rows(batches, functools.partial(_side_and_trim_rows, start=start), _VARIANT_COLS)


def sides_and_trim(recordings: DataFrame, start: float = 10.0) -> DataFrame:
    """Three WAVs per decodable recording from one read: ``left``, ``right``, and ``trim`` without its first ``start`` seconds."""
    schema = "path string, variant string, sample_rate int, channels int, frames bigint, content binary"
    return _map(recordings, ["path", "content"], functools.partial(_side_and_trim_batches, start=float(start)), schema)


# --- headerless PCM ---------------------------------------------------------------------------


def _pcm_row(path, content):
    buf = _bytes(content)
    if buf is None:
        return [dict(path=path, frames=None, waveform=None, error=None)]
    if buf[:4] == b"RIFF":
        return [dict(path=path, frames=None, waveform=None, error="riff_header")]
    if len(buf) % 2:
        return [dict(path=path, frames=None, waveform=None, error="odd_length")]
    w = (np.frombuffer(buf, dtype="<i2").astype(np.float32) / np.float32(32768.0)).astype(np.float32)
    return [dict(path=path, frames=len(w), waveform=w, error=None)]


def _pcm_batches(batches):
    return _rows(batches, _pcm_row, ["path", "frames", "waveform", "error"])


def pcm_to_float(clips: DataFrame) -> DataFrame:
    """Headerless signed 16-bit little-endian clips as float waveforms; WAV files and odd sizes rejected."""
    return _map(clips, ["path", "content"], _pcm_batches, "path string, frames bigint, waveform array<float>, error string")


# --- statistics -------------------------------------------------------------------------------


def _db(v: float) -> float | None:
    return 20.0 * math.log10(v) if v > 0 else None


def channel_stats(x: np.ndarray) -> dict:
    """Signal statistics of one channel (or of several pooled) in full-scale units."""
    x = np.asarray(x, dtype=np.float64)
    n = x.size
    if n == 0:
        return dict(samples=0, dc_offset=None, min_level=None, max_level=None, peak_db=None, rms_db=None,
                    crest_factor=None)
    peak = float(np.max(np.abs(x)))
    rms = float(np.sqrt(np.mean(x * x)))
    return dict(samples=n, dc_offset=float(x.mean()), min_level=float(x.min()), max_level=float(x.max()),
                peak_db=_db(peak), rms_db=_db(rms), crest_factor=(peak / rms) if rms > 0 else None)


def _pairs(x: np.ndarray) -> tuple[int, int, float, float]:
    if x.shape[0] < 2:
        return 0, 0, 0.0, 0.0
    a, b = x[:-1], x[1:]
    crossings = int(np.count_nonzero(a * b < 0))
    diff = np.abs(b - a)
    return crossings, diff.size, float(diff.sum()), float(diff.max())


_STATS_COLS = ["path", "channel", "samples", "dc_offset", "min_level", "max_level", "peak_db", "rms_db",
               "crest_factor", "zero_crossings", "zero_crossing_rate", "mean_difference", "max_difference"]


def _stats_rows(path, content):
    buf = _bytes(content)
    info = wav.parse_header(buf) if buf is not None else "null content"
    if isinstance(info, str):
        return []
    x = wav.samples_full_scale(buf, info)
    out = []
    total_cross = total_pairs = 0
    total_diff = 0.0
    total_max = None
    for c in range(info.channels):
        col = x[:, c]
        row = channel_stats(col)
        crossings, pairs, diff_sum, diff_max = _pairs(col)
        total_cross += crossings
        total_pairs += pairs
        total_diff += diff_sum
        if pairs:
            total_max = diff_max if total_max is None else max(total_max, diff_max)
        row.update(path=path, channel=c + 1, zero_crossings=crossings,
                   zero_crossing_rate=(crossings / row["samples"]) if row["samples"] else None,
                   mean_difference=(diff_sum / pairs) if pairs else None,
                   max_difference=diff_max if pairs else None)
        out.append(row)
    pooled = channel_stats(x.reshape(-1))
    pooled.update(path=path, channel=0, zero_crossings=total_cross,
                  zero_crossing_rate=(total_cross / pooled["samples"]) if pooled["samples"] else None,
                  mean_difference=(total_diff / total_pairs) if total_pairs else None,
                  max_difference=total_max)
    return [pooled, *out]


def _stats_batches(batches):
    return _rows(batches, _stats_rows, _STATS_COLS)


def stats(recordings: DataFrame) -> DataFrame:
    """Per decodable recording: one row per channel (1..n) and channel 0 pooling all samples."""
    return _map(
        recordings,
        ["path", "content"],
        _stats_batches,
        "path string, channel int, samples bigint, dc_offset double, min_level double, max_level double, "
        "peak_db double, rms_db double, crest_factor double, zero_crossings bigint, zero_crossing_rate double, "
        "mean_difference double, max_difference double",
    )


# --- leakage between channels -------------------------------------------------------------------


BLOCK_FRAMES = 1 << 17


def greatest_likeness(left: np.ndarray, right: np.ndarray, most_delay: int) -> tuple[float, int] | None:
    """The greatest correlation of two equally long channels over all delays up to ``most_delay``, and its delay.

    A positive delay means that ``right`` trails ``left``. Null if a channel is constant or empty. The
    products of all delays come from Fourier transforms of blocks, so memory doesn't grow with the call.
    """
    if left.size == 0 or left.min() == left.max() or right.min() == right.max():
        return None
    a, b = left - left.mean(), right - right.mean()
    products = np.zeros(2 * most_delay + 1)
    padded = np.pad(b, most_delay)
    size = 1 << (min(BLOCK_FRAMES, a.size) + 2 * most_delay - 1).bit_length()
    for start in range(0, a.size, BLOCK_FRAMES):
        block = np.fft.rfft(a[start : start + BLOCK_FRAMES], size)
        near = np.fft.rfft(padded[start : start + BLOCK_FRAMES + 2 * most_delay], size)
        products += np.fft.irfft(near * np.conj(block), size)[: products.size]
    likeness = np.abs(products) / math.sqrt(float(a @ a) * float(b @ b))
    # Among delays that differ only by rounding, the shortest.
    best = np.flatnonzero(likeness >= likeness.max() * (1 - 1e-9)) - most_delay
    delay = int(best[np.argmin(np.abs(best))])
    return min(1.0, float(likeness[delay + most_delay])), delay


_LEAKAGE_COLS = ["path", "strength", "delay_frames", "delay_s"]


def _leakage_rows(path, content):
    buf = _bytes(content)
    info = wav.parse_header(buf) if buf is not None else "null content"
    if isinstance(info, str) or info.channels < 2:
        return []
    s = wav.samples16(buf, info)[:, :2].astype(np.float64)
    strength, delay = greatest_likeness(s[:, 0], s[:, 1], info.sample_rate // 4) or (None, None)
    return [dict(path=path, strength=strength, delay_frames=delay, delay_s=None if delay is None else delay / info.sample_rate)]


def _leakage_batches(batches):
    for rows in _rows(batches, _leakage_rows, _LEAKAGE_COLS):
        yield rows.astype({"delay_frames": "Int32"})


def channel_leakage(recordings: DataFrame) -> DataFrame:
    """How much of the left channel is heard in the right one or the reverse, and how much later.

    One row per decodable recording with two or more channels; ``strength`` runs from 0 to 1.
    """
    return _map(recordings, ["path", "content"], _leakage_batches,
                "path string, strength double, delay_frames int, delay_s double")


def expected_frames(frames, src_rate, dst_rate):
    """Frames after resampling: ceil(frames * dst / src)."""
    return output_frames(int(frames), int(src_rate), int(dst_rate))
