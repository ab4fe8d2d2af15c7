"""Recordings of the same sound, found by spectral landmarks and votes on the time between them.

Volume, sample rate and coding change a recording's samples, but hardly where its spectrum peaks. Three
peaks in a row, with their frequencies and distances in time, are a landmark. An inverted index over
landmarks brings together recordings that share some, and each shared landmark votes for a time
offset. Pairs with enough votes for one offset are compared around it.

Landmarks also agree by chance, and the number of such pairs grows with the square of the recordings.
So pairs are compared by outlines first: the frequencies under 500 Hz, in a fifteenth of the bytes. With the
energy of all other frequencies, these bound how much two recordings can be alike. Only pairs that may
match by this bound are compared sample by sample.

Humming or ringing gives the same landmarks in very many recordings. So each moment of a recording
enters the index with its rarest landmarks only; copies choose the same ones. Recordings that are equal
as waveforms are searched as one and told apart in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscribe.functions import wav
from callscribe.functions.resample import resample
from callscribe.operators.audio import waveform
from callscribe.session import cut_lineage, ship_package

RATE = 8000
#: Samples in a spectrum, and from one spectrum to the next.
WINDOW, HOP = 512, 32
#: A peak is higher than all within this many spectra and frequencies.
NEAR_SPECTRA, NEAR_BINS = 28, 12
#: A peak has at least this share of the recording's mean power per frequency.
LEAST_POWER = 0.01
#: Spectra in one unit of a landmark's distances and of offsets.
UNIT = 8
#: Later peaks that a peak is joined with, two at a time.
FOLLOWERS = 6
#: Landmarks of a second that enter the index; those that occur less often than this all count as rare.
INDEXED, COMMON = 16, 100
#: Votes for an offset that make a pair worth comparing.
LEAST_VOTES = 4
#: Offsets on which a pair is compared at most, those with the most votes.
OFFSETS = 3
#: Recordings are of the same sound if their correlation is at least this.
LEAST_LIKENESS = 0.7
#: Stretches that are shorter, or quieter, don't count.
LEAST_SECONDS, LEAST_RMS = 3, 0.001

#: Samples of a waveform for one of its outline, and samples of an outline that share a scale.
COARSE, SCALED = 8, 125
#: What rounding and the edges of filters may take from the bound on a pair's likeness.
SLACK = 0.1

_BLOCK = 1 << 16
_OUTLINE = np.dtype([("step", "<f4"), ("rest", "<f4"), ("low", "i1", SCALED)])


def peaks(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectra and frequencies of the peaks of a waveform, in order of time."""
    count = (len(x) - WINDOW) // HOP + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    shape = np.hanning(WINDOW).astype(np.float32)
    total, found = 0.0, []
    for a in range(0, count, 4096):  # with the neighbours on both sides
        first, last = max(0, a - NEAR_SPECTRA), min(count, a + 4096 + NEAR_SPECTRA)
        cut = np.lib.stride_tricks.sliding_window_view(x[first * HOP : (last - 1) * HOP + WINDOW], WINDOW)[::HOP]
        power = np.abs(np.fft.rfft(cut * shape, axis=1)).astype(np.float32)[:, 2:] ** 2
        high = power
        for axis, near in ((0, NEAR_SPECTRA), (1, NEAR_BINS)):
            padded = np.pad(high, [(near, near) if k == axis else (0, 0) for k in (0, 1)])
            high = np.lib.stride_tricks.sliding_window_view(padded, 2 * near + 1, axis=axis).max(axis=2)
        own = slice(a - first, min(a + 4096, count) - first)
        total += float(power[own].sum())
        at, bins = np.nonzero((power[own] == high[own]) & (power[own] > 0))
        found.append(np.stack([at + a, bins, power[own][at, bins]]))
    at, bins, power = np.concatenate(found, axis=1)
    loud = power >= LEAST_POWER * total / count / (WINDOW // 2 - 1)
    return at[loud].astype(np.int64), bins[loud].astype(np.int64)


def landmarks(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a waveform's landmarks and the spectra where they begin."""
    at, bins = peaks(x)
    keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for j in range(1, FOLLOWERS):
        for k in range(j + 1, FOLLOWERS + 1):
            n = max(0, len(at) - k)
            key = (bins[:n] << 8 | bins[j : j + n]) << 8 | bins[k : k + n]
            for later in (at[j : j + n], at[k : k + n]):
                key = key << 6 | np.minimum((later - at[:n]) // UNIT, 63)
            keys.append(key)
            times.append(at[:n])
    return np.concatenate(keys), np.concatenate(times)


def sums_of_products(a: np.ndarray, b: np.ndarray, shifts: np.ndarray, block: int = _BLOCK) -> np.ndarray:
    """For each of some consecutive shifts: the sum of ``a`` times ``b``, where ``b`` begins that many samples into ``a``."""
    size = 2 * block
    products = np.zeros(len(shifts))
    for start in range(max(0, int(shifts[0])), min(len(a), len(b) + int(shifts[-1])), block):
        part = a[start : start + block]
        first = start - shifts[-1]
        other = b[max(0, first) : max(0, first + block + len(shifts))]
        other = np.pad(other, (min(max(0, -first), size - len(other)), 0))
        found = np.fft.irfft(np.conj(np.fft.rfft(part, size)) * np.fft.rfft(other, size), size)
        products += found[: len(shifts)][::-1]
    return products


def outline(x: np.ndarray) -> np.ndarray:
    """A waveform's low frequencies in one byte a sample, with their scale and the energy of all other frequencies."""
    x = x.astype(np.float64) - x.mean(dtype=np.float64)
    low = resample(x, RATE, RATE // COARSE)
    found = np.zeros(-(-len(low) // SCALED), _OUTLINE)
    low = np.pad(low, (0, found["low"].size - len(low))).reshape(-1, SCALED)
    x = np.pad(x, (0, found["low"].size * COARSE - len(x))).reshape(-1, SCALED * COARSE)
    found["step"] = np.abs(low).max(axis=1) / 127
    found["low"] = np.rint(low / np.maximum(found["step"], 1e-12)[:, None])
    found["rest"] = np.maximum(0, (x**2).sum(axis=1) - COARSE * (low**2).sum(axis=1))
    return found


def most_likeness(a: np.ndarray, b: np.ndarray, shift: int, around: int) -> float:
    """No less than the :func:`likeness` of the waveforms with these outlines, but for ``SLACK``.

    Low frequencies are correlated. Of all others only the energy is known, and at best they agree fully.
    """
    shift, around, edge = shift // COARSE, around // COARSE, 40
    low_a, low_b = ((o["low"] * o["step"][:, None]).ravel() for o in (a, b))
    begin, end = max(0, shift), min(len(low_a), len(low_b) + shift)
    if end - begin + around < LEAST_SECONDS * RATE // COARSE:
        return 0.0
    products = sums_of_products(low_a, low_b, np.arange(shift - around - edge, shift + around + edge + 1), 1 << 13)
    shared = np.abs(resample(products, 1, COARSE)[edge * COARSE : -edge * COARSE]).max() * COARSE
    rests, energies, means = [], [], []
    for o, low, moved in ((a, low_a, 0), (b, low_b, shift)):
        # Shifts move the ends of the shared stretch: the most that it may hold of the rest, and the least of all energy.
        most = slice(max(0, begin - moved - around) // SCALED, -(-(end - moved + around) // SCALED))
        least = slice(-(-(begin - moved + around) // SCALED), max(0, end - moved - around) // SCALED - 1)
        inside = low.reshape(-1, SCALED)[least]
        mean = inside.sum() * np.sqrt(COARSE / max(1, inside.size))
        rests.append(o["rest"][most].sum(dtype=np.float64))
        energies.append(COARSE * (inside**2).sum() + o["rest"][least].sum(dtype=np.float64) - mean**2)
        means.append(mean)
    if min(energies) <= 0:
        return 1.0
    return float((shared + abs(means[0] * means[1]) + np.sqrt(rests[0] * rests[1])) / np.sqrt(energies[0] * energies[1]))


def likeness(a: np.ndarray, b: np.ndarray, shift: int, around: int) -> tuple[float, int]:
    """The greatest correlation of waveforms where ``b`` begins ``shift`` samples into ``a``, give or take ``around``."""
    shifts = np.arange(shift - around, shift + around + 1)
    products = sums_of_products(a, b, shifts)
    low, high = np.maximum(0, shifts), np.minimum(len(a), len(b) + shifts)
    n = np.maximum(high - low, 1)

    def spread(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums, squares = (np.concatenate([[0], np.cumsum(v, dtype=np.float64)]) for v in (x, x.astype(np.float64) ** 2))
        mean = (sums[high] - sums[low]) / n
        return mean, np.maximum((squares[high] - squares[low]) / n - mean**2, 0)

    valid = high - low >= LEAST_SECONDS * RATE
    low, high = np.where(valid, low, 0), np.where(valid, high, 0)
    (mean_a, var_a), (mean_b, var_b) = spread(a, low, high), spread(b, np.where(valid, low - shifts, 0), np.where(valid, high - shifts, 0))
    valid &= np.minimum(var_a, var_b) >= LEAST_RMS**2
    if not valid.any():
        return 0.0, shift
    found = np.where(valid, np.abs(products / n - mean_a * mean_b) / np.sqrt(np.where(valid, var_a * var_b, 1)), 0)
    return float(found.max()), int(shifts[found.argmax()])


def decoded_sound(content: bytes) -> np.ndarray:
    """The waveform that is compared; empty if the recording can't be decoded."""
    info = wav.parse_header(content)
    return np.zeros(0, np.float32) if isinstance(info, str) else waveform(content, info, "mix", RATE)


def _decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            x = decoded_sound(bytes(content or b""))
            if len(x) >= LEAST_SECONDS * RATE:
                yield pd.DataFrame({"path": [path], "sound": [np.round(x * 32768).astype("<i2").tobytes()], "outline": [outline(x).tobytes()]})


def _samples(sound: bytes) -> np.ndarray:
    return np.frombuffer(sound, "<i2").astype(np.float32) / 32768


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for recording, sound in zip(batch["id"], batch["sound"], strict=True):
            keys, times = landmarks(_samples(sound))
            yield pd.DataFrame({"id": recording, "landmark": keys, "at": times}).drop_duplicates()


def _possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for a, b, offsets, x, y in zip(*(batch[c] for c in ("a", "b", "offsets", "outline", "other_outline")), strict=True):
            x, y = np.frombuffer(x, _OUTLINE), np.frombuffer(y, _OUTLINE)
            offsets = [o for o in offsets if most_likeness(x, y, int(o) * UNIT * HOP, 2 * UNIT * HOP) >= LEAST_LIKENESS - SLACK]
            if offsets:
                rows.append((a, b, offsets))
        yield pd.DataFrame(rows, columns=["a", "b", "offsets"])


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for a, b, offsets, x, y in zip(*(batch[c] for c in ("a", "b", "offsets", "sound", "other_sound")), strict=True):
            x, y = _samples(x), _samples(y)
            best, shift = max(likeness(x, y, int(o) * UNIT * HOP, 2 * UNIT * HOP) for o in offsets)
            if best >= LEAST_LIKENESS:
                rows.append((a, b, shift / RATE))
        yield pd.DataFrame(rows, columns=["a", "b", "offset_s"])


def same_sound(recordings: DataFrame) -> DataFrame:
    """Pairs of recordings (``path``, ``content``) of the same sound: ``path``, ``other_path``, ``offset_s``.

    ``other_path`` is the greater one, and begins ``offset_s`` seconds into ``path`` (before it, if negative).
    Recordings are compared as 8 kHz waveforms of all channels mixed. They match if they share at least 3 s
    that correlate by 0.7 or more. Undecodable, shorter and silent recordings match nothing.
    """
    ship_package(recordings.sparkSession)
    sounds = recordings.select("path", "content").mapInPandas(_decoded, "path string, sound binary, outline binary")
    sounds = cut_lineage(sounds.withColumn("digest", F.sha2("sound", 256)))
    distinct = sounds.groupBy("digest").agg(F.first("sound").alias("sound"), F.first("outline").alias("outline"))
    distinct = cut_lineage(distinct.withColumn("id", F.monotonically_increasing_id()))
    members = sounds.select("digest", "path").join(distinct.select("digest", "id"), "digest").select("id", "path")

    listed = cut_lineage(distinct.select("id", "sound").mapInPandas(_listed, "id long, landmark long, at int"))
    frequency = listed.groupBy("landmark").agg(F.count("*").alias("n")).where("n > 1")
    moment = Window.partitionBy("id", F.floor(F.col("at") * HOP / RATE)).orderBy(F.greatest("n", F.lit(COMMON)), F.xxhash64("landmark"), "at")
    index = listed.join(frequency, "landmark").withColumn("rank", F.row_number().over(moment)).where(F.col("rank") <= INDEXED)
    index = cut_lineage(index.select("landmark", "id", "at"))

    other = index.select("landmark", F.col("id").alias("b"), F.col("at").alias("at_b"))
    shared = index.join(other, "landmark").where("id < b").select(F.col("id").alias("a"), "b", F.round((F.col("at") - F.col("at_b")) / UNIT).cast("int").alias("offset"))
    # A vote also counts for the offsets beside its own, since spectra of the two don't begin at the same sample.
    votes = shared.repartition("a", "b").select("a", "b", F.explode(F.array(*(F.col("offset") + k for k in (-1, 0, 1)))).alias("offset")).groupBy("a", "b", "offset").count()
    elected = votes.where(F.col("count") >= LEAST_VOTES).groupBy("a", "b").agg(
        F.transform(F.slice(F.sort_array(F.collect_list(F.struct("count", "offset")), asc=False), 1, OFFSETS), lambda v: v["offset"]).alias("offsets")
    )

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        first, second = distinct.select(F.col("id").alias("a"), column), distinct.select(F.col("id").alias("b"), F.col(column).alias(f"other_{column}"))
        return pairs.join(first, "a").join(second, "b")

    possible = cut_lineage(with_both(elected, "outline").mapInPandas(_possible, "a long, b long, offsets array<int>"))
    matched = with_both(possible, "sound").mapInPandas(_compared, "a long, b long, offset_s double")

    loud = distinct.select("id", "sound").mapInPandas(_audible, "id long").select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0.0).alias("offset_s"))
    first, second = members.select(F.col("id").alias("a"), "path"), members.select(F.col("id").alias("b"), F.col("path").alias("other_path"))
    found = matched.join(first, "a").join(second, "b").select("path", "other_path", "offset_s").unionByName(
        loud.join(first, "a").join(second, "b").where("path < other_path").select("path", "other_path", "offset_s")
    )
    turned = F.col("path") > F.col("other_path")
    return found.select(
        F.least("path", "other_path").alias("path"), F.greatest("path", "other_path").alias("other_path"),
        F.when(turned, -F.col("offset_s")).otherwise(F.col("offset_s")).alias("offset_s"),
    )


def _audible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": [i for i, s in zip(batch["id"], batch["sound"], strict=True) if _samples(s).std(dtype=np.float64) >= LEAST_RMS]}, dtype="int64")
