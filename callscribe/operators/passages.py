"""Passages said word for word in several calls, of any length.

A passage ends where the calls that share it go on differently. Trying every length would take as many
steps as the longest passage has words. Instead each place in a text gets ranges of lengths that double in
width, and only ranges within which the places that share their first words part are halved, until single
lengths remain. So a passage of a thousand words takes about ten steps. Runs of words are compared by
124-bit fingerprints, which any task can compute from a call's words, and every comparison is an
aggregation by fingerprint: a greeting that opens a third of all calls is counted before it is shuffled.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscribe.functions.text import WORD_PATTERN, with_normalized
from callscribe.operators import transcripts as tr
from callscribe.schemas import SIDES
from callscribe.session import scratch_dir, ship_package

# The largest primes below 2**31, and a base for each: products of two residues fit 64 bits.
_PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
_BASES = (1000003, 998244353, 1234567891, 1597334677)


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, dtype=np.uint64)
    while powers.size < count:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, powers.size, prime)) % np.uint64(prime)])
    return powers[:count]


class Fingerprints:
    """Fingerprints of any run of a text's words, from sums over its beginnings."""

    def __init__(self, words: np.ndarray):
        n = words.size
        self._parts = []
        for prime, base in zip(_PRIMES, _BASES):
            residues = words.view(np.uint64) % np.uint64(prime) * _powers(base, prime, n) % np.uint64(prime)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(residues, dtype=np.uint64)]) % np.uint64(prime)
            self._parts.append((np.uint64(prime), sums, _powers(pow(base, -1, prime), prime, n + 1)))

    def of(self, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two 62-bit halves for each run of ``length`` words from ``start``."""
        a, b, c, d = [
            (sums[start + length] + prime - sums[start]) % prime * back[start] % prime for prime, sums, back in self._parts
        ]
        return tuple(((x << np.uint64(31)) | y).astype(np.int64) for x, y in ((a, b), (c, d)))


# --- ranges of lengths --------------------------------------------------------------------------

# Each function gives (place, shortest length, width) of ranges; `room` is the number of words from a place on.


def _first(place, length, width, room, min_words):
    place = np.arange(room.size)
    return place, np.full(room.size, min_words), np.ones(room.size, int)


def _doubling(place, length, width, room, min_words):
    widths = [1] + [1 << k for k in range(int(room.max(initial=1)).bit_length())]
    starts = [min_words] + [min_words + w for w in widths[1:]]
    return np.tile(place, len(widths)), np.repeat(starts, place.size), np.repeat(widths, place.size)


def _halved(place, length, width, room, min_words):
    half = width // 2
    return np.tile(place, 2), np.concatenate([length, length + half]), np.tile(half, 2)


_RANGES = "call bigint, place int, length int, width int, a bigint, b bigint, ends boolean, next_a bigint, next_b bigint, before_a bigint, before_b bigint"
_RUN = ["length", "a", "b"]


def _range_batches(batches, ranges, min_words):
    for batch in batches:
        for call, words, left, *known in batch.itertuples(index=False):
            size = len(words)
            if not size:
                continue
            places = np.arange(size)
            begin = np.where(places < left, 0, left)
            room = np.where(places < left, left, size) - places
            place, length, width = ranges(*[np.asarray(k, dtype=int) for k in known or ([], [], [])], room, min_words)
            fits = length <= room[place]
            place, length, width = place[fits], length[fits], width[fits]
            prints = Fingerprints(np.asarray(words, dtype=np.int64))
            a, b = prints.of(place, length)
            ends = length + width > room[place]
            next_a, next_b = prints.of(place, np.where(ends, 0, length + width))
            opens = place == begin[place]
            before_a, before_b = prints.of(np.where(opens, place, place - 1), np.where(opens, 0, length + 1))
            yield pd.DataFrame({
                "call": call, "place": place, "length": length, "width": width, "a": a, "b": b, "ends": ends,
                "next_a": next_a, "next_b": next_b, "before_a": before_a, "before_b": before_b,
            })


def _shared(ranges: DataFrame, parting: bool) -> DataFrame:
    """Ranges whose first words occur in several calls and, if ``parting``, go on differently within the range."""
    differ = F.max("ends") | (F.min("next_a") != F.max("next_a")) | (F.min("next_b") != F.max("next_b"))
    runs = ranges.groupBy(*_RUN).agg((F.min("call") != F.max("call")).alias("several"), differ.alias("part"))
    return ranges.join(runs.where("several AND part" if parting else "several").select(*_RUN), _RUN, "left_semi")


def side_words(chosen: DataFrame) -> DataFrame:
    """Per stored row its path, all words of the left and then the right side, and how many are the left's."""
    ordered = tr.ordered_segments(chosen, keep=("path",), extra=())
    for side in SIDES:
        said = F.filter("_segs", lambda s: s["who"] == side)["text"]
        ordered = with_normalized(ordered.withColumn(side, F.array_join(said, "\n")), side, side, collapse_space=False)
    left, right = [F.regexp_extract_all(side, F.lit(WORD_PATTERN), 0) for side in SIDES]
    return ordered.select("path", F.concat(left, right).alias("words"), F.size(left).alias("left"))


def repeated_passages(chosen: DataFrame, min_words: int = 4, min_calls: int = 2) -> DataFrame:
    """Runs of at least ``min_words`` words that ``min_calls`` or more calls share, and no longer run shares as often.

    ``chosen`` holds one stored transcript per call. ``occurrences`` counts every place where the passage
    begins. Segment borders don't interrupt a side's words.
    """
    if min_words < 1 or min_calls < 2:
        raise ValueError("passages need at least one word and two calls")
    spark = chosen.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "passages")
    side_words(chosen).select(F.monotonically_increasing_id().alias("call"), "words", "left").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    hashed = texts.select("call", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), "left")

    def ranges(kind, known: DataFrame | None, name: str) -> DataFrame:
        source = hashed
        if known is not None:
            lists = [F.collect_list(c).alias(c) for c in ("place", "length", "width")]
            source = hashed.join(known.groupBy("call").agg(*lists), "call")
        found = source.mapInPandas(functools.partial(_range_batches, ranges=kind, min_words=min_words), _RANGES)
        found.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    step = ranges(_doubling, _shared(ranges(_first, None, "first"), parting=False), "ranges-0")
    single = step.where("width = 1")
    widest = _shared(step, parting=True).agg(F.max("width")).first()[0] or 1
    for number in range(1, int(widest).bit_length()):
        step = ranges(_halved, _shared(step.where("width > 1"), parting=True), f"ranges-{number}")
        single = single.unionByName(step.where("width = 1"))
    return _longest(single, min_calls).join(texts, "call").select(
        F.array_join(F.slice("words", F.col("place") + 1, F.col("length")), " ").alias("passage"),
        F.col("length").alias("words"), "calls", "occurrences",
    )


def _longest(runs: DataFrame, min_calls: int) -> DataFrame:
    """Runs that lose calls with any further word, before or after; each with one place where it is said."""
    def longer(kind: int, a: str, b: str):
        return F.struct(F.lit(kind).alias("kind"), F.col(a).alias("la"), F.col(b).alias("lb"))

    itself = F.struct(F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("la"), F.lit(0).cast("bigint").alias("lb"))
    after = F.when(~F.col("ends"), longer(1, "next_a", "next_b"))
    before = F.when((F.col("before_a") != 0) | (F.col("before_b") != 0), longer(2, "before_a", "before_b"))
    forms = runs.select(*_RUN, "call", "place", F.explode(F.array_compact(F.array(itself, after, before))).alias("form"))
    keys = [*_RUN, "form.kind", "form.la", "form.lb"]
    in_call = forms.select(*keys, "call", "place").groupBy(*_RUN, "kind", "la", "lb", "call").agg(
        F.count(F.lit(1)).alias("n"), F.min("place").alias("place")
    )
    in_all = in_call.groupBy(*_RUN, "kind", "la", "lb").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("n").alias("occurrences"), F.min(F.struct("call", "place")).alias("at")
    )
    own = F.col("kind") == 0
    counted = in_all.groupBy(*_RUN).agg(
        F.max(F.when(own, F.col("calls"))).alias("calls"),
        F.max(F.when(own, F.col("occurrences"))).alias("occurrences"),
        F.max(F.when(own, F.col("at"))).alias("at"),
        F.coalesce(F.max(F.when(~own, F.col("calls"))), F.lit(0)).alias("longer"),
    )
    return counted.where((F.col("calls") >= min_calls) & (F.col("longer") < F.col("calls"))).select(
        "length", "calls", "occurrences", "at.*"
    )
