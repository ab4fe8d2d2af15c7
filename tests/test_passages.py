"""Repeated passages against counting every run of words."""

import datetime as dt
import json
import random

import pytest

from callscribe.operators import passages
from callscribe.schemas import BRONZE_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def every_passage(calls, min_words, min_calls):
    """``calls``: per call its sides, each a list of words."""
    places = {}
    for call, sides in enumerate(calls):
        for words in sides:
            for i in range(len(words)):
                for j in range(i + min_words, len(words) + 1):
                    places.setdefault(tuple(words[i:j]), []).append(call)
    said = {run: len(set(where)) for run, where in places.items()}
    beaten = {part for run, n in said.items() for part in (run[1:], run[:-1]) if said.get(part) == n}
    return {(" ".join(r), len(r), n, len(places[r])) for r, n in said.items() if n >= min_calls and r not in beaten}


def stored(spark, calls, rng):
    """Transcripts of the calls, with sides cut into segments anywhere."""
    rows = []
    for number, sides in enumerate(calls):
        pair = []
        for words in sides:
            segments, at = [], 0
            while at < len(words):
                size = rng.randint(1, 5)
                segments.append({"id": len(segments), "start": float(at), "end": at + 0.5, "text": " " + ", ".join(words[at : at + size]).upper()})
                at += size
            pair.append(json.dumps({"text": "", "segments": segments, "language": "en"}))
        rows.append((f"call {number}", T0, 1, pair, "m", T0))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@pytest.mark.parametrize("seed, min_words, min_calls", [(1, 4, 2), (2, 1, 2), (3, 2, 3)])
def test_passages_equal_counting_every_run(spark, seed, min_words, min_calls):
    # Made-up talk of few words, so that much of it repeats, with one long announcement in several calls.
    rng = random.Random(seed)
    announcement = [f"w{rng.randint(0, 30)}" for _ in range(75)]
    calls = [[[rng.choice("abc") for _ in range(rng.randint(0, 14))] for _ in range(2)] for _ in range(12)]
    for call in (1, 4, 5):
        calls[call][call % 2] += announcement[: 75 - call] + ["end"] * (call == 4)
    calls.append([["a"] * 20, ["a"] * 9])
    calls.append([["a"] * 12, []])
    rows = passages.repeated_passages(stored(spark, calls, rng), min_words, min_calls).collect()
    found = {tuple(r) for r in rows}
    assert len(found) == len(rows)
    assert found == every_passage(calls, min_words, min_calls)


def test_no_calls_and_unreadable_ones(spark):
    odd = [("a", T0, 1, None, "m", T0), ("b", T0, 1, ["{", None], "m", T0), ("c", T0, 1, ['{"segments": [{"text": null}]}'], "m", T0)]
    for rows in ([], odd):
        assert passages.repeated_passages(spark.createDataFrame(rows, BRONZE_SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        passages.repeated_passages(spark.createDataFrame([], BRONZE_SCHEMA), min_calls=1)
