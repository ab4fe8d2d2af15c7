"""Comparing transcription runs: changed segments and word error rates, on small rows made up here."""

import datetime as dt
import json
import math
import random

from callscribe.operators import reruns
from callscribe.schemas import BRONZE_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def transcript(*segments, text=None):
    return json.dumps({"text": text, "segments": [dict(id=i, start=a, end=b, text=t) for i, (a, b, t) in enumerate(segments)]})


def run(path, left, right=None, model="large-v2", hours=0, version=0):
    made = T0 + dt.timedelta(hours=hours)
    return (path, T0 + dt.timedelta(days=version), 10, [left, right], model, made)


def overlap(a, b):
    times = (*a[:2], *b[:2])
    return not any(t is None or math.isnan(t) for t in times) and max(a[0], b[0]) < min(a[1], b[1])


def changes_by_scan(old, new):
    """The matching rule as it reads: three passes, each old segment with the first free new one that fits."""
    free, left, out = list(new), list(old), []
    rules = [
        ("same", lambda a, b: a == b),
        ("retimed", lambda a, b: a[2] == b[2] and overlap(a, b)),
        ("reworded", overlap),
    ]
    for change, fits in rules:
        for segment in list(left):
            found = next((i for i, other in enumerate(free) if fits(segment, other)), None)
            if found is not None:
                out.append((change, segment, free.pop(found)))
                left.remove(segment)
    nothing = (None, None, None)
    out += [("dropped", s, nothing) for s in left] + [("added", nothing, s) for s in free]
    return [c for c in out if c[0] != "same"]


def test_segment_changes_follow_the_rule():
    rng = random.Random(3)

    def side():
        times = [None, 0.0, 1.0, 2.0, 3.0, 4.0]
        rows = [(rng.choice(times), rng.choice(times), rng.choice([None, "", "a", "b"])) for _ in range(rng.randrange(7))]
        return sorted(rows, key=lambda s: tuple((v is not None, v) if v is not None else (False, 0) for v in s[:2]) + ((s[2] is not None, s[2] or ""),))

    for _ in range(2000):
        old, new = side(), side()
        assert sorted(reruns.segment_changes(old, new), key=repr) == sorted(changes_by_scan(old, new), key=repr)


def test_run_changes(spark):
    first = transcript((0.0, 1.0, "hello"), (1.0, 2.0, "old words"), (3.0, 4.0, "gone"), (6.0, float("nan"), "odd"))
    second = transcript((0.2, 1.0, "hello"), (1.0, 2.0, "new words"), (8.0, 9.0, "fresh"), (6.0, float("nan"), "odd"))
    rows = [
        run("a", first), run("a", first), run("a", second, "not json", hours=1),
        run("a", second, hours=2, version=1),  # another version of the file: not compared
        run("b", None), run("b", transcript((0.0, 1.0, "x")), hours=1),
    ]
    got = reruns.run_changes(spark.createDataFrame(rows, BRONZE_SCHEMA)).collect()
    assert sorted((r.path, r.who, r.change, r.old_text, r.new_text) for r in got if r.old_text and r.new_text) == [
        ("a", "left", "retimed", "hello", "hello"), ("a", "left", "reworded", "old words", "new words"),
    ]
    others = sorted((r.path, r.change, r.old_text or r.new_text) for r in got if not (r.old_text and r.new_text))
    assert others == [("a", "added", "fresh"), ("a", "dropped", "gone"), ("b", "added", "x")]
    assert all(r.earlier_run < r.later_run for r in got)


def edits_by_table(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_word_edits():
    rng = random.Random(5)
    for _ in range(500):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))
        assert reruns.word_edits(a, b) == edits_by_table(a, b)


def test_word_error_rates(spark):
    rows = [
        run("a", transcript(text="Good  MORNING, café!"), transcript(text="")),
        run("a", transcript(text="good morning café"), transcript(text="hm"), model="small", hours=1),
        run("a", transcript(text="stale"), transcript(text="stale"), model="small"),
        run("a", transcript(text="good evening"), "broken", model=None),
        run("b", transcript(text="only here"), model="tiny"),  # the baseline never heard this file
    ]
    got = reruns.word_error_rates(spark.createDataFrame(rows, BRONZE_SCHEMA)).collect()
    assert {r.model: (r.sides, r.baseline_words, r.edits) for r in got} == {"small": (2, 3, 1), None: (1, 3, 2)}
    only_silence = spark.createDataFrame(
        [run("a", transcript(text="")), run("a", transcript(text="x"), model="small")], BRONZE_SCHEMA
    )
    assert reruns.word_error_rates(only_silence).first().word_error_rate is None
