"""Comparing transcription runs of the same file version: changed segments and word error rates.

A file version is a path with its modification time and length. Runs of one version are joined on
it; only what a comparison needs (timed texts, or words) crosses the shuffle. The comparison itself
is a small function over one pair of runs.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscribe.functions.text import WORD_PATTERN, with_normalized
from callscribe.operators import transcripts as tr
from callscribe.operators.corpus import VERSION_KEY
from callscribe.schemas import SIDES
from callscribe.session import ship_package

TIMED_TEXT = [("start", T.DoubleType()), ("end", T.DoubleType()), ("text", T.StringType())]
CHANGE = T.StructType(
    [T.StructField("change", T.StringType())]
    + [T.StructField(f"{run}_{name}", kind) for run in ("old", "new") for name, kind in TIMED_TEXT]
)


def _overlap(a: tuple, b: tuple) -> bool:
    """Whether two (start, end, text) segments share some time; null and NaN times share none."""
    if None in (a[0], a[1], b[0], b[1]) or any(map(math.isnan, (a[0], a[1], b[0], b[1]))):
        return False
    return max(a[0], b[0]) < min(a[1], b[1])


def segment_changes(old: list[tuple], new: list[tuple]) -> list[tuple]:
    """What became of the segments of one side, as (change, old segment, new segment).

    Both lists hold (start, end, text), sorted. Equal segments are paired first, then overlapping ones
    of equal text (``retimed``), then overlapping ones (``reworded``), each old segment with the first
    new one still free. The others are ``dropped`` or ``added``.
    """
    def exact(segment: tuple) -> tuple:
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in segment)

    same = defaultdict(deque)
    for i, segment in enumerate(new):
        same[exact(segment)].append(i)
    free_old, taken = [], set()
    for segment in old:
        twins = same[exact(segment)]
        if twins:
            taken.add(twins.popleft())
        else:
            free_old.append(segment)
    changes = []
    for change in ("retimed", "reworded"):
        candidates = defaultdict(list)
        for i, segment in enumerate(new):
            if i not in taken:
                candidates[segment[2] if change == "retimed" else None].append(i)
        unmatched = []
        for segment in free_old:
            among = candidates[segment[2] if change == "retimed" else None]
            found = next((i for i in among if _overlap(segment, new[i])), None)
            if found is None:
                unmatched.append(segment)
            else:
                among.remove(found)
                taken.add(found)
                changes.append((change, segment, new[found]))
        free_old = unmatched
    nothing = (None, None, None)
    changes += [("dropped", segment, nothing) for segment in free_old]
    return changes + [("added", nothing, segment) for i, segment in enumerate(new) if i not in taken]


@F.pandas_udf(T.ArrayType(CHANGE))
def _changes(old: pd.Series, new: pd.Series) -> pd.Series:
    def compare(a, b) -> list[dict]:
        runs = [[(s["start"], s["end"], s["text"]) for s in run] for run in (a, b)]
        return [dict(zip(CHANGE.names, (change, *x, *y))) for change, x, y in segment_changes(*runs)]

    return pd.Series([compare(a, b) for a, b in zip(old, new)], dtype=object)


def _timed_texts(side: str) -> Column:
    """The side's (start, end, text) in ascending order, nulls first and NaN last; empty without segments."""
    segments = tr.parse(tr.side_element("transcription", side), ("start", "end", "text"))["segments"]
    rows = F.transform(segments, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text")))
    return F.coalesce(F.sort_array(rows), F.array().cast("array<struct<start: double, end: double, text: string>>"))


def run_changes(runs: DataFrame) -> DataFrame:
    """How segments differ between any two runs over one file version, one row per change.

    Of rows that repeat a run (same version and ``transcribed_at``) one counts.
    """
    ship_package(runs.sparkSession)
    single = runs.groupBy(*VERSION_KEY, "transcribed_at").agg(F.min("transcription").alias("transcription"))
    timed = single.select(*VERSION_KEY, "transcribed_at", *[_timed_texts(side).alias(side) for side in SIDES])

    def named(prefix: str) -> DataFrame:
        return timed.select(
            *VERSION_KEY, F.col("transcribed_at").alias(f"{prefix}_run"), *[F.col(side).alias(f"{prefix}_{side}") for side in SIDES]
        )

    pairs = named("earlier").join(named("later"), VERSION_KEY).where("earlier_run < later_run")
    sides = F.array(
        *[F.struct(F.lit(s).alias("who"), F.col(f"earlier_{s}").alias("old"), F.col(f"later_{s}").alias("new")) for s in SIDES]
    )
    per_side = pairs.select(*VERSION_KEY, "earlier_run", "later_run", F.inline(sides)).where("old IS DISTINCT FROM new")
    return per_side.withColumn("_c", _changes("old", "new")).select(
        *VERSION_KEY, "earlier_run", "later_run", "who", F.inline("_c")
    )


def word_edits(a: list[str], b: list[str]) -> int:
    """The fewest words to insert, delete or replace to turn ``a`` into ``b``."""
    codes: dict[str, int] = {}
    x, y = (np.array([codes.setdefault(w, len(codes)) for w in words], dtype=np.int64) for words in (a, b))
    steps = np.arange(len(y) + 1)
    row = steps.copy()
    for i, word in enumerate(x, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (y != word))
        # Insertions run along the row: each adds one to the least entry before it.
        row = np.minimum.accumulate(np.concatenate(([i], best)) - steps) + steps
    return int(row[-1])


@F.pandas_udf(T.LongType())
def _word_edits(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([word_edits(list(x), list(y)) for x, y in zip(a, b)], dtype="int64")


def word_error_rates(runs: DataFrame, baseline: str = "large-v2") -> DataFrame:
    """How far each model's words stray from the baseline model's on the same files.

    Per file version and model the latest run counts. Sides where either text is missing are left
    out. Case, punctuation and the encoding of accents make no difference.
    """
    ship_package(runs.sparkSession)
    latest = runs.groupBy(*VERSION_KEY, "model").agg(
        F.max_by("transcription", F.struct("transcribed_at", "transcription")).alias("transcription")
    )
    texts = tr.sides(latest, keep=(*VERSION_KEY, "model")).withColumn("text", tr.parse("json", ("id",))["text"])
    words = with_normalized(texts.where("text IS NOT NULL"), "text", "_norm", collapse_space=False).select(
        *VERSION_KEY, "who", "model", F.regexp_extract_all("_norm", F.lit(WORD_PATTERN), 0).alias("words")
    )
    reference = words.where(F.col("model") == baseline).select(*VERSION_KEY, "who", F.col("words").alias("baseline_words"))
    others = words.where(~F.col("model").eqNullSafe(baseline))
    compared = others.join(reference, [*VERSION_KEY, "who"]).select(
        "model", F.size("baseline_words").alias("n"), _word_edits("baseline_words", "words").alias("edits")
    )
    totals = compared.groupBy("model").agg(
        F.count(F.lit(1)).alias("sides"), F.sum("n").alias("baseline_words"), F.sum("edits").alias("edits")
    )
    return totals.withColumn("word_error_rate", F.try_divide("edits", "baseline_words"))
