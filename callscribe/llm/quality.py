"""Text quality by ordinal regression: one score per text, cut by ordered thresholds into grades.

The model is a cumulative link: P(grade >= k) = logistic(score - threshold_k). All grades share one
weight per hashed word, so a mark between two grades teaches both. The result is the expected grade
and, for selection, the probability of reaching a given grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscribe.llm.text_arrays import WHITE, chunks, flat_text, slice_hashes
from callscribe.session import ship_package

BUCKET_BITS = 20
#: At most so many rated texts are learned from, drawn by a hash of their ids.
SAMPLE_ROWS = 8192

_STEPS, _RATE, _PENALTY = 300, 0.3, 1e-5
#: A word marks bad texts if at least so many rated texts have it, and their grades lie so many standard
#: errors below what the shares of all their words let expect after the first steps.
_MARK_TEXTS, _BAD_MARK, _FIRST_STEPS = 20, 5.0, 60

# Kinds of bytes: white space, ASCII symbols, and everything that words are made of.
_KIND = np.where(WHITE, 0, np.where([b < 128 and not chr(b).isalnum() for b in range(256)], 1, 2))
_REPEATS = 0  # the bucket that counts words equal to the one before


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts: whose each feature is, its bucket, and its value (the root of its share).

    Features are runs of letters or digits, runs of symbols, the beginnings of long words, and how
    often a word follows itself.
    """
    data, offsets = flat_text(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    kind = _KIND[data]
    begins = np.concatenate([[True], kind[1:] != kind[:-1], [True]])
    begins[offsets] = True
    cuts = np.flatnonzero(begins)
    starts, ends = cuts[:-1], cuts[1:]
    filled = kind[starts] > 0
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    hashes = slice_hashes(data, starts, ends)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
    long = np.flatnonzero(ends - starts > 7)
    stems = slice_hashes(data, starts[long], starts[long] + 7) ^ np.uint64(0x5BD1E995)
    buckets = np.concatenate([hashes, stems]) >> np.uint64(64 - BUCKET_BITS)
    owners = np.concatenate([owner, owner[long], owner[again]])
    buckets = np.concatenate([buckets.astype(np.int64), np.full(len(again), _REPEATS)])
    pairs, counts = np.unique(owners << BUCKET_BITS | buckets, return_counts=True)
    owners, buckets = pairs >> BUCKET_BITS, pairs & (1 << BUCKET_BITS) - 1
    totals = np.bincount(owners, weights=counts, minlength=len(texts))
    return owners, buckets, np.sqrt(counts / totals[owners])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _with_marks(owners: np.ndarray, buckets: np.ndarray, values: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The features' values, with those of each text's marks adding up to 1."""
    marked = marks[buckets]
    return np.where(marked, 1 / np.maximum(np.bincount(owners, weights=marked)[owners], 1), values)


@dataclass
class QualityModel:
    """``grades`` in rising order, one threshold less than grades, and a weight per bucket.

    A bucket among ``marks`` counts in full wherever it occurs, so that a few insults in a long text
    weigh as much as in a short one; the others count by their share of the text. Several marks in one
    text divide one full count among them: a long text can't fail by the number of marks it meets.
    """

    grades: list[int]
    thresholds: np.ndarray
    weights: np.ndarray
    marks: np.ndarray

    def reaching(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability of reaching each grade but the lowest; 0 without any word."""
        owners, buckets, values = word_features(texts)
        values = _with_marks(owners, buckets, values, self.marks)
        score = np.bincount(owners, weights=values * self.weights[buckets], minlength=len(texts))
        empty = np.bincount(owners, minlength=len(texts)) == 0
        return np.where(empty[:, None], 0.0, _logistic(score[:, None] - self.thresholds[None, :]))


def _descend(owners: np.ndarray, buckets: np.ndarray, values: np.ndarray, above: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all buckets and ordered thresholds, after gradient steps on the cumulative links."""
    present = np.bincount(buckets, minlength=1 << BUCKET_BITS) > 0
    n = len(above)
    used, buckets = np.flatnonzero(present), (np.cumsum(present) - 1)[buckets]
    weights, thresholds = np.zeros(len(used)), np.linspace(-1, 1, above.shape[1]) if above.shape[1] > 1 else np.zeros(above.shape[1])
    moments = [np.zeros((2, len(used))), np.zeros((2, len(thresholds)))]
    for step in range(1, steps + 1 if above.shape[1] else 1):
        score = np.bincount(owners, weights=values * weights[buckets], minlength=n)
        error = _logistic(score[:, None] - thresholds) - above
        slopes = (
            np.bincount(buckets, weights=values * error.sum(axis=1)[owners], minlength=len(used)) / n + _PENALTY * weights,
            -error.mean(axis=0),
        )
        for parameters, slope, moment in zip((weights, thresholds), slopes, moments, strict=True):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope**2 - moment[1])
            parameters -= _RATE * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
        thresholds.sort()
    full = np.zeros(len(present), np.float32)
    full[used] = weights
    return full, thresholds


def fit_ordinal(owners: np.ndarray, buckets: np.ndarray, values: np.ndarray, grades: np.ndarray) -> QualityModel:
    """Fit shared weights and ordered thresholds: first by shares alone, which shows the marks, then with them."""
    levels = sorted(set(grades.tolist()))
    above = np.stack([grades >= g for g in levels[1:]], axis=1).astype(float) if len(levels) > 1 else np.zeros((len(grades), 0))
    weights, thresholds = _descend(owners, buckets, values, above, _FIRST_STEPS)
    score = np.bincount(owners, weights=values * weights[buckets], minlength=len(grades))
    # Words of texts that are bad throughout are explained by their shares; an insult in a fair text isn't.
    missed = (_logistic(score[:, None] - thresholds) - above).sum(axis=1)
    texts_with = np.bincount(buckets, minlength=len(weights))
    below = np.bincount(buckets, weights=missed[owners], minlength=len(weights))
    marks = (texts_with >= _MARK_TEXTS) & (below > _BAD_MARK * missed.std() * np.sqrt(texts_with))
    weights, thresholds = _descend(owners, buckets, _with_marks(owners, buckets, values, marks), above, _STEPS)
    return QualityModel(levels, thresholds, weights, marks)


def learn_quality(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text", grade_column: str = "grade", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from at most ``sample_rows`` of the texts that ``ratings`` grades (integers, higher is better).

    Null ids, grades and texts teach nothing. With fewer than two grades every text reaches the only one.
    """
    ship_package(docs.sparkSession)
    rated = ratings.select(F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")).where("id is not null and grade is not null")
    rated = rated.orderBy(F.xxhash64("id"), "id", "grade").limit(sample_rows)  # bounded, so it can be broadcast
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text is not null")

    @F.arrow_udf("buckets array<int>, shares array<float>")
    def features(batch: pa.Array) -> pa.Array:
        kind = pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])
        parts = []
        for some in chunks(batch):
            owners, buckets, values = word_features(some)
            bounds = pa.array(np.searchsorted(owners, np.arange(len(some) + 1)).astype(np.int32))
            parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, pa.array(buckets, pa.int32())), pa.ListArray.from_arrays(bounds, pa.array(values, pa.float32()))], fields=list(kind)))
        return pa.concat_arrays([pa.array([], kind), *parts])

    found = texts.join(F.broadcast(rated), "id").select("id", "grade", features("text").alias("f")).select("id", "grade", "f.*").orderBy("id", "grade").toArrow()
    if not len(found):
        return QualityModel([0], np.zeros(0), np.zeros(1 << BUCKET_BITS, np.float32), np.zeros(1 << BUCKET_BITS, bool))
    buckets, shares = found["buckets"].combine_chunks(), found["shares"].combine_chunks()
    owners = np.repeat(np.arange(len(found)), buckets.value_lengths().to_numpy())
    return fit_ordinal(owners, buckets.flatten().to_numpy().astype(np.int64), shares.flatten().to_numpy().astype(float), found["grade"].to_numpy())


def rated_quality(text: Column, model: QualityModel, good: int) -> Column:
    """A struct of ``expected_grade`` and ``p_good``, the probability that the text is graded ``good`` or better.

    A null text, or one without any word or symbol, has the lowest grade and probability 0.
    """
    grades = np.array(model.grades, float)
    at = int(np.searchsorted(grades, good))  # the lowest grade that is good enough

    @F.arrow_udf("expected_grade double, p_good double")
    def rate(batch: pa.Array) -> pa.Array:
        reach = np.concatenate([np.zeros((0, len(grades) - 1)), *(model.reaching(some) for some in chunks(batch))])
        expected = grades[0] + reach @ np.diff(grades)
        good_enough = np.ones(len(reach)) if at == 0 else np.zeros(len(reach)) if at == len(grades) else reach[:, at - 1]
        return pa.StructArray.from_arrays([pa.array(expected), pa.array(good_enough)], ["expected_grade", "p_good"])

    return rate(text.cast("string"))
