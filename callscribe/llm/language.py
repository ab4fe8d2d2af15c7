"""Language identification with error-correcting output codes over letter trigrams.

Each language has a codeword of bits. One linear classifier per bit learns, from hashed trigrams,
on which side of the bit a text's language lies. To identify a text, the classifiers' answers are
compared with every codeword: a confident wrong bit costs more than a doubtful one, and bits that
were easy to learn count more. The codeword with the least loss names the language, so a few wrong
bits are corrected. A text is ambiguous if a second codeword comes close.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscribe.session import ship_package

UNKNOWN = "und"
BUCKETS = 4096
#: About as many texts are learned from, spread evenly over the languages.
SAMPLE_ROWS = 2048
#: A language must be at least this likely, compared with all others, not to be ambiguous.
CLEAR_SCORE = 0.6

# A-Z become a-z; other ASCII characters become spaces; all further bytes stay.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = [c | 0x20 if chr(c).isalpha() else 0x20 for c in range(128)]
_RIDGE = 1e-3
_SHARPNESS = 8.0


def trigram_profile(text: str | None) -> np.ndarray | None:
    """The text's hashed trigrams as a vector of length 1; None without any letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    data = np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(data) - 2, 1 << 20):
        b = _FOLD[data[start : start + (1 << 20) + 2]]
        mixed = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
        mixed ^= mixed >> np.uint32(15)
        blank = (b[:-2] == 0x20) & (b[1:-1] == 0x20)
        counts += np.bincount((mixed * np.uint32(0x27D4EB2F) >> np.uint32(20))[~blank], minlength=BUCKETS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of bits, 1 and -1, for each language: all splits in two if there are few, else well-spread ones."""
    if languages <= 5:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, bits = np.random.default_rng(0), int(np.ceil(10 * np.log2(languages)))
    best, most = None, -1
    for _ in range(50):
        code = rng.choice([-1, 1], (languages, bits))
        apart = (bits - code @ code.T) // 2 + bits * np.eye(languages, dtype=int)
        if apart.min() > most:
            best, most = code, apart.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language with the least loss, and how likely it is compared with all others."""
        profile = trigram_profile(text) if self.languages else None
        if profile is None:
            return UNKNOWN, 0.0
        loss = np.logaddexp(0, -_SHARPNESS * self.code * (profile @ self.weights)) @ self.trust
        likely = np.exp(loss.min() - loss)
        return self.languages[int(loss.argmin())], float(1 / likely.sum())


def learn_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about ``sample_rows`` texts of ``docs`` with a language, as many of each language as there are.

    The sample follows a hash of the id, so it is the same in every run. Texts without a letter
    teach nothing. Without any labelled text the model answers ``und`` to everything.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, sample_rows / len(counts) / n))) if counts else F.create_map()

    @F.arrow_udf("binary")
    def profiles(texts: pa.Array) -> pa.Array:
        found = (trigram_profile(t.as_py()) for t in texts)
        return pa.array([None if p is None else p.astype(np.float16).tobytes() for p in found], pa.binary())

    picked = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < share[F.col("lang")] * (1 << 40)) if counts else docs.limit(0)
    rows = [r for r in picked.select("id", "lang", profiles("text").alias("profile")).collect() if r.profile is not None]
    if not rows:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0))
    rows.sort(key=lambda r: (r.lang, str(r.id), bytes(r.profile)))
    languages = sorted({r.lang for r in rows})
    code = codewords(len(languages))
    x = np.stack([np.frombuffer(r.profile, np.float16).astype(np.float32) for r in rows])
    wanted = code[[languages.index(r.lang) for r in rows]].astype(np.float32)
    # Least squares with a penalty, solved over texts rather than trigrams: there are fewer texts.
    weights = x.T @ np.linalg.solve(x @ x.T + _RIDGE * len(rows) * np.eye(len(rows), dtype=np.float32), wanted)
    right = ((x @ weights) * wanted > 0).mean(axis=0)
    return LanguageModel(languages, code, weights.astype(np.float32), right / max(1, right.sum()) * min(7, len(right)))


def identified(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` (``und`` for a null text or one without a letter) and ``score`` from 0 to 1."""

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [model.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return identify(text.cast("string"))
