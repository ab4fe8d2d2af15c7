"""Text normalization for search and word counts.

Spark SQL has no Unicode normalization, so NFC and case folding run in an Arrow-batched pandas
UDF: a small per-row helper, vectorized over batches.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def normalize(text: str | None, collapse_space: bool = True) -> str | None:
    """NFC-normalize and case-fold ``text``; optionally make white-space runs one space and trim."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", text).casefold()
    if collapse_space:
        folded = _SPACE_RUN.sub(" ", folded).strip()
    return folded


@F.pandas_udf(T.StringType())
def _normalize_spaced(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: normalize(t, True))


@F.pandas_udf(T.StringType())
def _normalize_folded(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: normalize(t, False))


def normalized(col: str | Column, collapse_space: bool = True) -> Column:
    """Column of NFC-normalized, case-folded text (white space collapsed unless disabled)."""
    from callscribe.session import ship_package

    ship_package()
    c = F.col(col) if isinstance(col, str) else col
    return _normalize_spaced(c) if collapse_space else _normalize_folded(c)


# White space as Python's str methods see it, restricted to ASCII (Java's \s plus \x1c-\x1f).
_ASCII_SPACE_RUN = r"[\s\x1c-\x1f]+"


def with_normalized(df: DataFrame, column: str, out: str, collapse_space: bool = True) -> DataFrame:
    """Add ``out``: ``column`` NFC-normalized and case-folded (white space collapsed if asked).

    For ASCII text NFC changes nothing and case folding is lowercasing, so Spark normalizes those
    texts itself; Python gets a null in their place.
    """
    c = F.col(column)
    ascii_only = c.rlike(r"^[\x00-\x7F]*$")
    jvm = F.lower(c)
    if collapse_space:
        jvm = F.regexp_replace(F.regexp_replace(jvm, _ASCII_SPACE_RUN, " "), r"^ | $", "")
    return df.withColumn(out, F.coalesce(normalized(F.when(~ascii_only, c), collapse_space), F.when(ascii_only, jvm)))


# A word: a maximal run of Unicode letters, marks and digits, with single apostrophes allowed
# between such runs (Java regular expression, evaluated by Spark).
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'[\p{L}\p{M}\p{N}]+)*"
