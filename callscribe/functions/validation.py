"""Classifying stored transcript texts before flattening.

Spark's JSON reader turns wrong-typed fields into nulls silently; this check tells them apart,
so it reads each text with Python's JSON parser (which accepts NaN and infinities as numbers) in
an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Status of a transcript text, in the order the checks apply.
STATUSES = ("missing", "null", "blank", "malformed", "no_segments", "bad_field", "silent", "ok")

_NUMBER_FIELDS = ("start", "end", "temperature", "avg_logprob", "compression_ratio", "no_speech_prob")
_INT_FIELDS = ("id", "seek")


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _segment_ok(seg) -> bool:
    if not isinstance(seg, dict):
        return False
    for key in _INT_FIELDS:
        if seg.get(key) is not None and not _is_int(seg[key]):
            return False
    for key in _NUMBER_FIELDS:
        if seg.get(key) is not None and not _is_number(seg[key]):
            return False
    if seg.get("text") is not None and not isinstance(seg["text"], str):
        return False
    tokens = seg.get("tokens")
    if tokens is not None and not (isinstance(tokens, list) and all(_is_int(t) for t in tokens)):
        return False
    return True


def classify(text: str | None) -> str:
    """Status of one present transcript text (``missing`` is decided from the pair, not here)."""
    if text is None:
        return "null"
    if not text.strip():
        return "blank"
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):  # also texts nested too deeply to read
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    segments = obj.get("segments")
    if not isinstance(segments, list):
        return "no_segments"
    for key in ("text", "language"):
        if obj.get(key) is not None and not isinstance(obj[key], str):
            return "bad_field"
    if not all(_segment_ok(s) for s in segments):
        return "bad_field"
    return "silent" if not segments else "ok"


@F.pandas_udf(T.StringType())
def _classify(texts: pd.Series) -> pd.Series:
    return texts.map(classify)


def transcript_status(text: str | Column) -> Column:
    """Column with the status of each transcript text (see :func:`classify`)."""
    from callscribe.session import ship_package

    ship_package()
    return _classify(F.col(text) if isinstance(text, str) else text)
