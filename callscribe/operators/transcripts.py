"""Stored transcripts to segment rows: unpack, parse, explode, order.

Everything here is JVM-side Spark SQL: no Python runs per row. A stored row holds the pair
``[left JSON, right JSON]``; both sides are always flattened in one pass over the table, so the
(expensive) upstream that produced the pair is never evaluated twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscribe.schemas import BRONZE_COLUMNS, SEGMENT_NAMES, SIDES, transcript_schema

# The JSON reader must accept NaN and +/-Infinity as numbers (its default, stated so that a changed
# default cannot alter results).
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}

_INT_FIELDS = ("id", "seek")
_NUMBER_FIELDS = ("start", "end", "temperature", "avg_logprob", "compression_ratio", "no_speech_prob")

# Kinds of JSON values, as Spark describes them.
_STRING = "STRING"
_INTEGER = "BIGINT"
_NUMBER = r"(BIGINT|DECIMAL\(\d+,\d+\)|DOUBLE|FLOAT)"

# What the typed reader takes without complaint although it isn't what the schema says: strings
# that spell a number, and numbers, truth values, lists and objects in place of a string.
_SPELLED_NUMBERS = ('"NaN"', 'Infinity"', 'INF"')
_NO_TEXT = r'"(text|language)"\s*:\s*[^"\sn]'

#: Follows each text when it is read, and must be found behind it.
_END = "end of transcript"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def side_element(transcription: str | Column, side: str) -> Column:
    """Element of the stored pair for ``side``: 1 is left, 2 is right; null when missing."""
    position = SIDES.index(side) + 1
    return F.try_element_at(_col(transcription), F.lit(position))


def side_present(transcription: str | Column, side: str) -> Column:
    """True when the pair is non-null and long enough to hold ``side``."""
    position = SIDES.index(side) + 1
    return F.coalesce(F.size(_col(transcription)) >= position, F.lit(False))


def channels(df: DataFrame, transcription: str = "transcription") -> DataFrame:
    """Add ``fl`` and ``fr``: the left and right transcript texts of each stored pair."""
    return df.withColumn("fl", side_element(transcription, "left")).withColumn(
        "fr", side_element(transcription, "right")
    )


def _object(json_text: str | Column, kind: str, then: Callable[[Column], Column] = lambda found: found) -> Column:
    """``then`` of the text's JSON object; null for any other text.

    The text is read as the first of two elements of a list. Only if the second one is found where it
    belongs is there nothing else after the object, not even a bracket that closes the list early.
    """
    listed = F.concat(F.lit("["), _col(json_text), F.lit(f',{{"text":"{_END}"}}]'))
    # Inside a lambda, the parsed text has a name and is parsed once however often it is used.
    return F.get(
        F.transform(
            F.array(F.from_json(listed, f"array<{kind}>", JSON_OPTIONS)),
            lambda found: F.when(
                (F.size(found) == 2) & (F.get(found, F.lit(1))["text"].cast("string") == _END) & F.get(found, F.lit(0)).isNotNull(),
                then(F.get(found, F.lit(0))),
            ),
        ),
        F.lit(0),
    )


def _string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == _STRING, F.try_variant_get(value, "$", "string"))


def _checked_segment(segment: Column, names: Sequence[str]) -> Column:
    """A segment field by field; what has another kind than the schema says is null."""

    def field(name: str) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(segment, f"$.{name}", "variant"))
        if name == "tokens":
            return F.when(F.rlike(kind, F.lit(f"^ARRAY<({_INTEGER}|VOID)>$")), F.try_variant_get(segment, "$.tokens", "array<int>"))
        if name == "text":
            return F.when(kind == _STRING, F.try_variant_get(segment, "$.text", "string"))
        if name in _INT_FIELDS:
            return F.when(kind == _INTEGER, F.try_variant_get(segment, f"$.{name}", "int"))
        return F.when(F.rlike(kind, F.lit(f"^{_NUMBER}$")), F.try_variant_get(segment, f"$.{name}", "double"))

    return F.when(F.startswith(F.schema_of_variant(segment), F.lit("OBJECT")), F.struct(*[field(n).alias(n) for n in names]))


def _checked(json_text: str | Column, schema: T.StructType) -> Column:
    """The text's object, every value checked against the schema's type."""
    kind = schema["segments"].dataType

    def typed(root: Column) -> Column:
        elements = F.try_variant_get(root["segments"], "$", "array<variant>")
        segments_ = F.transform(elements, lambda s: _checked_segment(s, kind.elementType.names)).cast(kind)
        values = {"text": _string(root["text"]), "language": _string(root["language"]), "segments": segments_}
        return F.struct(*[values[n].alias(n) for n in schema.names])

    return _object(json_text, "struct<text variant, language variant, segments variant>", typed)


def _doubtful(json_text: str | Column, parsed: Column) -> Column:
    """Whether the typed reader may have let a value of the wrong type pass, or lost a whole list."""
    found = parsed["segments"].isNull() | F.rlike(_col(json_text), F.lit(_NO_TEXT))
    for spelled in _SPELLED_NUMBERS:
        found |= F.contains(_col(json_text), F.lit(spelled))
    return found


def parse(json_text: str | Column, fields: Sequence[str] | None = None) -> Column:
    """Parse transcript JSON text with the fixed schema.

    Unknown keys are ignored, absent or wrong-typed fields become null (a list element that is no
    object becomes a null segment), NaN and infinities are numbers. Null, blank or unparsable text,
    also an object that other text follows, gives null. ``fields`` limits the segment fields read
    (the JSON reader then skips the others, token lists included).
    """
    schema = transcript_schema(fields)
    # The typed reader is several times faster; only texts that it may misread are read again.
    return _object(
        json_text, schema.simpleString(),
        lambda parsed: F.when(_doubtful(json_text, parsed), _checked(json_text, schema)).otherwise(parsed),
    )


def is_json_object(json_text: str | Column) -> Column:
    """True when the text is one well-formed JSON object (NaN and infinities allowed)."""
    return _object(json_text, "struct<text string>").isNotNull()


def sides(df: DataFrame, transcription: str = "transcription", keep: Sequence[str] = ("path",)) -> DataFrame:
    """One row per stored row and side: ``keep`` columns, ``who``, ``json``, ``present``."""
    t = _col(transcription)
    pair = F.array(
        *[
            F.struct(
                F.lit(side).alias("who"),
                side_element(t, side).alias("json"),
                side_present(t, side).alias("present"),
            )
            for side in SIDES
        ]
    )
    return df.select(*keep, F.inline(pair))


def parsed_sides(df: DataFrame, transcription: str = "transcription", keep: Sequence[str] = ("path",)) -> DataFrame:
    """As :func:`sides`, with ``valid`` and the parsed fields ``text``, ``language``, ``segments``."""
    rows = sides(df, transcription, keep).withColumn("_p", parse("json"))
    return rows.select(*keep, "who", "json", "present", F.col("_p").isNotNull().alias("valid"), "_p.text", "_p.language", "_p.segments")


# Generators are used in their "outer" form followed by a filter on the position: for plain
# explode Spark infers a non-empty-array filter that would evaluate the JSON parse a second time.


def segments(
    df: DataFrame,
    transcription: str = "transcription",
    keep: Sequence[str] = ("path",),
    side: str | None = None,
    keep_empty: bool = False,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Bronze to silver: one row per segment of both sides (or of ``side``), in one pass.

    Output: ``keep`` columns, ``who``, ``language`` and the segment fields (all ten, or
    ``fields``). The whole transcript is not repeated per row. With ``keep_empty`` a side
    without segments gives one row of nulls instead of none.
    """
    names = [n for n in SEGMENT_NAMES if fields is None or n in fields]
    rows = sides(df, transcription, keep)
    if side is not None:
        rows = rows.where(F.col("who") == side)
    rows = rows.withColumn("_p", parse("json", names))
    exploded = rows.select(
        *keep, "who", F.col("_p.language").alias("language"), F.posexplode_outer("_p.segments").alias("_pos", "_s")
    )
    if not keep_empty:
        exploded = exploded.where(F.col("_pos").isNotNull())
    return exploded.select(*keep, "who", "language", *[F.col("_s")[n].alias(n) for n in names])


def segments_of_side(df: DataFrame, side: str, transcription: str = "transcription", keep: Sequence[str] = ("path",)) -> DataFrame:
    """One row per segment of one side, in stored order, tagged with the side's name."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, got {side!r}")
    pos = SIDES.index(side) + 1
    parsed = parse(F.try_element_at(_col(transcription), F.lit(pos)))
    exploded = df.select(*keep, F.lit(side).alias("who"), F.posexplode_outer(parsed.segments).alias("_pos", "_s"))
    exploded = exploded.where(F.col("_pos").isNotNull())
    return exploded.select(*keep, "who", *[F.col("_s")[n].alias(n) for n in SEGMENT_NAMES])


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Stack left and right segment rows by column name, keeping duplicates."""
    return left.unionByName(right)


# Field order of a segment inside the per-row conversation array: the leading fields are the
# conversation order (end, then start, then side, then id, then text), so sorting the array
# of structs sorts the conversation. Spark sorts nulls first in ascending order.
_ORDER_FIELDS = ("end", "start", "who", "id", "text")


def _side_segments(parsed: Column, side: str, extra: Sequence[str]) -> Column:
    names = [n for n in SEGMENT_NAMES if n in set(_ORDER_FIELDS) | set(extra)]
    empty = F.array().cast(transcript_schema(names)["segments"].dataType)
    segs = F.coalesce(parsed["segments"], empty)
    return F.transform(
        segs,
        lambda s: F.struct(
            s["end"].alias("end"),
            s["start"].alias("start"),
            F.lit(side).alias("who"),
            s["id"].alias("id"),
            s["text"].alias("text"),
            parsed["language"].alias("language"),
            *[s[n].alias(n) for n in names if n not in _ORDER_FIELDS],
        ),
    )


def ordered_segments(
    df: DataFrame,
    transcription: str = "transcription",
    keep: Sequence[str] = ("path",),
    extra: Sequence[str] = tuple(SEGMENT_NAMES),
) -> DataFrame:
    """Per stored row: ``keep`` and ``_segs``, both sides' segments in conversation order.

    The order is end, then start, then side, then id, then text, nulls first: a short
    interjection comes before the utterance it interrupts. It is computed inside each row by
    sorting one array, so it needs no shuffle and no window. ``extra`` names the segment fields
    carried besides the ordering ones.
    """
    t = _col(transcription)
    names = [n for n in SEGMENT_NAMES if n in set(_ORDER_FIELDS) | set(extra)]
    parsed = df.select(
        *keep,
        parse(side_element(t, "left"), names).alias("_pl"),
        parse(side_element(t, "right"), names).alias("_pr"),
    )
    return parsed.select(
        *keep,
        F.sort_array(
            F.concat(_side_segments(F.col("_pl"), "left", names), _side_segments(F.col("_pr"), "right", names))
        ).alias("_segs"),
    )


def conversation(
    df: DataFrame,
    transcription: str = "transcription",
    keep: Sequence[str] = ("path",),
    columns: Sequence[str] = ("who", "id", "start", "end", "text", "language"),
) -> DataFrame:
    """Each stored row's segments of both sides in conversation order, with ``seq`` from 1."""
    merged = ordered_segments(df, transcription, keep, [c for c in columns if c in SEGMENT_NAMES])
    exploded = merged.select(*keep, F.posexplode_outer("_segs").alias("_pos", "_s")).where(F.col("_pos").isNotNull())
    return exploded.select(
        *keep,
        *[F.col("_s")[c].alias(c) for c in columns],
        (F.col("_pos") + 1).cast("int").alias("seq"),
    )


def latest_per_path(df: DataFrame, columns: Sequence[str] = tuple(BRONZE_COLUMNS)) -> DataFrame:
    """Keep, per path, the row with the latest ``modificationTime``, then ``transcribed_at``.

    A grouped ``max_by`` combines partially on the map side, so a path with very many rows
    (an always-on line with a row per snapshot) is reduced in every task before the shuffle and
    never gathered into a single task.
    """
    others = [c for c in columns if c not in ("path", "modificationTime", "transcribed_at")]
    picked = df.groupBy("path").agg(
        F.max_by(F.struct(*others), F.struct("modificationTime", "transcribed_at")).alias("_r"),
        F.max(F.struct("modificationTime", "transcribed_at")).alias("_k"),
    )
    picked = picked.select("path", "_r.*", "_k.*")
    return picked.select(*columns)


def to_json_text(parsed: str | Column) -> Column:
    """Serialize a parsed transcript struct back to JSON text (schema keys only).

    NaN and infinities are written as bare words, as the texts have them, not as strings.
    """
    text = F.to_json(_col(parsed), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, rf'"({"|".join(_NUMBER_FIELDS)})":"(NaN|-?Infinity)"', '"$1":$2')
