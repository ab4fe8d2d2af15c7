"""Call analytics over stored transcripts: talk time, crosstalk, silence, scripts, search.

Most measures are computed inside each chosen transcript row with Spark's array functions, so
after the one shuffle that picks the current row of each file no further shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscribe.functions.text import WORD_PATTERN, normalize, with_normalized
from callscribe.operators import transcripts as tr
from callscribe.schemas import SIDES, transcript_schema


def _side_arrays(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("path",)) -> DataFrame:
    """Per row: ``keep``, then ``left`` and ``right`` arrays of the segments' ``fields`` (empty when none)."""
    empty = F.array().cast(transcript_schema(fields)["segments"].dataType)
    return df.select(
        *keep,
        *[F.coalesce(tr.parse(tr.side_element("transcription", s), fields)["segments"], empty).alias(s) for s in SIDES],
    )


def _timed(s: Column) -> Column:
    return s["start"].isNotNull() & s["end"].isNotNull() & ~F.isnan(s["start"]) & ~F.isnan(s["end"]) & (s["end"] >= s["start"])


def speaker_talk_time(chosen: DataFrame) -> DataFrame:
    """Per path and side with segments: count, talk seconds, tokens, first start, last end."""
    arrays = _side_arrays(chosen, ("start", "end", "tokens"))
    per_side = arrays.select(
        "path",
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("who"), F.col(s).alias("segs")) for s in SIDES])
        ),
    ).where(F.size("segs") > 0)
    segs = F.col("segs")
    return per_side.select(
        "path",
        "who",
        F.size(segs).cast("int").alias("segments"),
        F.aggregate(F.filter(segs, _timed), F.lit(0.0), lambda acc, s: acc + (s["end"] - s["start"])).alias("talk_seconds"),
        F.aggregate(
            segs,
            F.lit(0).cast("bigint"),
            lambda acc, s: acc + F.when(s["tokens"].isNull(), F.lit(0)).otherwise(F.size(s["tokens"])).cast("bigint"),
        ).alias("tokens"),
        F.array_min(F.transform(segs, lambda s: s["start"])).alias("first_start"),
        F.array_max(F.transform(segs, lambda s: s["end"])).alias("last_end"),
    )


def silent_sides(chosen: DataFrame) -> DataFrame:
    """Paths whose chosen row gives no segments on one side (``left``/``right``) or ``both``."""
    arrays = _side_arrays(chosen, ("id",))
    left_silent = F.size("left") == 0
    right_silent = F.size("right") == 0
    silent = (
        F.when(left_silent & right_silent, F.lit("both"))
        .when(left_silent, F.lit("left"))
        .when(right_silent, F.lit("right"))
    )
    return arrays.select("path", silent.alias("silent")).where(F.col("silent").isNotNull())


def crosstalk_overlaps(chosen: DataFrame) -> DataFrame:
    """Per path with timed segments on both sides: seconds both speak, and overlapping pairs.

    Both measures come from one sweep over the call's interval end points, sorted inside the
    row: O(n log n) in the number of segments, never the number of pairs, and no shuffle.
    The sweep keeps the number of open left and right segments; time with both open adds to
    the overlap; at a left segment's end every right segment started before it is counted,
    at its start every right segment already ended is taken off again, which leaves the
    pairs with positive overlap. Event order at equal times: right end, left end, left start,
    right start, so touching segments do not count.
    """
    arrays = _side_arrays(chosen, ("start", "end"))

    def events(side: str, end_kind: int, start_kind: int) -> Column:
        proper = F.filter(F.col(side), lambda s: _timed(s) & (s["end"] > s["start"]))
        return F.flatten(
            F.transform(
                proper,
                lambda s: F.array(
                    F.struct(s["end"].alias("t"), F.lit(end_kind).alias("kind")),
                    F.struct(s["start"].alias("t"), F.lit(start_kind).alias("kind")),
                ),
            )
        )

    sweep = F.sort_array(F.concat(events("left", 1, 2), events("right", 0, 3)))
    start = F.struct(
        F.lit(0).alias("open_l"),
        F.lit(0).alias("open_r"),
        F.lit(None).cast("double").alias("prev"),
        F.lit(0.0).alias("overlap"),
        F.lit(0).cast("bigint").alias("starts_r"),
        F.lit(0).cast("bigint").alias("ends_r"),
        F.lit(0).cast("bigint").alias("pairs"),
    )

    def step(acc: Column, e: Column) -> Column:
        kind = e["kind"]
        both_open = (acc["open_l"] > 0) & (acc["open_r"] > 0)
        return F.struct(
            (acc["open_l"] + F.when(kind == 2, 1).when(kind == 1, -1).otherwise(0)).alias("open_l"),
            (acc["open_r"] + F.when(kind == 3, 1).when(kind == 0, -1).otherwise(0)).alias("open_r"),
            e["t"].alias("prev"),
            (acc["overlap"] + F.when(both_open, e["t"] - acc["prev"]).otherwise(F.lit(0.0))).alias("overlap"),
            (acc["starts_r"] + (kind == 3).cast("bigint")).alias("starts_r"),
            (acc["ends_r"] + (kind == 0).cast("bigint")).alias("ends_r"),
            (
                acc["pairs"]
                + F.when(kind == 1, acc["starts_r"]).when(kind == 2, -acc["ends_r"]).otherwise(F.lit(0).cast("bigint"))
            ).alias("pairs"),
        )

    swept = arrays.where(
        (F.size(F.filter("left", _timed)) > 0) & (F.size(F.filter("right", _timed)) > 0)
    ).select("path", F.aggregate(sweep, start, step).alias("_r"))
    return swept.select(
        "path", F.col("_r.overlap").alias("overlap_seconds"), F.col("_r.pairs").cast("bigint").alias("overlapping_pairs")
    )


_EDGE_SPACE = r"(?U)^\s+|\s+$"


def conversation_text(chosen: DataFrame) -> DataFrame:
    """Each call as a script: ``who: text`` lines in conversation order, joined by newlines.

    Built inside each chosen row from its ordered segment array, so no shuffle regroups lines.
    """
    ordered = tr.ordered_segments(chosen, keep=("path",), extra=())
    lines = F.filter(
        F.transform("_segs", lambda s: F.struct(s["who"].alias("who"), F.regexp_replace(s["text"], _EDGE_SPACE, "").alias("t"))),
        lambda x: x["t"].isNotNull() & (F.length(x["t"]) > 0),
    )
    scripts = ordered.select("path", lines.alias("_l")).where(F.size("_l") > 0)
    return scripts.select(
        "path",
        F.size("_l").cast("int").alias("lines"),
        F.array_join(F.transform("_l", lambda x: F.concat(x["who"], F.lit(": "), x["t"])), "\n").alias("script"),
    )


def conversation_turns(chosen: DataFrame) -> DataFrame:
    """Consecutive segments of one side joined into turns, in conversation order.

    Segments without text are left out first, so the turns of a call alternate between its sides.
    ``start`` and ``end`` span the turn's known times. The rows are already spread by path, so
    neither the window nor the grouping shuffles them again.
    """
    spoken = (
        tr.conversation(chosen, keep=("path",), columns=("who", "start", "end", "text"))
        .withColumn("text", F.regexp_replace("text", _EDGE_SPACE, ""))
        .where(F.length("text") > 0)
    )
    call = Window.partitionBy("path").orderBy("seq")
    changed = spoken.withColumn("_new", (F.lag("who", 1, "").over(call) != F.col("who")).cast("int"))
    numbered = changed.withColumn("turn", F.sum("_new").over(call).cast("int"))

    def known(time: str) -> Column:
        return F.when(~F.isnan(time), F.col(time))

    return numbered.groupBy("path", "turn").agg(
        F.min("who").alias("who"),
        F.count(F.lit(1)).cast("int").alias("segments"),
        F.min(known("start")).alias("start"),
        F.max(known("end")).alias("end"),
        F.array_join(F.sort_array(F.collect_list(F.struct("seq", "text")))["text"], " ").alias("text"),
    )


def _milliseconds(seconds: Column) -> Column:
    """Whole milliseconds, halves up; null for null, NaN, infinite and unstorable times."""
    return F.when(seconds.between(-0.0005, 0), F.lit(0).cast("bigint")).otherwise(
        F.round(F.round(seconds, 3) * 1000).try_cast("bigint")
    )


def _clock(ms: Column) -> Column:
    """``HH:MM:SS.mmm``, with more digits for the hours where they need them."""
    parts = [F.floor(ms / F.lit(unit)) % modulus for unit, modulus in ((60_000, 60), (1000, 60))]
    return F.format_string("%02d:%02d:%02d.%03d", F.floor(ms / F.lit(3_600_000)), *parts, ms % 1000)


def captions(chosen: DataFrame) -> DataFrame:
    """A WebVTT caption text per call: who says what while the recording plays.

    A segment gives a cue if it has text and, in whole milliseconds, 0 <= start < end. Cues are in order
    of start, end, side, id and text. Built inside each row; calls without a cue are left out.
    """
    segs = tr.ordered_segments(chosen, keep=("path",), extra=())
    timed = F.transform(
        "_segs",
        lambda s: F.struct(
            _milliseconds(s["start"]).alias("start"), _milliseconds(s["end"]).alias("end"), s["who"].alias("who"),
            s["id"].alias("id"), s["text"].alias("text"),
        ),
    )
    fit = F.filter(
        timed, lambda c: (c["start"] >= 0) & (c["start"] < c["end"]) & F.rlike(c["text"], F.lit(r"(?U)\S"))
    )

    def cue(c: Column) -> Column:
        text = F.trim(F.regexp_replace(c["text"], r"(?U)\s+", " "))
        for char, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = F.replace(text, F.lit(char), F.lit(escaped))
        return F.concat(
            F.lit("\n"), _clock(c["start"]), F.lit(" --> "), _clock(c["end"]), F.lit("\n<v "), c["who"], F.lit(">"), text, F.lit("\n")
        )

    cues = segs.select("path", F.sort_array(fit).alias("_cues")).where(F.size("_cues") > 0)
    return cues.select(
        "path",
        F.size("_cues").cast("int").alias("cues"),
        F.concat(F.lit("WEBVTT\n"), F.array_join(F.transform("_cues", cue), "")).alias("captions"),
    )


def phrase_search(chosen: DataFrame, phrase: str = "account number") -> DataFrame:
    """Segments containing ``phrase``, ignoring case, accent encoding and spacing."""
    needle = normalize(phrase) or ""
    rows = tr.conversation(chosen, keep=("path",), columns=("who", "id", "start", "end", "text"))
    if needle:
        rows = with_normalized(rows, "text", "_norm").where(F.coalesce(F.locate(needle, F.col("_norm")) > 0, F.lit(False)))
    return rows.select("path", "seq", "who", "id", "start", "end", "text")


def _above(x: Column, limit: float) -> Column:
    return F.coalesce(~F.isnan(x) & (x > F.lit(limit)), F.lit(False))


def low_confidence_segments(
    chosen: DataFrame,
    logprob_below: float = -1.0,
    compression_above: float = 2.4,
    no_speech_above: float = 0.6,
) -> DataFrame:
    """Segments with a low log-probability, repetitive text or a likely silence."""
    rows = tr.conversation(
        chosen,
        keep=("path",),
        columns=("who", "id", "text", "avg_logprob", "compression_ratio", "no_speech_prob"),
    )
    low = F.coalesce(~F.isnan("avg_logprob") & (F.col("avg_logprob") < F.lit(logprob_below)), F.lit(False))
    flagged = rows.select(
        "path",
        "seq",
        "who",
        "id",
        "text",
        low.alias("low_logprob"),
        _above(F.col("compression_ratio"), compression_above).alias("repetitive"),
        _above(F.col("no_speech_prob"), no_speech_above).alias("no_speech"),
    )
    return flagged.where(F.col("low_logprob") | F.col("repetitive") | F.col("no_speech"))


def word_counts(chosen: DataFrame) -> DataFrame:
    """Per word: occurrences over all segments and number of distinct calls using it.

    Counted in two aggregations, (word, path) then word, each combining partially before its
    shuffle, so a very common word never gathers its rows in one task.
    """
    segs = with_normalized(tr.segments(chosen, keep=("path",), fields=("text",)).select("path", "text"), "text", "_norm", collapse_space=False)
    words = segs.select("path", F.explode(F.regexp_extract_all("_norm", F.lit(WORD_PATTERN), 0)).alias("word"))
    per_call = words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_call.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("calls")
    )


def segment_duration_quantiles(chosen: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of timed segment length per language (null is a group)."""
    segs = tr.segments(chosen, keep=("path",), fields=("start", "end"))
    timed = segs.where(
        F.col("start").isNotNull() & F.col("end").isNotNull() & ~F.isnan("start") & ~F.isnan("end") & (F.col("end") >= F.col("start"))
    ).select("language", (F.col("end") - F.col("start")).alias("len"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_lang = timed.groupBy("language").agg(F.percentile_approx("len", qs, accuracy).alias("_v"))
    return per_lang.select(
        "language", F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("seconds")))
    ).select("language", F.col("q").cast("double").alias("q"), F.col("seconds").cast("double").alias("seconds"))


def transcript_languages(chosen: DataFrame) -> DataFrame:
    """Transcripts per detected language and side, over sides that are JSON objects."""
    rows = tr.parsed_sides(chosen, keep=("path",)).where("valid")
    return rows.groupBy("language", "who").agg(F.count(F.lit(1)).cast("bigint").alias("transcripts"))


def time_bounds_check(stored: DataFrame, durations: DataFrame) -> DataFrame:
    """Stored segments whose times are impossible for the recording they were made from.

    ``durations`` holds ``path, modificationTime, length, duration_s`` of decodable recordings,
    one row per file version.
    """
    matched = stored.join(durations, ["path", "modificationTime", "length"])
    segs = tr.segments(matched, keep=("path", "transcribed_at", "duration_s"), fields=("id", "start", "end"))
    # NaN compares as false, as in IEEE arithmetic (Spark would order NaN above every number).
    start_ok = ~F.isnan("start")
    end_ok = ~F.isnan("end")
    problem = (
        F.when(start_ok & (F.col("start") < 0), F.lit("negative_start"))
        .when(start_ok & end_ok & (F.col("end") < F.col("start")), F.lit("reversed"))
        .when(end_ok & (F.col("end") > F.col("duration_s")), F.lit("past_end"))
    )
    return segs.select(
        "path", "transcribed_at", "who", "id", "start", "end", "duration_s", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def response_latency(chosen: DataFrame) -> DataFrame:
    """Turn-taking: how quickly each side answers the other.

    A call's timed segments are taken in order of start (then end, side, id). Where a segment's
    side differs from the previous segment's, it is a response by its side, and its latency is
    its start minus the previous segment's end (negative when it began before the other side
    finished: an interruption). Per path and responding side: responses, mean, median (lower),
    least and greatest latency in seconds, and interruptions. Computed inside each row.
    """
    arrays = _side_arrays(chosen, ("id", "start", "end"))

    def tagged(side: str) -> Column:
        return F.transform(
            F.filter(F.col(side), _timed),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(side).alias("who"), s["id"].alias("id")),
        )

    ordered = F.sort_array(F.concat(tagged("left"), tagged("right")))
    n = F.greatest(F.size(ordered) - 1, F.lit(0))
    steps = F.zip_with(
        F.slice(ordered, 1, n),
        F.slice(ordered, 2, n),
        lambda a, b: F.struct(b["who"].alias("who"), (b["start"] - a["end"]).alias("latency"), (a["who"] != b["who"]).alias("turn")),
    )
    with_turns = arrays.select("path", F.filter(steps, lambda x: x["turn"]).alias("_t"))
    per_side = with_turns.select(
        "path",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(side).alias("who"), F.transform(F.filter("_t", lambda x: x["who"] == side), lambda x: x["latency"]).alias("lat"))
                    for side in SIDES
                ]
            )
        ),
    ).where(F.size("lat") > 0)
    lat = F.col("lat")
    return per_side.select(
        "path",
        "who",
        F.size(lat).cast("int").alias("responses"),
        (F.aggregate(lat, F.lit(0.0), lambda acc, x: acc + x) / F.size(lat)).alias("mean_latency_s"),
        F.element_at(F.sort_array(lat), ((F.size(lat) + 1) / 2).cast("int")).alias("median_latency_s"),
        F.array_min(lat).alias("min_latency_s"),
        F.array_max(lat).alias("max_latency_s"),
        F.size(F.filter(lat, lambda x: x < 0)).cast("int").alias("interruptions"),
    )


def long_pauses(chosen: DataFrame, min_seconds: float = 2.0) -> DataFrame:
    """Silences within a call where neither side speaks, at least ``min_seconds`` long.

    Both sides' timed segments are taken in order of start; a pause lies between the latest
    end seen so far and the next start, when that start is later. Output per pause: path,
    pause_start, pause_s and the side that resumes. The window spans one call's segments.
    """
    segs = tr.segments(chosen, keep=("path",), fields=("id", "start", "end")).select("path", "who", "id", "start", "end").where(
        F.col("start").isNotNull() & F.col("end").isNotNull() & ~F.isnan("start") & ~F.isnan("end") & (F.col("end") >= F.col("start"))
    )
    w = Window.partitionBy("path").orderBy("start", "end", "who", "id")
    before = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gaps = segs.select("path", "who", "start", before.alias("silent_from"))
    return gaps.where(F.col("start") - F.col("silent_from") >= F.lit(min_seconds)).select(
        "path",
        F.col("silent_from").alias("pause_start"),
        (F.col("start") - F.col("silent_from")).alias("pause_s"),
        F.col("who").alias("resumed_by"),
    )


def speaker_dominance(chosen: DataFrame) -> DataFrame:
    """Per call: how the talk time splits between the sides, and the longest single segment.

    Over timed segments: talk seconds per side, the left side's share of all talk (null when
    nobody talks), the side with more talk (null on a tie), and the longest segment's length
    and side (the left side wins ties). Computed inside each row.
    """
    arrays = _side_arrays(chosen, ("start", "end"))

    def talk(side: str) -> Column:
        return F.aggregate(F.filter(side, _timed), F.lit(0.0), lambda acc, s: acc + (s["end"] - s["start"]))

    def longest(side: str) -> Column:
        return F.array_max(F.transform(F.filter(side, _timed), lambda s: s["end"] - s["start"]))

    per_call = arrays.select("path", talk("left").alias("l"), talk("right").alias("r"), longest("left").alias("ll"), longest("right").alias("lr"))
    total = F.col("l") + F.col("r")
    longest_s = F.greatest("ll", "lr")
    return per_call.where(F.col("ll").isNotNull() | F.col("lr").isNotNull()).select(
        "path",
        F.col("l").alias("left_talk_s"),
        F.col("r").alias("right_talk_s"),
        F.when(total > 0, F.col("l") / total).alias("left_share"),
        F.when(F.col("l") > F.col("r"), F.lit("left")).when(F.col("r") > F.col("l"), F.lit("right")).alias("dominant"),
        longest_s.alias("longest_segment_s"),
        F.when(F.coalesce(F.col("ll"), F.lit(-1.0)) >= F.coalesce(F.col("lr"), F.lit(-1.0)), F.lit("left"))
        .otherwise(F.lit("right"))
        .alias("longest_segment_who"),
    )
