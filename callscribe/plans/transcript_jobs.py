"""Jobs over stored transcripts. Each takes a session and the folder holding the tables.

No model or audio is involved: these rebuild conversations and call analytics from the
``transcriptions`` table (the bronze table of past transcription runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscribe.functions.validation import transcript_status
from callscribe.operators import analytics, corpus, passages, reruns
from callscribe.operators import transcripts as tr
from callscribe.operators.ranking import number_within
from callscribe.schemas import SEGMENT_NAMES
from callscribe.session import cut_lineage, read_table, scratch_dir
from callscribe.sources import files, tables
from callscribe.sources.export import write_files


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transcriptions")


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current stored transcript of every file: latest modification, then latest run.

    Only the columns the analytics read travel through the shuffle that picks it.
    """
    return tr.latest_per_path(_stored(spark, base_dir), ("path", "modificationTime", "transcribed_at", "transcription"))


def transcript_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored pair unpacked into its left (``fl``) and right (``fr``) texts."""
    return tr.channels(_stored(spark, base_dir)).select("path", "length", "fl", "fr")


def transcript_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored transcripts as a table for flattening, values exactly as stored."""
    return _stored(spark, base_dir).select("path", "length", "transcription")


def transcript_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every present side of every stored row, parsed: validity, text, language, segment count."""
    rows = tr.parsed_sides(_stored(spark, base_dir), keep=("path", "transcribed_at")).where("present")
    return rows.select(
        "path",
        "transcribed_at",
        "who",
        "valid",
        "text",
        "language",
        F.when(F.col("segments").isNotNull(), F.size("segments")).cast("int").alias("segments"),
    )


def transcript_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every side that is a JSON object, serialized back with only the schema's keys."""
    rows = tr.sides(_stored(spark, base_dir), keep=("path", "transcribed_at")).where(tr.is_json_object("json"))
    return rows.select("path", "transcribed_at", "who", tr.to_json_text(tr.parse("json")).alias("json"))


def segments_explode(spark: SparkSession, base_dir: str, side: str = "left") -> DataFrame:
    """One row per segment of one side of every stored row, tagged with the side."""
    return tr.segments_of_side(_stored(spark, base_dir), side, keep=("path", "transcribed_at"))


def segments_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments of both sides flattened to path, who, start, end, text."""
    return tr.segments(_stored(spark, base_dir), keep=("path",), fields=("start", "end", "text")).select(
        "path", "who", "start", "end", "text"
    )


def segments_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left segment rows stacked on right segment rows, duplicates kept."""
    stored = _stored(spark, base_dir)
    keep = ("transcribed_at", "path")
    cols = ["transcribed_at", "path", "who", "id", "start", "end", "text"]
    left = tr.segments_of_side(stored, "left", keep=keep).select(*cols)
    right = tr.segments_of_side(stored, "right", keep=keep).select(*cols)
    return tr.union_sides(left, right)


def transcript_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze to silver: both sides of every stored row in one pass, one row per segment."""
    return tr.segments(_stored(spark, base_dir), keep=("path", "transcribed_at")).select(
        "path", "transcribed_at", "who", "language", *SEGMENT_NAMES
    )


def conversation_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored segment numbered in conversation order within its file.

    All rows count, so one file (an always-on line) can hold a large share of the segments;
    the numbering spreads such a file over many tasks instead of one window partition.
    """
    segs = tr.segments(
        _stored(spark, base_dir), keep=("path", "transcribed_at"), fields=("id", "start", "end", "text")
    ).select("path", "who", "id", "start", "end", "text", "transcribed_at")
    order = [F.col(c).asc_nulls_first() for c in ("end", "start", "who", "id", "text", "transcribed_at")]
    # Stored first: dividing rows into ranges reads them twice, and each transcript is to be parsed once.
    return number_within(cut_lineage(segs), "path", order, "seq")


def bronze_to_conversation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered, speaker-tagged conversations of each file's current stored transcript."""
    return tr.conversation(_current(spark, base_dir), keep=("path",))


def speaker_talk_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per call and side: segments, talk seconds, tokens, first start and last end, from the current transcripts."""
    return analytics.speaker_talk_time(_current(spark, base_dir))


def crosstalk_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per call: seconds both sides speak at once and the number of overlapping left-right segment pairs."""
    return analytics.crosstalk_overlaps(_current(spark, base_dir))


def silent_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls whose current transcript has no segments on one side (``left``/``right``) or on ``both``."""
    return analytics.silent_sides(_current(spark, base_dir))


def conversation_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each call as a readable script, one ``who: text`` line per segment in conversation order."""
    return analytics.conversation_text(_current(spark, base_dir))


def conversation_turns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each speaker's consecutive segments joined into turns, so that a call reads as an exchange."""
    return analytics.conversation_turns(_current(spark, base_dir))


def call_captions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """A caption text per call, also written to ``target`` as a .vtt file named by the call and a hash of its path."""
    texts = analytics.captions(_current(spark, base_dir))
    stem = F.substring(F.regexp_replace(files.file_name(), r"[^\w.-]", "_"), 1, 180)
    named = texts.select(
        F.col("path").alias("key"),
        F.concat(stem, F.lit("-"), F.sha2(F.encode("path", "UTF-8"), 256), F.lit(".vtt")).alias("rel"),
        F.encode("captions", "UTF-8").alias("content"),
        "cues",
        "captions",
    )
    written = write_files(named, target or scratch_dir(spark, "captions"), carry=("cues", "captions"))
    return written.select(F.col("key").alias("path"), "cues", "captions")


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All transcription runs, the first ones and those over files already transcribed."""
    return _stored(spark, base_dir).unionByName(read_table(spark, base_dir, "transcription_reruns"))


def transcript_run_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments added, dropped, retimed or reworded between any two runs over the same file version."""
    return reruns.run_changes(_runs(spark, base_dir))


def model_word_error_rate(spark: SparkSession, base_dir: str, baseline: str = "large-v2") -> DataFrame:
    """How far each model's words stray from the baseline's on the same files: will a cheaper model do?"""
    return reruns.word_error_rates(_runs(spark, base_dir), baseline)


def transcript_phrase_search(spark: SparkSession, base_dir: str, phrase: str = "account number") -> DataFrame:
    """Segments mentioning ``phrase``, whatever the case, accent encoding or spacing."""
    return analytics.phrase_search(_current(spark, base_dir), phrase)


def low_confidence_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments the recognizer was unsure of: low log-probability, repetitive text or likely silence."""
    return analytics.low_confidence_segments(_current(spark, base_dir))


def transcript_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each word is spoken over all calls, and in how many calls."""
    return analytics.word_counts(_current(spark, base_dir))


def repeated_passages(spark: SparkSession, base_dir: str, min_words: int = 4, min_calls: int = 2) -> DataFrame:
    """Passages of any length that are said word for word in several calls."""
    return passages.repeated_passages(_current(spark, base_dir), min_words, min_calls)


def segment_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of segment length per detected language."""
    return analytics.segment_duration_quantiles(_current(spark, base_dir))


def transcript_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of transcripts per detected language and side, over the current transcripts."""
    return analytics.transcript_languages(_current(spark, base_dir))


def distinct_paths_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct files ever transcribed (HyperLogLog++, within about 2%)."""
    return corpus.distinct_paths_estimate(_stored(spark, base_dir))


def transcript_dedup(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Distinct stored rows, written back as the bronze table and read from there."""
    target = target or scratch_dir(spark, "bronze-dedup")
    tables.write_table(corpus.transcript_dedup(_stored(spark, base_dir)), target)
    return tables.read_table(spark, target)


def bronze_upsert_latest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge the stored rows into a target table holding one current transcript per path."""
    target = target or scratch_dir(spark, "bronze-latest")
    tables.merge_by_key(_stored(spark, base_dir), target, "path", corpus.upsert_latest)
    return tables.read_table(spark, target)


def transcript_write(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store the transcripts, replacing the target's rows and schema, and read them back."""
    target = target or scratch_dir(spark, "bronze")
    tables.write_table(_stored(spark, base_dir), target)
    return tables.read_table(spark, target)


def untranscribed_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings whose current version has no stored transcript: the next run's work list."""
    return corpus.untranscribed(read_table(spark, base_dir, "recordings"), _stored(spark, base_dir))


def stale_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose stored transcripts all describe an older or different version of the file."""
    return corpus.stale_transcripts(read_table(spark, base_dir, "recordings"), _stored(spark, base_dir))


def manifest_validation(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """A download manifest's distinct entries with their copies and a status, before fetching.

    Entries that can't be fetched as listed are also written to a quarantine table.
    """
    entries = cut_lineage(corpus.manifest_validation(read_table(spark, base_dir, "manifest")))
    tables.write_table(entries.where("status <> 'ok'"), quarantine or scratch_dir(spark, "manifest-quarantine"))
    return entries


def duplicate_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings stored more than once under different names with byte-identical content."""
    return corpus.duplicate_recordings(read_table(spark, base_dir, "recordings"))


def transcript_json_validation(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Status of every side of every stored row; unusable sides go to a quarantine table."""
    stored = _stored(spark, base_dir)
    rows = tr.sides(stored, keep=("path", "transcribed_at", "transcription")).select(
        "path",
        "transcribed_at",
        "who",
        F.when(~F.col("present"), F.lit("missing")).otherwise(transcript_status("json")).alias("status"),
        F.coalesce(F.size("transcription") > 2, F.lit(False)).alias("extra"),
        "json",
    )
    unusable = ~F.col("status").isin("ok", "silent")
    # Each text is read once; only unusable ones are kept for the quarantine.
    checked = cut_lineage(rows.withColumn("json", F.when(unusable, F.col("json"))))
    tables.write_table(checked.where(unusable), quarantine or scratch_dir(spark, "transcript-quarantine"))
    return checked.drop("json")


# Reference SQL (DuckDB dialect, tables registered as views under their names): what each job
# returns, stated without Spark, for tests.

_VISIBLE = "NOT starts_with(name, '_') AND NOT starts_with(name, '.') AND length > 0"

TRANSCRIPT_CHANNELS_SQL = """
SELECT path, length, transcription[1] AS fl, transcription[2] AS fr FROM transcriptions
"""

TRANSCRIPT_READ_SQL = """
SELECT path, length, transcription FROM transcriptions
"""

STORED_TRANSCRIPTS_SQL = """
SELECT path, modificationTime, length, transcription, model, transcribed_at FROM transcriptions
"""

DISTINCT_STORED_TRANSCRIPTS_SQL = """
SELECT DISTINCT path, modificationTime, length, transcription, model, transcribed_at FROM transcriptions
"""

LATEST_TRANSCRIPT_PER_PATH_SQL = """
SELECT path, modificationTime, length, transcription, model, transcribed_at
FROM transcriptions
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC, transcribed_at DESC) = 1
"""

UNTRANSCRIBED_RECORDINGS_SQL = f"""
WITH r AS (SELECT path, modificationTime, length, regexp_extract(path, '[^/]*$') AS name FROM recordings)
SELECT r.path, r.modificationTime, r.length,
       EXISTS (SELECT 1 FROM transcriptions t WHERE t.path = r.path) AS seen_before
FROM r
WHERE lower(name) LIKE '%.wav' AND {_VISIBLE}
  AND NOT EXISTS (SELECT 1 FROM transcriptions t
                  WHERE t.path = r.path AND t.modificationTime = r.modificationTime AND t.length = r.length)
"""

STALE_TRANSCRIPTS_SQL = """
SELECT r.path, max(t.modificationTime) AS transcribed_version, r.modificationTime AS current_version,
       r.length AS current_length, count(*) AS transcripts
FROM recordings r JOIN transcriptions t ON t.path = r.path
GROUP BY r.path, r.modificationTime, r.length
HAVING sum(CASE WHEN t.modificationTime = r.modificationTime AND t.length = r.length THEN 1 ELSE 0 END) = 0
"""

MANIFEST_STATUS_SQL = r"""
WITH m AS (SELECT name, regexp_replace(url, '^\s+|\s+$', '', 'g') AS url FROM manifest),
p AS (SELECT name, url, count(*) AS copies FROM m GROUP BY name, url),
n AS (SELECT name, count(*) AS urls FROM p WHERE url IS NOT NULL AND url <> '' GROUP BY name)
SELECT p.name, p.url, p.copies,
       CASE WHEN p.url IS NULL OR p.url = '' THEN 'missing_url'
            WHEN p.name = '' OR p.name IN ('.', '..') OR contains(p.name, '/') OR contains(p.name, '\') THEN 'unsafe_name'
            WHEN NOT regexp_matches(p.url, '^(?i)(https?|file)://') THEN 'bad_scheme'
            WHEN coalesce(n.urls, 0) > 1 THEN 'conflict'
            ELSE 'ok' END AS status
FROM p LEFT JOIN n ON n.name = p.name
"""

DUPLICATE_RECORDINGS_SQL = """
WITH h AS (SELECT path, sha256(content) AS content_sha256 FROM recordings WHERE length > 0),
g AS (SELECT content_sha256, count(*) AS copies, min(path) AS first_path
      FROM h GROUP BY content_sha256 HAVING count(*) >= 2)
SELECT h.path, h.content_sha256, CAST(g.copies AS INTEGER) AS copies, g.first_path
FROM h JOIN g ON g.content_sha256 = h.content_sha256
"""


def _segment_rows_sql(source: str) -> str:
    """CTEs ``sides``, ``objects`` and ``segs`` over the stored rows of ``source``: each side
    that is a JSON object, and one row per segment with its fields type-checked (a field of the
    wrong JSON type is null; NaN and infinities are numbers)."""

    def num(field: str, sql_type: str = "DOUBLE", types: str = "'DOUBLE', 'BIGINT', 'UBIGINT'") -> str:
        return f"CASE WHEN json_type(seg, '$.{field}') IN ({types}) THEN CAST(json_extract(seg, '$.{field}') AS {sql_type}) END"

    ints = "'BIGINT', 'UBIGINT'"
    return f"""
WITH src AS (SELECT *, row_number() OVER () AS rid FROM {source}),
sides AS (
  SELECT rid, path, modificationTime, length, transcribed_at, 'left' AS who, transcription[1] AS j,
         coalesce(len(transcription) >= 1, false) AS present, len(transcription) > 2 AS extra FROM src
  UNION ALL
  SELECT rid, path, modificationTime, length, transcribed_at, 'right' AS who, transcription[2] AS j,
         coalesce(len(transcription) >= 2, false) AS present, len(transcription) > 2 AS extra FROM src
),
objects AS (
  SELECT *, CASE WHEN json_type(j, '$.language') = 'VARCHAR' THEN json_extract_string(j, '$.language') END AS language
  FROM sides WHERE j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT'
),
raw_segs AS (
  SELECT *, unnest(json_extract(j, '$.segments[*]')) AS seg FROM objects WHERE json_type(j, '$.segments') = 'ARRAY'
),
segs AS (
  SELECT rid, path, modificationTime, length, transcribed_at, who, language,
         {num('id', 'INTEGER', ints)} AS id,
         {num('seek', 'INTEGER', ints)} AS seek,
         {num('start')} AS start,
         {num('end')} AS "end",
         CASE WHEN json_type(seg, '$.text') = 'VARCHAR' THEN json_extract_string(seg, '$.text') END AS text,
         CASE WHEN json_type(seg, '$.tokens') = 'ARRAY' THEN try_cast(json_extract(seg, '$.tokens') AS INTEGER[]) END AS tokens,
         {num('temperature')} AS temperature,
         {num('avg_logprob')} AS avg_logprob,
         {num('compression_ratio')} AS compression_ratio,
         {num('no_speech_prob')} AS no_speech_prob
  FROM raw_segs
)"""


_ALL_ROWS = "transcriptions"
_CURRENT_ROWS = f"({LATEST_TRANSCRIPT_PER_PATH_SQL})"
_CONVERSATION_ORDER = 'ORDER BY "end" NULLS FIRST, start NULLS FIRST, who, id NULLS FIRST, text NULLS FIRST'

TRANSCRIPT_SEGMENT_ROWS_SQL = _segment_rows_sql(_ALL_ROWS) + """
SELECT path, transcribed_at, who, language, id, seek, start, "end", text, tokens, temperature, avg_logprob,
       compression_ratio, no_speech_prob FROM segs
"""

SEGMENT_CONVERSATION_COLUMNS_SQL = _segment_rows_sql(_ALL_ROWS) + """
SELECT path, who, start, "end", text FROM segs
"""

LEFT_SEGMENT_ROWS_SQL = _segment_rows_sql(_ALL_ROWS) + """
SELECT path, transcribed_at, who, id, seek, start, "end", text, tokens, temperature, avg_logprob, compression_ratio,
       no_speech_prob FROM segs WHERE who = 'left'
"""

STACKED_SEGMENT_ROWS_SQL = _segment_rows_sql(_ALL_ROWS) + """
SELECT transcribed_at, path, who, id, start, "end", text FROM segs
"""

ALL_SEGMENTS_IN_CONVERSATION_ORDER_SQL = _segment_rows_sql(_ALL_ROWS) + """
SELECT path, who, id, start, "end", text, transcribed_at,
       row_number() OVER (PARTITION BY path ORDER BY "end" NULLS FIRST, start NULLS FIRST, who, id NULLS FIRST,
                          text NULLS FIRST, transcribed_at NULLS FIRST) AS seq
FROM segs
"""

PER_ROW_CONVERSATION_SQL = _segment_rows_sql(_ALL_ROWS) + f"""
SELECT path, transcribed_at, who, id, start, "end", text,
       row_number() OVER (PARTITION BY rid {_CONVERSATION_ORDER}) AS seq
FROM segs
"""

CURRENT_CONVERSATION_SQL = _segment_rows_sql(_CURRENT_ROWS) + f"""
SELECT path, who, id, start, "end", text, language, row_number() OVER (PARTITION BY path {_CONVERSATION_ORDER}) AS seq
FROM segs
"""

_TIMED = "start IS NOT NULL AND \"end\" IS NOT NULL AND NOT isnan(start) AND NOT isnan(\"end\") AND \"end\" >= start"

SPEAKER_TALK_TIME_SQL = _segment_rows_sql(_CURRENT_ROWS) + f"""
SELECT path, who, CAST(count(*) AS INTEGER) AS segments,
       coalesce(sum(CASE WHEN {_TIMED} THEN "end" - start END), 0.0) AS talk_seconds,
       sum(coalesce(len(tokens), 0)) AS tokens, min(start) AS first_start, max("end") AS last_end
FROM segs GROUP BY path, who
"""

SILENT_SIDES_SQL = _segment_rows_sql(_CURRENT_ROWS) + """
, counts AS (
  SELECT s.path, s.who, count(g.rid) AS n
  FROM sides s LEFT JOIN segs g ON g.rid = s.rid AND g.who = s.who
  GROUP BY s.path, s.who
)
SELECT path, CASE WHEN sum(n) = 0 THEN 'both' WHEN sum(CASE WHEN who = 'left' THEN n END) = 0 THEN 'left' ELSE 'right' END AS silent
FROM counts GROUP BY path HAVING min(n) = 0
"""

LOW_CONFIDENCE_SEGMENTS_SQL = _segment_rows_sql(_CURRENT_ROWS) + f"""
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY path {_CONVERSATION_ORDER}) AS seq FROM segs
), flagged AS (
  SELECT path, seq, who, id, text,
         coalesce(avg_logprob < -1.0 AND NOT isnan(avg_logprob), false) AS low_logprob,
         coalesce(compression_ratio > 2.4 AND NOT isnan(compression_ratio), false) AS repetitive,
         coalesce(no_speech_prob > 0.6 AND NOT isnan(no_speech_prob), false) AS no_speech
  FROM ordered
)
SELECT * FROM flagged WHERE low_logprob OR repetitive OR no_speech
"""

TRANSCRIPT_LANGUAGES_SQL = _segment_rows_sql(_CURRENT_ROWS) + """
SELECT language, who, count(*) AS transcripts FROM objects GROUP BY language, who
"""

PARSED_SIDES_SQL = _segment_rows_sql(_ALL_ROWS) + """
SELECT path, transcribed_at, who, true AS valid,
       CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
       language,
       CASE WHEN json_type(j, '$.segments') = 'ARRAY' THEN CAST(json_array_length(j, '$.segments') AS INTEGER) END AS segments
FROM objects WHERE present
UNION ALL
SELECT path, transcribed_at, who, false AS valid, NULL AS text, NULL AS language, NULL AS segments
FROM sides WHERE present AND NOT EXISTS (SELECT 1 FROM objects o WHERE o.rid = sides.rid AND o.who = sides.who)
"""

CALL_SCRIPTS_SQL = _segment_rows_sql(_CURRENT_ROWS) + f"""
, lines AS (
  SELECT path, who, regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS t,
         row_number() OVER (PARTITION BY path {_CONVERSATION_ORDER}) AS seq
  FROM segs
)
SELECT path, CAST(count(*) AS INTEGER) AS lines, string_agg(who || ': ' || t, chr(10) ORDER BY seq) AS script
FROM lines WHERE t IS NOT NULL AND t <> '' GROUP BY path
"""


def _wrong_type(doc: str, field: str, allowed: str) -> str:
    return f"coalesce(json_type({doc}, '$.{field}'), 'NULL') NOT IN ({allowed}, 'NULL')"


_NUMBER = "'DOUBLE', 'BIGINT', 'UBIGINT'"
_INTEGER = "'BIGINT', 'UBIGINT'"
_BAD_SEGMENT = " OR ".join(
    [
        "json_type(s) <> 'OBJECT'",
        _wrong_type("s", "id", _INTEGER),
        _wrong_type("s", "seek", _INTEGER),
        *[_wrong_type("s", f, _NUMBER) for f in ("start", "end", "temperature", "avg_logprob", "compression_ratio", "no_speech_prob")],
        _wrong_type("s", "text", "'VARCHAR'"),
        _wrong_type("s", "tokens", "'ARRAY'"),
        "coalesce(list_bool_or([json_type(x) NOT IN ('BIGINT', 'UBIGINT') FOR x IN json_extract(s, '$.tokens[*]')]), false)",
    ]
)

TRANSCRIPT_STATUS_SQL = f"""
WITH src AS (SELECT *, row_number() OVER () AS rid FROM transcriptions),
sides AS (
  SELECT path, transcribed_at, 'left' AS who, transcription[1] AS j,
         coalesce(len(transcription) >= 1, false) AS present, coalesce(len(transcription) > 2, false) AS extra FROM src
  UNION ALL
  SELECT path, transcribed_at, 'right' AS who, transcription[2] AS j,
         coalesce(len(transcription) >= 2, false) AS present, coalesce(len(transcription) > 2, false) AS extra FROM src
),
pre AS (
  SELECT *, CASE WHEN NOT present THEN 'missing' WHEN j IS NULL THEN 'null'
                 WHEN regexp_matches(j, '^\\s*$') THEN 'blank' WHEN NOT json_valid(j) THEN 'malformed' END AS early
  FROM sides
),
valid AS (SELECT * FROM pre WHERE early IS NULL),
objs AS (SELECT * FROM valid WHERE json_type(j) = 'OBJECT'),
checked AS (
  SELECT *,
         CASE WHEN coalesce(json_type(j, '$.segments'), 'NULL') <> 'ARRAY' THEN 'no_segments'
              WHEN {_wrong_type("j", "text", "'VARCHAR'")} OR {_wrong_type("j", "language", "'VARCHAR'")}
                OR coalesce(list_bool_or([{_BAD_SEGMENT} FOR s IN json_extract(j, '$.segments[*]')]), false)
                THEN 'bad_field'
              WHEN json_array_length(j, '$.segments') = 0 THEN 'silent'
              ELSE 'ok' END AS status
  FROM objs
)
SELECT path, transcribed_at, who, early AS status, extra FROM pre WHERE early IS NOT NULL
UNION ALL
SELECT path, transcribed_at, who, 'malformed' AS status, extra FROM valid WHERE json_type(j) <> 'OBJECT'
UNION ALL
SELECT path, transcribed_at, who, status, extra FROM checked
"""


def response_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per call and side: how quickly that side answers the other, from the current transcripts."""
    return analytics.response_latency(_current(spark, base_dir))


RESPONSE_LATENCY_SQL = _segment_rows_sql(_CURRENT_ROWS) + f"""
, timed AS (
  SELECT path, who, start, "end",
         lag(who) OVER w AS prev_who, lag("end") OVER w AS prev_end
  FROM segs WHERE {_TIMED}
  WINDOW w AS (PARTITION BY path ORDER BY start, "end", who, id NULLS FIRST)
), responses AS (
  SELECT path, who, start - prev_end AS latency FROM timed WHERE prev_who IS NOT NULL AND prev_who <> who
)
SELECT path, who, CAST(count(*) AS INTEGER) AS responses, avg(latency) AS mean_latency_s,
       quantile_disc(latency, 0.5) AS median_latency_s, min(latency) AS min_latency_s, max(latency) AS max_latency_s,
       CAST(sum(CASE WHEN latency < 0 THEN 1 ELSE 0 END) AS INTEGER) AS interruptions
FROM responses GROUP BY path, who
"""


ACCOUNT_NUMBER_MENTIONS_SQL = _segment_rows_sql(_CURRENT_ROWS) + f"""
, ordered AS (SELECT *, row_number() OVER (PARTITION BY path {_CONVERSATION_ORDER}) AS seq FROM segs)
SELECT path, seq, who, id, start, "end", text FROM ordered
WHERE contains(trim(regexp_replace(lower(nfc_normalize(text)), '\\s+', ' ', 'g')), 'account number')
"""


def long_pauses(spark: SparkSession, base_dir: str, min_seconds: float = 2.0) -> DataFrame:
    """Silences of at least ``min_seconds`` within each call where neither side speaks."""
    return analytics.long_pauses(_current(spark, base_dir), min_seconds)


LONG_PAUSES_SQL = _segment_rows_sql(_CURRENT_ROWS) + f"""
, timed AS (
  SELECT path, who, start,
         max("end") OVER (PARTITION BY path ORDER BY start, "end", who, id NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS silent_from
  FROM segs WHERE {_TIMED}
)
SELECT path, silent_from AS pause_start, start - silent_from AS pause_s, who AS resumed_by
FROM timed WHERE start - silent_from >= 2.0
"""


def speaker_dominance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per call: talk time per side, the left side's share, the dominant side and the longest segment."""
    return analytics.speaker_dominance(_current(spark, base_dir))


SPEAKER_DOMINANCE_SQL = _segment_rows_sql(_CURRENT_ROWS) + f"""
, per_side AS (
  SELECT path,
         coalesce(sum(CASE WHEN who = 'left' THEN "end" - start END), 0.0) AS l,
         coalesce(sum(CASE WHEN who = 'right' THEN "end" - start END), 0.0) AS r,
         max(CASE WHEN who = 'left' THEN "end" - start END) AS ll,
         max(CASE WHEN who = 'right' THEN "end" - start END) AS lr
  FROM segs WHERE {_TIMED} GROUP BY path
)
SELECT path, l AS left_talk_s, r AS right_talk_s, CASE WHEN l + r > 0 THEN l / (l + r) END AS left_share,
       CASE WHEN l > r THEN 'left' WHEN r > l THEN 'right' END AS dominant,
       greatest(coalesce(ll, lr), coalesce(lr, ll)) AS longest_segment_s,
       CASE WHEN coalesce(ll, -1.0) >= coalesce(lr, -1.0) THEN 'left' ELSE 'right' END AS longest_segment_who
FROM per_side
"""


CROSSTALK_SQL = _segment_rows_sql(_CURRENT_ROWS) + f"""
, timed AS (SELECT path, who, start, "end" FROM segs WHERE {_TIMED}),
both_sides AS (
  SELECT path FROM timed GROUP BY path HAVING count(DISTINCT who) = 2
),
pairs AS (
  SELECT l.path, count(*) AS n
  FROM timed l JOIN timed r ON r.path = l.path AND l.who = 'left' AND r.who = 'right'
  WHERE least(l."end", r."end") - greatest(l.start, r.start) > 0
  GROUP BY l.path
),
marked AS (
  SELECT *, CASE WHEN start > max("end") OVER (PARTITION BY path, who ORDER BY start, "end"
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 1 ELSE 0 END AS fresh
  FROM timed
),
islands AS (
  SELECT *, sum(fresh) OVER (PARTITION BY path, who ORDER BY start, "end" ROWS UNBOUNDED PRECEDING) AS island FROM marked
),
merged AS (
  SELECT path, who, island, min(start) AS s, max("end") AS e FROM islands GROUP BY path, who, island
),
overlap AS (
  SELECT l.path, sum(greatest(least(l.e, r.e) - greatest(l.s, r.s), 0)) AS seconds
  FROM merged l JOIN merged r ON r.path = l.path AND l.who = 'left' AND r.who = 'right'
  GROUP BY l.path
)
SELECT b.path, coalesce(o.seconds, 0.0) AS overlap_seconds, coalesce(p.n, 0) AS overlapping_pairs
FROM both_sides b LEFT JOIN overlap o ON o.path = b.path LEFT JOIN pairs p ON p.path = b.path
"""


CONVERSATION_TURNS_SQL = _segment_rows_sql(_CURRENT_ROWS) + f"""
, spoken AS (
  SELECT path, who, CASE WHEN NOT isnan(start) THEN start END AS start, CASE WHEN NOT isnan("end") THEN "end" END AS "end",
         regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS t,
         row_number() OVER (PARTITION BY path {_CONVERSATION_ORDER}) AS seq
  FROM segs
), kept AS (
  SELECT *, lag(who) OVER (PARTITION BY path ORDER BY seq) AS before FROM spoken WHERE t <> ''
), numbered AS (
  SELECT *, sum(CASE WHEN before = who THEN 0 ELSE 1 END) OVER (PARTITION BY path ORDER BY seq) AS turn FROM kept
)
SELECT path, turn, min(who) AS who, count(*) AS segments, min(start) AS start, max("end") AS "end",
       string_agg(t, ' ' ORDER BY seq) AS text
FROM numbered GROUP BY path, turn
"""

_CLOCK = "printf('%02d:%02d:%02d.%03d', {0} // 3600000, {0} // 60000 % 60, {0} // 1000 % 60, {0} % 1000)"

CALL_CAPTIONS_SQL = _segment_rows_sql(_CURRENT_ROWS) + f"""
, timed AS (
  SELECT path, who, id, text, CAST(round(start * 1000) AS BIGINT) AS s, CAST(round("end" * 1000) AS BIGINT) AS e
  FROM segs WHERE isfinite(start) AND isfinite("end") AND text IS NOT NULL
), cues AS (
  SELECT *, trim(regexp_replace(text, '\\s+', ' ', 'g')) AS t FROM timed WHERE 0 <= s AND s < e
)
SELECT path, count(*) AS cues,
       'WEBVTT' || chr(10) || string_agg(
         chr(10) || {_CLOCK.format("s")} || ' --> ' || {_CLOCK.format("e")} || chr(10) || '<v ' || who || '>'
         || replace(replace(replace(t, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || chr(10),
         '' ORDER BY s, e, who, id NULLS FIRST, text) AS captions
FROM cues WHERE t <> '' GROUP BY path
"""
