"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from callscribe.plans import audio_jobs as A
from callscribe.plans import transcript_jobs as J

CASES = [
    (J.transcript_channels, J.TRANSCRIPT_CHANNELS_SQL),
    (J.transcript_read, J.TRANSCRIPT_READ_SQL),
    (J.transcript_write, J.STORED_TRANSCRIPTS_SQL),
    (J.transcript_dedup, J.DISTINCT_STORED_TRANSCRIPTS_SQL),
    (J.bronze_upsert_latest, J.LATEST_TRANSCRIPT_PER_PATH_SQL),
    (J.untranscribed_recordings, J.UNTRANSCRIBED_RECORDINGS_SQL),
    (J.stale_transcripts, J.STALE_TRANSCRIPTS_SQL),
    (J.manifest_validation, J.MANIFEST_STATUS_SQL),
    (J.duplicate_recordings, J.DUPLICATE_RECORDINGS_SQL),
    (J.transcript_segments, J.TRANSCRIPT_SEGMENT_ROWS_SQL),
    (J.segments_project, J.SEGMENT_CONVERSATION_COLUMNS_SQL),
    (J.segments_explode, J.LEFT_SEGMENT_ROWS_SQL),
    (J.segments_union, J.STACKED_SEGMENT_ROWS_SQL),
    (J.conversation_order, J.ALL_SEGMENTS_IN_CONVERSATION_ORDER_SQL),
    (J.bronze_to_conversation, J.CURRENT_CONVERSATION_SQL),
    (J.speaker_talk_time, J.SPEAKER_TALK_TIME_SQL),
    (J.silent_sides, J.SILENT_SIDES_SQL),
    (J.low_confidence_segments, J.LOW_CONFIDENCE_SEGMENTS_SQL),
    (J.transcript_languages, J.TRANSCRIPT_LANGUAGES_SQL),
    (J.transcript_parse, J.PARSED_SIDES_SQL),
    (J.conversation_text, J.CALL_SCRIPTS_SQL),
    (J.transcript_json_validation, J.TRANSCRIPT_STATUS_SQL),
    (J.response_latency, J.RESPONSE_LATENCY_SQL),
    (J.transcript_phrase_search, J.ACCOUNT_NUMBER_MENTIONS_SQL),
    (J.long_pauses, J.LONG_PAUSES_SQL),
    (J.speaker_dominance, J.SPEAKER_DOMINANCE_SQL),
    (J.crosstalk_overlaps, J.CROSSTALK_SQL),
    (J.conversation_turns, J.CONVERSATION_TURNS_SQL),
    (J.call_captions, J.CALL_CAPTIONS_SQL),
    (A.audio_probe, A.PROBED_HEADERS_SQL),
    (A.audio_format_summary, A.FORMAT_INVENTORY_SQL),
    (A.audio_list, A.VISIBLE_FILES_SQL),
    (A.audio_scan, A.FILES_NAMED_48_WAV_SQL),
    (A.audio_count, A.COUNT_FILES_NAMED_48_WAV_SQL),
    (A.audio_path_filter, A.WAV_PATHS_CONTAINING_48_SQL),
]

def decodable_flags(spark, base):
    """The quarantine job's decodable flags (its reasons are free text, not stated in SQL)."""
    return A.audio_decode_quarantine(spark, base).select("path", "decodable")


CASES.append((decodable_flags, A.DECODABLE_RECORDINGS_SQL))

TABLES = ("recordings", "transcriptions", "manifest", "models", "pcm_clips")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, tables_dir, scale, job, sql):
    base = os.path.join(tables_dir, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = con.execute(sql)
    columns = [d[0] for d in expected.description]
    want = _rows(expected.fetchall())
    got = job(spark, base)
    assert got.columns == columns
    assert _rows(got.collect()) == want
