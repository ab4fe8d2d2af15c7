"""Round trip: conversation text -> tone-coded stereo calls -> decode, split, resample ->
recognizer -> stored transcripts -> ordered conversation, compared with SQL over the text."""

import datetime as dt
import os

import duckdb
import numpy as np

from callscribe.functions import wav
from callscribe.models.recognizers import RecognizerSpec
from callscribe.operators import transcripts as tr
from callscribe.plans.transcribe_jobs import write_bronze
from callscribe.schemas import AUDIO_FILE_SCHEMA

# Expected segments: each conversation is a call, the user on the left and the assistant on the
# right; texts are shortened so the audio stays small.
EXPECTED_SEGMENTS_SQL = """
WITH turns AS (
  SELECT conv_id,
         CASE role WHEN 'user' THEN 'left' ELSE 'right' END AS who,
         row_number() OVER (PARTITION BY conv_id, role ORDER BY turn) - 1 AS id,
         trim(substr(replace(text, chr(10), ' '), 1, 8 + (conv_id * 7 + turn * 13) % 33)) AS text
  FROM conversations
  WHERE role IN ('user', 'assistant')
), timed AS (
  SELECT *, 100 + 1500 * id + CASE who WHEN 'right' THEN 100 * (1 + conv_id % 6) ELSE 0 END AS start_ms
  FROM turns
), segments AS (
  SELECT printf('%04d.wav', conv_id) AS path, who, id, start_ms, start_ms + 10 * strlen(text) AS end_ms, text
  FROM timed
)
SELECT *, row_number() OVER (PARTITION BY path ORDER BY end_ms, start_ms, who, id) AS seq FROM segments
"""

RATE = 8000


def render_call(segments):
    """An 8 kHz stereo call with each segment's bytes as tones on its side."""
    end_ms = max(s[4] for s in segments) + 100
    audio = np.zeros((end_ms * RATE // 1000, 2))
    symbol = RATE // 200
    t = np.arange(symbol) / RATE
    for _path, who, _id, start_ms, _end, text in segments:
        side = 0 if who == "left" else 1
        pos = start_ms * RATE // 1000
        for byte in text.encode("utf-8"):
            for nibble in (byte >> 4, byte & 15):
                audio[pos : pos + symbol, side] = 12000 * np.sin(2 * np.pi * 200 * (nibble + 2) * t)
                pos += symbol
    return wav.encode_pcm16(np.round(audio), RATE)


def test_conversation_round_trip(spark, tables_dir, scratch):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW conversations AS SELECT * FROM read_parquet('{tables_dir}/sf0.001/conversations.parquet')")
    expected = con.execute(EXPECTED_SEGMENTS_SQL).fetchall()
    calls = {}
    for row in expected:
        calls.setdefault(row[0], []).append(row[:6])
    rows = []
    for name, segs in sorted(calls.items()):
        content = render_call(segs)
        rows.append((f"file:/calls/{name}", dt.datetime(2026, 3, 1), len(content), content))
    recordings = spark.createDataFrame(rows, AUDIO_FILE_SCHEMA)

    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "tone_recognizer.py"))
    spec = RecognizerSpec(factory="tone_recognizer:ToneRecognizer", sample_rate=16000)
    bronze = write_bronze(recordings, os.path.join(scratch, "bronze"), spec)
    got = tr.conversation(bronze, keep=("path",), columns=("who", "id", "start", "end", "text")).collect()

    def key(r):
        return (r[0], r[1], r[2], r[3], r[4], r[5], r[6])

    got_rows = sorted(
        key((r.path.rsplit("/", 1)[1], r.who, r.id, round(r.start * 1000), round(r.end * 1000), r.text, r.seq)) for r in got
    )
    assert got_rows == sorted(key(r) for r in expected)
