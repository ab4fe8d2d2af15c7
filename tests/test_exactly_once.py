"""The recognizer runs once per file and channel, in batch and across a stream restart, and
flattening stored transcripts runs no Python."""

import datetime as dt
import os

import numpy as np

from callscribe.functions import wav
from callscribe.models.recognizers import RecognizerSpec
from callscribe.operators import transcripts as tr
from callscribe.plans.transcribe_jobs import write_bronze
from callscribe.schemas import AUDIO_FILE_SCHEMA
from callscribe.streaming import jobs

T0 = dt.datetime(2026, 3, 1)


def tone_call(seconds, start_left, start_right):
    """A call made up for the tests: the word "hello" as tones on each side."""
    rate = 8000
    x = np.zeros((rate * seconds, 2))
    t = np.arange(40) / rate
    for side, start in ((0, start_left), (1, start_right)):
        pos = int(start * rate)
        for byte in b"hello":
            for nibble in (byte >> 4, byte & 15):
                x[pos : pos + 40, side] = 12000 * np.sin(2 * np.pi * 200 * (nibble + 2) * t)
                pos += 40
    return wav.encode_pcm16(np.round(x), rate)


def rows(n, offset=0):
    out = []
    for i in range(n):
        content = tone_call(2, 0.1 + 0.1 * (i % 3), 1.0)
        out.append((f"file:/calls/{offset + i:04d}.wav", T0, len(content), content))
    return out


def counting_spec(scratch, spark):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "tone_recognizer.py"))
    log = os.path.join(scratch, "calls.log")
    open(log, "w").close()
    return RecognizerSpec(factory="tone_recognizer:CountingRecognizer", uri=log, sample_rate=16000), log


def calls(log):
    with open(log) as fh:
        return len(fh.readlines())


def test_batch_flow_calls_recognizer_once_per_file_and_side(spark, scratch):
    spec, log = counting_spec(scratch, spark)
    recordings = spark.createDataFrame(rows(6) + [("file:/calls/bad.wav", T0, 4, b"junk")], AUDIO_FILE_SCHEMA)
    bronze = write_bronze(recordings, os.path.join(scratch, "bronze"), spec)
    conv = tr.conversation(bronze, keep=("path",)).where("seq > 0").orderBy("path", "seq")
    conv.collect()
    conv.groupBy("who").count().collect()
    assert calls(log) == 12
    assert bronze.where("error IS NOT NULL").count() == 1


def test_stream_restart_transcribes_each_file_once(spark, scratch):
    spec, log = counting_spec(scratch, spark)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    staged = os.path.join(scratch, "staged")
    for k, chunk in enumerate((rows(3), rows(3, offset=3))):
        spark.createDataFrame(chunk, AUDIO_FILE_SCHEMA).coalesce(1).write.parquet(f"{staged}/{k}")
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")

    def arrive(k):
        folder = f"{staged}/{k}"
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.replace(os.path.join(folder, name), os.path.join(incoming, f"{k}-{name}"))

    def run():
        stream = jobs.table_stream(spark, incoming, AUDIO_FILE_SCHEMA)
        jobs.run_to_end(jobs.transcribe_stream_to_segments(stream, sink, checkpoint, spec))

    arrive(0)
    run()
    assert calls(log) == 6
    arrive(1)
    run()
    run()
    assert calls(log) == 12
    out = spark.read.parquet(sink)
    assert out.select("path").distinct().count() == 6
    assert out.groupBy("path", "who", "id").count().where("count > 1").count() == 0


def test_flattening_runs_no_python(spark, tables_dir):
    from callscribe.session import read_table

    stored = read_table(spark, f"{tables_dir}/sf0.001", "transcriptions")
    for df in (tr.segments(stored, keep=("path",)), tr.conversation(tr.latest_per_path(stored))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
