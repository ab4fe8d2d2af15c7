"""Structured Streaming versions of the batch jobs.

Sources are Spark file streams with a fixed schema: ``binaryFile`` for arriving recordings
(see :func:`audio_stream`) or Parquet for arriving stored transcripts (see :func:`table_stream`).
Each job writes to a sink with a checkpoint, so a stopped query restarts where it left off:

* append jobs use Spark's file sink, whose commit log makes each micro-batch land exactly once;
* merge jobs use ``foreachBatch`` with idempotent merges into a committed table, so a batch
  that is replayed after a failure changes nothing the second time.

The per-file work (transcription, ordering a call's segments) keeps no state across rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callscribe.models.recognizers import RecognizerSpec
from callscribe.operators import corpus
from callscribe.operators import transcripts as tr
from callscribe.operators.transcribe import transcribe
from callscribe.schemas import AUDIO_FILE_SCHEMA, BRONZE_COLUMNS, BRONZE_SCHEMA
from callscribe.sources import files, tables


def audio_stream(spark: SparkSession, folder: str, glob: str = "*.wav", max_files: int | None = None) -> DataFrame:
    """Recordings arriving in ``folder`` as a stream of whole files."""
    reader = spark.readStream.format("binaryFile").schema(AUDIO_FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (one table's rows) as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def transcribe_stream_to_segments(
    recordings: DataFrame,
    sink: str,
    checkpoint: str,
    spec: RecognizerSpec | None = None,
    glob: str = "*.wav",
    available_now: bool = True,
) -> StreamingQuery:
    """Transcribe arriving recordings and append their ordered, speaker-tagged segments.

    Output rows: path, who, id, start, end, text, seq (ordered within each file).
    """
    selected = files.select_files(recordings.select("path", "length", "content"), glob)
    pairs = selected.select("path", transcribe("content", spec or RecognizerSpec(), "stereo").alias("transcription"))
    rows = tr.conversation(pairs, keep=("path",), columns=("who", "id", "start", "end", "text"))
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now)


def bronze_stream_to_conversation(stored: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Flatten arriving stored transcripts into ordered segment rows (per stored row)."""
    rows = tr.conversation(stored, keep=("path", "transcribed_at"), columns=("who", "id", "start", "end", "text"))
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now)


def _row_key(cols: list[str]):
    """A hash identifying a whole row: arrays element by element, times to the microsecond, nulls equal to nulls."""
    times = {f.name for f in BRONZE_SCHEMA.fields if isinstance(f.dataType, T.TimestampType)}
    values = [F.unix_micros(c).alias(c) if c in times else F.col(c) for c in cols]
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def bronze_stream_dedup(stored: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct stored row once to the file sink at ``sink``; the first arrival is kept.

    Rows are keyed by a hash of all their columns; the keys already seen live in the query's
    state store (partitioned by key and restored from the checkpoint), so a restart emits no row
    twice and no micro-batch rereads the rows already written. For large state use the RocksDB
    state store provider.
    """
    cols = list(BRONZE_COLUMNS)
    distinct = stored.select(*cols).withColumn("_key", _row_key(cols)).dropDuplicates(["_key"]).drop("_key")
    writer = distinct.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now)


def bronze_stream_upsert(stored: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``target`` holding each path's latest stored row as rows arrive.

    The target is stored in hash buckets of path; each micro-batch rewrites only the buckets
    its rows fall in.
    """

    def merge(batch: DataFrame, _batch_id: int) -> None:
        tables.merge_by_key(batch.select(*BRONZE_COLUMNS), target, "path", corpus.upsert_latest)

    return _start(stored.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now)


def recording_arrivals_daily(recordings: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running files and bytes per UTC day of modification, late files counted in their own day.

    The running totals live in the query's state store (one entry per day), and every
    micro-batch replaces the table at ``target`` with the complete totals.
    """
    # The UTC day, from epoch microseconds, so the session's time zone does not move files.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("modificationTime")) / 86_400_000_000).cast("int"))
    daily = recordings.groupBy(utc_day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        tables.write_table(batch, target)

    writer = daily.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


STREAM_SCHEMAS = {"recordings": AUDIO_FILE_SCHEMA, "transcriptions": BRONZE_SCHEMA}


# Reference SQL (DuckDB dialect) for the final result of recording_arrivals_daily, for tests.
DAILY_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', modificationTime) AS DATE) AS day, count(*) AS files, sum(length) AS bytes
FROM recordings GROUP BY 1
"""
