"""Joining calls that a recorder delivers in parts, as the parts stream in.

Spark deals parts out by call and keeps, for each unfinished call, the parts that have come in a
state store. Every part is stored once under its number; a new part doesn't touch those already
there, so a long call costs no more per part than a short one. A call is given out once:

* when its last part is known and all parts before it are there, or
* when no part has come for ``wait``, by the parts' own times.

What remains of a finished call is a note that it is done, so that a part delivered twice doesn't
start it anew. The note goes when the wait is over. State and sink are restored from the
checkpoint, so a stopped stream goes on where it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from callscribe.functions import wav
from callscribe.session import ship_package

#: A part: its call, its number from 1, when it was delivered, whether it is the last one, and a WAV file.
PART_SCHEMA = "path string, part int, time timestamp, last boolean, content binary"
CALL_SCHEMA = "path string, parts int, complete boolean, sample_rate int, channels int, frames bigint, content binary"

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def joined(path: str, parts: list[bytes], complete: bool) -> pd.DataFrame:
    """The call made of ``parts`` (WAV files of one coding, in order) as a row of the result."""
    infos = [wav.parse_header(p) for p in parts]
    raw = b"".join(p[i.data_offset : i.data_offset + i.frames * i.frame_bytes] for p, i in zip(parts, infos, strict=True))
    first = infos[0]
    row = (path, len(parts), complete, first.sample_rate, first.channels, len(raw) // first.frame_bytes, wav.encode_same_coding(first, raw))
    return pd.DataFrame([row], columns=["path", "parts", "complete", "sample_rate", "channels", "frames", "content"])


class CallJoiner(StatefulProcessor):
    """Collects the parts of one call at a time."""

    def __init__(self, wait_ms: int):
        self.wait_ms = wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.parts = handle.getMapState("parts", "part int", "content binary")
        # How many parts are there, the last one's number (0 if unknown), the latest delivery, and whether the call was given out.
        self.call = handle.getValueState("call", "parts int, last int, latest long, done boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        count, last, latest, done = self.call.get() if self.call.exists() else (0, 0, 0, False)
        before = latest
        for batch in rows:
            for part, time, is_last, content in zip(batch["part"], batch["time"], batch["last"], batch["content"], strict=True):
                if pd.isna(part) or pd.isna(time) or content is None:
                    continue
                latest = max(latest, int(time.timestamp() * 1000))
                if done:
                    continue
                if is_last:
                    last = int(part)
                if not self.parts.containsKey((int(part),)):
                    self.parts.updateValue((int(part),), (bytes(content),))
                    count += 1
        if not latest:
            return
        if latest != before:
            if before:
                self.handle.deleteTimer(before + self.wait_ms)
            self.handle.registerTimer(latest + self.wait_ms)
        if not done and last and count == last:
            yield self.given_out(key, True)
            done = True
        self.call.update((count, last, latest, done))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.call.exists():
            if not self.call.get()[3]:
                yield self.given_out(key, False)
            self.call.clear()

    def given_out(self, key, complete: bool) -> pd.DataFrame:
        parts = [content[0] for _, content in sorted(self.parts.iterator())]
        self.parts.clear()
        return joined(key[0], [bytes(p) for p in parts], complete)

    def close(self) -> None:
        pass


def join_calls(parts: DataFrame, wait: str = "1 hour", lateness: str | None = None) -> DataFrame:
    """A stream of whole calls (``CALL_SCHEMA``) from a stream of parts (``PART_SCHEMA``).

    ``lateness`` is how far a part's time may lie behind the newest one that has come, ``wait`` by
    default; later parts are lost. Parts without a call, number, time or content are passed over.
    """
    spark = parts.sparkSession
    ship_package(spark)
    wait_ms = int(spark.sql(f"SELECT CAST(INTERVAL {wait} AS INTERVAL DAY TO SECOND) AS w").first().w.total_seconds() * 1000)
    # Rows to be passed over go through all the same: a filter would run first and keep an end row's time from counting.
    return parts.withWatermark("time", lateness or wait).groupBy("path").transformWithStateInPandas(
        CallJoiner(wait_ms), outputStructType=CALL_SCHEMA, outputMode="Append", timeMode="EventTime"
    )


def end_of_parts(spark: SparkSession, after: str = "2200-01-01") -> DataFrame:
    """A row that ends a stream of parts: delivered with them, it gives out all calls that still wait."""
    return spark.createDataFrame([(None, None, None, None)], "path string, part int, last boolean, content binary").select(
        "path", "part", F.lit(after).cast("timestamp").alias("time"), "last", "content"
    )


def calls_from_parts(parts: DataFrame, sink: str, checkpoint: str, wait: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Append whole calls to Parquet files at ``sink`` as their parts arrive."""
    spark = parts.sparkSession
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)  # a query keeps the settings it was started with
    try:
        writer = join_calls(parts, wait).writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.outputMode("append").start()
    finally:
        spark.conf.set(_STORE, before)
