"""How loud each side of the calls comes through, from small summaries that can be added up.

A recording is read once. Each whole second of a side has a level, and the store keeps, per day and side,
how many seconds had each level in steps of 0.01 dB: at most some 10,000 rows, however many calls a day
has. Days, months or any other span are sums of such rows, so merging them loses nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscribe.functions import wav
from callscribe.operators import corpus
from callscribe.session import ship_package
from callscribe.sources import tables

LEAST_DB = -100.0
STEPS_PER_DB = 100


def second_levels(samples: np.ndarray, rate: int) -> np.ndarray:
    """Level of each whole second in hundredths of a decibel below full scale; a shorter rest is dropped."""
    seconds = samples[: samples.size // rate * rate].reshape(-1, rate)
    rms = np.sqrt(np.mean(np.square(np.nan_to_num(seconds, posinf=1.0, neginf=-1.0)), axis=1))
    return np.round(20 * np.log10(np.maximum(rms, 10 ** (LEAST_DB / 20))) * STEPS_PER_DB).astype(np.int32)


def _level_batches(batches):
    for batch in batches:
        for day, content in zip(batch["day"], batch["content"]):
            info = wav.parse_header(bytes(content)) if content is not None else "null content"
            if isinstance(info, str):
                continue
            samples = wav.samples_full_scale(bytes(content), info)
            for who in ("left", "right"):
                found, seconds = np.unique(
                    second_levels(samples[:, wav.channel_index(info, who)], info.sample_rate), return_counts=True
                )
                yield pd.DataFrame({"day": day, "who": who, "level": found, "seconds": seconds})


def add_recordings(recordings: DataFrame, store: str) -> int:
    """Add recordings that ``store`` doesn't cover yet to their days' summaries; returns how many.

    Summaries and the list of recordings they cover become visible in one commit, so a run that fails
    counts nothing and can be repeated. A file that was written anew counts as another recording.
    One writer at a time may add to a store.
    """
    spark = recordings.sparkSession
    version = F.struct(*corpus.VERSION_KEY)
    todo = recordings.withColumn("recording", version)
    if tables.table_exists(spark, store):
        covered = tables.read_table(spark, store).where("recording IS NOT NULL").select(F.col("recording").alias("covered"))
        todo = todo.join(covered, F.col("recording").eqNullSafe(F.col("covered")), "left_anti")
    new = todo.select("recording").count()
    if new or not tables.table_exists(spark, store):
        ship_package(spark)
        counts = (
            todo.select(F.to_date("modificationTime").alias("day"), "content")
            .mapInPandas(_level_batches, "day date, who string, level int, seconds bigint")
            .groupBy("day", "who", "level")
            .agg(F.sum("seconds").alias("seconds"))
        )
        tables.append_table(counts.unionByName(todo.select("recording"), allowMissingColumns=True), store)
    return new


def profiles(spark: SparkSession, store: str, quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Level quantiles per day and per month of each side, from the stored summaries alone.

    A quantile is the level of the second with rank ``q`` times the number of seconds, rounded up.
    """
    days = tables.read_table(spark, store).where("recording IS NULL")
    spans = F.inline(F.array(
        F.struct(F.lit("day").alias("span"), F.col("day").alias("first_day")),
        F.struct(F.lit("month").alias("span"), F.trunc("day", "month").alias("first_day")),
    ))
    group = ["span", "first_day", "who"]
    counts = days.select(spans, "who", "level", "seconds").groupBy(*group, "level").agg(F.sum("seconds").alias("n"))
    # At most one row per step of 0.01 dB in each window.
    side = Window.partitionBy(*group)
    ranked = counts.withColumn("upto", F.sum("n").over(side.orderBy("level"))).withColumn("seconds", F.sum("n").over(side))
    q = F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("q")
    reached = ranked.select("*", q).where(F.col("upto") >= F.col("q") * F.col("seconds"))
    return reached.groupBy(*group, "q").agg(
        F.first("seconds").alias("seconds"), (F.min("level") / STEPS_PER_DB).alias("level_db")
    )
