"""Numbering rows within a key when one key may hold a large share of all rows.

A window partitioned by the key would send every row of a hot key to one task. Instead the rows
are range-partitioned on the key *and* the order columns, so a hot key is spread over many
tasks; each task numbers its rows locally, and a small per-(task, key) table of counts gives
each task's offset within the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscribe.session import cut_lineage


def number_within(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    name: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``key`` under ``order``.

    Rows equal in key and every order column get consecutive positions in an arbitrary order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(key).asc_nulls_first(), *order]
    ranged = df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    # Ids are assigned in the sorted order of each partition; materializing them keeps the
    # numbering and the per-task counts consistent even if a task is retried.
    tagged = cut_lineage(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    )
    counts = tagged.groupBy("_part", key).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = tagged.join(offsets, ["_part", key])
    return numbered.withColumn(name, (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast("int")).drop(
        "_part", "_row", "_first", "_n", "_before"
    )
