"""Joins that stay even when one key holds a large share of all rows, and keeping one row per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A group with more than this share of all rows is joined by broadcast; there are fewer than 1,000.
LARGE_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group. ``groups`` has one row per ``key`` and its rows in ``size``.

    Groups above ``LARGE_SHARE`` of all rows can't be more than its inverse, so they are broadcast
    and their rows stay where they are. All others are joined by shuffling on the key.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) > F.lit(total * LARGE_SHARE)
    large = F.broadcast(groups.where(is_large))
    shuffled = rows.join(large.select(*key), key, "left_anti").join(groups.where(~is_large), key)
    return rows.join(large, key).unionByName(shuffled)


def keep_listed(docs: DataFrame, kept: DataFrame, id_column: str, computed: str) -> DataFrame:
    """The rows of ``docs`` whose id and ``computed`` column are in ``kept``, one for each pair.

    Null ids count as equal. Where several rows agree in both, any one of them stays. The result has
    all columns of ``docs`` but ``computed``.
    """
    keys = [id_column, computed]
    wanted = kept.select(*(F.col(k).alias(f"{k}__kept") for k in keys)).distinct()
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"{k}__kept"))
    found = docs.join(wanted, same, "left_semi")
    first = Window.partitionBy(*keys).orderBy(F.lit(0))
    return found.withColumn("__nth", F.row_number().over(first)).where("__nth = 1").drop("__nth", computed)
