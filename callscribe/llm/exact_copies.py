"""Exact duplicates by merging runs of digests in a tree.

Each partition first makes a run: its distinct digests, each with the smallest row that has it.
Then partitions exchange runs in rounds. In a round, partitions form small teams, and every member
gets from all others the digests whose next digit is its own place in the team. It merges what
arrives and keeps, per digest, the smallest row. After the last round each digest lies in one
partition, with the smallest row of the whole table. A digest that thousands of rows share shrinks
to one entry per partition at once, and to fewer in every round, so it never fills one task.

A text's digest is its SHA-256. At every level, entries are merged only if the texts' lengths and
a second, unrelated hash agree as well.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscribe.llm.skew import join_groups, keep_listed
from callscribe.session import cut_lineage, ship_package

#: Partitions in a team. The rounds are the logarithm of the number of partitions to this base.
TEAM = 4

_WHITE = b" \t\n\v\f\r"
_DIGEST = ["sha256", "n_bytes", "check"]


def normalized(text: str) -> bytes:
    """The text's UTF-8 bytes with every run of ASCII white space replaced by one space."""
    data = text.encode("utf-8", "surrogatepass")
    words = b" ".join(data.split())
    if not words:
        return b" " if data else b""
    return b" " * (data[0] in _WHITE) + words + b" " * (data[-1] in _WHITE)


def text_digest(text: Column) -> Column:
    """SHA-256, length and a 64-bit check hash of the normalized text. Null counts as empty."""
    kind = pa.struct([("sha256", pa.binary()), ("n_bytes", pa.int64()), ("check", pa.int64())])

    @F.arrow_udf("sha256 binary, n_bytes long, check long")
    def digests(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            data = normalized(t.as_py() or "")
            rows.append((hashlib.sha256(data).digest(), len(data), xxhash.xxh64_intdigest(data)))
        sha, size, check = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(sha, pa.binary()), pa.array(size, pa.int64()), pa.array(np.array(check, np.uint64).view(np.int64))], fields=list(kind))

    return digests(text.cast("string"))


def _merged(runs: DataFrame) -> DataFrame:
    """Entries of equal partition and digest as one: the smallest row and the number of rows."""
    return runs.groupBy("part", *_DIGEST).agg(F.min("least").alias("least"), F.sum("rows").alias("rows"))


def _digit(number: Column, place: int) -> Column:
    return F.pmod(F.floor(number / F.lit(TEAM**place)), F.lit(TEAM))


def merge_runs(runs: DataFrame, partitions: int) -> DataFrame:
    """Merge entries (digest columns, ``least``, ``rows``, and the ``part`` they lie in) of equal digest.

    Partitions are numbered in digits to the base ``TEAM``. In round k, an entry moves to the
    partition that has the k-th digit of its digest in place of its own, and the rest unchanged.
    """
    rounds = max(1, int(np.ceil(np.log(max(partitions, 2)) / np.log(TEAM))))
    places = F.pmod(F.xxhash64(*_DIGEST), F.lit(TEAM**rounds))
    runs = _merged(runs.withColumn("part", F.pmod("part", F.lit(TEAM**rounds)).cast("int")))
    for k in reversed(range(rounds)):
        target = F.col("part") + (_digit(places, k) - _digit(F.col("part"), k)) * F.lit(TEAM**k)
        # The exchange follows the partition number, so merging needs no further shuffle.
        runs = _merged(runs.withColumn("part", target.cast("int")).repartitionById(TEAM**rounds, "part"))
    return runs.drop("part")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if identical after replacing runs of ASCII white space by one space; null counts
    as empty. Of equal texts the row with the smallest id is kept, a null id counting as largest;
    among rows that repeat that id too, exactly one is kept.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("_id"), text_digest(F.col(text_column)).alias("d"))
    rows = cut_lineage(rows.select("_id", "d.*", F.monotonically_increasing_id().alias("_row"), F.spark_partition_id().alias("part")))
    least = F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_row").alias("row"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = cut_lineage(merge_runs(rows.select("part", *_DIGEST, least.alias("least"), F.lit(1).cast("long").alias("rows")), partitions))
    return join_groups(rows.drop("part"), merged, _DIGEST, "rows").select(
        F.col("_id").alias(id_column), F.col("least.id").alias("keep_id"), F.col("rows").alias("group_size"),
        (F.col("_row") == F.col("least.row")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row has: of equal texts, the smallest id stays."""
    kept = duplicate_groups(docs, id_column, text_column).where("kept").select(id_column, F.unhex("text_sha256").alias("__sha256"))
    return keep_listed(docs.withColumn("__sha256", text_digest(F.col(text_column))["sha256"]), kept, id_column, "__sha256")
