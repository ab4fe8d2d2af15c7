"""Token counts of texts under a SentencePiece model, without making the ids of any text.

Tokens of the model never run from a letter into a following space, so a text falls apart into
pre-tokens (spaces and the word after them) that are encoded independently. Each distinct
pre-token is counted once; a text's tokens are the sum over its pre-tokens.

Pre-tokens that a sample of the texts has often carry most of all occurrences. Their counts go to
every task as one small table, which also keeps words like "the" from becoming hot join keys. The
rest, far more numerous but rare, are joined with their counts. The sample decides which way a
pre-token takes, never what it counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscribe.llm.text_arrays import by_chunk, distinct_slices, flat_text, ship_file
from callscribe.session import cut_lineage

_SPACE = 0x20


@lru_cache(2)
def _counter(name: str):
    """Counts the tokens of pre-tokens: bytes that begin with a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))
    if any("▁" in model.id_to_piece(k).lstrip("▁") for k in range(model.get_piece_size())):
        raise ValueError(f"{name} has tokens that span words, so its counts don't add up over words")

    def count(words: list[bytes]) -> list[int]:
        # The model puts a space before what it encodes, so the first one is left out here.
        texts = [w[1:].decode("utf-8", "replace") for w in words]
        return [max(1, len(ids)) for ids in model.encode(texts, num_threads=1)] if texts else []

    return count


def pre_token_cuts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with the model's leading space, where pre-tokens begin in them, and whose they are."""
    data, offsets = flat_text(texts)
    filled = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[filled], _SPACE)
    starts = offsets[filled] + np.arange(len(filled))
    # The model's own sign for a space (U+2581, three bytes) counts as one.
    marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)) if len(data) > 2 else []
    if len(marks):
        data[marks] = _SPACE
        keep = np.ones(len(data), bool)
        keep[np.add.outer(marks, (1, 2)).ravel()] = False
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        data = data[keep]
    begins = np.zeros(len(data) + 1, bool)
    space = data == _SPACE
    begins[1:-1] = space[1:] & ~space[:-1]
    begins[starts] = True
    begins[len(data)] = True
    cuts = np.flatnonzero(begins)
    return data, cuts, filled[np.searchsorted(starts, cuts[:-1], side="right") - 1]


def count_tokens(
    docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text",
    common: int = 1 << 18, sample_share: float = 0.05,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``, both 0 for a null or empty text.

    No begin or end tokens are counted, and control tokens written out in a text are plain text.
    ``common`` bounds the table of frequent pre-tokens, found in ``sample_share`` of the texts.
    Repeated rows and null ids each keep a row of their own.
    """
    spark = docs.sparkSession
    shipped = ship_file(spark, model_file)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_column).alias("_id"), text.alias("_text"))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, cuts, _ = pre_token_cuts(batch.column(0))
            numbers, words = distinct_slices(data, cuts) if len(cuts) > 1 else (np.zeros(0, int), pa.array([], pa.binary()))
            yield pa.RecordBatch.from_arrays([words.cast(pa.binary()), pa.array(np.bincount(numbers, minlength=len(words)))], names=["word", "times"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_counter(shipped)(batch.column(0).to_pylist()), pa.int32())], names=["word", "tokens"])

    sample = docs.where(F.abs(F.xxhash64("_text")) % 10_000 < int(sample_share * 10_000))
    counts = sample.select("_text").mapInArrow(distinct, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))
    # Frequencies are taken in steps, highest first, as long as all words of a step fit in.
    counts = cut_lineage(counts.where("times > 1 and length(word) <= 64").withColumn("step", F.floor(F.log2("times") * 16)))
    least, left = 1 << 20, common
    for r in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
        left -= r["count"]
        if left < 0:
            break
        least = r.step
    often = counts.where(F.col("step") >= least).select("word").mapInArrow(counted, "word binary, tokens int").toArrow()
    table = spark.sparkContext.broadcast(dict(zip(often["word"].to_pylist(), often["tokens"].to_pylist(), strict=True)))

    result = pa.struct([("known", pa.int64()), ("rare", pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int32())])))])

    @F.arrow_udf("known long, rare array<struct<word: binary, times: int>>")
    def split(texts: pa.Array) -> pa.Array:
        known = table.value

        def part(some: pa.Array) -> pa.Array:
            data, cuts, owner = pre_token_cuts(some)
            if len(cuts) < 2:
                return pa.array([{"known": 0, "rare": []}] * len(some), result)
            numbers, words = distinct_slices(data, cuts)
            tokens = np.fromiter((known.get(w, 0) for w in words.to_pylist()), np.int64, len(words))
            each = tokens[numbers]
            sums = np.bincount(owner, weights=each, minlength=len(some)).astype(np.int64)
            rare = each == 0
            pairs, times = np.unique(owner[rare] * len(words) + numbers[rare], return_counts=True)
            owners, which = np.divmod(pairs, len(words))
            bounds = np.searchsorted(owners, np.arange(len(some) + 1)).astype(np.int32)
            rows = pa.StructArray.from_arrays([words.take(pa.array(which)).cast(pa.binary()), pa.array(times, pa.int32())], ["word", "times"])
            return pa.StructArray.from_arrays([pa.array(sums), pa.ListArray.from_arrays(bounds, rows)], ["known", "rare"])

        return by_chunk(texts, result, part)

    # A text's first row carries its id, size and the sum over common pre-tokens; each further row
    # has the text's number and a rare pre-token, so that little is moved.
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct("_id", F.octet_length("_text").cast("long").alias("n_bytes")).alias("doc"), split("_text").alias("s")
    )
    first = F.coalesce("at", F.lit(0)) == 0
    parts = numbered.select("row", "doc", "s.known", F.posexplode_outer("s.rare").alias("at", "r")).select(
        "row", F.when(first, F.col("doc")).alias("doc"), F.when(first, F.col("known")).otherwise(0).alias("known"),
        # A text without rare pre-tokens gets a key that matches none: they begin with a space.
        F.coalesce("r.word", F.col("row").cast("string").cast("binary")).alias("word"), F.col("r.times").alias("times"),
    )
    rare = parts.where("times is not null").select("word").distinct().mapInArrow(counted, "word binary, tokens int")
    tokens = F.col("known") + F.coalesce(F.col("times") * F.col("tokens"), F.lit(0))
    sums = parts.join(rare, "word", "left").groupBy("row").agg(F.first("doc", ignorenulls=True).alias("doc"), F.sum(tokens).alias("n_tokens"))
    return sums.select(F.col("doc._id").alias(id_column), "doc.n_bytes", "n_tokens")
