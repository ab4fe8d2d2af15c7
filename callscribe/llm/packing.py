"""Packing: cut each tokenized document into pieces whose lengths are powers of two.

A document of n tokens becomes full pieces of the sequence length, then one piece for each binary
digit of what is left, the longest first. Every piece is a training sequence of its own: batches
are drawn from one bucket of equal lengths, so nothing is padded and no sequence crosses from one
document into another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscribe.llm.text_arrays import WHITE, SliceEncoder, chunks, flat_text, ship_file
from callscribe.session import cut_lineage


#: Larger than elsewhere: a word is looked up once per chunk.
CHUNK_BYTES = 8 << 20

#: What each byte is. Marks end a word; those left out may belong to it, or to a special token like <|endoftext|>.
_OTHER, _WHITE, _LETTER, _MARK = range(4)
_KIND = np.select(
    [WHITE, np.isin(np.arange(256), [*ascii_letters.encode()]), np.isin(np.arange(256), [ord(c) for c in punctuation if c not in "'_<|>[]"])],
    [_WHITE, _LETTER, _MARK], _OTHER,
).astype(np.uint8)
#: Letters that are normalized one by one, whatever stands beside them.
LETTERS = "".join(c for c in map(chr, range(0x130)) if c.isalpha())


@lru_cache(2)
def _encoder(name: str) -> tuple[SliceEncoder, bool]:
    """Encodes words; and whether white space has no tokens, so that words can be encoded without it."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    normal, merge = tokenizer.normalizer.normalize_str, tokenizer.model.tokenize

    def whole(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    # A run of letters is one pre-token, so it can go straight to the merges, normalized letter by letter.
    as_text = bytes_to_characters()
    letters = {ord(c): normal(c).encode().decode("latin-1").translate(as_text) for c in LETTERS}
    straight = whole([LETTERS]) == [[t.id for t in merge(LETTERS.translate(letters))]]

    def encode(words: list[bytes]) -> list[list[int]]:
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = [straight and t.isalpha() and (t.isascii() or max(t) <= LETTERS[-1]) for t in texts]
        # Words that differ only in case are merged once.
        normalized = "\n".join(compress(texts, plain)).translate(letters).split("\n")
        merged = {w: [t.id for t in merge(w)] for w in set(normalized)}
        rest = iter(whole([t for t, p in zip(texts, plain, strict=True) if not p]))
        straight_ids = map(merged.__getitem__, normalized)
        return [next(straight_ids if p else rest) for p in plain]

    return SliceEncoder(encode, remembered=1 << 20), whole([" \t\n\v\f\r"]) == [[]]


def bytes_to_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary of byte-level tokenizers."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin, each with the white space after it, and where a punctuation mark ends a word.

    Tokens span neither, so what lies between two cuts is encoded alone.
    """
    kind = _KIND[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = (kind[:-1] == _WHITE) & (kind[1:] != _WHITE) | (kind[:-1] == _LETTER) & (kind[1:] == _MARK)
    begins[offsets] = True
    return np.flatnonzero(begins)


def without_white(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text without white space, and where the cuts are then."""
    dark = ~WHITE[data]
    moved = np.zeros(len(cuts), np.int64)
    moved[1:] = np.cumsum(dark, dtype=np.uint32)[cuts[1:] - 1]
    return data[dark], moved


def binary_lengths(tokens: int, sequence_tokens: int) -> list[int]:
    """Full sequences, then the powers of two that sum to the rest, longest first."""
    full, rest = divmod(tokens, sequence_tokens)
    return [sequence_tokens] * full + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, sequence_tokens: int = 4096, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: which tokens of which document, and the sequence that holds them.

    ``tokenizer_file`` is a tokenizer whose tokens never span white space, nor a letter and the
    punctuation mark after it. ``end_id`` closes each document; a null or empty text is that id
    alone. ``sequence_tokens`` must be a power of two.
    Rows that repeat are packed as often as they come; a null id stays null. Sequences are numbered
    from 0 by length, longest first, without gaps. Columns: the id, ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (always 0), and ``ids`` if ``with_ids``.
    """
    if sequence_tokens < 1 or sequence_tokens & (sequence_tokens - 1):
        raise ValueError(f"sequence_tokens must be a power of two, not {sequence_tokens}")
    spark = docs.sparkSession
    shipped = ship_file(spark, tokenizer_file)
    names = ["start", "length", "ids_crc32", "doc_tokens", "_part", "_nth"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder, drops_white), part = _encoder(shipped), TaskContext.get().partitionId()
        seen: dict[int, int] = {}  # pieces of each length so far in this task
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1), CHUNK_BYTES):
                data, offsets = flat_text(texts)
                cuts = word_cuts(data, offsets)
                ids, before = encoder(*(without_white(data, cuts) if drops_white else (data, cuts)))
                bounds = before[np.searchsorted(cuts, offsets)]
                rows, out, tokens = [], [], []
                for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    own, start = np.append(ids[a:b], end_id).astype("<u4"), 0
                    for length in binary_lengths(len(own), sequence_tokens):
                        piece = own[start : start + length]
                        nth = seen[length] = seen.get(length, -1) + 1
                        rows.append(done + k)
                        out.append((start, length, zlib.crc32(piece), len(own), part, nth))
                        if with_ids:
                            tokens.append(piece)
                        start += length
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, np.array(out, np.int64).reshape(-1, len(names)).T)]
                extra = [pa.array(tokens, pa.list_(pa.int32()))] if with_ids else []
                yield pa.RecordBatch.from_arrays(columns + extra, names=["_id", *names, *["ids"] * with_ids])
                done += len(texts)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"_id {kind}, " + ", ".join(f"{n} long" for n in names) + ", ids array<int>" * with_ids
    cut = cut_lineage(docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string")).mapInArrow(pieces, schema))

    # Sequences are numbered from small counts: how many pieces of each length each task made.
    counts = cut.groupBy("length", "_part").agg(F.count("*").alias("n"))
    of_length = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    first = cut.groupBy("length").agg(F.count("*").alias("n")).select("length", F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("_longer"))
    before = counts.withColumn("_before", F.coalesce(F.sum("n").over(of_length), F.lit(0))).join(F.broadcast(first), "length")
    sequence = F.col("_longer") + F.col("_before") + F.col("_nth")
    return cut.join(before, ["length", "_part"]).select(
        F.col("_id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens",
        sequence.alias("sequence_id"), F.lit(0).cast("long").alias("offset"), *["ids"] * with_ids,
    )
