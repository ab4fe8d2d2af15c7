"""A column of texts as flat NumPy arrays: one byte buffer per batch and the place of each text in it.

The operators of this package work on whole batches of texts at once. They cut the shared buffer
into slices (words, pre-tokens), hash or number the slices with array operations, and fold the
slices' values back into one value per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from callscribe.session import ship_package

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 2 << 20

#: The ASCII white space that separates words: space, and \t \n \v \f \r.
WHITE = np.isin(np.arange(256), (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D))

_ODD_BASE = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD_BASE), -1, 1 << 64))


def ship_file(spark: SparkSession, path: str) -> str:
    """Send this package and the file ``path`` to the workers; ``SparkFiles.get`` finds it by the name returned."""
    ship_package(spark)
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def chunks(texts: pa.Array, most_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about ``most_bytes`` at most, so that scratch arrays stay small."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def by_chunk(texts: pa.Array, result: pa.DataType, function: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``function`` applied to bounded slices of ``texts``, joined into one array of type ``result``."""
    return pa.concat_arrays([pa.array([], result), *(function(part).cast(result) for part in chunks(texts))])


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and the offsets where they start and end. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``data[start:end]``, from differences of one running polynomial."""
    powers = np.full(len(data) + 1, _ODD_BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    inverse = np.full(len(data) + 1, _ODD_INVERSE)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=running[1:])
    found = (running[ends] - running[starts]) * inverse[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def distinct_slices(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number the adjoining slices between ``cuts`` by content: each slice's number, and the distinct slices."""
    slices = pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
    ).dictionary_encode()
    return slices.indices.to_numpy(), slices.dictionary


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    at = np.repeat(starts - (ends - lengths), lengths)
    at += np.arange(len(at))
    return values[at]


class SliceEncoder:
    """Token ids of adjoining slices: each distinct slice is encoded once and remembered.

    ``encode`` turns a list of distinct slices into a list of id lists. Slices are kept from batch
    to batch. When there would be more than ``remembered``, only those of the current batch stay.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], remembered: int = 1 << 18):
        self.encode, self.remembered = encode, remembered
        # The ids of all known slices lie in one array. A slice's number tells where its own end there.
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _keep_only(self, at: np.ndarray, slices: list[bytes]) -> None:
        starts, lengths = self.ends[at], self.ends[at + 1] - self.ends[at]
        self.known = dict(zip(slices, range(len(slices)), strict=True))
        self.ids, self.ends = gather(self.ids, starts, lengths), np.concatenate([[0], np.cumsum(lengths)])

    def _learn(self, slices: list[bytes]) -> None:
        encoded = self.encode(slices)
        lengths = np.fromiter(map(len, encoded), np.int64, len(slices))
        self.known.update(zip(slices, range(len(self.known), len(self.known) + len(slices)), strict=True))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, lengths.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def __call__(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order (unsigned 32-bit), and the number of ids before each cut."""
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(cuts), np.int64)
        numbers, distinct = distinct_slices(data, cuts)
        flat, bounds = flat_text(distinct)
        flat = flat.tobytes()
        slices = [flat[a:b] for a, b in pairwise(bounds.tolist())]
        at = np.fromiter(map(self.known.get, slices, repeat(-1)), np.int64, len(slices))
        old, new = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
        if len(self.known) + len(new) > self.remembered:
            self._keep_only(at[old], [slices[k] for k in old.tolist()])
            at[old] = np.arange(len(old))
        if len(new):
            at[new] = np.arange(len(self.known), len(self.known) + len(new))
            self._learn([slices[k] for k in new.tolist()])
        starts = self.ends[at]
        lengths = (self.ends[at + 1] - starts)[numbers]
        return gather(self.ids, starts[numbers], lengths), np.concatenate([[0], np.cumsum(lengths)])
