"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a small codebook.

The codebooks are learned in rounds: assign every part to its nearest entry, then move each entry to
the mean of its parts. Most parts keep their entry from round to round, and adaptive distance bounds
(Drake and Hamerly) show it without measuring again. With every part are stored its entry, the ``b``
next closest ones with a lower bound on the distance to each, in order, and one outer bound for all
others. When entries move, bounds give way by as much. Only where the own entry might no longer be
the closest are distances measured, to no more entries than the bounds leave in question. ``b`` shrinks
to what nearly all parts needed in the round before.

Bounds are rounded outwards and kept in 16 bits. Whatever they can't decide is decided by whole
numbers: components are integers, and so are squared distances, so that ties and results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscribe.llm.skew import join_groups
from callscribe.session import cut_lineage, scratch_dir, ship_package

SCALE = 4096
#: Listed entries besides the own one in the first round, as a share of the codebook.
LISTED_SHARE = 4
#: ``b`` is chosen so that all but this share of parts would have been decided by it.
UNDECIDED_SHARE = 0.01
#: Vectors that are worked on at once.
BLOCK_ROWS = 4096

_STATE = ["id", "label", "v", "near", "bounds", "sums"]


def lower_code(x: np.ndarray) -> np.ndarray:
    """Non-negative numbers in 16 bits, rounded down: the first half of a 32-bit float."""
    down = np.nextafter(np.maximum(x, 0).astype(np.float32), np.float32(0))
    return (down.view(np.uint32) >> 16).astype(np.uint16)


def upper_code(x: np.ndarray) -> np.ndarray:
    """Non-negative numbers in 16 bits, rounded up."""
    return lower_code(x) + np.uint16(2)


def decoded(codes: np.ndarray) -> np.ndarray:
    return (codes.astype(np.uint32) << 16).view(np.float32).astype(np.float64)


def squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances, in whole numbers, of parts [n, w] to entries [n, m, w]."""
    apart = x[:, None] - entries
    return (apart * apart).sum(axis=2)


class Bounds:
    """For parts [n, positions]: entries ``near`` (the own first), the ``upper`` bound of the own one's distance, and
    ``lower`` bounds of the others' in the same order; the last one holds for all that aren't listed."""

    def __init__(self, near: np.ndarray, upper: np.ndarray, lower: np.ndarray):
        self.near, self.upper, self.lower = near, upper, lower

    @classmethod
    def measured(cls, x: np.ndarray, position: np.ndarray, books: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``near``, ``upper`` and ``lower`` of parts [n, w] from their distances to all entries."""
        apart = squared(x, books[position])
        order = np.argsort(apart, axis=1, kind="stable")  # of equal distances the lower index
        far = np.sqrt(np.take_along_axis(apart, order, axis=1).astype(np.float64))
        far = np.concatenate([far, np.full((len(x), 1), np.inf)], axis=1)
        return order[:, : b + 1], far[:, 0], far[:, 1 : b + 2]

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of ``near`` and of all bounds, a row for each vector."""
        bounds = np.concatenate([upper_code(self.upper)[..., None], lower_code(self.lower)], axis=2)
        n = len(self.near)
        return self.near.astype(np.uint8).reshape(n, -1), bounds.reshape(n, -1).view(np.uint8)

    @classmethod
    def unpacked(cls, near: np.ndarray, bounds: np.ndarray, positions: int) -> Bounds:
        near = near.reshape(len(near), positions, -1).astype(np.int64)
        bounds = decoded(bounds.view(np.uint16)).reshape(len(near), positions, -1)
        return cls(near, bounds[..., 0], bounds[..., 1:])

    def listing(self, b: int) -> Bounds:
        """With only ``b`` listed entries; the others fall under the outer bound."""
        outer = self.lower[..., b:].min(axis=2, keepdims=True)
        return Bounds(self.near[..., : b + 1], self.upper, np.concatenate([self.lower[..., :b], outer], axis=2))

    def moved(self, before: np.ndarray, after: np.ndarray) -> None:
        """Let the bounds give way to entries [positions, k, w] that have moved."""
        way = np.sqrt(((after - before).astype(np.float64) ** 2).sum(axis=2)) * (1 + 1e-12)
        own = np.take_along_axis(way[None], self.near, axis=2)
        self.upper = self.upper + own[..., 0]
        self.lower[..., :-1] -= own[..., 1:]
        self.lower[..., -1] -= way.max(axis=1)

    def settle(self, x: np.ndarray, books: np.ndarray) -> np.ndarray:
        """Assign every part of ``x`` [n, positions, w] to its nearest entry; how many parts needed how many listed entries."""
        b = self.near.shape[2] - 1
        least = np.minimum.accumulate(self.lower[..., ::-1], axis=2)[..., ::-1]  # of this and all later bounds
        row, position = np.nonzero(self.upper >= least[..., 0])
        used = np.zeros(b + 2, np.int64)
        used[0] = self.upper.size - len(row)
        parts, near, least = x[row, position], self.near[row, position], least[row, position]
        own = np.sqrt(squared(parts, books[position, near[:, 0]][:, None])[:, 0].astype(np.float64)) * (1 + 1e-12)
        self.upper[row, position] = own
        depth = (own[:, None] >= least).sum(axis=1)
        used += np.bincount(depth, minlength=b + 2)

        some = np.flatnonzero((depth > 0) & (depth <= b))
        if len(some):
            r, p, near = row[some], position[some], near[some]
            apart = squared(parts[some], books[p[:, None], near])
            # In question are the own entry and the first ``depth`` listed ones; the rest stay in order behind them.
            asked = np.arange(b + 1) <= depth[some, None]
            by_index = np.argsort(near, axis=1, kind="stable")
            rank = np.where(asked, apart, np.iinfo(np.int64).max)
            order = np.take_along_axis(by_index, np.argsort(np.take_along_axis(rank, by_index, axis=1), axis=1, kind="stable"), axis=1)
            order = np.where(asked, order, np.arange(b + 1))
            bound = np.where(asked, np.sqrt(apart.astype(np.float64)), np.concatenate([self.upper[r, p][:, None], self.lower[r, p][:, :-1]], axis=1))
            bound = np.take_along_axis(bound, order, axis=1)
            self.near[r, p] = np.take_along_axis(near, order, axis=1)
            self.upper[r, p] = bound[:, 0]
            self.lower[r, p, :-1] = bound[:, 1:]

        every = np.flatnonzero(depth > b)
        for k in (every[a : a + BLOCK_ROWS * 8] for a in range(0, len(every), BLOCK_ROWS * 8)):
            r, p = row[k], position[k]
            self.near[r, p], self.upper[r, p], self.lower[r, p] = Bounds.measured(parts[k], p, books, b)
        return used


def settled(
    batches: Iterator[pa.RecordBatch], books: np.ndarray, before: np.ndarray | None, b: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Bounds, np.ndarray]]:
    """Blocks of a task's vectors, their parts [n, positions, w], the parts' new entries with bounds, and the depths needed."""
    positions, k, width = books.shape
    for batch in batches:
        for block in (batch.slice(a, BLOCK_ROWS) for a in range(0, len(batch), BLOCK_ROWS)):
            n, used = len(block), np.zeros(k + 2, np.int64)
            x = block.column(2).flatten().to_numpy().astype(np.int64).reshape(n, positions, width)
            if before is None:
                found = Bounds.measured(x.reshape(-1, width), np.tile(np.arange(positions), n), books, b)
                bounds = Bounds(*(f.reshape(n, positions, *f.shape[1:]) for f in found))
            else:
                held = (np.frombuffer(b"".join(block.column(c).to_pylist()), np.uint8).reshape(n, -1) for c in (3, 4))
                bounds = Bounds.unpacked(*held, positions).listing(b)
                bounds.moved(before, books)
                depths = bounds.settle(x, books)
                used[: len(depths)] = depths
            yield block, x, bounds, used


def learning_round(books: np.ndarray, before: np.ndarray | None, b: int):
    """Assigns a task's vectors. A last row has what new entries and the next ``b`` are made from: sums, counts, depths needed."""
    positions, k, width = books.shape

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, depths = np.zeros((positions, k, width), np.int64), np.zeros((positions, k), np.int64), np.zeros(k + 2, np.int64)
        names = None
        for block, x, bounds, used in settled(batches, books, before, b):
            names = block.schema
            for e in range(k):
                mine = (bounds.near[..., 0] == e).astype(np.int64)
                counts[:, e] += mine.sum(axis=0)
                sums[:, e] += np.einsum("np,npw->pw", mine, x)
            depths += used
            packed = (pa.array([r.tobytes() for r in rows], pa.binary()) for rows in bounds.packed())
            yield pa.RecordBatch.from_arrays([*block.columns[:3], *packed, pa.nulls(len(block), pa.list_(pa.int64()))], names=_STATE)
        if names is not None:
            total = np.concatenate([sums.ravel(), counts.ravel(), depths])
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, f.type) for f in list(names)[:5]), pa.array([total], pa.list_(pa.int64()))], names=_STATE)

    return learn


def coding_round(books: np.ndarray, before: np.ndarray | None, b: int):
    """Assigns a task's vectors for good: their codes and exact errors."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, x, bounds, _ in settled(batches, books, before, b):
            own = bounds.near[..., 0]
            apart = x - books[np.arange(len(books)), own]
            codes = pa.array([row.tobytes().hex() for row in own.astype(np.uint8)], pa.string())
            yield pa.RecordBatch.from_arrays([*block.columns[:2], codes, pa.array((apart * apart).sum(axis=(1, 2)))], names=["id", "label", "code", "error"])

    return code


def whole_components(vector: Column, size: int) -> Column:
    """floor(4096 x) of every component, held to what keeps a squared distance of ``size`` components within 64 bits."""
    most = F.lit(float(int((2.0**62 / size) ** 0.5 / 2 / SCALE)))
    return F.transform(vector, lambda c: F.floor(F.least(F.greatest(c, -most), most) * SCALE).cast("int"))


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def code_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """Codes of all vectors under codebooks learned from all of them.

    Columns: the id, ``code`` (each part's entry in two hexadecimal digits), ``error`` (squared distance
    between the vector and what its code stands for, in whole units of 1/4096), ``label_error`` (summed
    over all vectors of the label, nulls together) and ``codebooks_sha256`` (of all entries' components).

    Codebooks start as the parts of the ``entries`` (256 at most) smallest ids; fewer vectors give fewer
    entries. An entry that no part is nearest to stays as it is. Of equally near entries the first is taken.

    Left out are vectors that are null, empty, hold null or non-finite components, can't be cut into
    ``parts`` equal parts, or have another length than the smallest id's. Huge components (beyond 32,768
    where there are 64) count as that limit. Repeated rows count each time; null ids come last. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col(vector_column).cast("array<double>")
    bad = F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("v")).where(
        (F.size("v") > 0) & (F.size("v") % parts == 0) & ~bad
    )
    in_order = [F.asc_nulls_last("id"), F.asc("v")]
    first = usable.orderBy(*in_order).first()
    size = len(first.v) if first else parts
    whole = usable.where(F.size("v") == size).withColumn("v", whole_components(F.col("v"), size))
    start = [r.v for r in whole.orderBy(*in_order).limit(entries).collect()]
    k, width = len(start), size // parts
    books = np.array(start, np.int64).reshape(k, parts, width).transpose(1, 0, 2)

    kinds = [f"{c} {whole.schema[c].dataType.simpleString()}" for c in ("id", "label")]
    held = ", ".join([*kinds, "v array<int>, near binary, bounds binary, sums array<long>"])
    state = whole.select("id", "label", "v", *(F.lit(None).cast("binary").alias(n) for n in ("near", "bounds")), F.lit(None).cast("array<long>").alias("sums"))
    before, b, folder = None, max(0, min(k - 1, -(-k // LISTED_SHARE))), scratch_dir(spark, "vector-codes")
    for turn in range(rounds if k else 0):
        state.mapInArrow(learning_round(books, before, b), held).write.parquet(f"{folder}/round-{turn}")
        if turn:
            _delete(spark, f"{folder}/round-{turn - 1}")
        written = spark.read.parquet(f"{folder}/round-{turn}")
        sums = written.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("n"))
        total = [int(r.n) for r in sums.orderBy("pos").collect()]
        counts, depths = total[books.size : books.size + parts * k], np.array(total[books.size + parts * k :], np.float64)
        new = [total[i] // counts[i // width] if counts[i // width] else int(books.flat[i]) for i in range(books.size)]
        before, books = books, np.array(new, np.int64).reshape(books.shape)
        if turn:
            b = min(b, max(1, int(np.searchsorted(np.cumsum(depths) / depths.sum(), 1 - UNDECIDED_SHARE))))
        state = written.where("sums is null")

    coded = cut_lineage(state.mapInArrow(coding_round(books, before, b), ", ".join([*kinds, "code string, error long"])).withColumn("key", F.struct("label")))
    of_label = coded.groupBy("key").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_groups(coded, of_label, ["key"], "rows").select(
        F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
