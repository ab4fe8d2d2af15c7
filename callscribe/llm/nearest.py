"""Approximate nearest neighbours by inner product: cross-polytope hashing with exact reranking.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns a unit vector;
its hash is the signed axis that it then lies nearest to. Each of several tables has a rotation of
its own. A stored vector is filed under its nearest axis in every table. A query looks under its
several nearest axes in every table, and all vectors found there are compared with it exactly.

The more vectors there are, the finer they are filed: a second hash, on the first coordinates of a further
rotation, cuts every file into cells. A query looks into more cells then, but into a smaller share of them.

The largest inner product isn't the nearest direction if lengths differ, so vectors are filed by
length too: one band for each power of two, and a query looks in all bands. The few queries that
find too little near their axes are compared with all vectors, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscribe.session import cut_lineage, ship_package

TABLES = 10
#: Cells of a table that a query looks into if files have one cell; with c cells it is c ** PROBE_GROWTH times as many.
PROBES, PROBE_GROWTH = 12, 0.6
#: A band's files get another cell for so many of its vectors.
BAND_ROWS_PER_CELL = 2048
#: Vectors that are turned at once; so few stay in the processor's cache.
BLOCK_ROWS = 256
#: Vectors, and queries, of one file that one task compares; larger files are dealt out.
CELL_ROWS = 8192


def hadamard(x: np.ndarray) -> np.ndarray:
    """The rows of ``x`` (a power of two long) under the orthonormal Hadamard transform."""
    size, half = x.shape[1], 1
    while half < size:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), size)
        half *= 2
    return x / np.sqrt(size)


def axis_gaps(x: np.ndarray, seed: int, dimensions: int | None = None) -> np.ndarray:
    """How much farther than its nearest signed axis each axis is from each row, after the rotation that ``seed`` names."""
    size = max(2, 1 << (x.shape[1] - 1).bit_length())
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for row in signs:
        x = hadamard(x * row)
    x = x[:, :dimensions]
    near = np.concatenate([x, -x], axis=1)
    return near.max(axis=1, keepdims=True) - near


def nearest_cells(x: np.ndarray, table: int, cells: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Axes and cells (of ``cells`` for each axis) where each row, of unit length, most likely has neighbours."""
    first = axis_gaps(x, table)
    second = axis_gaps(x, TABLES + table, cells // 2) if cells > 1 else np.zeros((len(x), 1))
    if count == 1:
        return first.argmin(axis=1)[:, None], second.argmin(axis=1)[:, None]
    axes = np.argsort(first, axis=1, kind="stable")[:, :count]
    parts = np.argsort(second, axis=1, kind="stable")[:, :count]
    gaps = np.take_along_axis(first, axes, axis=1)[:, :, None] ** 2 + np.take_along_axis(second, parts, axis=1)[:, None] ** 2
    best = np.argsort(gaps.reshape(len(x), -1), axis=1, kind="stable")[:, :count]
    return np.take_along_axis(axes, best // parts.shape[1], axis=1), np.take_along_axis(parts, best % parts.shape[1], axis=1)


def _usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has neither null nor non-finite components."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda c: c != 0), F.lit(False))


def _by_shape(vectors: pa.Array, cells: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Rows of vectors with the same length and number of cells in a file, those vectors at unit length, and that number."""
    shapes = np.stack([vectors.value_lengths().to_numpy(), cells.to_numpy()], axis=1)
    for size, c in np.unique(shapes, axis=0):
        rows = np.flatnonzero((shapes == (size, c)).all(axis=1))
        for some in np.split(rows, range(BLOCK_ROWS, len(rows), BLOCK_ROWS)):
            x = vectors.take(pa.array(some)).flatten().to_numpy().reshape(-1, size).astype(np.float64)
            yield some, x / np.sqrt((x * x).sum(axis=1, keepdims=True)), int(c)


def _own_files():
    """The file of a stored vector in every table as ``table << 32 | axis``, and its cell there."""

    @F.arrow_udf("array<struct<file: long, cells: array<int>>>")
    def files(vectors: pa.Array, cells: pa.Array) -> pa.Array:
        found = np.zeros((2, len(vectors), TABLES), np.int64)
        for rows, x, c in _by_shape(vectors, cells):
            for table in range(TABLES):
                axes, parts = nearest_cells(x, table, c, 1)
                found[:, rows, table] = (table << 32) + axes[:, 0], parts[:, 0]
        each = np.arange(len(vectors) * TABLES + 1, dtype=np.int32)
        own = pa.ListArray.from_arrays(pa.array(each), pa.array(found[1].ravel().astype(np.int32)))
        return pa.ListArray.from_arrays(pa.array(each[::TABLES]), pa.StructArray.from_arrays([pa.array(found[0].ravel()), own], ["file", "cells"]))

    return files


def _probed_files():
    """The files that a query looks into, each with the cells in it."""
    kind = pa.list_(pa.struct([("file", pa.int64()), ("cells", pa.list_(pa.int32()))]))

    @F.arrow_udf("array<struct<file: long, cells: array<int>>>")
    def files(vectors: pa.Array, cells: pa.Array) -> pa.Array:
        out: list = [None] * len(vectors)
        for rows, x, c in _by_shape(vectors, cells):
            count = round(PROBES * c**PROBE_GROWTH)
            for table in range(TABLES):
                for row, axes, parts in zip(rows, *nearest_cells(x, table, c, count), strict=True):
                    own = out[row] = out[row] or []
                    own += [{"file": (table << 32) + int(axis), "cells": parts[axes == axis]} for axis in np.unique(axes)]
        return pa.array(out, kind)

    return files


_FOUND = np.dtype([("query", np.int64), ("vec_id", np.int64), ("score", np.float64)])


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["v"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _best(queries: np.ndarray, query_ids: np.ndarray, stored: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """For each query its ``k`` best of ``stored``, equal scores by the smaller id: query, id and score."""
    rough = queries @ stored.T
    # Copies of one vector must score alike to the last bit, so candidates are scored once more in
    # a fixed order of summation; k spare ones cover copies that rounding has put behind.
    most = min(2 * k, len(ids))
    near = np.argpartition(-rough, most - 1, axis=1)[:, :most] if most < len(ids) else np.tile(np.arange(most), (len(queries), 1))
    score = (stored[near] * queries[:, None]).sum(axis=2)
    order = np.lexsort((ids[near], -score), axis=1)[:, :k]
    found = np.empty(order.size, _FOUND)
    found["query"] = np.repeat(query_ids, order.shape[1])
    found["vec_id"] = ids[np.take_along_axis(near, order, axis=1)].ravel()
    found["score"] = np.take_along_axis(score, order, axis=1).ravel()
    return found


def _compared(filed: DataFrame, probed: DataFrame, k: int) -> DataFrame:
    """The k + 1 best vectors of each file for each query that looks into it, comparing those in the same cells."""
    key = ["band", "file"]
    parts = filed.groupBy(*key).agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts")).join(
        probed.groupBy(*key).agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("query_parts")), key
    )
    parts = cut_lineage(parts)

    # Every file's parts of vectors meet every part of its queries.
    def dealt(rows: DataFrame, row_id: str, own: str, other: str) -> DataFrame:
        rows = rows.join(parts, key).withColumn(own[:-1], F.pmod(F.xxhash64(row_id), own).cast("int"))
        return rows.select(row_id, "v", "cells", *key, own[:-1], F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1]))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty(0, _FOUND)]
        if len(left) and len(right):
            x, y, ids, names = _matrix(left), _matrix(right), left["id"].to_numpy(), right["query"].to_numpy()
            cell = left["cells"].combine_chunks().flatten().to_numpy()
            wanted = right["cells"].combine_chunks()
            owner, wanted = np.repeat(np.arange(len(right)), wanted.value_lengths().to_numpy()), wanted.flatten().to_numpy()
            for c in np.intersect1d(cell, wanted):
                own, asking = np.flatnonzero(cell == c), owner[wanted == c]
                found += [_best(y[some], names[some], x[own], ids[own], k + 1) for some in np.split(asking, range(512, len(asking), 512))]
        rows = np.concatenate(found)
        rows = rows[np.lexsort((rows["vec_id"], -rows["score"], rows["query"]))]
        rows = rows[np.arange(len(rows)) - np.searchsorted(rows["query"], rows["query"]) <= k]
        return pa.table({name: np.ascontiguousarray(rows[name]) for name in _FOUND.names})

    cell_key = [*key, "part", "query_part"]
    return dealt(filed, "id", "parts", "query_parts").groupBy(*cell_key).cogroup(
        dealt(probed, "query", "query_parts", "parts").groupBy(*cell_key)
    ).applyInArrow(compare, "query long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query the ``k`` vectors found with the largest inner product, except its own id.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (in double precision); equal scores
    by the smaller id. Ids are integers. Vectors that are null, zero, or hold null or non-finite
    components, and rows without an id, take no part on either side; neither do vectors of another
    length than the query. Repeated rows count once. Every query gets ``k`` rows if there are as many others.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    norm = F.log2(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c)))

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long").alias("id"), vector.alias("v")).where(F.col("id").isNotNull() & _usable(F.col("v")))

    # Of equal vectors only the k + 1 smallest ids can be in a result, and equal queries find the same.
    copies = Window.partitionBy("v").orderBy("id")
    stored = usable(vectors).withColumn("nth", F.dense_rank().over(copies)).where(F.col("nth") <= k + 1).drop("nth").distinct()
    stored = cut_lineage(stored.withColumn("band", F.struct(F.size("v").alias("size"), F.floor(norm).alias("power"))))
    asked = usable(queries).distinct()
    distinct = cut_lineage(asked.groupBy("v").agg(F.min("id").alias("query")))

    bands = stored.groupBy("band").agg(F.count("*").alias("n"))
    bands = bands.withColumn("cells", F.least(F.lit(2.0) ** F.floor(F.log2(F.greatest(F.lit(1.0), F.col("n") / BAND_ROWS_PER_CELL))), F.col("band.size")).cast("int"))
    by_size = bands.groupBy(F.col("band.size").alias("size")).agg(F.collect_list(F.struct("band", "cells")).alias("bands"), F.sum("n").alias("all"))

    def in_bands(rows: DataFrame) -> DataFrame:
        return rows.withColumn("size", F.size("v")).join(F.broadcast(by_size), "size").select("query", "v", F.explode("bands").alias("b")).select("query", "v", "b.*")

    def best_of(found: DataFrame) -> DataFrame:
        # A vector found in several tables has one dense rank.
        return found.withColumn("r", F.dense_rank().over(Window.partitionBy("query").orderBy(*order))).where(F.col("r") <= k + 1).drop("r").distinct()

    order = [F.desc("score"), F.asc("vec_id")]
    filed = stored.join(F.broadcast(bands), "band").select("id", "v", "band", F.inline(_own_files()("v", "cells")))
    probed = in_bands(distinct).select("query", "v", "band", F.inline(_probed_files()("v", "cells")))
    best = cut_lineage(best_of(_compared(filed, probed, k)))

    counts = best.groupBy("query").agg(F.count("*").alias("found"))
    lacking = distinct.withColumn("size", F.size("v")).join(F.broadcast(by_size.select("size", "all")), "size").join(counts, "query", "left")
    lacking = cut_lineage(lacking.where(F.coalesce("found", F.lit(0)) < F.least(F.lit(k + 1), F.col("all"))).select("query", "v"))
    if not lacking.isEmpty():
        whole = [F.lit(-1).cast("long").alias("file"), F.array(F.lit(0)).alias("cells")]
        everywhere = _compared(stored.select("id", "v", "band", *whole), in_bands(lacking).select("query", "v", "band", *whole), k)
        best = best_of(best.unionByName(everywhere))
    named = asked.join(distinct, "v").select(F.col("id").alias("query_id"), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return best.join(named, "query").where("vec_id <> query_id").select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
