"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits, and their groups.

Close fingerprints are found by the pigeonhole principle. The 64 bits are cut into blocks. Where a
pair differs in at most ``most_bits`` bits, at least ``blocks - most_bits`` blocks are equal. So each
distinct fingerprint is filed under every choice of that many blocks, and only fingerprints that
are filed together are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscribe.llm.skew import join_groups, keep_listed
from callscribe.operators.components import connected_components
from callscribe.session import cut_lineage, ship_package

SEED = 42
#: With 7 blocks and up to 4 differing bits, fingerprints are filed by 3 equal blocks, about 27 bits.
BLOCKS = 7
#: About as many fingerprints of one file are compared by one task; larger files are dealt out.
CELL_ROWS = 1 << 17
#: One in so many fingerprints is used to find larger files. It decides who compares, not what.
SIZE_SAMPLE = 64

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACES = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64 bits that are set in over half the hashes of the text's shingles; 0 without words.

    Words are cut at ASCII white space after lower-casing A-Z. A text of fewer words than a shingle
    is one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count, digest = len(words) - size + 1, xxhash.xxh64_intdigest
    spans = zip(starts[:count].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", count)
    by_byte = np.zeros((8, 256), np.int64)
    for part in np.array_split(hashes, count // (1 << 20) + 1):
        by_byte += np.bincount((part.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256)
    majority = (by_byte @ _BITS).ravel() * 2 > count
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add ``name``: the text's fingerprint, its 64 bits held in a (signed) long."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.withColumn(name, fingerprints(F.col(text_column).cast("string")))


def block_masks(blocks: int, most_bits: int) -> list[int]:
    """A mask, as a signed long, for each choice of ``blocks - most_bits`` blocks of the 64 bits."""
    if not most_bits < blocks <= 64:
        raise ValueError(f"{most_bits} differing bits need {most_bits + 1} to 64 blocks, not {blocks}")
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(choice) for choice in combinations(parts, blocks - most_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def connecting_pairs(left: np.ndarray, right: np.ndarray | None, most_bits: int) -> Iterator[tuple[int, int]]:
    """Close pairs that connect all that close pairs connect, among ``left`` or from ``left`` to ``right``.

    Walks from fingerprint to fingerprint. One that has been reached needs no second link, so it
    leaves the list of those still to find: a dense group is used up after a few steps, and there
    are fewer pairs than fingerprints.
    """
    waiting = [left] if right is None else [left, right]
    while len(waiting[0]):
        reached, waiting[0] = [(0, waiting[0][0])], waiting[0][1:]
        while reached:
            side, at = reached.pop()
            other = len(waiting) - 1 - side
            near = np.bitwise_count(waiting[other] ^ at) <= most_bits
            if near.any():
                found = waiting[other][near]
                waiting[other] = waiting[other][~near]
                for x in found:
                    yield int(at), int(x)
                    reached.append((other, x))


def pairs_in_files(files: np.ndarray, sides: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """Connecting pairs within each run of equal ``files``, in two columns.

    Side 0 is compared within itself, side 1 only with side 2.
    """
    bounds = np.flatnonzero(np.concatenate([[True], files[1:] != files[:-1], [True]]))
    sizes = np.diff(bounds)
    two = bounds[:-1][sizes == 2]  # nearly all files that hold more than one
    close = (np.bitwise_count(prints[two] ^ prints[two + 1]) <= most_bits) & ((sides[two] == 0) | (sides[two] != sides[two + 1]))
    pairs = [np.stack([prints[two[close]], prints[two[close] + 1]], axis=1)]
    for a, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2], strict=True):
        file, side = prints[a : a + size], sides[a : a + size]
        found = list(connecting_pairs(file, None, most_bits) if side[0] == 0 else connecting_pairs(file[side == 1], file[side == 2], most_bits))
        if found:
            pairs.append(np.array(found, np.uint64))
    return np.concatenate(pairs)


def fingerprint_links(prints: DataFrame, most_bits: int, blocks: int = BLOCKS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all pairs within ``most_bits`` bits.

    ``prints`` has the distinct fingerprints in column ``fingerprint``.
    """
    masks = block_masks(blocks, most_bits)

    def filed(rows: DataFrame) -> DataFrame:
        keys = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(masks)))
        return rows.select("fingerprint", F.explode(keys).alias("file"))

    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(SIZE_SAMPLE)) == 0)
    size = F.count("*") * SIZE_SAMPLE
    large = cut_lineage(filed(sample).groupBy("file").agg(F.ceil(size / cell_rows).cast("int").alias("parts")).where("parts > 1"))
    rows = filed(prints).withColumn("side", F.lit(0))
    if not large.isEmpty():
        # Part i of a large file meets part j in a file of their own, so no task gets the whole file.
        dealt = rows.join(large, "file").withColumn("part", F.pmod(F.xxhash64("fingerprint", F.lit(1)), "parts").cast("int"))
        dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        cells = dealt.select(
            "fingerprint", F.xxhash64("file", F.least("part", "other"), F.greatest("part", "other")).alias("file"),
            F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2).alias("side"),
        )
        rows = rows.join(large, "file", "left_anti").select("fingerprint", "file", "side").unionByName(cells)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint64)]  # the last file may go on in the next batch
        pieces = [kept]

        def found(columns: list[np.ndarray]) -> pa.RecordBatch:
            pairs = np.ascontiguousarray(pairs_in_files(*columns, most_bits).T).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)]
            pieces.append(new)
            if new[0][0] == new[0][-1] and len(pieces[0][0]) and pieces[0][0][-1] == new[0][0]:
                continue
            whole = [np.concatenate(c) for c in zip(*pieces, strict=True)]
            cut = int(np.searchsorted(whole[0], whole[0][-1]))
            if cut:
                yield found([c[:cut] for c in whole])
            pieces = [[c[cut:] for c in whole]]
        yield found([np.concatenate(c) for c in zip(*pieces, strict=True)])

    ship_package(prints.sparkSession)
    together = rows.select("file", "side", "fingerprint").repartition("file").sortWithinPartitions("file")
    return together.mapInArrow(links, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links of at most ``most_bits``
    differing bits, the row's own included. Texts without words share the fingerprint 0 and are
    linked like any other. A null id counts as larger than all others; repeated rows each stay.
    """
    prints = cut_lineage(with_fingerprint(docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")), shingle_words, "_text").drop("_text"))
    groups = cut_lineage(prints.groupBy("fingerprint").agg(F.min("_id").alias("first"), F.count("*").alias("rows")))
    labels = connected_components(fingerprint_links(groups.select("fingerprint"), most_bits)).withColumnRenamed("node", "fingerprint")
    labelled = cut_lineage(groups.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    components = labelled.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("rows").alias("_all"))
    of_print = cut_lineage(join_groups(labelled, components.withColumn("_prints", F.col("_all")), ["component"], "_prints").select("fingerprint", "rows", "component_id"))
    return join_groups(prints, of_print, ["fingerprint"], "rows").select(F.col("_id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    If several rows of a group have that id, the one with the smallest fingerprint stays.
    """
    found = near_duplicate_groups(docs, shingle_words, most_bits, id_column, text_column)
    firsts = found.where(F.col(id_column).eqNullSafe(F.col("component_id")))
    kept = firsts.groupBy(id_column, "component_id").agg(F.min("fingerprint").alias("__fingerprint"))
    return keep_listed(with_fingerprint(docs, shingle_words, text_column, "__fingerprint"), kept, id_column, "__fingerprint")
