"""How the sources of a language differ in their words: divergences from stripes folded in the mappers.

Each task folds the whole documents it reads into stripes: for every term of a language, in how many
documents it occurs and how often in each source. Stripes leave a task when they fill its memory, and
at its end. Stripes of one term meet in one place and are merged. A common term thus moves once per
task, not once per document. The merged stripes hold all that a term adds to any divergence, so a last
pass over them sums up pairs of sources and finds the terms that mark a source.

Shares are whole billionths and all arithmetic is exact, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscribe.llm.text_arrays import chunks, distinct_slices, flat_text
from callscribe.session import cut_lineage, ship_package

#: Stripes that a task holds before it sends them on.
HELD_STRIPES = 200_000
#: Counts (terms by sources) that are compared at once.
BLOCK_COUNTS = 1 << 20

_STRIPES = "lang string, term binary, docs long, sources array<string>, counts array<long>"
_STRIPE_TYPE = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("docs", pa.int64()), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWERED = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of a term: A-Z, a-z, and all bytes of characters beyond ASCII.
_IN_TERM = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)


def term_slices(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each occurrence's number of its term, the distinct terms, and each occurrence's text."""
    data, offsets = flat_text(texts)
    inside = _IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    begins[starts] = inside[starts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.int64), pa.array([], pa.large_binary()), at
    # Without the bytes between them, terms adjoin.
    cuts = np.append(np.cumsum(inside)[at] - 1, np.count_nonzero(inside))
    numbers, terms = distinct_slices(_LOWERED[data[inside]], cuts)
    return numbers.astype(np.int64), terms, np.searchsorted(offsets, at, side="right") - 1


def _stripe_batch(stripes: dict[tuple[str, bytes], dict[str | None, int]]) -> pa.RecordBatch:
    """Stripes as rows; the number of documents is held under None."""
    docs = [s.pop(None) for s in stripes.values()]
    langs, terms = zip(*stripes, strict=True) if stripes else ((), ())
    columns = [langs, terms, docs, [list(s) for s in stripes.values()], [list(s.values()) for s in stripes.values()]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _STRIPE_TYPE, strict=True)], schema=_STRIPE_TYPE)


def fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of all documents (lang, source, text) of a task. The empty term lists all sources of a language."""
    stripes: dict[tuple[str, bytes], dict[str | None, int]] = {}
    for batch in batches:
        done = 0
        for texts in chunks(batch.column(2), 8 << 20):
            groups = pa.StructArray.from_arrays([c.slice(done, len(texts)) for c in batch.columns[:2]], ["lang", "source"])
            done += len(texts)
            pairs = list(zip(*(groups.field(k).to_pylist() for k in (0, 1)), strict=True))
            names = sorted(set(pairs))
            number = {pair: k for k, pair in enumerate(names)}
            group = np.fromiter((number[pair] for pair in pairs), np.int64, len(pairs))
            for lang, source in names:
                stripes.setdefault((lang, b""), {None: 0}).setdefault(source, 0)
            numbers, terms, owner = term_slices(texts)
            if not len(terms):
                continue
            terms = terms.to_pylist()
            # Occurrences of a term in a document, then documents and occurrences of a term in a group.
            per_doc, times = np.unique(owner * len(terms) + numbers, return_counts=True)
            doc, term = np.divmod(per_doc, len(terms))
            keys, where = np.unique(term * len(names) + group[doc], return_inverse=True)
            docs = np.bincount(where).tolist()
            counts = np.bincount(where, weights=times).astype(np.int64).tolist()
            for key, n_docs, count in zip(keys.tolist(), docs, counts, strict=True):
                lang, source = names[key % len(names)]
                stripe = stripes.setdefault((lang, terms[key // len(names)]), {None: 0})
                stripe[None] += n_docs
                stripe[source] = stripe.get(source, 0) + count
            if len(stripes) >= HELD_STRIPES:
                yield _stripe_batch(stripes)
                stripes = {}
    yield _stripe_batch(stripes)


def _merged(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Neighbouring rows of one language and term as one."""
    lang, term = rows.column(0), rows.column(1)
    new = np.ones(len(rows), bool)
    new[1:] = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(new)
    lengths = rows.column(3).value_lengths().to_numpy()
    stripe = np.repeat(np.cumsum(new) - 1, lengths)
    names = rows.column(3).flatten().dictionary_encode()
    keys, where = np.unique(stripe * max(1, len(names.dictionary)) + names.indices.to_numpy(), return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, where, rows.column(4).flatten().to_numpy())
    stripe, name = np.divmod(keys, max(1, len(names.dictionary)))
    bounds = pa.array(np.searchsorted(stripe, np.arange(len(first) + 1)).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        lang.take(pa.array(first)), term.take(pa.array(first)), pa.array(np.add.reduceat(rows.column(2).to_numpy(), first)),
        pa.ListArray.from_arrays(bounds, names.dictionary.take(pa.array(name))), pa.ListArray.from_arrays(bounds, pa.array(counts)),
    ], schema=_STRIPE_TYPE)


def merge_stripes(least_docs: int):
    """Merges rows sorted by language and term; terms in fewer documents go, the list of sources stays."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            batch = pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(batch.columns, _STRIPE_TYPE, strict=True)], schema=_STRIPE_TYPE)
            rows = _merged(pa.concat_batches([last, batch]) if last else batch)
            last = rows.slice(len(rows) - 1)
            yield kept(rows.slice(0, len(rows) - 1))
        if last:
            yield kept(last)

    def kept(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.filter(pc.or_(pc.greater_equal(rows.column(2), least_docs), pc.equal(rows.column(1), b"")))

    return merge


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / total), by long division, so that nothing overflows."""
    rest, share = counts + 1, np.int64(0)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digit
    return share + 1


def compare_sources(groups: dict[str, tuple[list[str], np.ndarray, int]], best: int):
    """Sums of each pair's divergence over a task's stripes, and each source's ``best`` terms among them.

    ``groups`` has each language's sources, the number of their kept occurrences, and its number of terms.
    """
    kind = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])

    def rows(lang: str, source: str, part: str, items: list | pa.Array, values) -> pa.RecordBatch:
        n = len(items)
        columns = [[lang] * n, [source] * n, [part] * n, items, values]
        return pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, kind, strict=True)], schema=kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = {}
        marking: dict[tuple[str, int], pa.Table] = {}
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                names, totals, n_terms = groups[lang]
                place = pa.array(names)
                apart.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                own = batch.filter(pc.and_(pc.equal(batch.column(0), lang), pc.not_equal(batch.column(1), b"")))
                step = max(1, BLOCK_COUNTS // len(names))
                for block in (own.slice(a, step) for a in range(0, len(own), step)):
                    lengths = block.column(3).value_lengths().to_numpy()
                    counts = np.zeros((len(block), len(names)), np.int64)
                    source = pc.index_in(block.column(3).flatten(), place).to_numpy()
                    counts[np.repeat(np.arange(len(block)), lengths), source] = block.column(4).flatten().to_numpy()
                    p = shares(counts, totals + n_terms)
                    for k in range(len(names)):
                        apart[lang][k] += ((p[:, k : k + 1] - p) ** 2 // p).sum(axis=0)
                    q = shares(counts.sum(axis=1), int(totals.sum()) + n_terms)
                    for k in range(len(names)):
                        at = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > q))
                        found = pa.table({"term": block.column(1).take(pa.array(at)), "value": (p[at, k] - q[at]) ** 2 // q[at]})
                        if (lang, k) in marking:
                            found = pa.concat_tables([marking[lang, k], found])
                        marking[lang, k] = found.sort_by([("value", "descending"), ("term", "ascending")]).slice(0, best)
        for lang, sums in apart.items():
            names = groups[lang][0]
            for k, name in enumerate(names):
                others = np.arange(len(names)) != k
                yield rows(lang, name, "pair", [n for n, other in zip(names, others, strict=True) if other], sums[k][others])
        for (lang, k), found in marking.items():
            yield rows(lang, groups[lang][0][k], "term", found["term"].combine_chunks(), found["value"].combine_chunks())

    return compare


def source_divergence(
    docs: DataFrame, least_docs: int = 3, best_terms: int = 200, text_column: str = "text", lang_column: str = "lang", source_column: str = "source"
) -> DataFrame:
    """Per language and source: how far it is from each other source, and which terms mark it.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` (from 1 in each language, source
    and part; by descending value, then item). Terms are runs of letters, where every character beyond
    ASCII counts as one and only A-Z are lower-cased. A language's terms are those in at least
    ``least_docs`` of its documents. With p and q the smoothed shares of a term, in billionths, its
    divergence is (p - q)^2 / q, rounded down.

    - ``pair``: the sum over all terms, p from ``source`` and q from ``item``, another source of the language;
    - ``term``: the ``best_terms`` terms that ``source`` uses more than the language as a whole does.

    Null texts, languages and sources count as empty ones. Repeated rows count each time. A source
    without terms is compared all the same; a language without terms gives sums of 0, and an
    empty table no rows. A text needs about 10 times its size in memory.

    The result has a row for every pair of sources of a language. The sources and their totals, far
    fewer, are sent to every task.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_column, source_column, text_column)))
    together = texts.mapInArrow(fold_documents, _STRIPES).repartition("lang", "term").sortWithinPartitions("lang", "term")
    stripes = cut_lineage(together.mapInArrow(merge_stripes(least_docs), _STRIPES))

    of_source = stripes.select("lang", "term", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", "sources").agg(F.sum("counts").alias("n"))
    terms = {r.lang: r.n for r in stripes.groupBy("lang").agg(F.count_if(F.col("term") != b"").alias("n")).collect()}
    totals: dict[str, dict[str, int]] = {lang: {} for lang in terms}
    for r in of_source.collect():
        totals[r.lang][r.sources] = r.n
    groups = {lang: (sorted(n), np.array([n[s] for s in sorted(n)], np.int64), terms[lang]) for lang, n in totals.items()}

    found = stripes.mapInArrow(compare_sources(groups, best_terms), "lang string, source string, part string, item string, value long")
    key = ["lang", "source", "part"]
    # A term lies in one task's stripes only, so this adds up the tasks' sums of pairs and nothing else.
    summed = found.groupBy(*key, "item").agg(F.sum("value").alias("value"))
    ranked = summed.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= best_terms))
