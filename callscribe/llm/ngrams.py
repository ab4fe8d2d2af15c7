"""How likely texts are under a model of word sequences: an Elias-Fano n-gram trie.

The model of a large corpus fits no single machine, and every task needs only the part that its own
documents touch. So documents are dealt into chunks. A chunk lists its distinct n-grams once, with
their counts in the texts to learn from. These lists are cut by key ranges; each range adds up the
counts of all chunks and sends every chunk the totals of what it listed. However often an n-gram
occurs, it thus moves once per chunk. The lists are sorted keys, which an Elias-Fano code holds in
three or four bytes each.

From the totals a chunk builds its part of the trie, three levels deep: words, the words that follow
a word, and the words that follow two. A level holds, in memory-mapped arrays, successors, quantised
log-probabilities and back-off weights; monotone pointers in an Elias-Fano code say where the
successors of each node begin. The third level names a successor by its place among the words that
follow the middle word, so that it takes few bits. A word's probability is found by looking for it
among the successors of its context, and among those of a shorter context if it isn't there.

Probabilities are smoothed towards the shorter context (a Dirichlet prior): with c the count of an
n-gram and C that of its context, p = (c + m p') / (C + m). The shortest context has p' = (c + 1) / (N + V + 1),
for N words in all and V different ones.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscribe.llm.text_arrays import WHITE, chunks, flat_text, slice_hashes
from callscribe.session import ship_package

#: Weight of the shorter context against one word and two words of context.
PRIORS = (1000.0, 20.0)
#: Bytes of text in a chunk.
CHUNK_BYTES = 8 << 20
#: Bytes of text that are hashed at once, which takes 50 times as much memory.
HASHED_BYTES = 1 << 19
#: Keys of n-grams have this many bits more than it takes to number all words of the texts: about one in
#: 50,000 n-grams that were never seen is taken for another.
SPARE_BITS = 17
#: Log-probabilities are held in steps of 1/2048.
STEP = 2048

_BEGIN, _END = np.uint64(0x9D5F3C6A71E2B845), np.uint64(0x3B8E27D1C4A6950F)
_MIX = np.uint64(0xD1342543DE82EF95), np.uint64(0xAF251AF3B0F025B5)


# Elias-Fano code


def monotone_bytes(values: np.ndarray, bits: int) -> bytes:
    """Sorted numbers below ``2**bits``: low bytes as they are, the rest in unary steps."""
    n = len(values)
    if not n:
        return b""
    low = min(7, max(0, int((bits - np.log2(n) + 5) // 8)))
    high = (values >> np.uint64(8 * low)).astype(np.int64) + np.arange(n)
    steps = np.zeros(int(high[-1]) + 1, np.uint8)
    steps[high] = 1
    lows = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(n, 8)[:, :low]
    return np.uint32(n).tobytes() + bytes([low]) + lows.tobytes() + np.packbits(steps, bitorder="little").tobytes()


def monotone_values(data: bytes) -> np.ndarray:
    """The numbers that :func:`monotone_bytes` has coded."""
    if not data:
        return np.zeros(0, np.uint64)
    n, low = int(np.frombuffer(data, "<u4", 1)[0]), data[4]
    values = np.zeros((n, 8), np.uint8)
    values[:, :low] = np.frombuffer(data, np.uint8, n * low, 5).reshape(n, low)
    steps = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=5 + n * low), bitorder="little"))
    return values.view("<u8")[:, 0] + ((steps - np.arange(n)).astype(np.uint64) << np.uint64(8 * low))


def mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in a nameless file that is mapped into memory, so that the system can page them out."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class Pointers:
    """Where each node's successors begin: a monotone sequence in an Elias-Fano code, read at any place."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.low_bits = np.uint64(max(0, int(np.log2((int(values[-1]) + 1) / n))))
        self.lows = mapped((values.astype(np.uint64) & ((np.uint64(1) << self.low_bits) - np.uint64(1))).astype(np.min_scalar_type((1 << int(self.low_bits)) - 1)))
        high = (values.astype(np.uint64) >> self.low_bits).astype(np.int64) + np.arange(n)
        steps = np.zeros((int(high[-1]) // 64 + 1) * 64, np.uint8)
        steps[high] = 1
        self.steps = mapped(np.packbits(steps, bitorder="little").view("<u8"))
        self.before = mapped(np.cumsum(np.bitwise_count(self.steps), dtype=np.int64))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, at, side="right")
        rest = at - np.where(word > 0, self.before[word - 1], 0)
        bits, place = self.steps[word], np.zeros(len(at), np.int64)
        for half in (32, 16, 8, 4, 2, 1):  # which half of the remaining bits holds the one looked for
            below = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            upper = rest >= below
            rest = np.where(upper, rest - below, rest)
            bits = np.where(upper, bits >> np.uint64(half), bits)
            place += half * upper
        high = (word * 64 + place - at).astype(np.uint64)
        return ((high << self.low_bits) | self.lows[at]).astype(np.int64)


# The trie


def small(values: np.ndarray) -> np.ndarray:
    """Non-negative whole numbers in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))


def quantised(probability: np.ndarray) -> np.ndarray:
    """Negative decimal logarithms in steps."""
    return np.minimum(np.rint(-np.log10(probability) * STEP), 65535).astype(np.uint16)


class Level:
    """The successors of all nodes of the level above, with their probabilities and back-off weights."""

    def __init__(self, parents: int, parent: np.ndarray, successor: np.ndarray, probability: np.ndarray, back_off: np.ndarray | None):
        self.first = Pointers(np.searchsorted(parent, np.arange(parents + 1)))
        self.successor = mapped(small(successor))
        self.log_p = mapped(quantised(probability))
        self.back_off = None if back_off is None else mapped(quantised(back_off))

    def find(self, parent: np.ndarray, successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of successors in this level and among their parent's; -1 where the parent (or -1) doesn't have them.

        Best asked in the order of parents, whose pointers are then read once.
        """
        found = np.full(len(parent), -1)
        at = np.flatnonzero(parent >= 0)
        heads = np.flatnonzero(np.diff(parent[at], prepend=-1))
        repeats = np.diff(heads, append=len(at))
        low, high = (np.repeat(self.first[parent[at[heads]] + k], repeats) for k in (0, 1))
        begin = np.zeros(len(parent), np.int64)
        begin[at] = low
        while len(at):
            open_ = low < high
            at, low, high = at[open_], low[open_], high[open_]
            middle = (low + high) >> 1
            here = self.successor[middle].astype(np.int64)
            wanted = successor[at]
            found[at[here == wanted]] = middle[here == wanted]
            low, high = np.where(here < wanted, middle + 1, low), np.where(here > wanted, middle, np.where(here < wanted, high, low))
        return found, np.where(found >= 0, found - begin, -1)


def mixed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit key of a context's key and the word after it."""
    key = (context * _MIX[0]) ^ (word + (context >> np.uint64(29)))
    key *= _MIX[1]
    return key ^ (key >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased and cut at ASCII white space, and the number of words in each text."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in chunks(texts, HASHED_BYTES):
        data, offsets = flat_text(part)
        data = data + ((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) * np.uint8(32)
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~WHITE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[offsets] |= inside[offsets]
        ends = ~inside
        ends[offsets] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        found.append(slice_hashes(data, starts, ends[np.searchsorted(ends, starts, side="right")]))
        sizes.append(np.diff(np.searchsorted(starts, offsets)))
    return np.concatenate(found), np.concatenate(sizes)


class Chunk:
    """The distinct n-grams of some texts, each of which gets a begin and an end."""

    def __init__(self, texts: pa.Array, bits: int):
        words, sizes = word_hashes(texts)
        ends = np.cumsum(sizes + 2)
        sequence = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
        place = np.ones(len(sequence), bool)
        place[ends - 1] = place[ends - sizes - 2] = False
        sequence[place], sequence[ends - 1], sequence[ends - sizes - 2] = words, _END, _BEGIN
        self.names, word = np.unique(sequence, return_inverse=True)
        n = len(self.names)
        del sequence, words, place
        token = np.ones(len(word), bool)
        token[ends - sizes - 2] = False
        #: Every token's word, text, pair (with the word before) and triple (-1 at a text's first token).
        self.begins = word[~token]
        self.word, self.text = word[token], np.repeat(np.arange(len(sizes)), sizes + 1)
        pairs, self.pair = np.unique(word[np.flatnonzero(token) - 1] * n + self.word, return_inverse=True)
        self.context, self.last = np.divmod(pairs, max(1, n))
        del word, token, pairs
        later = np.flatnonzero(self.text[1:] == self.text[:-1]) + 1
        triples, of_later = np.unique(self.pair[later - 1] * n + self.word[later], return_inverse=True)
        self.triple = np.full(len(self.word), -1)
        self.triple[later] = of_later
        self.last_pair = np.zeros(len(triples), np.int64)  # of each triple
        self.last_pair[of_later] = self.pair[later]
        self.pair_context, self.triple_last = np.divmod(triples, max(1, n))
        del later, of_later, triples
        self._hold_small()
        pair_keys = mixed(self.names[self.context], self.names[self.last])
        keys = np.concatenate([pair_keys, mixed(pair_keys[self.pair_context] ^ _MIX[0], self.names[self.triple_last])])
        keys >>= np.uint64(64 - bits)
        del pair_keys
        #: Sorted keys of pairs and triples, and which of them belongs to each pair, then each triple.
        self.keys, self.key_of = np.unique(keys, return_inverse=True)
        self._hold_small()

    def _hold_small(self) -> None:
        """Hold all numbers of words and n-grams in four bytes."""
        for name, numbers in vars(self).items():
            if numbers.dtype == np.int64:
                setattr(self, name, numbers.astype(np.int32))

    def counts(self, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each key occurs in the texts to learn from."""
        these = learn[self.text]
        words = np.bincount(self.word[these], minlength=len(self.names)) + np.bincount(self.begins[learn], minlength=len(self.names))
        triples = self.triple[these]
        grams = np.concatenate([self.pair[these], triples[triples >= 0] + len(self.context)])
        return words, np.bincount(self.key_of[grams], minlength=len(self.keys))

    def log_probabilities(self, words: np.ndarray, keys: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
        """Decimal logarithm of each token's probability, from the whole corpus' counts of ``names`` and ``keys``."""
        grams = keys[self.key_of]
        pairs, triples = grams[: len(self.context)], grams[len(self.context) :]
        weight2, weight3 = PRIORS
        p1 = (words + 1) / (tokens + distinct + 1)
        p2 = (pairs + weight2 * p1[self.last]) / (words[self.context] + weight2)
        seen = np.flatnonzero(pairs)
        second = Level(len(words), self.context[seen], self.last[seen], p2[seen], weight3 / (pairs[seen] + weight3))
        first_log, first_back = mapped(quantised(p1)), mapped(quantised(weight2 / (words + weight2)))

        # Places of all pairs in the second level; a triple's last word is named by its place after the middle word.
        place, among = second.find(self.context, self.last)
        relative, context = among[self.last_pair], place[self.pair_context]
        stored = np.flatnonzero((triples > 0) & (context >= 0) & (relative >= 0))
        p3 = (triples[stored] + weight3 * p2[self.last_pair[stored]]) / (pairs[self.pair_context[stored]] + weight3)
        third = Level(len(seen), context[stored], relative[stored], p3, None)

        steps2 = first_back[self.context].astype(np.int64) + first_log[self.last]
        if len(seen):
            steps2 = np.where(place >= 0, second.log_p[place], steps2)
        steps3 = steps2[self.last_pair]
        if len(seen):
            steps3 = steps3 + np.where(context >= 0, second.back_off[context], 0)
        found, _ = third.find(np.where(relative >= 0, context, -1), relative)
        if len(stored):
            steps3 = np.where(found >= 0, third.log_p[found], steps3)
        return -np.where(self.triple >= 0, np.append(steps3, 0)[self.triple], steps2[self.pair]) / STEP


# Exchange of counts


def count_bytes(counts: np.ndarray) -> bytes:
    """Counts in two bits each, with those above two behind them."""
    large = small(counts[counts > 2])
    bits = np.zeros((len(counts) + 3) // 4 * 4, np.uint8)
    bits[: len(counts)] = np.minimum(counts, 3)
    packed = bits.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return np.uint32(len(counts)).tobytes() + bytes([large.itemsize]) + packed.tobytes() + large.tobytes()


def count_values(data: bytes) -> np.ndarray:
    """The counts that :func:`count_bytes` has coded."""
    n = int(np.frombuffer(data, "<u4", 1)[0])
    packed = np.frombuffer(data, np.uint8, (n + 3) // 4, 5)
    counts = ((packed[:, None] >> np.array([0, 2, 4, 6], np.uint8)) & 3).ravel()[:n].astype(np.int64)
    counts[counts == 3] = np.frombuffer(data, f"<u{data[4]}", offset=5 + len(packed))
    return counts


def list_ngrams(bits: int, range_bits: int):
    """A chunk's distinct words and n-grams with their counts, in one row for each range of keys."""
    cuts = np.arange(1, 1 << range_bits, dtype=np.uint64)

    def ranges(keys: np.ndarray, key_bits: int) -> np.ndarray:
        return np.concatenate([[0], np.searchsorted(keys, cuts << np.uint64(key_bits - range_bits)), [len(keys)]]).astype(np.int64)

    def listed(docs: pa.Table) -> pa.Table:
        chunk = Chunk(docs["text"].combine_chunks(), bits)
        lists = [(keys, counts, ranges(keys, b), b) for keys, counts, b in zip((chunk.names, chunk.keys), chunk.counts(docs["learn"].to_numpy()), (64, bits), strict=True)]
        rows = []
        for k in range(1 << range_bits):
            row = [k, docs["chunk"][0].as_py()]
            for keys, counts, bounds, b in lists:
                part = slice(bounds[k], bounds[k + 1])
                row += [monotone_bytes(keys[part] - (np.uint64(k) << np.uint64(b - range_bits)) if k else keys[part], b - range_bits), count_bytes(counts[part])]
            if row[2] or row[4]:
                rows.append(row)
        kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=["range", "chunk", "words", "word_counts", "grams", "gram_counts"])

    return listed


def add_counts(rows: pa.Table) -> pa.Table:
    """For all chunks' lists of one range: the totals over all chunks of what each chunk has listed."""
    totals = []
    for keys, counts in (("words", "word_counts"), ("grams", "gram_counts")):
        lists = [monotone_values(b) for b in rows[keys].to_pylist()]
        counted = np.concatenate([count_values(b) for b in rows[counts].to_pylist()])
        _, where = np.unique(np.concatenate(lists), return_inverse=True)
        total = np.bincount(where, weights=counted).astype(np.int64)[where] if len(where) else counted
        ends = np.cumsum([len(k) for k in lists])
        totals.append(pa.array([count_bytes(total[b - len(k) : b]) for k, b in zip(lists, ends, strict=True)], pa.binary()))
    return pa.table([rows["range"], rows["chunk"], *totals], names=["range", "chunk", "word_counts", "gram_counts"])


def score_chunk(bits: int, tokens: int, distinct: int):
    """Scores of a chunk's documents, from the totals of its words and n-grams."""

    def score(docs: pa.Table, totals: pa.Table) -> pa.Table:
        chunk = Chunk(docs["text"].combine_chunks(), bits)
        totals = totals.sort_by("range")
        words, keys = (np.concatenate([count_values(b) for b in totals[c].to_pylist()]) for c in ("word_counts", "gram_counts"))
        each = words[chunk.word]

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(chunk.text, weights=values, minlength=len(docs))

        return pa.table({
            "id": docs["id"], "held_out": pa.array(~docs["learn"].to_numpy()),
            "n_tokens": np.bincount(chunk.text, minlength=len(docs)), "n_known": summed(each > 0).astype(np.int64),
            "train_tokens": np.full(len(docs), tokens),
            "base_score": summed(np.log10((each + 1) / (tokens + distinct + 1))),
            "score": summed(chunk.log_probabilities(words, keys, tokens, distinct)),
        })

    return score


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (part for batch in batches for part in chunks(batch.column(0))):
        words, sizes = word_hashes(texts)
        names, counts = np.unique(words, return_counts=True)
        names, counts = np.append(names, _END), np.append(counts, len(sizes))
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts.astype(np.int64))], names=["word", "times"])


def score_texts(docs: DataFrame, held_out_column: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: how likely its text is under a model learned from the rows not held out.

    Words are cut at ASCII white space, A-Z lower-cased; an end follows the last one and counts as a token.
    Columns: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the model has seen), ``train_tokens``
    (tokens learned from), ``base_score`` and ``score``: decimal logarithms of the text's probability by the
    frequency of single words, and by the model.

    A null text counts as empty, a null in ``held_out_column`` as false; repeated rows count and return each
    time. With nothing to learn from, every text has probability 1 by single words. A text needs about
    40 times its size in memory. ``docs`` should be a stored table, whose rows come in the same order
    whenever a lost task is run again.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), (~F.coalesce(F.col(held_out_column), F.lit(False))).alias("learn"), text.alias("text"))
    words = texts.where("learn").select("text").mapInArrow(_distinct_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("n"))
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]

    parts = size // CHUNK_BYTES + 1
    range_bits = (parts - 1).bit_length()
    bits = min(64, max(40, (size // 8).bit_length() + SPARE_BITS))
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
    lists = dealt.groupBy("chunk").applyInArrow(list_ngrams(bits, range_bits), "range int, chunk long, words binary, word_counts binary, grams binary, gram_counts binary")
    totals = lists.groupBy("range").applyInArrow(add_counts, "range int, chunk long, word_counts binary, gram_counts binary")
    kind = docs.schema[id_column].dataType.simpleString()
    scored = dealt.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        score_chunk(bits, known.tokens, known.distinct),
        f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumnRenamed("id", id_column)
