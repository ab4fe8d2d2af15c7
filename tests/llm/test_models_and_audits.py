"""Vector codes, text likelihood and source divergence against plain Python."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscribe.llm import divergence, ngrams, vector_codes


def coded(rows, parts, entries, rounds):
    """Codes, errors and codebooks of (id, label, vector), by measuring every distance in every round."""
    rows = [r for r in rows if r[2] and all(c is not None and math.isfinite(c) for c in r[2])]
    whole = [[math.floor(4096 * c) for c in r[2]] for r in rows]
    width = len(whole[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in whole]
    first = sorted(range(len(rows)), key=lambda k: rows[k][0])[:entries]
    books = [[cut[k][p] for k in first] for p in range(parts)]

    def nearest(part, book):
        far = [sum((a - b) ** 2 for a, b in zip(part, e, strict=True)) for e in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p in range(parts):
            own = [nearest(v[p], books[p])[0] for v in cut]
            for e in range(len(books[p])):
                mine = [v[p] for v, o in zip(cut, own, strict=True) if o == e]
                if mine:
                    books[p][e] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    error = [sum(f[1] for f in row) for row in found]
    of_label = collections.Counter()
    for r, e in zip(rows, error, strict=True):
        of_label[r[1]] += e
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return {r[0]: ("".join(f"{f[0]:02x}" for f in row), e, of_label[r[1]], digest) for r, row, e in zip(rows, found, error, strict=True)}


@pytest.mark.parametrize("count,entries", [(700, 16), (300, 5), (9, 16), (1, 16)])
def test_vector_codes_equal_measuring_all_distances(spark, count, entries):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, count)] + rng.normal(size=(count, 16)) * rng.choice([0.001, 0.3, 1], (count, 1))
    x[count // 2 :: 7] = np.round(x[count // 2 :: 7])  # ties
    rows = [(k * 3, None if k % 5 == 0 else k % 4, [float(np.float32(c)) for c in v]) for k, v in enumerate(x)]
    odd = [(1, 1, None), (2, 1, []), (4, 2, [math.nan] * 16), (5, None, [math.inf] + [0.0] * 15), (7, 3, [None] + [1.0] * 15)]
    vectors = spark.createDataFrame([(*r, "clash", "clash") for r in rows + odd], "vec_id long, label int, embedding array<float>, code string, v string")
    found = vector_codes.code_vectors(vectors.repartition(5), entries=entries).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == coded(rows, 8, entries, 6)
    assert len(found) == count


def test_vector_codes_of_nothing_and_of_repeated_rows(spark):
    vectors = spark.createDataFrame([(1, None, [1.0] * 8)] * 40 + [(2, None, [2.0] * 8)], "vec_id long, label int, embedding array<double>")
    assert vector_codes.code_vectors(vectors.limit(0)).count() == 0
    assert [r.error for r in vector_codes.code_vectors(vectors, entries=64).collect()] == [0] * 41


TEXTS = ["the cat sat on the mat", "The dog sat on the log", "the cat  sat\ton the log", "a　b Ä ä 中文 x-y", "", None, "one", "the cat sat on the mat", "\n", "zebra quagga " * 40]


def test_divergence_equals_counting(spark):
    pick = random.Random(5)
    some = [t or "" for t in TEXTS]
    rows = [(pick.choice(["en", "de", None, ""]), pick.choice(["a", "b", "c", None]), f"{pick.choice(some)} {pick.choice(some)}") for _ in range(300)]
    rows += [("xx", "p", "once"), ("xx", "q", None), ("yy", "only", "same same")] + [("yy", "only", "same")] * 3
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, source string, text string, term int, value string")
    term = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    counts, seen = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, source, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in term.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        seen.update({(lang or "", w) for w in words})
    want = {}
    for (lang, source), own in counts.items():
        terms = sorted(w for (of, w), n in seen.items() if of == lang and n >= 3)

        def share(c, terms=terms):
            total = sum(c[w] for w in terms) + len(terms)
            return {w: 1 + 10**9 * (c[w] + 1) // total for w in terms}

        p = share(own)
        pairs = {s: share(c) for (of, s), c in counts.items() if of == lang and s != source}
        q = share(sum((c for (of, _), c in counts.items() if of == lang), collections.Counter()))
        parts = {
            "pair": [(s, sum((p[w] - o[w]) ** 2 // o[w] for w in terms)) for s, o in pairs.items()],
            "term": [(w, (p[w] - q[w]) ** 2 // q[w]) for w in terms if own[w] and p[w] > q[w]],
        }
        for part, values in parts.items():
            values = sorted(values, key=lambda v: (-v[1], v[0].encode()))[: 4 if part == "term" else None]
            want |= {(lang, source, part, item): (value, k + 1) for k, (item, value) in enumerate(values)}
    found = divergence.source_divergence(docs.repartition(7), best_terms=4).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == want
    assert len(found) == len(want)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    for count, total in ((0, 1), (9, 10), (4 * 10**15, 5 * 10**15), (123456789012345, 999999999999999)):
        assert int(divergence.shares(np.array([count]), total)[0]) == 1 + 10**9 * (count + 1) // total


def test_elias_fano_codes_and_pointers():
    rng = np.random.default_rng(1)
    for n, bits in ((1, 40), (5, 8), (1000, 12), (4000, 44), (300, 64)):
        values = np.sort(rng.integers(0, 1 << min(bits, 62), n).astype(np.uint64))
        assert (ngrams.monotone_values(ngrams.monotone_bytes(values, bits)) == values).all()
        pointers = np.sort(rng.integers(0, rng.integers(1, 10 * n + 2), n))
        assert (ngrams.Pointers(pointers)[np.arange(n)] == pointers).all()
        assert (ngrams.count_values(ngrams.count_bytes(pointers)) == pointers).all()
    assert ngrams.monotone_bytes(values[:0], 40) == b""


def likelihood(texts, held_out):
    """Scores by plain dictionaries of counts."""
    words = [["<s>", *re.findall("[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "</s>"] for t in texts]
    n = [collections.Counter() for _ in range(3)]
    for w, out in zip(words, held_out, strict=True):
        for size in range(3) if not out else ():
            n[size].update(tuple(w[k : k + size + 1]) for k in range(len(w) - size))
    begins = n[0].pop(("<s>",), 0)
    tokens, distinct = sum(n[0].values()), len(n[0])
    n[0]["<s>",] = begins

    def p(w, *context):
        if not context:
            return (n[0][w,] + 1) / (tokens + distinct + 1)
        m = ngrams.PRIORS[len(context) - 1]
        return (n[len(context)][*context, w] + m * p(w, *context[1:])) / (n[len(context) - 1][context] + m)

    for w in words:
        yield (
            len(w) - 1, sum(n[0][t,] > 0 for t in w[1:]), tokens, sum(math.log10(p(t)) for t in w[1:]),
            sum(math.log10(p(w[k], *w[max(0, k - 2) : k])) for k in range(1, len(w))),
        )


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 700])
def test_likelihood_equals_plain_counts(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(ngrams, "CHUNK_BYTES", chunk_bytes)
    pick = random.Random(6)
    texts = TEXTS * 3 + [" ".join(pick.choice("the a cat dog sat on mat Log".split()) for _ in range(pick.randrange(30))) for _ in range(200)]
    out = [k % 7 == 2 for k in range(len(texts))]
    docs = spark.createDataFrame([(k, t, o, 1, 2) for k, (t, o) in enumerate(zip(texts, out, strict=True))], "doc_id long, text string, out boolean, chunk int, n_tokens int")
    found = {r.doc_id: r for r in ngrams.score_texts(docs, "out").collect()}
    for k, want in enumerate(likelihood(texts, out)):
        r = found[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[k], *want[:3])
        assert r.base_score == pytest.approx(want[3], abs=1e-9)
        # Every step of a logarithm is off by half a quantum at most, three steps to a word.
        assert r.score == pytest.approx(want[4], abs=1.5 * r.n_tokens / ngrams.STEP)
    assert ngrams.score_texts(docs.limit(0), "out").count() == 0
    assert {r.base_score for r in ngrams.score_texts(docs.withColumn("out", F.lit(True)), "out").collect()} == {0.0}
