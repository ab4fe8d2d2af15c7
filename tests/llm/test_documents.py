"""Operators on documents against plain Python, over made-up texts that include odd rows."""

import collections
import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callscribe.llm import byte_bpe, exact_copies, language, licenses, packing, quality, simhash, text_arrays, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(count=600, seed=1):
    pick = random.Random(seed)
    letters = "''''srtvemlld  \n\t \u3000aé7٣!?▁-\x1c\x85ß中😀S\u0308À."
    texts = ["".join(pick.choice(letters) for _ in range(pick.randrange(30))) for _ in range(count)]
    return texts + [None, "", " ", "  ", "same", "same", "x  ", "▁▁", "a <|endoftext|> </s> b", "it's we'll 's''re", "word " * 9000, "a" * 50000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, 1, "x", 2, "y") for k, t in enumerate(odd_texts())]
    # The further columns have names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, row int, fingerprint string, part int, n_tokens string")


def test_byte_bpe_equals_the_library_and_decodes(spark, docs):
    import base64

    import tiktoken

    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    whole = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "text"), F.col("text"), path)
    for r in byte_bpe.decode_ids(encoded, F.col("ids"), path).collect():
        assert r.ids == whole.encode_ordinary(r.text or ""), r.text
        assert bytes(r.decoded).decode() == (r.text or "")
    for r in byte_bpe.round_trip_digests(docs.select("doc_id", "text"), F.col("text"), path).collect():
        assert r.ids_sha256 == hashlib.sha256(np.array(whole.encode_ordinary(r.text or ""), "<u4")).hexdigest()


def test_token_counts_equal_the_library(spark, docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    for common in (3, 1 << 18):
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model"), common=common).collect()}
        assert found == {k: (len((t or "").encode()), len(model.encode(t or ""))) for k, t in enumerate(odd_texts())}


def test_packing_covers_every_token_once_without_padding(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = packing.pack(docs, vocabulary("word_bpe_49k.json"), end_id=2, sequence_tokens=64, with_ids=True).collect()
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    of = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.length == len(r.ids) <= 64 and r.length & (r.length - 1) == 0 and r.start == len(of[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        of[r.doc_id] += r.ids
    assert of == {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for k, t in enumerate(odd_texts())}


def test_packed_words_equal_the_library_beside_marks_and_in_any_case(spark):
    from tokenizers import Tokenizer

    # Made up: words beside marks, special tokens in both cases, and letters that accents join.
    texts = [
        "Re%%% (word) don't DON'T x_y [a] a-b\tA/b", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>.", "J\u030c j\u030c E\u0301, \u00c9t\u00e9, \u0130I \u00aa\u00b5\u00df",
        "  \n", "THE The the. the\n", "\u0416\u0416 \u0436\u0436! \u03a3\u03a3 \u4e2d\u6587\u3002a",
    ]
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = packing.pack(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), vocabulary("word_bpe_49k.json"), end_id=2, with_ids=True).collect()
    of = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        of[r.doc_id] += r.ids
    assert of == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}


def test_words_of_the_current_batch_are_not_encoded_again_when_memory_is_full():
    asked = []

    def encode(words):
        asked.append(words)
        return [list(w) for w in words]

    encoder = text_arrays.SliceEncoder(encode, remembered=3)
    for words in (b"a", b"bb", b"c"), (b"bb", b"c", b"bb", b"d", b""), (b"a", b"bb"):
        ids, before = encoder(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]))
        assert bytes(ids.astype(np.uint8)) == b"".join(words) and list(before) == list(np.cumsum([0, *map(len, words)]))
    assert asked == [[b"a", b"bb", b"c"], [b"d", b""], [b"a"]]


def test_exact_duplicates_equal_grouping(spark):
    pick = random.Random(4)
    texts = [None, "", "a b", "a  b", " a b", "a b\n", "\u00a0a", "é \t\v é", "  ", *(f"w{k}" for k in range(40))]
    rows = [(pick.choice([None, *range(200)]), pick.choice(texts)) for _ in range(400)] + [(7, "hot")] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    normal = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for _, t in rows]
    ids = collections.defaultdict(list)
    for (i, _), t in zip(rows, normal):
        ids[t].append(i)
    want = collections.Counter(
        (i, min((x for x in ids[t] if x is not None), default=None), len(ids[t]), hashlib.sha256(t.encode()).hexdigest()) for (i, _), t in zip(rows, normal)
    )
    found = exact_copies.duplicate_groups(docs).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(ids) == exact_copies.drop_exact_copies(docs).count()


def plain_fingerprint(text, size=4):
    import xxhash

    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(spark):
    pick = random.Random(5)
    base = [[f"w{pick.randrange(900)}" for _ in range(pick.randrange(60, 200))] for _ in range(12)]
    texts = [None, "", "One", "one two", "A b C d", "a  b\nc d", "É é"]
    for words in base:
        for _ in range(15):
            words = list(words)
            words[pick.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= 4 and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {k: (prints[k], label[k]) for k in range(len(texts))}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(label)


def test_large_files_of_fingerprints_lose_no_link(spark):
    pick = random.Random(6)
    prints, at = {0}, 0
    for _ in range(900):
        for _ in range(pick.randrange(1, 7)):
            at ^= 1 << pick.randrange(64)
        prints.add(at)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    components = []
    for rows in (simhash.CELL_ROWS, 64):
        found = simhash.connected_components(simhash.fingerprint_links(df, 4, cell_rows=rows))
        components.append({r.node: r.component for r in found.collect()})
    assert components[0] == components[1] and components[0]


def test_languages_are_told_apart(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.learn_languages(docs.where(~held))
    found = docs.where(held).select("lang", language.identified(F.col("text"), model).alias("l")).collect()
    assert sum(r.lang == r.l.lang for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "t string").select(language.identified(F.col("t"), model).alias("l"))
    assert {tuple(r.l) for r in odd.collect()} == {("und", 0.0)}


def test_codewords_are_distinct():
    for n in (1, 2, 4, 7, 40):
        assert len({tuple(c) for c in language.codewords(n)}) == n


def test_quality_grades_held_out_texts(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/sf0.1/documents.parquet").limit(4000)
    labels = spark.read.parquet(f"{tables_dir}/sf0.1/labels.parquet").withColumn("grade", F.col("quality"))
    model = quality.learn_quality(docs, labels.where("doc_id % 4 > 0"))
    rated = docs.join(labels.where("doc_id % 4 = 0"), "doc_id").select("grade", quality.rated_quality(F.col("text"), model, 1).alias("r")).collect()
    assert sum((r.r.p_good >= 0.5) == (r.grade == 1) for r in rated) >= 0.97 * len(rated)
    odd = spark.createDataFrame([(None,), ("",), (" \n",)], "t string").select(quality.rated_quality(F.col("t"), model, 1).alias("r"))
    assert {tuple(r.r) for r in odd.collect()} == {(0.0, 0.0)}


def test_thresholds_are_ordered():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 4, 400)
    model = quality.fit_ordinal(np.arange(400), grades.astype(np.int64) + 5, np.ones(400), grades)
    assert list(model.thresholds) == sorted(model.thresholds) and list(np.argsort(model.weights[5:9])) == [0, 1, 2, 3]


def test_licences_by_sentence_sequences(spark):
    notice = licenses.NOTICE_SENTENCES
    mit = "\n".join([notice["mit-grant"], notice["mit-keep-notice"], notice["mit-no-warranty"]])
    bsd2 = " ".join(notice[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    cases = {
        "Words.\nReleased under the MIT License.\nMore.": ["MIT"],
        "no stop before it\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        mit: ["MIT"], bsd2: ["BSD-2-Clause"], f"{bsd2} {notice['bsd-endorsement']}": ["BSD-3-Clause"],
        f"{mit}\n\n{notice['apache-licensed']}": ["MIT", "Apache-2.0"],
        "A licence to kill.": [], "": [], "plain": [],
    }
    df = spark.createDataFrame([*cases.items(), (None, [])], "text string, want array<string>").withColumn("doc_id", F.monotonically_increasing_id())
    found = {r.doc_id: r for r in licenses.scan_licences(df).collect()}
    for r in df.collect():
        assert found[r.doc_id].licences == r.want, r.text
    assert all(licenses._CLUE.search(s) for s in licenses.known_sentences())


def commented(sentences, before=" * ", width=70, opening="/*\n", closing="\n */\nint x;"):
    """A notice as source code has it: wrapped lines below a copyright line, blank comment lines between."""
    lines = ["Copyright 2020 Acme", "", *(line for s in sentences for line in [*textwrap.wrap(s, width), ""])]
    return opening + "\n".join((before + line).rstrip() for line in lines) + closing


@pytest.mark.parametrize("signs", [{}, {"before": "# ", "opening": "", "closing": "\nx = 1"}, {"before": "// ", "opening": "", "closing": ""}, {"before": "", "opening": "", "closing": ""}])
def test_licences_in_wrapped_comments(signs):
    notice = licenses.NOTICE_SENTENCES
    bsd = [notice[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")]
    google = notice["bsd-endorsement"].replace("the copyright holder", "Google Inc.")
    cases = [
        ([f"{notice['apache-licensed']} {notice['apache-obtain-at']}", notice["apache-address"]], ["Apache-2.0"]),
        ([notice["mit-grant"], notice["mit-keep-notice"], notice["mit-no-warranty"]], ["MIT"]),
        ([notice["gpl-3-or-later"]], ["GPL-3.0-or-later"]),
        (bsd, ["BSD-2-Clause"]),
        ([bsd[0], f"1. {bsd[1]}", f"2. {bsd[2]}", f"3. {google}"], ["BSD-3-Clause"]),
        ([*bsd, notice["bsd-advertising"], google], ["BSD-4-Clause"]),
        ([*bsd, "Our name may never serve to endorse or promote products."], []),
    ]
    for sentences, want in cases:
        text = commented(sentences, **signs)
        for variant in (text, text.replace("Acme\n" + signs.get("before", " * ").rstrip() + "\n", "Acme\n")):
            names = [name for name, _ in licenses.licence_sentences(variant)]
            assert licenses.licences_of(names) == want, variant


@pytest.mark.parametrize("text,want", [
    ("SPDX-License-Identifier: MIT", ["MIT"]),
    ("// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;", ["Apache-2.0", "MIT"]),
    ("# SPDX-License-Identifier: GPL-2.0-or-later\nimport os", ["GPL-2.0-or-later"]),
    ("## License\n\nThis project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("All the photos here are released under CC BY 4.0.", ["CC-BY-4.0"]),
    ("The code is available under the terms of the\nApache License 2.0, the data\nis published under CC0 1.0.", ["Apache-2.0", "CC0-1.0"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
    ("                                 Apache License\n                           Version 2.0, January 2004\n", ["Apache-2.0"]),
    (licenses.NOTICE_SENTENCES["isc-grant"], ["ISC"]), (licenses.NOTICE_SENTENCES["lgpl-2.1-or-later"], ["LGPL-2.1-or-later"]),
    ("This file is not licensed under the MIT License.", []), ("It isn't released under the GPLv3 any more.", []),
    ("Licensed under the Mitchell plan.", []), ("A driver must be licensed under the law.", []),
])
def test_licences_declared_in_other_words(text, want):
    assert licenses.licences_of([name for name, _ in licenses.licence_sentences(text)]) == want


def test_an_endorsement_may_name_a_long_list_of_holders():
    notice = licenses.NOTICE_SENTENCES
    holders = ", ".join(f"University {k} of Example" for k in range(40))
    text = " ".join([*(notice[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")), notice["bsd-endorsement"].replace("the copyright holder", holders)])
    assert licenses.licences_of([name for name, _ in licenses.licence_sentences(text)]) == ["BSD-3-Clause"]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, grade int")
    assert language.learn_languages(none).identify("text") == ("und", 0.0)
    assert quality.learn_quality(none, none).grades == [0]
    for result in (
        exact_copies.duplicate_groups(none), exact_copies.drop_exact_copies(none), simhash.near_duplicate_groups(none), simhash.drop_near_duplicates(none),
        packing.pack(none, vocabulary("word_bpe_49k.json"), 2), token_counts.count_tokens(none, vocabulary("piece_bpe_32k.model")), licenses.scan_licences(none),
    ):
        assert result.count() == 0


def test_a_single_insult_counts_in_a_long_text(spark):
    """Texts made up for the test: random syllables, some with one insulting word."""
    rng = random.Random(11)

    def prose(words, insult=None):
        text = ["".join(rng.choice(["ba", "ri", "mo", "te"]) for _ in range(rng.randrange(1, 4))) for _ in range(words)]
        if insult:
            text[rng.randrange(words)] = insult
        return " ".join(text)

    rows = [(i, prose(rng.randrange(20, 200), "moron" if i % 4 == 0 else None), 1 if i % 4 == 0 else 2) for i in range(400)]
    learned = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.learn_quality(learned, learned.select("doc_id", "grade"))
    fresh = [(i, prose(1500, "moron" if i % 2 else None)) for i in range(40)]
    rated = spark.createDataFrame(fresh, "doc_id long, text string").select(
        "doc_id", quality.rated_quality(F.col("text"), model, 2)["p_good"].alias("p")
    )
    assert all((r.p < 0.5) == (r.doc_id % 2 == 1) for r in rated.collect())


def test_clean_texts_stay_whatever_their_length(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/sf0.1/labels.parquet")
    labels = labels.withColumn("grade", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2))
    docs = spark.read.parquet(f"{tables_dir}/sf0.1/documents.parquet")
    model = quality.learn_quality(docs, labels.where("doc_id % 2 = 0"))
    clean = [r.text for r in docs.join(labels.where("doc_id % 2 = 1 and grade = 2"), "doc_id").where("text is not null").orderBy("doc_id").select("text").collect()]
    rng = random.Random(7)
    for joined in (1, 5, 20, 60):
        texts = [" ".join(rng.sample(clean, joined)) for _ in range(100)]
        kept = (model.reaching(pa.array(texts))[:, 1] >= 0.7).mean()
        assert kept >= 0.95, (joined, kept)
