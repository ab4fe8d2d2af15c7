"""The operators of this package applied to stored tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscribe.llm import (
    byte_bpe, divergence, exact_copies, language, licenses, nearest, ngrams, packing, quality, simhash, token_counts, url_rules, vector_codes,
)
from callscribe.session import read_table

#: Grades of a rated text: unreadable, readable but toxic, fit for training.
UNREADABLE, TOXIC, FIT = 0, 1, 2
#: A text is kept if it is at least this likely to be fit for training.
LEAST_FIT = 0.7

SEQUENCE_TOKENS = 4096
END_ID = 2
NEIGHBOURS = 20

#: Rules for hosts and paths, with what they say about matching pages.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> quality.QualityModel:
    """Learned from the texts of ``docs`` that the labels table rates."""
    grade = F.when(F.col("quality") == 0, UNREADABLE).when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 1, FIT)
    return quality.learn_quality(docs, read_table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade")))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's expected grade, its probability of being fit for training, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    rated = quality.rated_quality(F.col("text"), quality_model(spark, tables_dir, docs), FIT)
    return docs.select("doc_id", rated.alias("r")).select("doc_id", "r.*", (F.col("r.p_good") >= LEAST_FIT).alias("kept"))


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def text_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, as learned from four in five of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.learn_languages(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language.identified(F.col("text"), model).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", (F.col("l.score") < language.CLEAR_SCORE).alias("ambiguous")
    )


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document declares."""
    return licenses.scan_licences(read_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which one of those with the same text stays."""
    return exact_copies.duplicate_groups(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens in sequences of a power of two, 4,096 at most."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID, SEQUENCE_TOKENS)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip_digests(docs, F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken")).drop("text")


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's length in bytes and tokens, and whether it is longer than a sequence."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal, and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, most_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), NEIGHBOURS)


def short_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector in eight bytes, and how far that is from the vector."""
    return vector_codes.code_vectors(read_table(spark, tables_dir, "embeddings"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words mark each source."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of word sequences learned from six in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return ngrams.score_texts(read_table(spark, tables_dir, "documents").withColumn("held_out", held_out), "held_out")
