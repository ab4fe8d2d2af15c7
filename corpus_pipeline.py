"""From raw documents to training sequences, in stages that each read what the one before has written.

``run(spark, tables_dir)`` applies all stages to the documents table. Every stage but the last
returns the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscribe.llm import exact_copies, language, packing, quality, queries, simhash
from callscribe.session import read_table, scratch_dir


def keep_fit(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likely to be graded fit for training; texts without any word go."""
    rated = quality.rated_quality(F.col("text"), queries.quality_model(spark, tables_dir, docs), queries.FIT)
    return docs.where(rated["p_good"] >= queries.LEAST_FIT)


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear; ambiguous texts, and those without a letter, go."""
    return docs.where(language.identified(F.col("text"), language.learn_languages(docs))["score"] >= language.CLEAR_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the smallest id."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that are nearly alike, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, most_bits=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of the remaining documents."""
    return packing.pack(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.END_ID, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_fit),
    ("language ID", keep_identified),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's result, after all stages have run over the documents table."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
