"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept; its result is written
as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import language, mixing, near_duplicates, packing, pseudonyms
from tenderlake.llm.queries import END_TOKEN, PIECES, PSEUDONYM_KEY
from tenderlake.llm.tokens import tokenizer_path
from tenderlake.session import scratch_path

LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    guessed = language.identify(docs, language.train(docs, tokenizer_path(PIECES)))
    return guessed.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.one_of_each(spark, docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    text = pseudonyms.pseudonymised(F.col("text"), PSEUDONYM_KEY)
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or shorten documents so that sources have their weights."""
    return mixing.mixed_documents(spark, docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack(spark, docs, tokenizer_path(), END_TOKEN)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_copies),
    ("pseudonyms", without_personal_data),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
