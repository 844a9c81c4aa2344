"""Jobs over the corpus tables of a data folder, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import (
    html_text, language, lexical_search, licences, mixing, near_duplicates, nearest, packing, pseudonyms, quality, sharding, token_store,
)
from tenderlake.llm.tokens import tokenizer_path
from tenderlake.session import scratch_path

END_TOKEN = 1
PIECES = "piece_bpe_32k.model"
# Set a secret of your own for real data; with this one anybody can undo pseudonyms.
PSEUDONYM_KEY = "example-key"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality.apply_rules(_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stop_words", "n_lines")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(spark, _table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest(spark, vectors, F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)), k=10, scale=1024)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.pack(spark, _table(spark, data_dir, "documents"), tokenizer_path(), END_TOKEN)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and report what it gives back."""
    path = scratch_path(spark, "token-store")
    token_store.write_store(_table(spark, data_dir, "documents"), path, tokenizer_path(), END_TOKEN)
    read = token_store.read_store(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = read.join(token_store.block_starts(spark, path), ["part", "block"])
    return placed.select(F.col("id").alias("doc_id"), (F.col("first") + F.col("start_in_block")).alias("start"), "n_tokens", "ids_crc32")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out), tokenizer_path(PIECES))
    guessed = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return guessed.select("doc_id", "held_out", "lang_pred", "score")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", pseudonyms.pseudonymised(F.col("text"), PSEUDONYM_KEY).alias("text"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix(spark, _table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.scan(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best."""
    return lexical_search.search(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=20)


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Write all documents into shards and report where each lies, and would with one shard more."""
    path = scratch_path(spark, "shards")
    sharding.write_shards(_table(spark, data_dir, "documents").select("doc_id", "text"), path, shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharding.read_shards(spark, path).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
