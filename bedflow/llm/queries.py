"""The corpus operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedflow.llm.debruijn import cut_repeats
from bedflow.llm.fuzzyhash import edit_resistance
from bedflow.llm.hashsearch import nearest
from bedflow.llm.language import identify_languages, learn_languages
from bedflow.llm.mixing import mix_to_weights, word_count
from bedflow.llm.packing import pack_runs, token_pieces
from bedflow.llm.quality import score_quality, train
from bedflow.llm.setsketch import near_duplicates
from bedflow.llm.vectors import near_vectors
from bedflow.llm.warc import read_archives, write_archives

CAPACITY = 4096
END_ID = 1

# Token shares of the mix: half for long texts, and languages by how much of them is wanted.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS: list[dict[str, float]] = [{"long": 1, "short": 1}, {"en": 4, "de": 2, "fr": 2, "es": 2}, {}]
LONG_CHARS = 5000


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(modulus: int) -> Column:
    """A stable number from 0 to modulus - 1 for every doc_id, for splitting off held-out documents."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus, F.lit(-1))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay when half of a text is replaced."""
    return edit_resistance(spark.read.parquet(f"{folder}/documents.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back; copies are stored as revisits."""
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a tokenized document lies in the training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())


def pack_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of CAPACITY tokens.

    ``ids_crc32`` is the checksum of a piece's ids as little-endian unsigned 32-bit integers.
    """
    pieces = token_pieces(documents, tokenizer, END_ID, CAPACITY).select(
        "doc_id", "piece", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return pack_runs(pieces, ["doc_id", "piece", "ids_crc32"], CAPACITY)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labelled ones is held out of training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    weights = train(documents, labels.filter(_fold(5) != 0))
    return score_quality(documents, weights).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out of the statistics."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(documents.filter(_fold(3) != 1))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents for half as many tokens as there are, mixed by text length, language and source."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", text_domain().alias("domain"), "lang", "source", word_count("text").alias("n_words"))
    return mix_to_weights(documents, MIX_LEVELS, MIX_WEIGHTS, share=0.5, tokens="n_words")


def text_domain() -> Column:
    """``long`` for texts of at least LONG_CHARS characters, else ``short``."""
    return F.when(F.length("text") >= LONG_CHARS, "long").otherwise("short")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return cut_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.95)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=5, percent=85)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
