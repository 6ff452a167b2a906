"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor wrote.  All but the last return documents
with the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedflow.llm import queries
from bedflow.llm.debruijn import cut_repeats
from bedflow.llm.language import UNKNOWN, identify_languages, learn_languages
from bedflow.llm.mixing import mix_to_weights
from bedflow.llm.setsketch import near_duplicates
from bedflow.session import written


# Scores from which a text overrules its ``lang``.  Short texts full of names and codes
# reach 0.9999999 by chance.
CERTAIN = 1 - 1e-12


def beside(docs: DataFrame, used: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that returns the rows with columns added, out of reach of columns that it does not use."""
    names = [c if c in used else f"_other_{i}" for i, c in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(names).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; fill in ``lang`` where it is missing and correct it where the text is certain.

    If no document has a language, there is nothing to learn from and ``lang`` stays as it is.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    label = F.when((F.coalesce("lang", F.lit("")) == "") | (F.col("score") >= CERTAIN), F.col("lang_pred")).otherwise(F.col("lang"))
    return beside(docs, ["text", "lang"], lambda d: identify_languages(d, model).filter(
        F.col("lang_pred") != UNKNOWN).withColumn("lang", label))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat an id with the same text are one document.  If an id has several
    texts, one goes by the id and the others count as later than all ids.
    """
    digest = F.xxhash64("text")
    repeated = written(docs.filter("doc_id is not null").groupBy("doc_id").agg(
        F.min(digest).alias("_first"), F.count("*").alias("_rows")).filter("_rows > 1"), "repeated-ids")
    # Large numbers, made from id and text, stand for the other texts of an id.
    later = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))

    def first_ones(docs: DataFrame) -> DataFrame:
        rows = docs.join(repeated, "doc_id", "left").withColumn(
            "_row", F.when(digest != F.col("_first"), later).otherwise(F.col("doc_id").cast("long")))
        rows = rows.filter("_rows is null").unionByName(rows.filter("_rows > 1").dropDuplicates(["_row"]))
        dropped = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).filter("not kept").select(F.col("doc_id").alias("_row"))
        return rows.join(dropped, "_row", "left_anti")

    return beside(docs, ["doc_id", "text"], first_ones)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document holds; documents left without words go."""
    kept = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return beside(docs, ["doc_id", "text", "n_chars"], lambda d: cut_repeats(d).filter(
        "n_removed = 0 or n_removed < n_words").withColumn("text", kept).withColumn("n_chars", F.length("text").cast("long")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by text length, language and source, as many tokens as there are."""
    return beside(docs, ["doc_id", "text", "lang", "source"], lambda d: mix_to_weights(
        d.withColumn("domain", queries.text_domain()), queries.MIX_LEVELS, queries.MIX_WEIGHTS, share=1.0))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece a place in a training sequence."""
    return queries.pack_documents(docs, queries.default_tokenizer())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
