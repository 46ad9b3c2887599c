"""Prepare a document corpus for training a language model, stage by stage.

Each stage takes the documents that its predecessor kept and returns those that it
keeps; the last one returns them as packed token sequences.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.contamination import remove_contaminated
from tunestar.llm.language import UNKNOWN, UNLEARNED, held_out, identify, learn_prototypes
from tunestar.llm.packing import pack_documents
from tunestar.llm.secrets import redact_secrets
from tunestar.llm.similar import keep_one_of_each
from tunestar.llm.tokens import vocabulary
from tunestar.session import prepare, run_dir
from tunestar.sources.tables import read_named


def keep_natural_language(
    spark: SparkSession, docs: DataFrame, tables_dir: str, wanted: Collection[str] | None = None
) -> DataFrame:
    """Drop documents without letters, null and empty texts included, and label the others.

    A document without a ``lang`` gets the predicted one; a given one stays. With ``wanted``, only documents predicted to be in
    these languages are kept. If no language could be learned, all documents with letters stay, unlabelled. Repeated rows are judged alike,
    and an empty table stays empty.
    """
    prepare(spark)
    prototypes = learn_prototypes(docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    judged = identify(docs, prototypes).filter(F.col("lang_pred") != UNKNOWN)
    if wanted is not None:
        judged = judged.filter(F.col("lang_pred").isin(*wanted, UNLEARNED))
    predicted = F.when(F.col("lang_pred") != UNLEARNED, F.col("lang_pred"))
    return judged.withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Null and empty texts resemble nothing and stay, as do rows without id. Rows that repeat an id are one document and stay together.
    """
    prepare(spark)
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; null and empty texts hold none, and repeated rows are judged alike."""
    prepare(spark)
    return remove_contaminated(docs, read_named(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts and count their characters anew; null texts stay null, and every row is kept."""
    prepare(spark)
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn the documents into training sequences of 4096 tokens; null and empty texts give their end token alone."""
    prepare(spark)
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", keep_natural_language),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    prepare(spark)
    folder = run_dir(spark, "corpus")
    docs = read_named(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
