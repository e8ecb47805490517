"""From raw documents to training tokens: one filter after another, each over what the one before kept.

A stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``. All stages but the last keep
the columns of ``documents``. Repeated rows, NULLs and empty tables are fine in
any stage; its docstring says what becomes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import bpe, language, secrets, simhash, tiling
from sluice.llm.queries import MULTILINGUAL_VOCABULARY, bound_batches, documents, vocabulary_path
from sluice.session import new_run_dir
from sluice.sources.tables import read_dataset

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are clearly in one of the languages that ``lang`` names anywhere.

    NULL texts and texts without a letter go. Where no row has a language, nothing
    can be learned and all documents stay.
    """
    bound_batches(spark)
    pieces = vocabulary_path(MULTILINGUAL_VOCABULARY)
    models = language.train(docs, pieces)
    if not models:
        return docs
    predicted = language.predict(docs, models, pieces)
    return predicted.where((F.col("lang_pred") != language.UNDETERMINED)
                           & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates; rows without an id stay."""
    bound_batches(spark)
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; NULL texts stay."""
    bound_batches(spark)
    found = tiling.with_leaks(docs, read_dataset(spark, f"{tables_dir}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential and ``n_chars`` counted anew; NULL texts stay NULL."""
    bound_batches(spark)
    clean = secrets.redact(docs, secrets.learn_formats(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids as packed 32-bit integers, and whether they decode to its text; NULL is empty."""
    bound_batches(spark)
    encoded = bpe.encode_text(docs.select("doc_id", "lang", "source", "text"), vocabulary_path())
    decoded = bpe.decode_tokens(encoded, vocabulary_path())
    return decoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          "token_ids", (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents table through all stages; each stage's result stays in the run's folder."""
    folder = new_run_dir(spark, "corpus")
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
