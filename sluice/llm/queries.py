"""Named jobs over a tables folder: one function per job, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    bpe, hosts, language, lexical, likelihood, neighbours, secrets, sharding, simhash, substrings, templates, tiling)
from sluice.sources.tables import read_dataset

VOCABULARY = "byte_bpe_50k.tiktoken"
ROWS_PER_BATCH = 500
PAGE_RULES = {"org/": hosts.ALLOW, "example.org/es/": hosts.BLOCK, "example.org/en/1": hosts.BLOCK,
              "com/fr/": hosts.ALLOW, "com/de/": hosts.BLOCK}
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def bound_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches small enough for rows that hold whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    bound_batches(spark)
    return read_dataset(spark, f"{tables_dir}/documents.parquet")


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    encoded = bpe.encode_text(documents(spark, tables_dir).select("doc_id", "text"), vocabulary_path())
    decoded = bpe.decode_tokens(encoded.select("doc_id", "token_ids"), vocabulary_path())
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(documents(spark, tables_dir), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; one fold in five is held out of training."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    pieces = vocabulary_path(MULTILINGUAL_VOCABULARY)
    models = language.train(docs.where(~language.held_out("doc_id", 5)), pieces)
    predicted = language.predict(docs.select("doc_id", "text"), models, pieces)
    return predicted.select("doc_id", language.held_out("doc_id", 5).alias("held_out"), "lang_pred",
                            F.col("lang_score").alias("score"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, one row for each document and item."""
    benchmark = read_dataset(spark, f"{tables_dir}/benchmark.parquet")
    found = tiling.with_leaks(documents(spark, tables_dir).select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's credentials: counts by known kind, and all spans as ``kind:start:end``."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.learn_formats(docs)).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span.kind, span.start.cast("string"), span.end.cast("string"))), ",")

    known = F.filter("secrets", lambda span: span.kind != secrets.INFERRED)
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, the URL rule that fits, and whether to use the page."""
    judged = hosts.judge_pages(read_dataset(spark, f"{tables_dir}/pages.parquet"), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near equal bytes; equal texts stay together where they can."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    docs = documents(spark, tables_dir).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("content"))
    placed = sharding.shard_by_size(docs, 16, "size", "content")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after cutting passages of 35 words that stand elsewhere too: word counts and a digest."""
    cut = substrings.remove_repeats(documents(spark, tables_dir).select("doc_id", "text"), window=35)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, gone: total + gone.end - gone.start)
    return cut.select("doc_id", "n_words", removed.alias("n_removed"),
                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under the subword model and the word baseline; one in ten is held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    corpus = likelihood.count_words(docs.where(~language.held_out("doc_id", 10)), group="lang")
    return likelihood.score(docs.drop("lang"), corpus, likelihood.fit(corpus, vocabulary_path())).select(
        "doc_id", language.held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known",
        F.lit(int(corpus.tokens.sum())).cast("long").alias("train_tokens"), "base_score", F.col("log10_probability").alias("score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by cosine."""
    found = neighbours.nearest(read_dataset(spark, f"{tables_dir}/embeddings.parquet"), F.col("id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the terms they share."""
    return lexical.best_documents(documents(spark, tables_dir), read_dataset(spark, f"{tables_dir}/benchmark.parquet"))


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    bound_batches(spark)
    found = templates.extract_text(read_dataset(spark, f"{tables_dir}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
