"""Language identification: held-out accuracy and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from sluice.llm import language

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def models(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    return language.train(docs.where(~language.held_out("doc_id", 5)), PIECES)


def test_held_out_accuracy(spark, sf001, models):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where(language.held_out("doc_id", 5))
    right, rows = language.predict(docs, models, PIECES).agg(
        F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right / rows > 0.97


def test_odd_rows(spark, models):
    texts = [None, "", " 12² ,!", "The thing is that the other was there " * 3000, "x", "The thing"]
    df = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts * 2)], "id long, text string, lang_pred string")
    found = [(r.lang_pred, r.lang_score) for r in language.predict(df, models, PIECES).orderBy("id").collect()]
    assert found[:6] == found[6:]
    assert found[:3] == [("und", 0.0)] * 3 and found[3] == ("en", 1.0)
    assert all(0 < score <= 1 for _, score in found[3:6])
    assert language.predict(df.limit(0), models, PIECES).count() == 0


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "id long, text string, lang string")
    models = language.train(df, PIECES)
    assert models == {}
    assert {r.lang_pred for r in language.predict(df, models, PIECES).collect()} == {"und"}


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    common = spark.range(30_000).selectExpr("concat('the house and the dog ', id) as text", "'en' as lang")
    rare = spark.createDataFrame([("el perro come en la casa", "es"), (None, "fr"), ("no label", None)], "text string, lang string")
    models = language.train(common.union(rare), PIECES, max_texts=50)
    assert sorted(models) == ["en", "es"]
    found = language.predict(spark.createDataFrame([("la casa",), ("the dog",)], "text string"), models, PIECES)
    assert [row.lang_pred for row in found.collect()] == ["es", "en"]
