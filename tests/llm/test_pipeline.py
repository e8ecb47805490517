"""The corpus pipeline on small tables with planted cases. All credentials are made up for the test."""

import random

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(1)
    docs = [r for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(150).collect()]
    words = [w for r in docs if r.lang == "en" for w in r.text.split()]

    def invent(count):
        return " ".join(rng.choice(words) for _ in range(count))

    item, copy = invent(40), invent(400)
    planted = [(10_001, f"{invent(50)} {item} {invent(50)}"), (10_002, copy), (10_003, copy + " again"), (10_004, None),
               (10_005, ""), (10_006, "12 34 !"), (10_007, f"{invent(60)} password=abc123def {invent(5)}"),
               (10_008, invent(300)), (10_008, None)]
    rows = [(i, t, "en", None, len(t or "")) for i, t in planted]
    spark.createDataFrame(rows, SCHEMA).union(spark.createDataFrame([tuple(r) for r in docs], SCHEMA)).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_planted_cases(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r for r in docs.where("doc_id > 10000").collect()})
    assert [sorted(i - 10_000 for i in rows) for rows in kept] == [
        [1, 2, 3, 7, 8], [1, 2, 7, 8], [2, 7, 8], [2, 7, 8]]
    assert "[secret]" in kept[3][10_007].text and "abc123" not in kept[3][10_007].text
    assert kept[3][10_007].n_chars == len(kept[3][10_007].text)
    assert kept[3][10_008].text == kept[0][10_008].text
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert tokens.keys() == {r.doc_id for r in docs.collect()} and all(r.exact for r in tokens.values())
    assert all(len(np.frombuffer(r.token_ids, "<u4")) == r.n_tokens for r in tokens.values())


def test_empty_table_in_every_stage(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
