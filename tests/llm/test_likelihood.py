"""Text likelihoods: the baseline against plain counting, the model on held-out texts."""

import os
import zlib
from collections import Counter
from math import log10

import pytest

from sluice.llm import likelihood, queries

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("common", [likelihood.COMMON, 20])
def test_scores_of_documents(spark, sf001, monkeypatch, common):
    monkeypatch.setattr(likelihood, "COMMON", common)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in docs}
    counts = Counter(word for i, text in docs.items() if not held[i] for word in [*likelihood.split_words(text), None])
    total = sum(counts.values())
    rows = queries.document_likelihoods(spark, sf001).collect()
    assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    for row in rows:
        tokens = [*likelihood.split_words(docs[row.doc_id]), None]
        base = sum(log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(tokens), total)
        assert row.n_known == sum(counts[t] > 0 for t in tokens)
        assert row.base_score == pytest.approx(base, rel=1e-9)
    new = [r for r in rows if r.held_out]
    print(sum(r.score for r in new) / sum(r.n_tokens for r in new), sum(r.base_score for r in new) / sum(r.n_tokens for r in new))
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b a"), (3, "a b a"), (4, "word " * 50000), (None, "z" * 3000), (5, "never seen é")]
    df = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_tokens int")
    corpus = likelihood.count_words(df.where("doc_id < 5"))
    model = likelihood.fit(corpus, PIECES)
    found = likelihood.score(df, corpus, model).orderBy("n_tokens").collect()
    assert sorted(r.n_tokens for r in found) == [1, 1, 2, 4, 4, 4, 50001]
    assert all(r.log10_probability < 0 for r in found)
    empty = df.limit(0)
    nothing = likelihood.count_words(empty)
    assert (nothing.tokens.sum(), nothing.all_distinct) == (0, 0)
    scored = likelihood.score(df, nothing, likelihood.fit(nothing, PIECES))
    assert {r.n_known for r in scored.collect()} == {0}
    assert likelihood.score(empty, corpus, model).count() == 0
