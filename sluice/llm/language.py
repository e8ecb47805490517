"""Language identification: unigram pieces per language, summed over all segmentations.

Every language gets its own probabilities over the pieces of one fixed public
vocabulary, learned from labelled texts. A text's score under a language is the
probability of its words summed over every way to spell them in pieces.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrow import stretches
from sluice.llm.bpe import read_ranks
from sluice.llm.lattice import Lattice, Remembered, estimate, first_guess
from sluice.llm.sampling import drawn
from sluice.operators.common import broadcast_if_small

LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
PASSES = 2
STRETCH = 400_000  # characters scored together
REMEMBERED = 150_000  # words whose scores a task keeps; only speed depends on it


@lru_cache(maxsize=2)
def _lattice(ranks_path: str) -> Lattice:
    ranks = read_ranks(ranks_path)
    return Lattice(sorted(ranks, key=ranks.get))


def train(labelled: DataFrame, ranks_path: str, text: str = "text", lang: str = "lang",
          max_texts: int = 1000) -> dict[str, np.ndarray]:
    """Each language's log probabilities over the vocabulary's pieces.

    Learns each language from about ``max_texts`` different texts, or all if there
    are fewer, so a rare language is learned as well as a common one. Texts are
    chosen by their hash, whole texts are used, and their words are counted in Spark.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null")
    texts = usable.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
    shares = texts.select("lang", (max_texts / F.greatest("texts", F.lit(1))).alias("share"))
    chosen = usable.join(broadcast_if_small(shares), "lang").where(drawn("text", F.col("share"))).groupBy(
        "lang", F.xxhash64("text")).agg(F.first("text").alias("text"))
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    counts = defaultdict(lambda: ([], []))
    for row in words.groupBy("lang", "word").count().toLocalIterator():
        counts[row[0]][0].append(row[1].encode())
        counts[row[0]][1].append(row[2])
    lattice = _lattice(ranks_path)
    models = {}
    for language, (seen, times) in sorted(counts.items()):
        log_p = first_guess(lattice)
        for _ in range(PASSES):
            log_p = estimate(lattice.expected_counts(seen, np.array(times, float), log_p))
        models[language] = log_p
    return models


def predict(df: DataFrame, models: dict[str, np.ndarray], ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the language's share of the probability over all languages, 0 to 1.

    Only the text counts. ``und`` with score 0 where it is NULL or has no letter,
    or where no language was learned. Of equally likely languages the
    alphabetically first is taken.
    """
    languages = sorted(models)
    weights = np.stack([models[language] for language in languages], axis=1).astype(np.float32) if languages else None

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = _lattice(ranks_path)
        score = Remembered(lambda words: lattice.log_probability(words, weights), REMEMBERED)
        for batch in batches:
            for texts in stretches(batch, STRETCH):
                found = [(UNDETERMINED, 0.0)] * len(texts)
                words = [LETTERS.findall(text.lower()) if languages and any(map(str.isalpha, text or "")) else [] for text in texts]
                scored = [i for i, own in enumerate(words) if own]
                if scored:
                    each = score([word.encode() for i in scored for word in words[i]])
                    starts = np.cumsum([0, *(len(words[i]) for i in scored)])[:-1]
                    total = np.add.reduceat(each, starts, axis=0)
                    share = np.exp(total - total.max(axis=1, keepdims=True))
                    share /= share.sum(axis=1, keepdims=True)
                    for i, row, best in zip(scored, share, share.argmax(axis=1).tolist()):
                        found[i] = languages[best], float(row[best])
                yield pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                                  pa.array([value for _, value in found], pa.float64())],
                                                 ["lang", "score"])

    predicted = df.withColumn("lang_pred", identify.asNondeterministic()(F.col(text)))
    return predicted.withColumns({"lang_score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})


def held_out(id_col: str, folds: int) -> Column:
    """True for about one in ``folds`` rows, chosen by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))
