"""How likely texts are under a subword language model, beside a plain word-frequency baseline.

A text's probability is that of its words, A-Z lower-cased, and of its end. A
word's is summed over every way through its lattice: as a whole, as often as the
corpus has it, or spelled with any pieces of a fixed public vocabulary. Piece
probabilities start from the vocabulary's own order and are fitted to all
distinct words of the corpus, as spelling is for words that are new. Texts of
different groups, such as languages, are counted apart; a new text is scored
together with its likeliest group.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import log, log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrow import gathered, stretches
from sluice.llm.bpe import read_ranks
from sluice.llm.lattice import Lattice, Remembered, estimate, first_guess
from sluice.session import checkpoint_root, materialize

PASSES = 2
STRETCH = 1_000_000  # characters worked on together
WORDS_TOGETHER = 50_000  # distinct words whose pieces are counted together
REMEMBERED = 400_000  # words whose scores a task keeps; only speed depends on it
COMMON = 1_000_000  # a word with at least one in so many tokens is common, so there are no more common words than this
SMOOTHING = 0.1
GROUP_SHARE = 0.05  # of the training texts; smaller groups are counted as one


@lru_cache(maxsize=2)
def _lattice(ranks_path: str) -> Lattice:
    ranks = read_ranks(ranks_path)
    return Lattice(sorted(ranks, key=ranks.get))


def split_words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, A-Z lower-cased."""
    return (text or "").encode().lower().split()


@dataclass
class Corpus:
    """What is known of the training texts, by group, and how often each word occurs in them."""

    texts: np.ndarray
    words: DataFrame  # word binary, counts array<long>
    tokens: np.ndarray  # with one end for each text
    distinct: np.ndarray  # with the end
    all_distinct: int

    def spelled_share(self) -> np.ndarray:
        """Each group's probability of a spelled word: its distinct words among its tokens and distinct words."""
        return np.maximum(self.distinct, 1) / self.scale()

    def scale(self) -> np.ndarray:
        return np.maximum(self.tokens + self.distinct, 1)


def count_words(df: DataFrame, text: str = "text", group: str | None = None) -> Corpus:
    """Word counts over all texts; NULL is a text without words. ``group`` names the column to count apart by."""
    checkpoint_root(df.sparkSession)
    named = df.select(F.col(text).alias("text"), (F.col(group).cast("string") if group else F.lit("")).alias("group"))
    sizes = {row[0]: row[1] for row in named.groupBy("group").count().orderBy(F.desc("count"), "group")
             .limit(int(1 / GROUP_SHARE)).collect()}
    rows = df.count()
    large = [name for name, size in sizes.items() if name is not None and size >= GROUP_SHARE * rows]
    others = rows - sum(sizes[name] for name in large)
    texts = np.array([*(sizes[name] for name in large), *[others] * (others > 0 or not large)])
    number = {name: i for i, name in enumerate(large)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = defaultdict(Counter)
            for own, name in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[number.get(name, len(large))].update(split_words(own.as_py()))
            for at, counted in seen.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array(counted.keys(), pa.binary()), pa.array(np.full(len(counted), at, np.int32)),
                    pa.array(counted.values(), pa.int64())], ["word", "at", "count"])

    counts = F.array(*[F.sum(F.when(F.col("at") == at, F.col("count")).otherwise(0)) for at in range(len(texts))])
    words = materialize(named.mapInArrow(count, "word binary, at int, count long").groupBy("word")
                        .agg(counts.alias("counts")))
    totals = words.agg(F.count("*"), *[F.coalesce(value, F.lit(0)) for at in range(len(texts)) for value in (
        F.sum(F.col("counts")[at]), F.count(F.when(F.col("counts")[at] > 0, 1)))]).first()
    return Corpus(texts, words, np.array(totals[1::2]) + texts, np.array(totals[2::2]) + (texts > 0),
                  totals[0] + (rows > 0))


@dataclass
class PieceModel:
    """Natural log probabilities of spelling, by group: of each piece where it stands, and of stopping after a piece."""

    ranks_path: str
    pieces: np.ndarray
    stop: np.ndarray

    def spell(self, words: list[bytes]) -> np.ndarray:
        """Each word's log probability in each group, summed over all segmentations."""
        return _lattice(self.ranks_path).log_probability(words, self.pieces) + self.stop


def _model(ranks_path: str, counts: np.ndarray, words: np.ndarray) -> PieceModel:
    """Pieces that begin a word, with its space, and pieces that go on are drawn from distributions of their own."""
    begins = np.array([piece[:1] == b" " for piece in _lattice(ranks_path).pieces])
    stop = (words + SMOOTHING) / (counts.sum(axis=0) + 2 * SMOOTHING)
    log_p = np.empty(counts.shape)
    for at in range(counts.shape[1]):
        log_p[begins, at] = estimate(counts[begins, at], SMOOTHING)
        log_p[~begins, at] = estimate(counts[~begins, at], SMOOTHING) + log(1 - stop[at])
    return PieceModel(ranks_path, log_p, np.log(stop))


def fit(corpus: Corpus, ranks_path: str) -> PieceModel:
    """Fit the spelling to the corpus: each pass counts pieces over all segmentations of all distinct words."""
    groups = len(corpus.texts)
    guess = np.exp(first_guess(_lattice(ranks_path)))
    model = _model(ranks_path, np.repeat(guess[:, None], groups, axis=1), np.full(groups, 0.3))
    for _ in range(PASSES):
        counts = np.zeros(model.pieces.shape)
        for at, piece, used in _expected(corpus.words, ranks_path, model.pieces).collect():
            counts[piece, at] = used
        model = _model(ranks_path, counts, np.maximum(0, corpus.distinct - 1))
    return model


def _expected(words: DataFrame, ranks_path: str, log_p: np.ndarray) -> DataFrame:
    """``(at, piece, used)`` over all distinct words; at most one row for each group and piece of the vocabulary."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(ranks_path)
        total = np.zeros(log_p.shape)
        for table in gathered(batches, WORDS_TOGETHER):
            occurs = table["counts"].combine_chunks().flatten().to_numpy().reshape(len(table), -1) > 0
            for at in range(log_p.shape[1]):
                own = table["word"].filter(pa.array(occurs[:, at])).to_pylist()
                total[:, at] += lattice.expected_counts(own, np.ones(len(own)), log_p[:, at])
        piece, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(piece, pa.int32()),
                                          pa.array(total[piece, at])], ["at", "piece", "used"])

    return words.mapInArrow(spread, "at int, piece int, used double").groupBy("at", "piece").agg(F.sum("used"))


def _digest(word: bytes) -> int:
    """Spark's ``xxhash64`` of a binary value."""
    value = xxhash.xxh64_intdigest(word, 42)
    return value - 2**64 if value >> 63 else value


def score(df: DataFrame, corpus: Corpus, model: PieceModel, text: str = "text") -> DataFrame:
    """Replace each text by ``n_tokens``, ``n_known``, ``base_score`` and ``log10_probability``.

    Tokens are the words and one end; known ones occur in the corpus. The
    baseline is the sum of log10 of (count + 0.1) / (tokens + 0.1 * (distinct + 1)).
    The model gives the probability of the text together with its likeliest
    group. NULL and empty texts are an end alone. Counts of common words go to
    every task, the others are looked up by a join.
    """
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    hashed = corpus.words.select(F.xxhash64("word").alias("hash"), "counts", total.alias("count"))
    table = hashed.where(F.col("count") >= max(1.0, corpus.tokens.sum() / COMMON)).toArrow().combine_chunks().sort_by("hash")
    groups, scale = len(corpus.texts), corpus.scale()
    common = df.sparkSession.sparkContext.broadcast((
        table["hash"].to_numpy(), table["count"].to_numpy(),
        table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, groups).astype(np.float32)))
    share = np.log(corpus.spelled_share())
    ends = np.log10(corpus.texts + SMOOTHING) - np.log10(scale + SMOOTHING)
    starts = np.log10((corpus.texts + SMOOTHING) / (corpus.texts + SMOOTHING).sum())
    entry = np.dtype([("hash", np.int64), ("common", bool), ("base", np.float64), ("model", np.float64, (groups,))])

    def describe(words: list[bytes]) -> np.ndarray:
        hashes, counts, by_group = common.value
        found = np.zeros(len(words), entry)
        found["hash"] = [_digest(word) for word in words]
        spelled = model.spell(words) + share
        found["model"] = spelled / log(10)
        if len(hashes):
            at = np.minimum(np.searchsorted(hashes, found["hash"]), len(hashes) - 1)
            known = found["common"] = hashes[at] == found["hash"]
            found["base"][known] = np.log10(counts[at[known]] + SMOOTHING)
            seen = np.log(np.maximum(by_group[at[known]] / scale, 1e-300))
            found["model"][known] = np.logaddexp(seen, spelled[known]) / log(10)
        return found

    @F.arrow_udf("struct<tokens: long, common: long, base: double, model: double, at: int, "
                 "rare: array<struct<hash: long, spelled: double>>>")
    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Remembered(describe, REMEMBERED)
        for batch in batches:
            for texts in stretches(batch, STRETCH):
                split = [split_words(own) for own in texts]
                length, each = np.array([len(words) for words in split]), np.arange(len(split))
                owner = np.repeat(each, length)
                words = known([word for own in split for word in own])
                by_group = np.stack([np.bincount(owner, words["model"][:, at], len(split)) for at in range(groups)], axis=1)
                best = (by_group + ends + starts).argmax(axis=1)
                rare = ~words["common"]
                spelled = words["model"][rare, best[owner[rare]]]
                listed = np.bincount(owner[rare], minlength=len(split))
                own = by_group[each, best] - np.bincount(owner[rare], spelled, len(split)) + (ends + starts)[best]
                yield pa.StructArray.from_arrays([
                    pa.array(length + 1), pa.array(length - listed),
                    pa.array(np.bincount(owner, words["base"], len(split))), pa.array(own), pa.array(best.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(listed)), pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(words["hash"][rare]), pa.array(spelled)], ["hash", "spelled"])),
                ], ["tokens", "common", "base", "model", "at", "rare"])

    new = ["n_tokens", "n_known", "base_score", "log10_probability"]
    kept = [c for c in df.columns if c not in (text, *new)]
    rows = materialize(df.withColumn("_found", look_up.asNondeterministic()(F.col(text)))
                       .select(*kept, "_found", F.monotonically_increasing_id().alias("_row")))
    in_group = F.col("counts")[F.col("at")] / F.array(*map(F.lit, scale.astype(float).tolist()))[F.col("at")]
    rare = (rows.select("_row", "_found.at", F.explode("_found.rare").alias("word")).select("_row", "at", "word.*")
            .join(hashed, "hash", "left").groupBy("_row").agg(
                F.count("count").alias("_known"),
                F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("_base"),
                F.sum(F.when(in_group > 0, F.log10(in_group + F.pow(F.lit(10.0), "spelled")))
                      .otherwise(F.col("spelled"))).alias("_model")))
    texts, tokens = int(corpus.texts.sum()), int(corpus.tokens.sum())
    whole = log10(tokens + SMOOTHING * (corpus.all_distinct + 1))
    values = [F.col("_found.tokens"), F.col("_found.common") + F.coalesce("_known", F.lit(0)) + int(texts > 0),
              F.col("_found.base") + F.coalesce("_base", F.lit(0.0)) + log10(texts + SMOOTHING)
              - F.col("_found.tokens") * whole,
              F.col("_found.model") + F.coalesce("_model", F.lit(0.0))]
    return rows.join(rare, "_row", "left").select(*kept, *[value.alias(name) for value, name in zip(values, new)])
