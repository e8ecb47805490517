"""Passages that stand more than once in a corpus, found by counting every window of words.

Rows are dealt into small stretches by a hash. A stretch sends each of its
windows' Rabin-Karp codes once, packed by code range, however many of its rows
share it; the ranges are counted apart from each other, and each stretch gets
back those of its codes that start elsewhere too. Covered words then merge into
the longest intervals to remove.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

ROWS_PER_STRETCH = 250
BYTES_PER_STRETCH = 4_000_000  # fewer rows of long texts share a stretch
BYTES_PER_RANGE = 24_000_000  # of text, whose windows are counted in one task
FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(FACTOR, -1, 2**64)
INTERVALS = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()))


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]).cumprod(dtype=np.uint64)


def window_codes(texts: list[list[bytes]], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Code of each run of ``window`` words within one text, and its first word's place among all texts' words."""
    digests = {word: xxhash.xxh64_intdigest(word) for word in {word for words in texts for word in words}}
    values = np.array([digests[word] for words in texts for word in words], np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(FACTOR, len(values))[:-1], dtype=np.uint64)])
    ends = np.repeat(np.cumsum([len(words) for words in texts], dtype=np.int64), [len(words) for words in texts])
    starts = np.flatnonzero(np.arange(len(values)) + window <= ends)
    return (sums[starts + window] - sums[starts]) * _powers(INVERSE, len(values))[starts], starts


def split_words(texts: pa.ChunkedArray) -> list[list[bytes]]:
    """Words are runs without ASCII white space, as they stand; NULL has none."""
    return [(text or b"").split() for text in texts.cast(pa.binary()).to_pylist()]


def _twice(codes: np.ndarray) -> np.ndarray:
    """Distinct codes in order, those that occur more than once two times."""
    codes = np.sort(codes)
    return np.concatenate([codes[:2], codes[2:][codes[2:] != codes[:-2]]])


def _among(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The codes that are known, where ``known`` is in ascending order."""
    return codes[known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes] if len(known) else known


def covered(starts: np.ndarray, window: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change)[:-1] > 0


def _cut(words: list[bytes], remove: np.ndarray) -> tuple[bytes, list[dict[str, int]]]:
    """The words that stay, joined by single spaces, and the longest runs of the others."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], remove.astype(np.int8), [0]]))).tolist()
    intervals = [{"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])]
    kept = [words[i] for i in np.flatnonzero(~remove).tolist()] if intervals else words
    return b" ".join(kept), intervals


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """Cut every word that lies in a passage of ``window`` words which also starts anywhere else.

    The text keeps its other words, joined by single spaces; NULL stays NULL.
    ``n_words`` counts the words before, ``removed`` lists the longest removed
    intervals by word, ends exclusive. Repeats within one text count, and all are
    judged on the input, so no copy of a repeated passage stays. ``key`` deals
    rows out and should tell most rows apart; it may repeat or be NULL. All
    columns travel with the text, so pass only those that are needed.
    """
    kept = [c for c in df.columns if c not in ("n_words", "removed")]
    rows, size = df.agg(F.count("*"), F.sum(F.octet_length(text))).first()
    stretches, ranges = max(rows // ROWS_PER_STRETCH, (size or 0) // BYTES_PER_STRETCH) + 1, (size or 0) // BYTES_PER_RANGE + 1
    dealt = df.select(*kept, F.pmod(F.xxhash64(key, text), F.lit(stretches)).alias("_stretch"))
    width = np.uint64(2**64 // ranges + 1) if ranges > 1 else None

    def outline(rows: pa.Table) -> pa.Table:
        codes = _twice(window_codes(split_words(rows[text]), window)[0])
        number = codes // width if width else np.zeros(len(codes), np.uint64)
        found, first = np.unique(number, return_index=True)
        packed = [part.tobytes() for part in np.split(codes, first[1:])] if len(found) else []
        return pa.table({"range": pa.array(found.astype(np.int64)), "codes": pa.array(packed, pa.binary()),
                         "_stretch": pa.array([rows["_stretch"][0].as_py()] * len(found), pa.int64())})

    def count(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part, np.uint64) for part in rows["codes"].to_pylist()]
        every = np.sort(np.concatenate(parts))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        shared = [np.unique(_among(part, repeated)) for part in parts]
        some = np.array([len(part) > 0 for part in shared])
        return pa.table({"_stretch": rows["_stretch"].filter(pa.array(some)),
                         "codes": pa.array([part.tobytes() for part in shared if len(part)], pa.binary())})

    def cut(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        texts = split_words(rows[text])
        codes, starts = window_codes(texts, window)
        shared = np.frombuffer(b"".join(repeated["codes"].to_pylist()), np.uint64)
        bounds = np.cumsum([0, *map(len, texts)])
        remove = covered(starts[np.isin(codes, shared)], window, int(bounds[-1]))
        results = [_cut(words, remove[first:last]) for words, first, last in zip(texts, bounds, bounds[1:])]
        missing = rows[text].is_null().to_pylist()
        cleaned = pa.array([None if gone else left.decode() for gone, (left, _) in zip(missing, results)], pa.string())
        at = kept.index(text)
        return (rows.select(kept).set_column(at, text, cleaned)
                .append_column("n_words", pa.array([len(words) for words in texts], pa.int64()))
                .append_column("removed", pa.array([intervals for _, intervals in results], pa.list_(
                    pa.struct([("start", pa.int32()), ("end", pa.int32())])))))

    codes = dealt.groupBy("_stretch").applyInArrow(outline, "range long, codes binary, _stretch long")
    repeated = codes.groupBy("range").applyInArrow(count, "_stretch long, codes binary")
    schema = StructType([df.schema[c] for c in kept]).add("n_words", "long").add("removed", INTERVALS)
    return dealt.groupBy("_stretch").cogroup(repeated.groupBy("_stretch")).applyInArrow(cut, schema)
