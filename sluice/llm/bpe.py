"""Byte-level BPE: text to token ids and back, for any text and any slice of tokens.

The ranks of a public vocabulary are turned into a ``tokenizers`` model once on
the driver; tasks apply it to Arrow batches. A text is cut before each word's
leading space, where the split pattern always starts a new match, so a piece
that recurs in a stretch of texts is merged only once.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from sluice.llm.arrow import steps, stretches

# How a text is divided before merging; merges never cross these matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_START = re.compile(r"(?= \S)")
STRETCH = 600_000  # characters encoded together
REMEMBERED = 100_000  # pieces kept from one stretch to the next; only speed depends on it
RUN = 256  # pieces that one call encodes as one text


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100."""
    spare = iter(range(0x100, 0x200))
    return [chr(b if 0x21 <= b <= 0x7E or 0xA1 <= b != 0xAD else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts that merging leaves just before they become this token."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks) + 256))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@lru_cache(maxsize=4)
def vocabulary(ranks_path: str) -> str:
    """The ranks as the vocabulary and merges of a ``tokenizers`` model with the same ids, in JSON."""
    ranks = read_ranks(ranks_path)
    chars = byte_characters()

    def spell(token: bytes) -> str:
        return "".join(chars[b] for b in token)

    merges = [tuple(map(spell, last_merge(token, ranks)))
              for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    return json.dumps({"vocab": {spell(token): rank for token, rank in ranks.items()}, "merges": merges})


def build_tokenizer(model: str) -> Tokenizer:
    """A tokenizer over a vocabulary in JSON. Pieces recur rarely here, so the library's own cache only costs."""
    known = json.loads(model)
    tokenizer = Tokenizer(models.BPE(vocab=known["vocab"], merges=[tuple(pair) for pair in known["merges"]],
                                     cache_capacity=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


class Encoder:
    """Encodes texts in one worker, merging a piece only where it is new since the last reset."""

    def __init__(self, model: str):
        self.tokenizer = build_tokenizer(model)
        self.length = np.array([len(token) for token in _token_bytes(model)])
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.starts, self.counts, self.width = (np.zeros(0, np.int32) for _ in range(4))

    def learn(self, first: int) -> None:
        """Encode the pieces that got codes from ``first`` on."""
        new = list(self.codes)[first:]
        if new:
            found = *self.encode_pieces(new), [len(piece) for piece in new]
            self.ids, self.starts, self.counts, self.width = (
                np.concatenate([old, more]).astype(np.int32) for old, more in
                zip((self.ids, self.starts, self.counts, self.width), found))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces' ids, each token's first code point within its piece, and each piece's token count."""
        spaced = [i for i, piece in enumerate(pieces) if piece[:1] == " "]
        order = spaced + [i for i, piece in enumerate(pieces) if piece[:1] != " "]
        pieces = [pieces[i] for i in order]
        runs = ["".join(pieces[i:min(i + RUN, len(spaced))]) for i in range(0, len(spaced), RUN)]
        encoded = self.tokenizer.encode_batch_fast(runs + pieces[len(spaced):], add_special_tokens=False)
        ids = np.concatenate([np.array(found.ids, np.int64) for found in encoded])
        raw = np.frombuffer("".join(pieces).encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of each byte
        token_end = np.cumsum(self.length[ids])
        first = np.cumsum([0, *map(len, pieces)])[:-1]
        piece_end = np.cumsum([len(piece.encode()) for piece in pieces])
        counts = np.diff(np.searchsorted(token_end, piece_end, "right"), prepend=0)
        starts = character[token_end - self.length[ids]] - np.repeat(first, counts)
        back = np.argsort(order)
        taken = _spans(np.cumsum(counts)[back] - counts[back], counts[back])
        return ids[taken], starts[taken], counts[back]

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids and character starts of each text, packed as little-endian 32-bit integers."""
        if len(self.codes) > REMEMBERED:
            self.forget()
        codes, known = self.codes, len(self.codes)
        split = [PIECE_START.split(text or "") for text in texts]
        which = np.array([codes.setdefault(piece, len(codes)) for pieces in split for piece in pieces])
        self.learn(known)
        ids, starts, counts, width = self.ids, self.starts, self.counts, self.width[which]
        in_text = np.array([len(pieces) for pieces in split])
        before = np.cumsum(width) - width
        before -= np.repeat(before[np.cumsum(in_text) - in_text], in_text)
        taken = _spans((np.cumsum(counts) - counts)[which], counts[which])
        packed_ids = ids[taken].astype("<u4")
        packed_starts = (starts[taken] + np.repeat(before, counts[which])).astype("<u4")
        ends = np.cumsum(counts[which])[np.cumsum(in_text) - 1].tolist()
        return [(packed_ids[begin:end].tobytes(), packed_starts[begin:end].tobytes())
                for begin, end in zip([0, *ends], ends)]


def _spans(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes ``first[i] .. first[i] + counts[i] - 1`` for every i, one after another."""
    return np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)


@lru_cache(maxsize=2)
def _encoder(model: str) -> Encoder:
    return Encoder(model)


@lru_cache(maxsize=2)
def _token_bytes(model: str) -> list[bytes]:
    """Each id's bytes: the byte table reversed over the model's vocabulary."""
    byte_of = {char: b for b, char in enumerate(byte_characters())}
    vocab = json.loads(model)["vocab"]
    table = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        table[i] = bytes(byte_of[char] for char in token)
    return table


def encode_text(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_starts`` for the whole text of each row.

    Both are binary: little-endian unsigned 32-bit integers, one per token, as
    ``numpy.frombuffer(ids, "<u4")`` reads them. A start is the code point where
    the token's first byte lies, so tokens that split a character share it.
    NULL and empty texts have no tokens. Special tokens are ordinary text.
    """
    model = vocabulary(ranks_path)

    @F.arrow_udf("struct<ids: binary, starts: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for batch in batches:
            for texts in stretches(batch, STRETCH):
                ids, starts = zip(*encoder.encode(texts))
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(starts, pa.binary())],
                                                 ["ids", "starts"])
        encoder.forget()  # the worker lives on for other tasks

    encoded = df.withColumn("token_ids", encode.asNondeterministic()(F.col(text)))
    return encoded.withColumns({"token_starts": F.col("token_ids.starts"), "token_ids": F.col("token_ids.ids")})


def decode_tokens(df: DataFrame, ranks_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the exact bytes that packed token ids stand for; NULL ids give no bytes.

    Any slice of a text's tokens can be decoded. Where it begins or ends within a
    character, ``decoded`` holds that character's remaining bytes;
    ``decoded_text`` turns such bytes into U+FFFD.
    """
    model = vocabulary(ranks_path)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _token_bytes(model)
        for batch in batches:
            for step in steps(batch):
                yield pa.array([b"".join([table[i] for i in np.frombuffer(packed or b"", "<u4").tolist()])
                                for packed in step], pa.binary())

    return df.withColumn("decoded", decode(F.col(ids)))


def decoded_text(df: DataFrame, decoded: str = "decoded") -> DataFrame:
    """Add ``decoded_text``: decoded bytes as text, with U+FFFD for characters cut at an end."""

    @F.arrow_udf("string")
    def as_text(batch: pa.Array) -> pa.Array:
        return pa.array([(raw or b"").decode("utf-8", "replace") for raw in batch.to_pylist()], pa.string())

    return df.withColumn("decoded_text", as_text(F.col(decoded)))
