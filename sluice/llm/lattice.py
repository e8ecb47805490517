"""Segmentation lattices: the probability of a word summed over every way to spell it with vocabulary pieces.

A word is any bytes without white space, preceded by one space. Its pieces are
independent draws from one distribution, so the word's probability is the sum
over all segmentations of the product of their pieces' probabilities, which a
forward recursion in log space gives without listing them. Words of similar
length are worked through together as columns of one array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

SHORT = 8  # bytes; longer pieces are rare and only looked for where one begins
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so that a rolling code keeps all 64 bits
SLOT_BITS = 22
BLOCK_BYTES = 1 << 18  # padded bytes worked on together


def _log_sum(values: np.ndarray) -> np.ndarray:
    """log(sum(exp(values))) along the first axis; -inf where all are -inf."""
    top = values.max(axis=0)
    safe = np.where(np.isneginf(top), 0.0, top)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(values - safe).sum(axis=0)) + safe


class Lattice:
    """All occurrences of a fixed vocabulary's pieces in words.

    ``pieces`` should include every single byte, so that each word has a segmentation;
    those with a space inside occur in no word and are left out. Probabilities are given per
    piece, in the order of ``self.pieces``, as natural logarithms: one column for each model.
    """

    def __init__(self, pieces: list[bytes]):
        self.pieces = [piece for piece in pieces if piece and b" " not in piece[1:]]
        codes = np.zeros(len(self.pieces), np.uint64)
        beginnings = set()  # of pieces over SHORT bytes
        for i, piece in enumerate(self.pieces):
            code = 0
            for size, byte in enumerate(piece):
                if size >= SHORT:
                    beginnings.add(code)
                code = (code * int(FACTOR) + byte + 1) % 2**64
            codes[i] = code
        self.codes = codes
        self.order = np.argsort(codes)
        self.taken = np.zeros(1 << SLOT_BITS, bool)
        self.taken[self._slot(codes)] = True
        self.holder = np.zeros(1 << SLOT_BITS, np.int32)  # one of the pieces with this slot
        self.holder[self._slot(codes)] = np.arange(len(codes))
        self.begins = np.zeros(1 << SLOT_BITS, bool)
        self.begins[self._slot(np.array(list(beginnings), np.uint64))] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return ((codes ^ (codes >> np.uint64(29))) * FACTOR) >> np.uint64(64 - SLOT_BITS)

    def _find(self, code: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Where codes may be those of pieces, and the pieces there; -1 where there is none."""
        slot = self._slot(code)
        maybe = np.nonzero(self.taken[slot])
        code, piece = code[maybe], self.holder[slot[maybe]]
        other = np.nonzero(self.codes[piece] != code)[0]  # no piece, or one that shares its slot
        at = np.searchsorted(self.codes, code[other], sorter=self.order)
        at = self.order[np.minimum(at, len(self.order) - 1)]
        piece[other] = np.where(self.codes[at] == code[other], at, -1)
        return maybe, piece

    def _long(self, text: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Pieces over SHORT bytes as columns of (word, start, end, piece), from the codes of SHORT bytes at every start."""
        start, word = np.nonzero(self.begins[self._slot(code)])
        code, end, found = code[start, word], start + SHORT, [np.empty((4, 0), np.int64)]
        while len(code):
            inside = end < len(text)
            start, word, end, code = start[inside], word[inside], end[inside], code[inside]
            code = code * FACTOR + text[end, word]
            end = end + 1
            (maybe,), piece = self._find(code)
            found.append(np.stack([word[maybe], start[maybe], end[maybe], piece])[:, piece >= 0])
            goes_on = self.begins[self._slot(code)]
            start, word, end, code = start[goes_on], word[goes_on], end[goes_on], code[goes_on]
        return np.concatenate(found, axis=1)

    def _blocks(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Words' indexes, their lengths, the piece at [length - 1, start, word], -1 where there is none, and longer pieces."""
        length = np.array([len(word) + 1 for word in words])
        order = np.argsort(length, kind="stable")
        first = 0
        while first < len(words):
            shortest = int(length[order[first]])
            width = shortest + shortest // 4 + 2
            fitting = int(np.searchsorted(length[order], width, "right"))
            last = max(first + 1, min(fitting, first + BLOCK_BYTES // width))
            chosen = order[first:last]
            width = int(length[chosen].max())
            text = np.frombuffer(b"".join([(b" " + words[i]).ljust(width, b"\0") for i in chosen]), np.uint8)
            text = text.reshape(len(chosen), width).T.astype(np.uint64) + np.uint64(1)
            found = np.full((min(SHORT, width), width, len(chosen)), -1, np.int32)
            code = np.zeros_like(text)
            for size in range(1, len(found) + 1):
                code = code[:width - size + 1] * FACTOR + text[size - 1:]
                maybe, piece = self._find(code)
                found[size - 1][maybe] = piece
            yield chosen, length[chosen], found, self._long(text, code) if width > SHORT else np.empty((4, 0), np.int64)
            first = last

    @staticmethod
    def _by_place(long: np.ndarray, place: np.ndarray, width: int) -> list[np.ndarray]:
        """Longer pieces apart for each place, which is their start or end, from 0 to ``width``."""
        order = np.argsort(place, kind="stable")
        return np.split(long[:, order], np.searchsorted(place[order], np.arange(1, width + 1)), axis=1)

    def _forward(self, found: np.ndarray, long: np.ndarray, log_p: np.ndarray) -> np.ndarray:
        """Log probability of reaching each byte, by [byte, word, model]."""
        width, words = found.shape[1:]
        ending = self._by_place(long, long[2], width)
        reached = np.full((width + 1, words, log_p.shape[1]), -np.inf)
        reached[0] = 0
        for end in range(1, width + 1):
            sizes = range(1, min(end, len(found)) + 1)
            reached[end] = _log_sum(np.stack([reached[end - size] + log_p[found[size - 1, end - size]]
                                              for size in sizes]))
            word, start, _, piece = ending[end]
            if len(word):
                np.logaddexp.at(reached[end], word, reached[start, word] + log_p[piece])
        return reached

    def log_probability(self, words: list[bytes], log_p: np.ndarray) -> np.ndarray:
        """Each word's log probability under each model: ``(words, models)``."""
        log_p = np.vstack([log_p, np.full(log_p.shape[1], -np.inf)])  # the last row serves index -1
        total = np.zeros((len(words), log_p.shape[1]))
        for chosen, length, found, long in self._blocks(words):
            total[chosen] = self._forward(found, long, log_p)[length, np.arange(len(chosen))]
        return total

    def expected_counts(self, words: list[bytes], weights: np.ndarray, log_p: np.ndarray) -> np.ndarray:
        """How often each piece is used in the weighted words, averaged over all segmentations under one model."""
        padded = np.append(log_p, -np.inf)[:, None]
        counts = np.zeros(len(self.pieces) + 1)
        for chosen, length, found, long in self._blocks(words):
            width, each = found.shape[1], np.arange(len(chosen))
            ahead = self._forward(found, long, padded)[:, :, 0]
            starting = self._by_place(long, long[1], width)
            behind = np.full((width + len(found) + 1, len(chosen)), -np.inf)
            total = ahead[length, each]
            for start in range(width, -1, -1):
                if start < width:
                    steps = np.stack([padded[found[size, start], 0] + behind[start + size + 1] for size in range(len(found))])
                    behind[start] = _log_sum(steps)
                    share = np.exp(ahead[start] + steps - total) * weights[chosen]
                    counts += np.bincount(found[:, start].ravel() % len(counts), share.ravel(), len(counts))
                    word, _, end, piece = starting[start]
                    if len(word):
                        steps = padded[piece, 0] + behind[end, word]
                        np.logaddexp.at(behind[start], word, steps)
                        np.add.at(counts, piece, np.exp(ahead[start, word] + steps - total[word]) * weights[chosen[word]])
                behind[start, length == start] = 0
        return counts[:-1]


def estimate(counts: np.ndarray, smoothing: float = 0.1) -> np.ndarray:
    """Log probabilities from piece counts; every piece keeps some."""
    return np.log((counts + smoothing) / (counts.sum() + smoothing * len(counts)))


def first_guess(lattice: Lattice) -> np.ndarray:
    """Log probabilities that fall with a piece's place in the vocabulary, which lists frequent pieces first."""
    return estimate(1.0 / np.arange(10, 10 + len(lattice.pieces)), 0.0)


class Remembered:
    """Scores of words in one task: each word's row is worked out once until ``most`` words are held."""

    def __init__(self, score: Callable[[list[bytes]], np.ndarray], most: int):
        self.score, self.most = score, most
        self.codes: dict[bytes, int] = {}
        self.rows: np.ndarray | None = None

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.codes) > self.most:
            self.codes, self.rows = {}, None
        known, codes = len(self.codes), self.codes
        which = np.array([codes.setdefault(word, len(codes)) for word in words], np.int64)
        if len(codes) > known or self.rows is None:
            new = self.score(list(codes)[known:])
            self.rows = new if self.rows is None else np.concatenate([self.rows, new])
        return self.rows.take(which, axis=0)
