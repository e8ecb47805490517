"""Segmentation lattices against listing every segmentation."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from sluice.llm.lattice import Lattice, estimate

PIECES = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"aba", b"ba", b"bab", "é".encode(), b" ab", b"abababab", b"b c",
                                               b"babababab", b" ababababa", b"ababababab"]


def segmentations(word):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in PIECES and b" " not in word[1:size]:
            for rest in segmentations(word[size:]):
                yield [word[:size], *rest]


@pytest.fixture(scope="module")
def lattice():
    return Lattice(PIECES)


def test_marginals_and_expected_counts(lattice):
    rng = np.random.default_rng(1)
    log_p = np.log(rng.dirichlet(np.ones(len(lattice.pieces)), 2)).T
    index = {piece: i for i, piece in enumerate(lattice.pieces)}
    words = [b"a", b"ab", b"ababababab", "aéb".encode(), b"", b"\0a", b"babbab"] + [
        bytes(random.Random(i).choices(b"abc", k=i % 13)) for i in range(40)]
    scores = lattice.log_probability(words, log_p)
    expected, weights = Counter(), np.arange(1.0, len(words) + 1)
    for word, weight, score in zip(words, weights, scores):
        ways = list(segmentations(b" " + word))
        sums = [[sum(log_p[index[p], k] for p in way) for way in ways] for k in (0, 1)]
        assert np.allclose(score, [math.log(sum(map(math.exp, s))) for s in sums])
        for way, value in zip(ways, sums[0]):
            for piece in way:
                expected[piece] += weight * math.exp(value - score[0])
    found = lattice.expected_counts(words, weights, log_p[:, 0])
    assert np.allclose(found, [expected[piece] for piece in lattice.pieces])


def test_pieces_of_any_length_count():
    pieces = [b" ", b"-", b"-" * 9, b" " + b"-" * 64]
    lattice = Lattice(pieces)
    assert lattice.pieces == pieces
    log_p = np.log([[0.5], [1e-30], [0.25], [0.125]])  # single dashes hardly count
    found = lattice.log_probability([b"-" * 9, b"-" * 64, b"-" * 73], log_p)[:, 0]
    assert np.allclose(found, np.log([0.5 * 0.25, 0.125, 0.125 * 0.25]))


def test_very_long_word_and_no_words(lattice):
    log_p = estimate(np.ones(len(lattice.pieces)))[:, None]
    long, short = lattice.log_probability([b"ab" * 20000, b"ab"], log_p)[:, 0]
    assert -1e6 < long < short < 0 and math.isfinite(long)
    assert lattice.log_probability([], log_p).shape == (0, 1)
