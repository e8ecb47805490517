"""Byte-level BPE against the tiktoken library and exact round trips."""

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = ["", "a", " ", "  two  spaces ", "It's we'll don't", "tab\tand\n\n new  line \r\n", "aaaaaaaaaaaaaaaaa",
         "naïve café 漢字 🙂🙂", "<|endoftext|>", "x" * 5000, "12345 67,89", " \x1c a\x85b　c ", None]


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(RANKS),
                             special_tokens={})


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.vocabulary(RANKS))


@settings(max_examples=400, deadline=None)
@given(text=st.text() | st.text(alphabet=" \n\t'sabtehr.,1é\x1c ", max_size=40))
def test_any_text_encodes_as_the_reference_does(text, reference, encoder):
    text = text.encode("utf-8", "ignore").decode()
    assert np.frombuffer(encoder.encode([text])[0][0], "<u4").tolist() == reference.encode_ordinary(text)


def test_round_trip_offsets_and_odd_rows(spark, reference):
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS + TEXTS)], "id long, text string, token_ids string")
    rows = bpe.decoded_text(bpe.decode_tokens(bpe.encode_text(df, RANKS), RANKS)).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        text = row.text or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        starts = np.frombuffer(row.token_starts, "<u4").tolist()
        assert ids == reference.encode_ordinary(text)
        assert bytes(row.decoded).decode() == row.decoded_text == text
        expected, at = [], 0
        char_of = [i for i, char in enumerate(text) for _ in char.encode()]
        for token in ids:
            expected.append(char_of[at])
            at += len(reference.decode_single_token_bytes(token))
        assert starts == expected


def test_slices_may_cut_a_character(spark, reference):
    ids = reference.encode_ordinary("漢")
    assert len(ids) > 1
    packed = bytearray(np.array(ids[1:], "<u4").tobytes())
    row = bpe.decoded_text(bpe.decode_tokens(spark.createDataFrame([(packed,)], "token_ids binary"), RANKS)).first()
    assert bytes(row.decoded) == "漢".encode()[len(reference.decode_single_token_bytes(ids[0])):]
    assert set(row.decoded_text) == {"�"}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id long, text string")
    assert bpe.decode_tokens(bpe.encode_text(empty, RANKS), RANKS).columns == [
        "id", "text", "token_ids", "token_starts", "decoded"]
    assert bpe.encode_text(empty, RANKS).count() == 0
