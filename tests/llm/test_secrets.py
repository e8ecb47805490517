"""Secret scanning. All credentials here are made up for the tests."""

import hashlib
import random
import re
import time

import pytest

from sluice.llm import queries, secrets
from sluice.llm.automaton import Automaton


def random_string(rng, alphabet, size):
    return "".join(rng.choice(alphabet) for _ in range(size))


def test_automaton_learns_a_format():
    rng = random.Random(3)
    learned = Automaton([f"{rng.randrange(100):02d}-{random_string(rng, 'XYZ', 3)}" for _ in range(400)])
    assert 5 < len(learned.states) < 60
    good, short, other = (learned.log_probability(text) for text in ("17-XYX", "17-X", "X7-1YX"))
    assert good > short + 5 and good > other + 5
    assert Automaton([]).log_probability("a") < -10


def test_known_patterns():
    text = 'a Token="abc.def" API_KEY : short passwd=12345 AKIA' + "Z" * 16 + " x" + "a1" * 12 + " ſecret=abcdefgh"
    spans = secrets.Scanner({}).spans(text)
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in spans] == [
        ("assign", 'Token="abc.def'), ("access", "AKIA" + "Z" * 16), ("hex", "a1" * 12)]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        words = " ".join(random_string(rng, "etaoinshr", rng.randint(2, 22)) for _ in range(30))
        key = random_string(rng, "0123456789abcdef", 18)
        rows.append((i, f"é {words} password={key} end" if i % 3 else words))
    bare = random_string(rng, "0123456789abcdef", 18)
    rows += [(900, f"an ordinary sentence and {bare} alone"), (901, None), (902, ""), (903, "4111111111111111"),
             (904, "word " * 40000 + "token: abcdef1")]
    return spark.createDataFrame(rows, "doc_id long, text string"), bare


def test_inferred_format_finds_a_bare_credential(spark, corpus):
    df, bare = corpus
    formats = secrets.learn_formats(df)
    found = {row.doc_id: row for row in secrets.find_secrets(df, formats).collect()}
    span, = found[900].secrets
    assert span.kind == "inferred" and found[900].text[span.start:span.end] == bare
    assert [len(found[i].secrets) for i in (0, 1, 901, 902, 903, 904)] == [0, 1, 0, 0, 0, 1]
    cleaned = {row.doc_id: row.text for row in secrets.redact(df, formats).collect()}
    assert cleaned[900] == "an ordinary sentence and [secret] alone"
    assert re.fullmatch(r"é .* \[secret\] end", cleaned[1])
    assert cleaned[0] == found[0].text and cleaned[901] is None and cleaned[902] == ""
    empty = df.limit(0)
    assert secrets.learn_formats(empty) == {} and secrets.find_secrets(empty, {}).count() == 0


def test_rare_credentials_are_all_learned_from(spark, monkeypatch):
    monkeypatch.setattr(secrets, "Automaton", sorted)
    keys = [f"made-up-{i:02d}" for i in range(40)]
    df = spark.createDataFrame([(f"text {i} " + (f"token={keys[i // 50]}" if i % 50 == 0 else "is plain"),)
                                for i in range(2000)], "text string")
    assert secrets.learn_formats(df, max_rows=50) == {"assign": keys}
    few = secrets.learn_formats(df, max_rows=50, max_examples=7)["assign"]
    assert len(few) == 7 and set(few) < set(keys)


@pytest.mark.parametrize("ordinary", [0, 3, 30])
def test_bare_credential_in_a_small_table(spark, ordinary):
    rng = random.Random(ordinary)
    key, *keys = (random_string(rng, "0123456789abcdef", 18) for _ in range(60))
    words = [random_string(rng, "etaoinshr", 18) for _ in range(ordinary)]
    df = spark.createDataFrame([(f"see {text} here",) for text in [key, *words, *(f"token={k}" for k in keys)]], "text string")
    found = secrets.find_secrets(df, secrets.learn_formats(df)).collect()
    assert [row.text for row in found if any(s.kind == "inferred" for s in row.secrets)] == [f"see {key} here"]


def test_report(spark, corpus, tmp_path):
    corpus[0].write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row.doc_id: row for row in queries.secrets_in_documents(spark, str(tmp_path)).collect()}
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 0, 0)
    assert re.fullmatch(r"assign:\d+:\d+", rows[1].spans)
    assert rows[1].base_sha256 == hashlib.sha256(rows[1].spans.encode()).hexdigest()
    assert rows[901].spans == "" and rows[901].base_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("seed", range(20))
def test_long_strings_apart_from_known_spans(seed):
    rng = random.Random(seed)
    parts = ["token=abcdefgh", "a1" * 12, "AKIA" + "Q" * 18, "plainlongstring0123", "x", "secret: zzzzzzzzzzzzzzzzzz99", "-"]  # made up
    text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(40))
    known = secrets.known_spans(text)
    plain = [found.span() for found in secrets.LONG_STRING.finditer(text)
             if all(end <= found.start() or found.end() <= start for start, end, _, _ in known)]
    assert [found.span() for found in secrets._long_strings(text, known)] == plain


def test_known_spans_equal_a_plain_scan():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice(["AKIA", "0af3", "Z9", " ", "token", "=", '"', "q.", "API_key", ":"]) for _ in range(60))
        spans = {(s["kind"], s["start"], s["end"]) for s in secrets.Scanner({}).spans(text)}
        for kind, start, letters, least in (("access", "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 20), ("hex", "", "0123456789abcdef", 24)):
            at, expected = 0, set()
            while at < len(text):
                end = at + len(start)
                while end < len(text) and text[end] in letters:
                    end += 1
                if text.startswith(start, at) and end > at + len(start):
                    expected |= {(kind, at, end)} if end - at >= least else set()
                    at = end
                else:
                    at += 1
            assert {span for span in spans if span[0] == kind} == expected


def test_many_known_spans_in_one_text_stay_fast():
    text = " ".join(f"token=made-up-{i:06d} plainlongstring{i:06d}" for i in range(20000))
    start = time.process_time()
    assert len(list(secrets._long_strings(text, secrets.known_spans(text)))) == 20000
    assert time.process_time() - start < 3
