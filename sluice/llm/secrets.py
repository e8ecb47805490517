"""Credentials in text: known patterns, and anything else written in a credential's format.

The known patterns label credentials in the whole corpus. From these, and from
ordinary strings of a sample of it, probabilistic automata are inferred. A long
string of letters and digits anywhere is then a secret too if a credential's
automaton explains its format so much better than the ordinary one that it
outweighs how rare credentials are. Ordinary strings are learned in two halves,
and each string is judged by the half it is not in: a bare credential among them
does not vouch for itself.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.arrow import steps
from sluice.llm.automaton import Automaton
from sluice.llm.sampling import drawn

# Kind, pattern, the group that must reach a length, and that length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
INFERRED = "inferred"
ORDINARY = ("ordinary", "ordinary, other half")
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIXED = re.compile(r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")
ODDS = 14.0  # natural log: fewer than one candidate in a million is a credential
EVEN = math.log(1 / 10)  # for each character while no ordinary string is known: all ten kinds are as likely
SPANS = "array<struct<kind: string, start: int, end: int>>"
REMEMBERED = 4_000_000  # characters of judged strings that a worker keeps; only speed depends on it


def known_spans(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, value)`` of each known pattern's matches, leftmost first within a kind."""
    return [(found.start(), found.end(), kind, found[group]) for kind, pattern, group, least in PATTERNS
            for found in pattern.finditer(text) if found.end(group) - found.start(group) >= least]


def _long_strings(text: str, known: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """Long strings that no known pattern touches, found in one pass over both in order."""
    waiting, reached = deque(sorted((start, end) for start, end, _, _ in known)), 0
    for found in LONG_STRING.finditer(text):
        while waiting and waiting[0][0] < found.end():
            reached = max(reached, waiting.popleft()[1])
        if reached <= found.start():
            yield found


def _half(value: str) -> int:
    """The half of the ordinary strings that a value belongs to."""
    return zlib.crc32(value.encode()) % 2


def learn_formats(df: DataFrame, text: str = "text", max_rows: int = 20_000,
                  max_examples: int = 500) -> dict[str, Automaton]:
    """An automaton for each kind of credential that the known patterns label, and one for each half of the ordinary strings.

    Credentials are taken from all rows, as they may be rare, and ordinary strings
    from about ``max_rows`` rows, chosen by a hash of the text. Of each kind at most
    ``max_examples`` distinct strings are learned from, chosen by a hash too.
    """

    @F.arrow_udf("array<struct<kind: string, value: string>>")
    def label(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
        for batch, sampled in batches:
            for step, with_ordinary in zip(steps(batch), steps(sampled)):
                rows = []
                for own, ordinary in zip(step, with_ordinary):
                    known = known_spans(own)
                    rows.append([{"kind": found[2], "value": found[3]} for found in known]
                                + [{"kind": ORDINARY[_half(found[0])], "value": found[0]} for found in (_long_strings(own, known) if ordinary else ())])
                yield pa.array(rows, kind)

    texts = df.select(F.col(text).alias("text")).where("text is not null")
    sampled = drawn("text", max_rows / max(1, texts.count()))
    labelled = (texts.select(F.explode(label.asNondeterministic()("text", sampled)).alias("found")).select("found.*").distinct()
                .withColumn("draw", F.pmod(F.xxhash64("value"), F.lit(1_000_000))))
    place = F.row_number().over(Window.partitionBy("kind").orderBy("draw", "value"))
    examples = defaultdict(list)
    for row in labelled.withColumn("place", place).where(F.col("place") <= max_examples).collect():
        examples[row.kind].append(row.value)
    return {kind: Automaton(values) for kind, values in examples.items()}


class Scanner:
    """Finds secrets in one worker, remembering the strings it has judged."""

    def __init__(self, formats: dict[str, Automaton]):
        self.ordinary = [formats.get(kind) for kind in ORDINARY]
        self.secret = [automaton for kind, automaton in formats.items() if kind not in ORDINARY]
        self.judged: dict[str, bool] = {}
        self.held = 0

    def is_secret(self, value: str) -> bool:
        if value not in self.judged:
            self.held += len(value)
            if self.held > REMEMBERED:
                self.judged.clear()
                self.held = len(value)
            best = max(automaton.log_probability(value) for automaton in self.secret)
            others = self.ordinary[1 - _half(value)]
            self.judged[value] = best - (others.log_probability(value) if others else EVEN * len(value)) > ODDS
        return self.judged[value]

    def spans(self, text: str | None) -> list[dict]:
        known = known_spans(text or "")
        order = {kind: i for i, (kind, *_) in enumerate(PATTERNS)}
        spans = [(start, order[kind], end, kind) for start, end, kind, _ in known]
        if self.secret:
            spans += [(found.start(), len(order), found.end(), INFERRED) for found in _long_strings(text or "", known)
                      if MIXED.search(found[0]) and self.is_secret(found[0])]
        return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(spans)]


def find_secrets(df: DataFrame, formats: dict[str, Automaton], text: str = "text") -> DataFrame:
    """Add ``secrets``: the kind, start and end of each credential in the whole text, by start.

    Positions count code points, ends are exclusive. The known kinds may overlap
    each other; ``inferred`` spans touch none of them. NULL and empty texts have
    an empty list. Without formats only the known patterns are found.
    """

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        scanner = Scanner(formats)
        for batch in batches:
            for step in steps(batch):
                yield pa.array([scanner.spans(own) for own in step], kind)

    return df.withColumn("secrets", find.asNondeterministic()(F.col(text)))


def redact(df: DataFrame, formats: dict[str, Automaton], text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every credential in a text by ``mark``; overlapping ones by one mark. NULL texts stay NULL."""

    @F.arrow_udf("string")
    def cleaned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(formats)
        for batch in batches:
            for step in steps(batch):
                yield pa.array([own and _cut(own, scanner.spans(own), mark) for own in step], pa.string())

    return df.withColumn(text, cleaned.asNondeterministic()(F.col(text)))


def _cut(text: str, spans: list[dict], mark: str) -> str:
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done:span["start"]], mark]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]
