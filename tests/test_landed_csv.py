"""CSV line rules. The lines below are made up for the test."""

from __future__ import annotations

import math

from sluice.schemas import LANDING_LINES
from sluice.session import new_run_dir
from sluice.sources.landed_csv import classify_lines, ingest_landed_csv

LINES = [
    ("id,timestamp,value,category", "header"),
    (" id , timestamp ,value,category ", "header"),
    ("1,2026-03-01 00:00:00,1.5,A", "parsed"),
    (" 2 , 2026-03-01 00:00:00.123456 , 2 , b ", "parsed"),
    ("3,,,", "parsed"),
    ("4,2026-03-01 00:00:00,NaN,C", "parsed"),
    ("5,2026-03-01 00:00:00,-1.5e2,", "parsed"),
    ("-6,2026-03-01 00:00:00.5,.5,A", "parsed"),
    ("", "rejected"),
    ("7,2026-03-01 00:00:00,1.0", "rejected"),
    ("8,2026-03-01 00:00:00,1.0,A,extra", "rejected"),
    ("9,2026-03-01 00:00:00,n/a,A", "rejected"),
    ("10,2026-02-30 00:00:00,1.0,A", "rejected"),
    ("11,2026-03-01 24:00:00,1.0,A", "rejected"),
    ("x12,2026-03-01 00:00:00,1.0,A", "rejected"),
    ("99999999999999999999,2026-03-01 00:00:00,1.0,A", "rejected"),
    ("13,2026-03-01T00:00:00,1.0,A", "rejected"),
    ("14,2026-03-01 00:00:00.1234567,1.0,A", "rejected"),
    ("15,2026-03-01 00:00:00,inf,A", "rejected"),
    ("junk " * 500, "rejected"),
]


def _lines(spark):
    return spark.createDataFrame([(i, 1, i + 1, line) for i, (line, _) in enumerate(LINES)], LANDING_LINES)


def test_each_line_is_classified(spark):
    got = {r.line_id: r for r in classify_lines(_lines(spark)).collect()}
    for i, (line, kind) in enumerate(LINES):
        assert got[i].kind == kind, (line[:40], got[i].kind)
    assert (got[3].id, got[3].value, got[3].category) == (2, 2.0, "b")
    assert got[3].timestamp.microsecond == 123456
    assert (got[4].timestamp, got[4].value, got[4].category) == (None, None, None)
    assert math.isnan(got[5].value)
    assert got[6].value == -150.0 and got[6].category is None
    assert got[7].id == -6 and got[7].value == 0.5


def test_ingest_writes_both_outputs_and_reconciles(spark):
    run = new_run_dir(spark, "test-csv")
    result = ingest_landed_csv(_lines(spark), f"{run}/lines")
    kinds = [k for _, k in LINES]
    assert result.parsed.count() == kinds.count("parsed") == result.parsed_lines
    assert result.quarantine.count() == kinds.count("rejected") == result.rejected_lines
    assert result.header_lines == 2 and result.total_lines == len(LINES)
    assert result.quarantine.columns == ["line_id", "batch_id", "line_no", "line"]
