"""Ingest landed CSV reading files that arrive as raw lines.

Lines are parsed with column expressions: a header is skipped, every other
line must give four valid fields, and any line that fails a rule is kept
whole in a quarantine table, so parsed + quarantined + header lines always
account for every landed line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sluice.functions.csv_fields import (
    HEADER_FIELDS,
    field,
    is_header,
    parse_category,
    parse_id,
    parse_timestamp,
    parse_value,
    split_fields,
)
from sluice.sources.tables import read_dataset

KINDS = ["header", "parsed", "rejected"]
PARSED_COLS = ["line_id", "batch_id", "id", "timestamp", "value", "category"]
QUARANTINE_COLS = ["line_id", "batch_id", "line_no", "line"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (header, parsed or rejected) and the parsed reading fields to each line."""
    fields = split_fields(F.col("line"))
    id_, id_ok = parse_id(field(fields, 0))
    ts, ts_ok = parse_timestamp(field(fields, 1))
    val, val_ok = parse_value(field(fields, 2))
    cat = parse_category(field(fields, 3))
    four = F.size(fields) == F.lit(len(HEADER_FIELDS))
    ok = F.coalesce(four & id_ok & ts_ok & val_ok, F.lit(False))
    kind = F.when(is_header(F.col("line")), F.lit("header")).when(ok, F.lit("parsed")).otherwise(F.lit("rejected"))
    return lines.select(
        "line_id", "batch_id", "line_no", "line", kind.alias("kind"),
        F.when(ok, id_).alias("id"), F.when(ok, ts).alias("timestamp"),
        F.when(ok, val).alias("value"), F.when(ok, cat).alias("category"))


def parsed_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("kind") == "parsed").select(*PARSED_COLS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("kind") == "rejected").select(*QUARANTINE_COLS)


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Parsed reading rows, one per data line that passes every rule."""
    return parsed_rows(classify_lines(lines))


@dataclass
class IngestResult:
    parsed: DataFrame
    quarantine: DataFrame
    total_lines: int
    parsed_lines: int
    rejected_lines: int
    header_lines: int


class LineCountMismatch(RuntimeError):
    """Parsed, quarantined and header lines do not add up to all landed lines."""


def ingest_landed_csv(lines: DataFrame, root: str) -> IngestResult:
    """Parse landed lines, write parsed rows and quarantined lines, and reconcile counts.

    Each line is parsed once: one write under ``root`` is partitioned by kind, and
    counts the kinds on its way. The raw text is kept for rejected lines only.
    """
    spark = lines.sparkSession
    classified = classify_lines(lines).withColumn("line", F.when(F.col("kind") == "rejected", F.col("line")))
    seen = Observation()
    classified.observe(seen, *[F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS]) \
        .write.partitionBy("kind").parquet(root)
    total, counts = lines.count(), seen.get
    if sum(counts.values()) != total:
        raise LineCountMismatch(f"{counts} do not add up to {total} lines")
    written = read_dataset(spark, root, classified.schema)
    return IngestResult(
        parsed=parsed_rows(written), quarantine=rejected_lines(written), total_lines=total,
        parsed_lines=counts["parsed"], rejected_lines=counts["rejected"], header_lines=counts["header"])
