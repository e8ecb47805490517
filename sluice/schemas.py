"""Declared schemas of the raw tables and of the tables this library produces.

Reading with a declared schema skips footer inference on large folders and
fails fast when a landed file does not match what the pipeline expects.
"""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("env", T.StringType()),
    T.StructField("file_format", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("declared_id_sum", T.LongType()),
])

SOURCES = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("description", T.StringType()),
])

SOURCE_SETTINGS = T.StructType([
    T.StructField("setting_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("unit", T.StringType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
])

READING_FIXES = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("fixed_at", T.TimestampType()),
])

LANDING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "readings": READINGS,
    "batches": BATCHES,
    "sources": SOURCES,
    "source_settings": SOURCE_SETTINGS,
    "reading_fixes": READING_FIXES,
    "landing_lines": LANDING_LINES,
}

# Columns the enrichment step adds, in order.
ENRICHED = T.StructType(READINGS.fields + [
    T.StructField("value_rounded", T.DoubleType()),
    T.StructField("value_category", T.StringType()),
    T.StructField("processing_date", T.DateType()),
    T.StructField("is_weekend", T.BooleanType()),
])

SUMMARY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("value_category", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("avg_value", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])
