"""Named jobs over a tables folder: one function per job, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the raw tables as ``<name>.parquet``. Jobs that write
(staging, publishing, checks, loads) use a fresh run folder under the
session's shared checkpoint folder and return what they published, read back.
Run times default to ``DEFAULT_AS_OF`` so reruns are reproducible.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import band, cyclic_label, is_weekend_utc, round_half_up, utc_date
from sluice.operators import aggregate, approx, enrich, fixes, learned, outliers, quality, readings as rd, references, settings
from sluice.operators.sampling import sampled_quality
from sluice.plans import checks, etl, loads, monitor as mon
from sluice.schemas import TABLE_SCHEMAS
from sluice.session import new_catalog_dir, new_run_dir
from sluice.sources import generate, landed_csv, sinks, tables

DEFAULT_AS_OF = _dt.datetime(2026, 6, 1, tzinfo=_dt.timezone.utc)
DEFAULT_ENV = "dev"


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.readings(spark, tables_dir)


# --- enrichment -----------------------------------------------------------------------------

def run_band_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its value band."""
    return _readings(spark, tables_dir).select("id", "batch_id", "value", band("value").alias("value_category"))


def run_round_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its value rounded to two decimals."""
    return _readings(spark, tables_dir).select("id", "batch_id", "value", round_half_up("value").alias("value_rounded"))


def run_flag_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its UTC weekend flag."""
    return _readings(spark, tables_dir).select("id", "batch_id", "timestamp",
                                                is_weekend_utc("timestamp").alias("is_weekend"))


def run_assign_cyclic_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the cyclic A/B/C test label of its id."""
    return _readings(spark, tables_dir).select("id", "batch_id", cyclic_label("id").alias("cyclic_category"))


def run_enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings with rounding, band, run date and weekend flag, without a gate."""
    return enrich.enrich(_readings(spark, tables_dir), DEFAULT_AS_OF)


def run_rows_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with value strictly above 100."""
    return enrich.rows_above(_readings(spark, tables_dir), "value", 100.0)


def run_rows_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a NULL timestamp, value or category."""
    return enrich.rows_with_nulls(_readings(spark, tables_dir), ["timestamp", "value", "category"])


def run_null_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings if no value is NULL; otherwise raises with the NULL row count."""
    return quality.require_not_null(_readings(spark, tables_dir), ["value"])


# --- aggregates -----------------------------------------------------------------------------

def run_summary_by_category_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, min and max of values per category and value band."""
    return aggregate.summary_by_category_band(_readings(spark, tables_dir))


def run_weekend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, min and max of values per weekend flag and value band."""
    return aggregate.weekend_summary(_readings(spark, tables_dir))


def run_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per value band."""
    return aggregate.band_counts(_readings(spark, tables_dir))


def run_category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency table of exact category values, ranked."""
    return aggregate.category_distribution(_readings(spark, tables_dir), "category")


def run_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and exact id sum of the readings."""
    return aggregate.control_totals(_readings(spark, tables_dir), "id")


def run_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the readings."""
    return aggregate.row_count(_readings(spark, tables_dir))


def run_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct whole reading row once."""
    return aggregate.distinct_rows(_readings(spark, tables_dir))


def run_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, mean and sample deviation of reading values."""
    return aggregate.numeric_profile(_readings(spark, tables_dir), "value")


def run_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five readings by id, then batch_id."""
    return aggregate.preview(_readings(spark, tables_dir), 5, ["id", "batch_id"])


# --- quality checks -------------------------------------------------------------------------

def run_check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a NULL value or category, and whether there are none."""
    return quality.check_not_null(_readings(spark, tables_dir), ["value", "category"])


def run_check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether min and max of value lie in [0, 100]."""
    return quality.check_range(_readings(spark, tables_dir), "value", 0.0, 100.0)


def run_check_group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether per-category counts add up to the readings row count."""
    df = _readings(spark, tables_dir)
    return quality.check_group_totals(df, "category", df.count())


def run_check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the readings, read them back and compare with the rows written."""
    path = f"{new_run_dir(spark, 'row-count')}/readings"
    written = sinks.write_dataset(_readings(spark, tables_dir), path)
    return quality.check_row_count(tables.read_dataset(spark, path, TABLE_SCHEMAS["readings"]), written)


def run_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every readings column."""
    return quality.null_profile(_readings(spark, tables_dir))


def run_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, type and NULL count of every readings column."""
    return quality.schema_profile(_readings(spark, tables_dir))


def run_duplicate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, distinct and surplus whole-row copies of the readings."""
    return quality.duplicate_stats(_readings(spark, tables_dir))


def run_outlier_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper three-sigma threshold of values and the count above it."""
    return quality.outlier_count(_readings(spark, tables_dir), "value", 3.0)


def run_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of the readings table."""
    return quality.quality_score(_readings(spark, tables_dir))


def run_quality_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and whether it is below 90."""
    return quality.quality_alert(_readings(spark, tables_dir), 90.0)


def run_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures per source."""
    return quality.quality_stats(_readings(spark, tables_dir), {"source_id": F.col("source_id")})


def run_daily_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures per UTC reading day (NULL timestamps form one day NULL)."""
    return quality.quality_stats(_readings(spark, tables_dir), {"reading_date": utc_date("timestamp")})


def run_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor's one-row report over the readings, stored with their category distribution."""
    return mon.store_monitor(mon.monitor(_readings(spark, tables_dir), as_of=DEFAULT_AS_OF),
                             new_run_dir(spark, "monitor"))


def run_sampled_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score estimated from a tenth of the readings' batches."""
    return sampled_quality(_readings(spark, tables_dir), tables.batches(spark, tables_dir), fraction=0.1, seed=0)


# --- outliers -------------------------------------------------------------------------------

def run_category_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper three-sigma outliers per exact category value."""
    return outliers.category_outliers(_readings(spark, tables_dir), 3.0)


def run_top_outlier_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sources with most outliers against their own distribution."""
    return outliers.top_outlier_sources(_readings(spark, tables_dir), 3.0, 10)


def run_iterative_sigma_clipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust threshold of all values by repeated upper three-sigma cuts."""
    return outliers.sigma_clip(_readings(spark, tables_dir), "value", 3.0)


def run_iterative_sigma_clipping_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust threshold per source by repeated upper three-sigma cuts."""
    return outliers.sigma_clip(_readings(spark, tables_dir), "value", 3.0, ["source_id"])


# --- readings logic -------------------------------------------------------------------------

def run_latest_reading_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per reading id, from its latest batch."""
    return rd.latest_reading_per_id(_readings(spark, tables_dir), tables.batches(spark, tables_dir))


def run_conflicting_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading ids that arrived with more than one content."""
    return rd.conflicting_resends(_readings(spark, tables_dir))


def run_late_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: readings taken more than a day before extraction."""
    return rd.late_readings_report(_readings(spark, tables_dir), tables.batches(spark, tables_dir), 24.0)


def run_batch_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against staged row counts and id sums per Parquet batch."""
    return rd.batch_control_totals(_readings(spark, tables_dir), tables.batches(spark, tables_dir))


def run_source_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: readings against the source's own value range."""
    return rd.source_range_check(_readings(spark, tables_dir), tables.sources(spark, tables_dir))


def run_silent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active sources without readings in the last seven days."""
    return rd.silent_sources(tables.sources(spark, tables_dir), _readings(spark, tables_dir))


def run_nan_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: NULL, NaN, negative and above-100 values."""
    return rd.nan_value_report(_readings(spark, tables_dir))


def run_source_volume_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: share of all rows and volume rank."""
    return rd.source_volume_skew(_readings(spark, tables_dir))


def run_category_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unexpected category values with counts and whether they can be fixed."""
    return rd.category_label_audit(_readings(spark, tables_dir))


def run_csv_batch_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against parsed row counts and id sums per landed CSV batch."""
    return rd.csv_batch_control_totals(tables.landing_lines(spark, tables_dir), tables.batches(spark, tables_dir))


def run_batch_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: how long batches take from extraction to landing."""
    return rd.batch_arrival_delay(tables.batches(spark, tables_dir))


def run_quality_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures per extraction batch of the readings."""
    return quality.quality_stats(_readings(spark, tables_dir), {"batch_id": F.col("batch_id")})


def run_source_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source names that differ only in case or surrounding blanks."""
    return rd.source_name_collisions(tables.sources(spark, tables_dir))


def run_fix_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections per operation, with fixes for ids the readings never had."""
    return rd.fix_audit(tables.reading_fixes(spark, tables_dir), _readings(spark, tables_dir))


def run_reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: longest gap between consecutive readings and gaps over a day."""
    return rd.reading_gaps(_readings(spark, tables_dir))


def run_out_of_order_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: batches that landed before an earlier-extracted batch of the same source."""
    return rd.out_of_order_landings(tables.batches(spark, tables_dir))


def run_source_unit_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and unit: readings taken under another unit or range than the source has now."""
    return settings.unit_consistency(_readings(spark, tables_dir), tables.sources(spark, tables_dir),
                                     tables.source_settings(spark, tables_dir))


def run_site_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily figures per site, in the unit the values were measured in."""
    return settings.site_days(_readings(spark, tables_dir), tables.batches(spark, tables_dir),
                              tables.sources(spark, tables_dir), tables.source_settings(spark, tables_dir))


REFERENCES = [("readings", "batch_id", "batches"), ("landing_lines", "batch_id", "batches"),
              ("readings", "source_id", "sources"), ("batches", "source_id", "sources"),
              ("reading_fixes", "source_id", "sources"), ("source_settings", "source_id", "sources"),
              ("reading_fixes", "id", "readings")]


def run_referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys between the raw tables that the table referred to lacks."""
    return references.referential_integrity({name: tables.read_raw(spark, tables_dir, name) for name in TABLE_SCHEMAS},
                                            REFERENCES)


def run_apply_reading_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings with corrections merged into the id-bucketed current-readings table."""
    root = f"{new_run_dir(spark, 'fixes')}/current_readings"
    readings = _readings(spark, tables_dir)
    current = rd.latest_reading_per_id(readings, tables.batches(spark, tables_dir))
    # The readings row count bounds the number of ids; it is read from Parquet footers.
    fixes.initialize_current(current, root, fixes.buckets_for(readings.count()))
    return fixes.merge_fixes(tables.reading_fixes(spark, tables_dir), root)


# --- approximate and learned ----------------------------------------------------------------

def run_approx_distinct_ids_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows and approximate distinct ids."""
    return approx.approx_distinct_per_group(_readings(spark, tables_dir), "source_id", "id")


def run_approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: approximate quartiles and 99th percentile of values."""
    return approx.approx_quantiles(_readings(spark, tables_dir), "category", "value")


def run_approx_heavy_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources holding at least 1% of all readings."""
    return approx.heavy_sources(_readings(spark, tables_dir), "source_id", 0.01)


def run_approx_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readings column: approximate distinct values and NULL count."""
    return approx.approx_column_cardinality(_readings(spark, tables_dir))


def run_learned_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and day: row count against a forecast from the preceding days."""
    return learned.volume_forecast(_readings(spark, tables_dir), tables.sources(spark, tables_dir))


def run_learned_value_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading scored against its source's learned value baseline."""
    return learned.value_anomaly(_readings(spark, tables_dir), tables.sources(spark, tables_dir))


def run_weekly_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and week: value statistics and the shift from the previous week."""
    return learned.weekly_value_drift(_readings(spark, tables_dir))


# --- ETL, publishing and checks -------------------------------------------------------------

def run_stage_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage raw readings with the run time and verify the staged count."""
    return etl.stage_readings(_readings(spark, tables_dir), f"{new_run_dir(spark, 'stage')}/staging", DEFAULT_AS_OF)


def run_transform_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich readings behind the NULL gate and write the processed dataset."""
    return etl.transform_readings(_readings(spark, tables_dir), f"{new_run_dir(spark, 'transform')}/processed",
                                  DEFAULT_AS_OF)


def run_publish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish enriched readings and their summary; returns the summary table."""
    processed = enrich.enrich(_readings(spark, tables_dir), DEFAULT_AS_OF)
    published = etl.publish_readings(processed, etl.DEFAULT_PREFIX, DEFAULT_ENV,
                                     new_catalog_dir(spark, "publish"))
    return spark.table(sinks.quote(published.summary_table))


def run_readings_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ETL; fails on NULL values before the processed write."""
    return etl.readings_etl(spark, _readings(spark, tables_dir), new_run_dir(spark, "etl"),
                            etl.DEFAULT_PREFIX, DEFAULT_ENV, DEFAULT_AS_OF, new_catalog_dir(spark, "etl"))


def run_readings_etl_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ETL with NULL-value rows quarantined; returns the summary."""
    return etl.readings_etl_with_quarantine(spark, _readings(spark, tables_dir), new_run_dir(spark, "etlq"),
                                            etl.DEFAULT_PREFIX, DEFAULT_ENV, DEFAULT_AS_OF,
                                            new_catalog_dir(spark, "quarantine"))


def run_load_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish readings and list the published tables with their row counts."""
    run_publish_readings(spark, tables_dir)
    namespace = sinks.namespace_name(etl.DEFAULT_PREFIX, DEFAULT_ENV)
    return checks.load_manifest(spark, namespace, [etl.DETAIL_TABLE, etl.SUMMARY_TABLE], DEFAULT_AS_OF)


def run_acceptance_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest count, band totals, NULLs and value range as pass/fail rows."""
    df = _readings(spark, tables_dir)
    return checks.acceptance_checks(df, checks.banded(df), F.col("staged"))


def run_round_trip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the readings as a table, read back, compare counts, drop what was created."""
    return checks.check_round_trip(_readings(spark, tables_dir), "sluice_round_trip.readings",
                                   namespace_location=new_catalog_dir(spark, "round-trip"))


def run_publish_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace an external table at a given path with the readings."""
    run = new_run_dir(spark, "external")
    sinks.ensure_namespace(spark, "sluice_external", new_catalog_dir(spark, "external"))
    return sinks.publish_external_table(_readings(spark, tables_dir), "sluice_external.readings",
                                        f"{run}/readings_external")


RAW_NAMESPACE = "raw"


def register_raw_tables(spark: SparkSession, tables_dir: str, namespace: str = RAW_NAMESPACE) -> list[str]:
    """Register the raw tables as external catalog tables over their files (no data is copied)."""
    sinks.ensure_namespace(spark, namespace, new_catalog_dir(spark, namespace))
    for name in tables.RAW_TABLES:
        sinks.register_external_table(spark, f"{namespace}.{name}", tables.table_path(tables_dir, name),
                                      TABLE_SCHEMAS[name])
    return list(tables.RAW_TABLES)


def run_table_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the tables registered in the raw namespace."""
    register_raw_tables(spark, tables_dir)
    return sinks.table_inventory(spark, [RAW_NAMESPACE])


def run_monitor_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quality row per table of the raw namespace."""
    names = register_raw_tables(spark, tables_dir)
    return mon.monitor_tables(spark, RAW_NAMESPACE, names)


def run_read_table_or_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open the registered readings table (the sample fallback stays off)."""
    register_raw_tables(spark, tables_dir)
    return generate.read_table_or_sample(spark, f"{RAW_NAMESPACE}.readings", fallback=False)


def run_quality_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor runs on three days, one repeated; the history keeps one row per run time."""
    root = f"{new_run_dir(spark, 'history')}/quality_history"
    df = _readings(spark, tables_dir)
    history = None
    for day in (29, 30, 31, 30):
        history = mon.record_quality_report(df, root, _dt.datetime(2026, 5, day, 8, tzinfo=_dt.timezone.utc))
    return history


def run_ingest_landed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed readings from landed CSV lines (rejected lines go to quarantine)."""
    return landed_csv.ingest_landed_csv(tables.landing_lines(spark, tables_dir),
                                        f"{new_run_dir(spark, 'csv')}/lines").parsed


def run_daily_partitioned_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish by reading day in two runs plus a rerun; returns the whole table."""
    root = f"{new_run_dir(spark, 'daily')}/readings_by_day"
    df = _readings(spark, tables_dir)
    days = sorted(r[0] for r in df.select(utc_date("timestamp").alias("d")).distinct()
                  .filter(F.col("d").isNotNull()).collect())
    half = len(days) // 2
    loads.publish_days(df, root, days[:half] + [None])
    loads.publish_days(df, root, days[half:])
    loads.publish_days(df, root, days[half - 1:half + 1])
    return loads.read_days(spark, root)


def run_incremental_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage batches over several runs with growing cut-offs, including a repeated one."""
    root = f"{new_run_dir(spark, 'incremental')}/load"
    df, batches = _readings(spark, tables_dir), tables.batches(spark, tables_dir)
    # As microseconds since 1970, which no time zone of the session or the process changes.
    lo, hi = (_dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros) for micros in
              batches.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first())
    middle = lo + (hi - lo) / 2
    loads.load_increment(df, batches, root, middle, as_of=DEFAULT_AS_OF)
    loads.load_increment(df, batches, root, middle, as_of=DEFAULT_AS_OF)
    loads.load_increment(df, batches, root, hi, max_batches=10, as_of=DEFAULT_AS_OF)
    loads.load_increment(df, batches, root, hi, as_of=DEFAULT_AS_OF)
    return loads.staged_readings(spark, root)


# --- reference SQL ----------------------------------------------------------------------------
# What each job returns, stated in DuckDB SQL over the raw tables registered as views under
# their own names. Used by the tests to check the Spark jobs. Timestamps are TIMESTAMPTZ, so
# calendar fields are taken after timezone('UTC', ...). Rounding goes through the value's
# shortest decimal text, as Spark's round does.

_BAND = "CASE WHEN value < 25 THEN 'low' WHEN value < 75 THEN 'medium' ELSE 'high' END"
_ROUND = ("CASE WHEN lower(CAST(value AS VARCHAR)) IN ('nan', '-nan') THEN value "
          "ELSE CAST(round(TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END")
_WEEKEND = "coalesce(dayofweek(timezone('UTC', \"timestamp\")) IN (0, 6), false)"
_UTC_DATE = "CAST(timezone('UTC', \"timestamp\") AS DATE)"
_VALID = "value IS NOT NULL AND NOT isnan(value)"
# NaN is the largest double: any NaN makes max and avg NaN (stated explicitly, as DuckDB can skip NaN
# in max under a filter).
_HAS_NAN = "coalesce(bool_or(isnan(value)), false)"
_MAX = f"CASE WHEN {_HAS_NAN} THEN CAST('nan' AS DOUBLE) ELSE max(value) END"
_AVG = f"CASE WHEN {_HAS_NAN} THEN CAST('nan' AS DOUBLE) ELSE avg(value) END"
_AS_OF = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"
_READING_COLS = 'id, "timestamp", value, category, source_id, batch_id'


def _quality_sql(table: str, columns: list[str], keys: str = "", key_select: str = "") -> str:
    nulls = " + ".join(f'(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END)' for c in columns)
    cols = ", ".join(f'"{c}"' for c in columns)
    extra = f", {key_select}" if key_select else ""
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    n = len(columns)
    return f"""
WITH g AS (SELECT {cols}{extra}, count(*) AS w, {nulls} AS nulls FROM {table} GROUP BY ALL),
a AS (SELECT {sel}CAST(coalesce(sum(w), 0) AS BIGINT) AS total_records, count(*) AS distinct_records,
             CAST(coalesce(sum(w * nulls), 0) AS BIGINT) AS null_cells FROM g {group})
SELECT {sel}total_records, distinct_records, total_records - distinct_records AS duplicate_count, null_cells,
       CASE WHEN total_records = 0 THEN 100.0 ELSE greatest(0.0, 100.0 - 100.0 * null_cells / (total_records * {n})
            - 100.0 * (total_records - distinct_records) / total_records) END AS quality_score,
       CASE WHEN total_records = 0 THEN 100.0 ELSE greatest(0.0, 100.0 - 100.0 * null_cells / (total_records * {n})
            - 100.0 * (total_records - distinct_records) / total_records) END < 90 AS alert
FROM a
"""


_READING_COLUMN_LIST = ["id", "timestamp", "value", "category", "source_id", "batch_id"]


SUMMARY_BY_CATEGORY_BAND_SQL = f"""
SELECT category, {_BAND} AS value_category, count(*) AS record_count, {_AVG} AS avg_value,
       min(value) AS min_value, {_MAX} AS max_value
FROM readings GROUP BY ALL
"""

WEEKEND_SUMMARY_SQL = f"""
SELECT {_WEEKEND} AS is_weekend, {_BAND} AS value_category, count(*) AS record_count, {_AVG} AS avg_value,
       min(value) AS min_value, {_MAX} AS max_value
FROM readings GROUP BY ALL
"""

BAND_COUNTS_SQL = f"SELECT {_BAND} AS value_category, count(*) AS count FROM readings GROUP BY ALL"

BAND_VALUES_SQL = f"SELECT id, batch_id, value, {_BAND} AS value_category FROM readings"

ROUND_VALUES_SQL = f"SELECT id, batch_id, value, {_ROUND} AS value_rounded FROM readings"

FLAG_WEEKEND_SQL = f'SELECT id, batch_id, "timestamp", {_WEEKEND} AS is_weekend FROM readings'

ASSIGN_CYCLIC_CATEGORY_SQL = """
SELECT id, batch_id, CASE WHEN id % 3 = 0 THEN 'A' WHEN id % 3 = 1 THEN 'B' ELSE 'C' END AS cyclic_category
FROM readings
"""

ENRICH_READINGS_SQL = f"""
SELECT {_READING_COLS}, {_ROUND} AS value_rounded, {_BAND} AS value_category,
       DATE '2026-06-01' AS processing_date, {_WEEKEND} AS is_weekend
FROM readings
"""

ROWS_ABOVE_SQL = f"SELECT {_READING_COLS} FROM readings WHERE value > 100"

ROWS_WITH_NULLS_SQL = f"""
SELECT {_READING_COLS} FROM readings WHERE "timestamp" IS NULL OR value IS NULL OR category IS NULL
"""

CATEGORY_DISTRIBUTION_SQL = """
SELECT category, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category ASC NULLS FIRST) AS INTEGER) AS rank
FROM readings GROUP BY category
"""

CONTROL_TOTALS_SQL = """
SELECT count(*) AS row_count, CAST(coalesce(sum(CAST(id AS HUGEINT)), 0) AS DECIMAL(38,0)) AS id_total
FROM readings
"""

ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM readings"

DISTINCT_ROWS_SQL = f"SELECT DISTINCT {_READING_COLS} FROM readings"

NUMERIC_PROFILE_SQL = f"""
SELECT min(value) AS min_value, {_MAX} AS max_value, {_AVG} AS avg_value, stddev_samp(value) AS stddev_value
FROM readings
"""

PREVIEW_ROWS_SQL = f"SELECT {_READING_COLS} FROM readings ORDER BY id, batch_id LIMIT 5"

CHECK_NOT_NULL_SQL = """
SELECT null_rows, null_rows = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE value IS NULL OR category IS NULL) AS null_rows FROM readings)
"""

CHECK_RANGE_SQL = f"""
SELECT min_val, max_val,
       coalesce(min_val IS NOT NULL AND max_val IS NOT NULL AND NOT isnan(min_val) AND NOT isnan(max_val)
                AND min_val >= 0 AND max_val <= 100, false) AS passed
FROM (SELECT min(value) AS min_val, {_MAX} AS max_val FROM readings)
"""

CHECK_GROUP_TOTALS_SQL = """
SELECT expected, actual, expected = actual AS passed
FROM (SELECT (SELECT count(*) FROM readings) AS expected,
             CAST((SELECT sum(n) FROM (SELECT category, count(*) AS n FROM readings GROUP BY category)) AS BIGINT)
             AS actual)
"""

CHECK_ROW_COUNT_SQL = "SELECT count(*) AS expected, count(*) AS actual, true AS passed FROM readings"

ROUND_TRIP_CHECK_SQL = CHECK_ROW_COUNT_SQL

_TYPES = {"id": "bigint", "timestamp": "timestamp", "value": "double", "category": "string",
          "source_id": "bigint", "batch_id": "bigint"}

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM readings"
    for c in _READING_COLUMN_LIST)

SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal, '{c}' AS column_name, '{_TYPES[c]}' AS data_type, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM readings"
    for i, c in enumerate(_READING_COLUMN_LIST))

DUPLICATE_STATS_SQL = f"""
SELECT total_records, distinct_records, total_records - distinct_records AS duplicate_count
FROM (SELECT (SELECT count(*) FROM readings) AS total_records,
             (SELECT count(*) FROM (SELECT DISTINCT {_READING_COLS} FROM readings)) AS distinct_records)
"""

OUTLIER_COUNT_SQL = """
WITH s AS (SELECT avg(value) + 3 * stddev_samp(value) AS threshold FROM readings)
SELECT threshold,
       (SELECT count(*) FROM readings WHERE NOT isnan(threshold) AND value > threshold) AS outlier_count
FROM s
"""

QUALITY_STATS_SQL = _quality_sql("readings", _READING_COLUMN_LIST)
QUALITY_SCORE_SQL = f"SELECT quality_score FROM ({QUALITY_STATS_SQL})"
QUALITY_ALERT_SQL = f"SELECT quality_score, alert FROM ({QUALITY_STATS_SQL})"
QUALITY_BY_SOURCE_SQL = _quality_sql("readings", _READING_COLUMN_LIST, "source_id")
QUALITY_BY_BATCH_SQL = _quality_sql("readings", _READING_COLUMN_LIST, "batch_id")
DAILY_QUALITY_SCORES_SQL = _quality_sql("readings", _READING_COLUMN_LIST, "reading_date",
                                        f"{_UTC_DATE} AS reading_date")


def _group_outliers_sql(key: str) -> str:
    return f"""
WITH s AS (SELECT {key}, avg(value) FILTER (WHERE {_VALID}) AS avg_value,
                  stddev_samp(value) FILTER (WHERE {_VALID}) AS stddev_value,
                  count(*) FILTER (WHERE isnan(value)) AS nan_count
           FROM readings GROUP BY {key}),
t AS (SELECT *, avg_value + 3 * stddev_value AS threshold FROM s)
SELECT t.{key}, avg_value, stddev_value, threshold,
       (SELECT count(*) FROM readings r WHERE r.{key} IS NOT DISTINCT FROM t.{key}
          AND r.value IS NOT NULL AND NOT isnan(r.value) AND r.value > t.threshold) AS outlier_count,
       nan_count
FROM t
"""


CATEGORY_OUTLIERS_SQL = _group_outliers_sql("category")

TOP_OUTLIER_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY outlier_count DESC, source_id) AS INTEGER) AS rank,
       source_id, threshold, outlier_count
FROM ({_group_outliers_sql("source_id")}) ORDER BY outlier_count DESC, source_id LIMIT 10
"""

LATEST_READING_PER_ID_SQL = f"""
SELECT {_READING_COLS} FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY b.extracted_at DESC NULLS LAST, r.batch_id DESC) AS rn
  FROM readings r LEFT JOIN batches b USING (batch_id)) WHERE rn = 1
"""

CONFLICTING_RESENDS_SQL = """
WITH v AS (SELECT id, "timestamp", value, category, source_id, count(*) AS copies,
                  count(DISTINCT batch_id) AS batches
           FROM readings GROUP BY ALL)
SELECT id, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS copies, CAST(sum(batches) AS BIGINT) AS batches
FROM v GROUP BY id HAVING count(*) >= 2
"""

_LAG_HOURS = '(epoch_us(b.extracted_at) - epoch_us(r."timestamp")) / 3600000000.0'

LATE_READINGS_REPORT_SQL = f"""
SELECT r.batch_id, coalesce(max(b.source_id), max(r.source_id)) AS source_id, count(*) AS total_rows,
       count(*) FILTER (WHERE {_LAG_HOURS} > 24) AS late_rows,
       count(*) FILTER (WHERE r."timestamp" IS NULL) AS null_time_rows,
       max({_LAG_HOURS}) AS max_lag_hours
FROM readings r LEFT JOIN batches b USING (batch_id) GROUP BY r.batch_id
"""

BATCH_CONTROL_TOTALS_SQL = """
SELECT b.batch_id, b.source_id, b.declared_rows, CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rows,
       b.declared_id_sum, CAST(coalesce(a.s, 0) AS BIGINT) AS actual_id_sum,
       coalesce(b.declared_rows = coalesce(a.n, 0) AND b.declared_id_sum = coalesce(a.s, 0), false) AS passed
FROM batches b LEFT JOIN (SELECT batch_id, count(*) AS n, sum(id) AS s FROM readings GROUP BY batch_id) a
  USING (batch_id)
WHERE b.file_format = 'parquet'
"""

SOURCE_RANGE_CHECK_SQL = """
SELECT source_id, lo, hi, min_val, max_val, out_of_range,
       coalesce(lo IS NOT NULL AND hi IS NOT NULL AND n_values > 0 AND out_of_range = 0, false) AS passed
FROM (SELECT r.source_id, max(s.lo) AS lo, max(s.hi) AS hi, min(r.value) AS min_val,
             CASE WHEN bool_or(isnan(r.value)) THEN CAST('nan' AS DOUBLE) ELSE max(r.value) END AS max_val,
             count(*) FILTER (WHERE r.value IS NOT NULL AND (isnan(r.value)
                 OR (s.lo IS NOT NULL AND r.value < s.lo) OR (s.hi IS NOT NULL AND r.value > s.hi))) AS out_of_range,
             count(r.value) AS n_values
      FROM readings r LEFT JOIN sources s USING (source_id) GROUP BY r.source_id)
"""

SILENT_SOURCES_SQL = f"""
SELECT s.source_id, s.source_name, r.last_seen
FROM sources s LEFT JOIN (
  SELECT source_id, max("timestamp") AS last_seen,
         count(*) FILTER (WHERE "timestamp" >= {_AS_OF} - INTERVAL 7 DAY) AS recent
  FROM readings WHERE "timestamp" < {_AS_OF} GROUP BY source_id) r USING (source_id)
WHERE s.active AND coalesce(r.recent, 0) = 0
"""

NAN_VALUE_REPORT_SQL = """
SELECT source_id, count(*) AS total_rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE isnan(value)) AS nan_values, count(*) FILTER (WHERE value < 0) AS negative_values,
       count(*) FILTER (WHERE value > 100 AND NOT isnan(value)) AS above_100
FROM readings GROUP BY source_id
"""

SOURCE_VOLUME_SKEW_SQL = """
SELECT source_id, count(*) AS row_count, count(*) / (SELECT count(*) FROM readings) AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, source_id) AS INTEGER) AS rank
FROM readings GROUP BY source_id
"""

CATEGORY_LABEL_AUDIT_SQL = """
SELECT category, count(*) AS count, coalesce(upper(trim(category)) IN ('A', 'B', 'C'), false) AS fixable
FROM readings WHERE category IS NULL OR category NOT IN ('A', 'B', 'C') GROUP BY category
"""

APPLY_READING_FIXES_SQL = f"""
WITH cur AS ({LATEST_READING_PER_ID_SQL}),
fx AS (SELECT * FROM (
  SELECT *, lower(trim(op)) AS nop,
         row_number() OVER (PARTITION BY id ORDER BY fixed_at DESC, fix_id DESC) AS rn
  FROM reading_fixes WHERE lower(trim(op)) IN ('upsert', 'delete')) WHERE rn = 1)
SELECT coalesce(c.id, f.id) AS id,
       CASE WHEN f.nop = 'upsert' THEN f."timestamp" ELSE c."timestamp" END AS "timestamp",
       CASE WHEN f.nop = 'upsert' THEN f.value ELSE c.value END AS value,
       CASE WHEN f.nop = 'upsert' THEN f.category ELSE c.category END AS category,
       CASE WHEN f.nop = 'upsert' THEN f.source_id ELSE c.source_id END AS source_id,
       CASE WHEN f.nop = 'upsert' THEN f.fix_id END AS fix_id
FROM cur c FULL OUTER JOIN fx f ON c.id = f.id
WHERE f.nop IS DISTINCT FROM 'delete'
"""

ACCEPTANCE_CHECKS_SQL = f"""
SELECT 'ingest_count' AS check_name, true AS passed, CAST(count(*) AS DOUBLE) AS observed FROM readings
UNION ALL
SELECT 'band_totals', true, CAST(count(*) AS DOUBLE) FROM readings
UNION ALL
SELECT 'not_null', count(*) FILTER (WHERE value IS NULL) = 0,
       CAST(count(*) FILTER (WHERE value IS NULL) AS DOUBLE) FROM readings
UNION ALL
SELECT 'value_range',
       coalesce(min(value) IS NOT NULL AND max(value) IS NOT NULL AND NOT isnan(min(value))
                AND NOT {_HAS_NAN} AND min(value) >= 0 AND max(value) <= 100, false),
       {_MAX} FROM readings
"""

STAGE_READINGS_SQL = f"SELECT {_READING_COLS}, {_AS_OF} AS ingested_at FROM readings"

PUBLISH_READINGS_SQL = SUMMARY_BY_CATEGORY_BAND_SQL

READINGS_ETL_WITH_QUARANTINE_SQL = f"""
SELECT category, {_BAND} AS value_category, count(*) AS record_count, {_AVG} AS avg_value,
       min(value) AS min_value, {_MAX} AS max_value
FROM readings WHERE value IS NOT NULL GROUP BY ALL
"""

LOAD_MANIFEST_SQL = f"""
SELECT 'readings_dev' AS namespace, 'processed_data' AS table_name, count(*) AS row_count,
       DATE '2026-06-01' AS processing_date FROM readings
UNION ALL
SELECT 'readings_dev', 'data_summary', count(*), DATE '2026-06-01'
FROM (SELECT DISTINCT category, {_BAND} FROM readings)
"""

TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT 'raw' AS namespace, '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("readings", "batches", "sources", "reading_fixes", "landing_lines"))

MONITOR_ALL_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({len(TABLE_SCHEMAS[t].fields)} AS INTEGER) AS column_count, * "
    f"FROM ({_quality_sql(t, [f.name for f in TABLE_SCHEMAS[t].fields])})"
    for t in ("readings", "batches", "sources", "reading_fixes", "landing_lines"))

READ_TABLE_OR_SAMPLE_SQL = f"SELECT {_READING_COLS} FROM readings"

PUBLISH_EXTERNAL_TABLE_SQL = READ_TABLE_OR_SAMPLE_SQL

INCREMENTAL_BATCH_LOAD_SQL = READ_TABLE_OR_SAMPLE_SQL

DAILY_PARTITIONED_PUBLISH_SQL = f"""
SELECT {_READING_COLS}, {_ROUND} AS value_rounded, {_BAND} AS value_category, {_WEEKEND} AS is_weekend,
       {_UTC_DATE} AS reading_date
FROM readings
"""

QUALITY_REPORT_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT TIMESTAMPTZ '2026-05-{d} 08:00:00+00' AS report_time, total_records, distinct_records, "
    f"duplicate_count, null_cells, quality_score, alert FROM ({QUALITY_STATS_SQL})" for d in (29, 30, 31))

_TRIM = "regexp_replace({}, '^[ \\t]+|[ \\t]+$', '', 'g')"
_TS_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?"
_NUM_SHAPE = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"

INGEST_LANDED_CSV_SQL = f"""
WITH s AS (SELECT line_id, batch_id, string_split(line, ',') AS parts FROM landing_lines),
f AS (SELECT line_id, batch_id, len(parts) AS nf,
             {_TRIM.format("parts[1]")} AS f1, {_TRIM.format("parts[2]")} AS f2,
             {_TRIM.format("parts[3]")} AS f3, {_TRIM.format("parts[4]")} AS f4 FROM s),
p AS (SELECT *,
        CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS pid,
        CASE WHEN f2 <> '' AND regexp_full_match(f2, '{_TS_SHAPE}') THEN TRY_CAST(f2 AS TIMESTAMP) END AS pts,
        CASE WHEN lower(f3) = 'nan' THEN CAST('nan' AS DOUBLE)
             WHEN regexp_full_match(f3, '{_NUM_SHAPE}') THEN TRY_CAST(f3 AS DOUBLE) END AS pval
      FROM f)
SELECT line_id, batch_id, pid AS id, timezone('UTC', pts) AS "timestamp",
       CASE WHEN f3 = '' THEN NULL ELSE pval END AS value, CASE WHEN f4 = '' THEN NULL ELSE f4 END AS category
FROM p
WHERE nf = 4 AND NOT (f1 = 'id' AND f2 = 'timestamp' AND f3 = 'value' AND f4 = 'category')
  AND pid IS NOT NULL AND (f2 = '' OR pts IS NOT NULL) AND (f3 = '' OR pval IS NOT NULL)
"""


CSV_BATCH_CONTROL_TOTALS_SQL = f"""
WITH parsed AS ({INGEST_LANDED_CSV_SQL}),
lines AS (SELECT batch_id, count(*) AS n_lines FROM landing_lines GROUP BY batch_id),
kinds AS (SELECT l.batch_id, coalesce(p.n, 0) AS parsed_rows, coalesce(p.s, 0) AS parsed_id_sum
          FROM lines l LEFT JOIN (SELECT batch_id, count(*) AS n, sum(id) AS s FROM parsed GROUP BY batch_id) p
          USING (batch_id))
SELECT b.batch_id, b.source_id, b.declared_rows, CAST(coalesce(k.parsed_rows, 0) AS BIGINT) AS parsed_rows,
       CAST(coalesce(h.rejected, 0) AS BIGINT) AS rejected_lines, b.declared_id_sum,
       CAST(coalesce(k.parsed_id_sum, 0) AS BIGINT) AS parsed_id_sum,
       coalesce(b.declared_rows = coalesce(k.parsed_rows, 0) AND b.declared_id_sum = coalesce(k.parsed_id_sum, 0)
                AND coalesce(h.rejected, 0) = 0, false) AS passed
FROM batches b LEFT JOIN kinds k USING (batch_id)
LEFT JOIN (SELECT l.batch_id, count(*) AS rejected FROM landing_lines l
           WHERE l.line_id NOT IN (SELECT line_id FROM parsed)
             AND NOT (len(string_split(l.line, ',')) = 4
                      AND {_TRIM.format("string_split(l.line, ',')[1]")} = 'id'
                      AND {_TRIM.format("string_split(l.line, ',')[2]")} = 'timestamp'
                      AND {_TRIM.format("string_split(l.line, ',')[3]")} = 'value'
                      AND {_TRIM.format("string_split(l.line, ',')[4]")} = 'category')
           GROUP BY l.batch_id) h USING (batch_id)
WHERE b.file_format = 'csv'
"""

BATCH_ARRIVAL_DELAY_SQL = """
SELECT source_id, count(*) AS batches,
       avg((epoch_us(landed_at) - epoch_us(extracted_at)) / 3600000000.0) AS avg_delay_hours,
       max((epoch_us(landed_at) - epoch_us(extracted_at)) / 3600000000.0) AS max_delay_hours,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(extracted_at)) / 3600000000.0 > 24) AS late_landings
FROM batches GROUP BY source_id
"""


SOURCE_NAME_COLLISIONS_SQL = """
SELECT lower(trim(source_name)) AS normalized_name, count(*) AS sources, count(DISTINCT source_name) AS spellings,
       min(source_id) AS first_source_id
FROM sources GROUP BY 1 HAVING count(*) > 1
"""

FIX_AUDIT_SQL = """
SELECT lower(trim(op)) AS op, count(*) AS fixes, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM readings)) AS unknown_id_fixes
FROM reading_fixes GROUP BY 1
"""


WEEKLY_VALUE_DRIFT_SQL = f"""
WITH w AS (
  SELECT source_id, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week_start, count(*) AS rows,
         avg(value) AS mean_value, stddev_samp(value) AS stddev_value
  FROM readings WHERE {_VALID} AND "timestamp" IS NOT NULL GROUP BY ALL),
s AS (
  SELECT *, CASE WHEN lag(stddev_value) OVER (PARTITION BY source_id ORDER BY week_start) > 0
                 THEN (mean_value - lag(mean_value) OVER (PARTITION BY source_id ORDER BY week_start))
                      / lag(stddev_value) OVER (PARTITION BY source_id ORDER BY week_start) END AS shift
  FROM w)
SELECT source_id, week_start, rows, mean_value, stddev_value, shift, coalesce(abs(shift) > 3, false) AS drifted FROM s
"""


READING_GAPS_SQL = """
WITH g AS (
  SELECT source_id,
         (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY source_id ORDER BY "timestamp")))
         / 3600000000.0 AS gap
  FROM readings WHERE "timestamp" IS NOT NULL)
SELECT source_id, count(*) AS readings, max(gap) AS max_gap_hours, count(*) FILTER (WHERE gap > 24) AS long_gaps
FROM g GROUP BY source_id
"""


OUT_OF_ORDER_LANDINGS_SQL = """
WITH o AS (
  SELECT source_id, landed_at,
         max(landed_at) OVER (PARTITION BY source_id ORDER BY extracted_at, batch_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM batches)
SELECT source_id, count(*) AS batches, count(*) FILTER (WHERE landed_at < prev) AS out_of_order_batches,
       max((epoch_us(prev) - epoch_us(landed_at)) / 3600000000.0) FILTER (WHERE landed_at < prev)
         AS max_overtake_hours
FROM o GROUP BY source_id
"""


_SETTING = """
s AS (SELECT source_id, valid_from, max(setting_id) AS setting_id FROM source_settings GROUP BY ALL),
p AS (SELECT s.*, trim(t.unit, ' ') AS unit, t.lo, t.hi FROM s JOIN (SELECT DISTINCT * FROM source_settings) t USING (setting_id))
"""

SOURCE_UNIT_CONSISTENCY_SQL = f"""
WITH {_SETTING},
j AS (
  SELECT r.source_id, p.setting_id IS NOT NULL AS has_setting, p.unit,
         p.setting_id IS NOT NULL AND p.unit IS DISTINCT FROM trim(c.unit, ' ') AS u,
         p.setting_id IS NOT NULL AND (p.lo IS DISTINCT FROM c.lo OR p.hi IS DISTINCT FROM c.hi) AS e
  FROM readings r ASOF LEFT JOIN p ON r.source_id = p.source_id AND r."timestamp" >= p.valid_from
  LEFT JOIN sources c ON r.source_id = c.source_id)
SELECT source_id, has_setting, unit, count(*) AS reading_count, count(*) FILTER (WHERE u) AS unit_differs,
       count(*) FILTER (WHERE e) AS range_differs, count(*) FILTER (WHERE u OR e) AS disagreeing
FROM j GROUP BY ALL
"""

SITE_DAILY_REPORT_SQL = f"""
WITH {_SETTING},
c AS ({LATEST_READING_PER_ID_SQL})
SELECT lower(trim(o.site, ' ')) AS site, p.unit, CAST(timezone('UTC', c."timestamp") AS DATE) AS reading_date,
       count(*) AS record_count, avg(c.value) AS avg_value, min(c.value) AS min_value, max(c.value) AS max_value
FROM c ASOF LEFT JOIN p ON c.source_id = p.source_id AND c."timestamp" >= p.valid_from
LEFT JOIN sources o ON c.source_id = o.source_id GROUP BY ALL
"""

REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, count(*) AS row_count,
       count(*) FILTER (WHERE k IS NULL) AS orphan_rows, count(DISTINCT c.{column}) FILTER (WHERE k IS NULL) AS orphan_keys,
       count(*) FILTER (WHERE k IS NULL) = 0 AS passed
FROM {table} c LEFT JOIN (SELECT DISTINCT {column} AS k FROM {parent}) ON c.{column} = k
""" for table, column, parent in REFERENCES)


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL, for every job whose result SQL can state exactly."""
    return {
        "summary_by_category_band": SUMMARY_BY_CATEGORY_BAND_SQL,
        "weekend_summary": WEEKEND_SUMMARY_SQL,
        "band_counts": BAND_COUNTS_SQL,
        "band_values": BAND_VALUES_SQL,
        "round_values": ROUND_VALUES_SQL,
        "flag_weekend": FLAG_WEEKEND_SQL,
        "assign_cyclic_category": ASSIGN_CYCLIC_CATEGORY_SQL,
        "enrich_readings": ENRICH_READINGS_SQL,
        "rows_above": ROWS_ABOVE_SQL,
        "rows_with_nulls": ROWS_WITH_NULLS_SQL,
        "category_distribution": CATEGORY_DISTRIBUTION_SQL,
        "control_totals": CONTROL_TOTALS_SQL,
        "row_count": ROW_COUNT_SQL,
        "distinct_rows": DISTINCT_ROWS_SQL,
        "numeric_profile": NUMERIC_PROFILE_SQL,
        "preview_rows": PREVIEW_ROWS_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_range": CHECK_RANGE_SQL,
        "check_group_totals": CHECK_GROUP_TOTALS_SQL,
        "check_row_count": CHECK_ROW_COUNT_SQL,
        "round_trip_check": ROUND_TRIP_CHECK_SQL,
        "null_profile": NULL_PROFILE_SQL,
        "schema_profile": SCHEMA_PROFILE_SQL,
        "duplicate_stats": DUPLICATE_STATS_SQL,
        "outlier_count": OUTLIER_COUNT_SQL,
        "quality_score": QUALITY_SCORE_SQL,
        "quality_alert": QUALITY_ALERT_SQL,
        "quality_by_source": QUALITY_BY_SOURCE_SQL,
        "daily_quality_scores": DAILY_QUALITY_SCORES_SQL,
        "category_outliers": CATEGORY_OUTLIERS_SQL,
        "top_outlier_sources": TOP_OUTLIER_SOURCES_SQL,
        "latest_reading_per_id": LATEST_READING_PER_ID_SQL,
        "conflicting_resends": CONFLICTING_RESENDS_SQL,
        "late_readings_report": LATE_READINGS_REPORT_SQL,
        "batch_control_totals": BATCH_CONTROL_TOTALS_SQL,
        "source_range_check": SOURCE_RANGE_CHECK_SQL,
        "silent_sources": SILENT_SOURCES_SQL,
        "nan_value_report": NAN_VALUE_REPORT_SQL,
        "source_volume_skew": SOURCE_VOLUME_SKEW_SQL,
        "category_label_audit": CATEGORY_LABEL_AUDIT_SQL,
        "apply_reading_fixes": APPLY_READING_FIXES_SQL,
        "acceptance_checks": ACCEPTANCE_CHECKS_SQL,
        "stage_readings": STAGE_READINGS_SQL,
        "publish_readings": PUBLISH_READINGS_SQL,
        "readings_etl_with_quarantine": READINGS_ETL_WITH_QUARANTINE_SQL,
        "load_manifest": LOAD_MANIFEST_SQL,
        "table_inventory": TABLE_INVENTORY_SQL,
        "monitor_all_tables": MONITOR_ALL_TABLES_SQL,
        "read_table_or_sample": READ_TABLE_OR_SAMPLE_SQL,
        "publish_external_table": PUBLISH_EXTERNAL_TABLE_SQL,
        "incremental_batch_load": INCREMENTAL_BATCH_LOAD_SQL,
        "daily_partitioned_publish": DAILY_PARTITIONED_PUBLISH_SQL,
        "quality_report_history": QUALITY_REPORT_HISTORY_SQL,
        "ingest_landed_csv": INGEST_LANDED_CSV_SQL,
        "csv_batch_control_totals": CSV_BATCH_CONTROL_TOTALS_SQL,
        "batch_arrival_delay": BATCH_ARRIVAL_DELAY_SQL,
        "quality_by_batch": QUALITY_BY_BATCH_SQL,
        "source_name_collisions": SOURCE_NAME_COLLISIONS_SQL,
        "fix_audit": FIX_AUDIT_SQL,
        "weekly_value_drift": WEEKLY_VALUE_DRIFT_SQL,
        "reading_gaps": READING_GAPS_SQL,
        "out_of_order_landings": OUT_OF_ORDER_LANDINGS_SQL,
        "source_unit_consistency": SOURCE_UNIT_CONSISTENCY_SQL,
        "site_daily_report": SITE_DAILY_REPORT_SQL,
        "referential_integrity": REFERENTIAL_INTEGRITY_SQL,
    }
