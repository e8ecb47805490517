"""Column expressions for the readings domain.

Calendar helpers work on the instant in UTC, whatever the session time zone,
by integer arithmetic on ``unix_micros``; they stay inside whole-stage code
generation and never depend on the machine's clock or zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Default value bands: below 25 is low, below 75 is medium, anything else high.
DEFAULT_CUTS = (25.0, 75.0)
DEFAULT_BAND_LABELS = ("low", "medium", "high")

# Default cyclic test labels for id % 3 = 0, 1 and anything else.
DEFAULT_CYCLIC_LABELS = ("A", "B", "C")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(value: str | Column, cuts: Sequence[float] = DEFAULT_CUTS,
         labels: Sequence[str] = DEFAULT_BAND_LABELS) -> Column:
    """Label a value by ordered cut points; the first cut it lies below wins.

    A value equal to a cut belongs to the next band. NULL and NaN fail every
    ``<`` test (Spark orders NaN above all numbers), so they take the last label.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need exactly one more label than cut points")
    v = _col(value)
    expr = F.when(v < F.lit(float(cuts[0])), F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:-1]):
        expr = expr.when(v < F.lit(float(cut)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def round_half_up(value: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero.

    Spark rounds a double through its shortest decimal text, so 1.005 gives
    1.01 and -1.005 gives -1.01; NULL and NaN pass through.
    """
    return F.round(_col(value), scale)


def cyclic_label(key: str | Column, labels: Sequence[str] = DEFAULT_CYCLIC_LABELS) -> Column:
    """Cyclic label from an integer key: remainder 0, 1, ... picks a label.

    The remainder keeps the sign of the key (``%``, not ``pmod``), so negative
    keys and NULL fall through to the last label.
    """
    k = _col(key)
    n = len(labels)
    expr = F.when((k % F.lit(n)) == F.lit(0), F.lit(labels[0]))
    for i, label in enumerate(labels[1:-1], start=1):
        expr = expr.when((k % F.lit(n)) == F.lit(i), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the instant's UTC calendar day (floor division)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_week_start(ts: str | Column) -> Column:
    """The Monday that starts the timestamp's UTC week."""
    day = utc_day_number(ts)
    return F.date_from_unix_date((day - F.pmod(day + F.lit(3), F.lit(7))).cast("int"))


def is_weekend_utc(ts: str | Column) -> Column:
    """True when the UTC day is Saturday or Sunday; false otherwise and for NULL.

    1970-01-01 was a Thursday, so ``pmod(day + 3, 7)`` counts from Monday = 0.
    """
    weekday = F.pmod(utc_day_number(ts) + F.lit(3), F.lit(7))
    return F.coalesce(weekday.isin(5, 6), F.lit(False))


def bounded_mean(value: str | Column) -> Column:
    """The mean as an aggregate, kept between minimum and maximum: that of equal values is exactly their value.

    A sum of many equal doubles is rounded, and a mean just below them would make
    each of them look like an outlier.
    """
    v = _col(value)
    return F.greatest(F.min(v), F.least(F.max(v), F.avg(v)))


def any_null(cols: Sequence[str | Column]) -> Column:
    """True when at least one of the columns is NULL (NaN and '' are values)."""
    if not cols:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [_col(c).isNull() for c in cols])


def null_cell_count(cols: Sequence[str | Column]) -> Column:
    """Number of NULL cells among the columns of a row."""
    if not cols:
        return F.lit(0).cast("long")
    return reduce(lambda a, b: a + b,
                  [F.when(_col(c).isNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols]).cast("long")
