"""Upper-tail outliers: per-group three-sigma counts and iterative sigma clipping.

Per-group statistics are one small aggregate (one row per group); they are
joined back to the rows through a size-checked broadcast, so the large side is
never shuffled by a possibly skewed group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import bounded_mean
from sluice.operators.aggregate import ranked
from sluice.operators.common import DEFAULT_BROADCAST_ROWS, broadcast_if_small, join_on_nullable_key
from sluice.operators.quality import count_above
from sluice.session import materialize

GLOBAL = "_sluice_all"


def valid_value(col: str = "value") -> Column:
    """Non-NULL and not NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def group_outliers(df: DataFrame, group: str, col: str = "value", k: float = 3.0) -> DataFrame:
    """Per group: avg, sample stddev, threshold = avg + k x stddev, outliers above it, NaN rows.

    NaN values are set aside (counted in ``nan_count``); statistics use the
    non-NULL, non-NaN values; a group with fewer than two has no threshold and
    no outliers.
    """
    v = F.when(valid_value(col), F.col(col))
    stats = df.groupBy(group).agg(
        bounded_mean(v).alias("avg_value"),
        F.stddev_samp(v).alias("stddev_value"),
    ).withColumn("threshold", F.col("avg_value") + F.lit(float(k)) * F.col("stddev_value"))
    joined = join_on_nullable_key(df.select(group, col), broadcast_if_small(stats), [group])
    return joined.groupBy(group).agg(
        F.first("avg_value").alias("avg_value"),
        F.first("stddev_value").alias("stddev_value"),
        F.first("threshold").alias("threshold"),
        count_above(F.when(valid_value(col), F.col(col)), F.col("threshold")).alias("outlier_count"),
        F.count_if(F.isnan(F.col(col))).alias("nan_count"),
    )


def category_outliers(readings: DataFrame, k: float = 3.0) -> DataFrame:
    """Upper-tail outliers per exact category value (NULL and '' are groups)."""
    return group_outliers(readings, "category", "value", k)


def top_outlier_sources(readings: DataFrame, k: float = 3.0, top: int = 10) -> DataFrame:
    """The ``top`` sources with most upper-tail outliers against their own distribution."""
    per_source = group_outliers(readings, "source_id", "value", k)
    best = per_source.orderBy(F.col("outlier_count").desc(), F.col("source_id").asc()).limit(top)
    return ranked(best, [F.col("outlier_count").desc(), F.col("source_id").asc()]).select(
        F.col("rank").cast("int"), "source_id", "threshold", "outlier_count")


def _std(n: Column, m2: Column) -> Column:
    """Sample standard deviation from a count and a sum of squared deviations (NULL below two)."""
    return F.when(n >= 2, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)))


def _finish(state: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return state.select(
        *[F.col(g) for g in group_by],
        F.col("rounds").cast("int").alias("rounds"),
        (F.col("n_start") - F.col("n")).cast("long").alias("removed"),
        F.col("n").cast("long").alias("kept"),
        F.col("mean").alias("final_mean"),
        _std(F.col("n"), F.col("m2")).alias("final_stddev"),
        F.col("threshold").alias("final_threshold"))


def _round_stats(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: count, mean and sum of squared deviations of ``v``."""
    return frame.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), bounded_mean("v").alias("mean"),
        F.coalesce(F.var_samp("v") * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("m2"))


def _clip_by_scanning(base: DataFrame, first: DataFrame, keys: list[str], k: float,
                      small: bool) -> DataFrame:
    """Sigma clipping with one pruned scan of ``base`` per round (the general path)."""
    kk = F.lit(float(k))

    def round_stats(frame: DataFrame) -> DataFrame:
        return _round_stats(frame, keys)

    state = materialize(first.select(
        *keys, "n", "mean", "m2",
        (F.col("mean") + kk * _std(F.col("n"), F.col("m2"))).alias("threshold"),
        F.col("n").alias("n_start"), F.lit(None).cast("double").alias("cutoff"),
        F.lit(1).alias("rounds"), F.lit(False).alias("done")))
    while not (active := state.filter(~F.col("done"))).isEmpty():
        cut = active.select(*keys, F.least(F.col("cutoff"), F.col("threshold")).alias("next_cut"))
        kept = join_on_nullable_key(base, F.broadcast(cut) if small else cut, keys).filter(
            F.col("next_cut").isNull() | (F.col("v") <= F.col("next_cut")))
        nxt = round_stats(kept).withColumnsRenamed({"n": "n2", "mean": "mean2", "m2": "m2_2"})
        step = join_on_nullable_key(join_on_nullable_key(active, cut, keys), nxt, keys, "left")
        same = F.coalesce(F.col("n2"), F.lit(0)) == F.col("n")
        m2_2 = F.coalesce(F.col("m2_2"), F.lit(0.0))
        advanced = step.select(
            *keys,
            F.when(same, F.col("n")).otherwise(F.col("n2")).alias("n"),
            F.when(same, F.col("mean")).otherwise(F.col("mean2")).alias("mean"),
            F.when(same, F.col("m2")).otherwise(m2_2).alias("m2"),
            F.when(same, F.col("threshold"))
             .otherwise(F.col("mean2") + kk * _std(F.col("n2"), m2_2)).alias("threshold"),
            "n_start",
            F.when(same, F.col("cutoff")).otherwise(F.col("next_cut")).alias("cutoff"),
            F.when(same, F.col("rounds")).otherwise(F.col("rounds") + 1).alias("rounds"),
            same.alias("done"))
        state = materialize(state.filter(F.col("done")).unionByName(advanced))
    return state


def _clip_on_tail(base: DataFrame, first: DataFrame, keys: list[str], k: float, small: bool,
                  tail_sigmas: float) -> tuple[DataFrame, DataFrame]:
    """Sigma clipping from two scans: first-round statistics, then body statistics plus the tail.

    The body of a group is its values at or below ``low_cut`` = mean +
    ``tail_sigmas`` x deviation of the first round; it is summarised once as
    (count, mean, sum of squared deviations). Values above it are kept as
    distinct values with their copy counts. Every later round only filters
    the tail and merges its statistics with the body's (Chan et al.'s
    pairwise formula). A group whose cutoff would fall into its body is
    handed back for the scanning path. Returns (finished state, groups to rescan).
    """
    kk = F.lit(float(k))
    bc = (lambda d: F.broadcast(d)) if small else (lambda d: d)
    first = first.withColumn("low_cut", F.col("mean") + F.lit(float(tail_sigmas)) * _std(F.col("n"), F.col("m2")))
    tagged = join_on_nullable_key(base, bc(first.select(*keys, "low_cut")), keys)
    tail_value = F.when(F.col("low_cut").isNotNull() & (F.col("v") > F.col("low_cut")), F.col("v"))
    summary = materialize(tagged.groupBy(*keys, tail_value.alias("tv")).agg(
        F.count(F.lit(1)).alias("w"), bounded_mean("v").alias("m"),
        F.coalesce(F.var_samp("v") * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("q")))
    body = summary.filter(F.col("tv").isNull()).select(
        *keys, F.col("w").alias("nb"), F.col("m").alias("mb"), F.col("q").alias("m2b"))
    tail = summary.filter(F.col("tv").isNotNull()).select(*keys, "tv", "w")

    state = materialize(join_on_nullable_key(first, body, keys, "left").select(
        *keys, "n", "mean", "m2",
        (F.col("mean") + kk * _std(F.col("n"), F.col("m2"))).alias("threshold"),
        F.col("n").alias("n_start"), F.lit(None).cast("double").alias("cutoff"),
        F.lit(1).alias("rounds"), F.lit(False).alias("done"), F.lit(False).alias("rescan"),
        "low_cut", F.coalesce("nb", F.lit(0)).alias("nb"), "mb", F.coalesce("m2b", F.lit(0.0)).alias("m2b")))
    while not (active := state.filter(~F.col("done"))).isEmpty():
        cut = active.select(*keys, F.least(F.col("cutoff"), F.col("threshold")).alias("next_cut"), "low_cut")
        kept_tail = join_on_nullable_key(tail, bc(cut), keys).filter(
            F.col("next_cut").isNull() | (F.col("tv") <= F.col("next_cut")))
        shifted = F.col("tv") - F.col("low_cut")
        tstats = kept_tail.groupBy(*keys).agg(
            F.sum("w").alias("nt"), F.sum(F.col("w") * shifted).alias("st"),
            F.sum(F.col("w") * shifted * shifted).alias("qt"))
        step = join_on_nullable_key(join_on_nullable_key(active, cut.drop("low_cut"), keys), tstats, keys, "left")
        nt = F.coalesce(F.col("nt"), F.lit(0)).cast("double")
        nb = F.col("nb").cast("double")
        n2 = F.col("nb") + F.coalesce(F.col("nt"), F.lit(0))
        mean_t = F.col("low_cut") + F.col("st") / nt
        m2_t = F.col("qt") - F.col("st") * F.col("st") / nt
        delta = mean_t - F.col("mb")
        has_tail = nt > 0
        mean2 = F.when(has_tail, F.col("mb") + delta * nt / n2.cast("double")).otherwise(F.col("mb"))
        m2_2 = F.when(has_tail, F.col("m2b") + m2_t + delta * delta * nb * nt / n2.cast("double")) \
            .otherwise(F.col("m2b"))
        into_body = F.coalesce(F.col("next_cut") < F.col("low_cut"), F.lit(False))
        same = (n2 == F.col("n")) & ~into_body
        advanced = step.select(
            *keys,
            F.when(same, F.col("n")).otherwise(n2).alias("n"),
            F.when(same, F.col("mean")).otherwise(mean2).alias("mean"),
            F.when(same, F.col("m2")).otherwise(m2_2).alias("m2"),
            F.when(same, F.col("threshold")).otherwise(mean2 + kk * _std(n2, m2_2)).alias("threshold"),
            "n_start",
            F.when(same, F.col("cutoff")).otherwise(F.col("next_cut")).alias("cutoff"),
            F.when(same, F.col("rounds")).otherwise(F.col("rounds") + 1).alias("rounds"),
            (same | into_body).alias("done"), into_body.alias("rescan"),
            "low_cut", "nb", "mb", "m2b")
        state = materialize(state.filter(F.col("done")).unionByName(advanced))
    return state.filter(~F.col("rescan")), state.filter(F.col("rescan")).select(*keys)


def sigma_clip(df: DataFrame, col: str = "value", k: float = 3.0, group_by: Sequence[str] = (),
               tail_sigmas: float | None = 2.0) -> DataFrame:
    """Iterative upper sigma clipping, per group or over the whole column.

    Each round computes mean and sample deviation of the kept values and drops
    those strictly above mean + k x deviation; a group stops after the first
    round that removes nothing (a single value has no deviation, so it stops at
    once). Only the upper tail is ever cut, so a group's kept set is always
    "values <= c" for the smallest threshold so far. Every round removes a value
    from each group still running, so rounds end by themselves.

    With ``tail_sigmas`` (not above ``k``) the input is scanned twice whatever
    the number of rounds: the later rounds run on the group's tail above
    mean + tail_sigmas x deviation, which is a small share of the rows. A
    group whose cutoff reaches into its body, and every group when
    ``tail_sigmas`` is None, is clipped with one pruned scan per round.
    Per-group state is checkpointed each round, so lineage does not grow.

    Output: group keys, rounds, removed, kept, final_mean, final_stddev,
    final_threshold.
    """
    keys = list(group_by) or [GLOBAL]
    base = df.filter(valid_value(col)).select(
        *([F.col(g) for g in group_by] or [F.lit(0).alias(GLOBAL)]), F.col(col).alias("v"))
    first = materialize(_round_stats(base, keys))
    # The per-group state never has more rows than groups: size it once.
    small = first.count() <= DEFAULT_BROADCAST_ROWS
    if tail_sigmas is None or tail_sigmas > k:
        state = _clip_by_scanning(base, first, keys, k, small)
    else:
        state, rescan = _clip_on_tail(base, first, keys, k, small, tail_sigmas)
        if not rescan.isEmpty():
            pick = F.broadcast(rescan) if small else rescan
            again = join_on_nullable_key(base, pick, keys, "left_semi")
            again_first = join_on_nullable_key(first, pick, keys, "left_semi")
            cols = [*keys, "n", "mean", "m2", "threshold", "n_start", "rounds"]
            state = state.select(*cols).unionByName(
                _clip_by_scanning(again, again_first, keys, k, small).select(*cols))
    out = _finish(state, group_by)
    if not group_by:
        # No value at all: report zero rounds over an empty set.
        empty = df.sparkSession.createDataFrame(
            [(0, 0, 0, None, None, None)],
            "rounds int, removed bigint, kept bigint, final_mean double, final_stddev double, "
            "final_threshold double")
        out = out.unionByName(empty).orderBy(F.col("rounds").desc()).limit(1)
    return out
