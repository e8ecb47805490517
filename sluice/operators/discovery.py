"""What tables say about themselves: keys, columns that determine others, and columns that refer to others."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import MB, configured

EVIDENCE_ROWS = 2000
GROUP_SHARE = 64  # one group in so many is looked at first
BITS = 62  # columns that one long can name
# Shuffled values take some thirty times their size in a task's memory, so fewer of them are put together.
SMALL_PARTITIONS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 * MB)}
DEPENDENCY_SCHEMA = "table_name string, column_names string, dependent_column string"


def _comparable(df: DataFrame, name: str) -> Column:
    """A column whose equal values have equal hashes: 0.0 stands for -0.0 too."""
    column = F.col(f"`{name}`")
    return F.when(column == 0, F.lit(0.0)).otherwise(column) if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)) else column


def _row_hashes(df: DataFrame) -> DataFrame:
    """Each row as one hash a column, in order; NULL has a hash of its own."""
    return df.select(*[F.xxhash64(_comparable(df, name), F.col(f"`{name}`").isNull()).alias(f"h{i}") for i, name in enumerate(df.columns)])


def _refuted(rows: list[tuple], columns: tuple[int, ...]) -> set[int]:
    """What a few rows already disprove: columns in which rows differ that agree in the set, and -1 if any two agree in it."""
    first, differ = {}, set()
    for row in rows:
        other = first.setdefault(tuple(row[i] for i in columns), row)
        if other is not row:
            differ |= {-1, *(i for i, (a, b) in enumerate(zip(row, other)) if a != b)}
    return differ


def _differing(hashes: DataFrame, sets: list[tuple[int, ...]], compared: list[list[Column]], share: int = 1) -> list[list[bool]]:
    """For many column sets in one pass: whether any rows agree in the set, and in which of ``compared`` such rows differ.

    Rows that agree are recognised by 128 bits. Groups are combined before the shuffle.
    With ``share``, one in so many groups is looked at, each with all its rows.
    """
    width = max(map(len, compared))
    each = F.array(*[F.struct(
        F.lit(n).alias("n"), F.xxhash64(F.lit(1), *[F.col(f"h{i}") for i in columns]).alias("a"),
        F.xxhash64(F.lit(2), *[F.col(f"h{i}") for i in reversed(columns)]).alias("b"),
        *[(own[i] if i < len(own) else F.lit(0).cast("long")).alias(f"c{i}") for i in range(width)]) for n, (columns, own) in enumerate(zip(sets, compared))])
    if share > 1:
        each = F.filter(each, lambda one: F.pmod(one.a, F.lit(share)) == 0)
    names = [f"c{i}" for i in range(width)]
    groups = hashes.select(F.inline(each)).groupBy("n", "a", "b").agg(
        F.count("*").alias("rows"), *[F.min(name).alias(f"low_{name}") for name in names], *[F.max(name).alias(f"high_{name}") for name in names])
    found = groups.groupBy("n").agg(F.max(F.col("rows") > 1), *[F.max(F.col(f"low_{name}") != F.col(f"high_{name}")) for name in names]).collect()
    differ = [[False] * (width + 1) for _ in sets]
    for n, *flags in found:
        differ[n] = flags
    return differ


def _check_sets(hashes: DataFrame, asked: dict[tuple[int, ...], set[int]]) -> dict[tuple[int, ...], set[int]]:
    """What holds over all rows of what is asked of each set: columns that it determines, and -1 if it is a key.

    A small share of the groups disproves most of what is false. For the rest all
    rows are grouped, with one hash for all columns in question; only where that
    differs are they compared one by one.
    """
    holds = {columns: set(open_) for columns, open_ in asked.items()}

    def look(sets: list[tuple[int, ...]], share: int) -> None:
        if sets:
            compared = [sorted(holds[columns] - {-1}) for columns in sets]
            differ = _differing(hashes, sets, [[F.col(f"h{i}") for i in own] for own in compared], share)
            for columns, own, (repeated, *flags) in zip(sets, compared, differ):
                holds[columns] -= {i for i, flag in zip(own, flags) if flag} | ({-1} if repeated else set())

    look(list(holds), GROUP_SHARE)
    left = [columns for columns in holds if holds[columns]]
    if left:
        together = [[F.xxhash64(*[F.col(f"h{i}") for i in sorted(holds[columns] - {-1})])] if holds[columns] - {-1} else [] for columns in left]
        differ = _differing(hashes, left, together)
        for columns, (repeated, *_) in zip(left, differ):
            holds[columns] -= {-1} if repeated else set()
        look([columns for columns, (_, *flags) in zip(left, differ) if any(flags)], 1)
    return holds


def keys_and_dependencies(df: DataFrame) -> list[tuple[tuple[str, ...], str | None]]:
    """The smallest column sets that identify a row (with None), and that determine another column (with its name).

    Goes level by level from the empty set to larger ones and leaves out what a
    smaller set settles. A few rows disprove most of the others at once; only what they
    leave open is checked over all rows, a level at a time; the table is read anew for it. NULL equals NULL, NaN
    equals NaN, and text is compared exactly. Repeated rows leave a table without a
    key; a table of one row or none has the empty set as its key.
    """
    names = df.columns
    hashes = _row_hashes(df)
    evidence = [tuple(row) for row in hashes.limit(EVIDENCE_ROWS).collect()]
    keys: list[frozenset[int]] = []
    settled: dict[int, list[frozenset[int]]] = {i: [] for i in range(len(names))}
    found = []
    for size in range(len(names) + 1):
        open_sets = {}
        for columns in combinations(range(len(names)), size):
            own = frozenset(columns)
            if any(key <= own for key in keys):
                continue
            asked = {-1, *(i for i in settled if i not in own and not any(smaller <= own for smaller in settled[i]))}
            if asked := asked - _refuted(evidence, columns):
                open_sets[columns] = asked
        if not open_sets:
            continue
        for columns, holds in _check_sets(hashes, open_sets).items():
            own = frozenset(columns)
            listed = tuple(sorted(names[i] for i in columns))
            if -1 in holds:
                keys.append(own)
                found.append((listed, None))
                continue
            for i in holds:
                settled[i].append(own)
                found.append((listed, names[i]))
    return found


def discover_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_names, dependent_column)`` for each table; keys have no dependent column."""
    rows = [(table, ",".join(columns), dependent) for table, df in tables.items() for columns, dependent in keys_and_dependencies(df)]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, DEPENDENCY_SCHEMA)


REFERENCE_SCHEMA = ("table_name string, column_name string, parent_table string, parent_column string, "
                    "distinct_values long, found_values long, complete boolean, parent_unique boolean")


def _pattern_counts(columns: list[tuple[DataFrame, str]]) -> DataFrame:
    """``(held, values)``: how many values occur in exactly these columns.

    One pass from each value to all columns that hold it, kept as bits, so that a value takes
    little memory however many columns there are. Values are combined before the shuffle,
    so one that fills a column is a single row from each task.
    """
    by_table: dict[int, tuple[DataFrame, list[tuple[int, str]]]] = {}
    for number, (df, name) in enumerate(columns):
        by_table.setdefault(id(df), (df, []))[1].append((number, name))
    values = reduce(DataFrame.union, [
        df.select(F.explode(F.array(*[F.struct(F.lit(number).alias("number"), F.col(f"`{name}`").alias("value")) for number, name in own])).alias("cell"))
        .select("cell.*") for df, own in by_table.values()]).where("value is not null")
    starts = range(0, len(columns), BITS)
    bits = [F.bit_or(F.when(F.floor(F.col("number") / BITS) == start // BITS, F.expr(f"shiftleft(1L, number % {BITS})")).otherwise(F.lit(0).cast("long")))
            .alias(f"b{start}") for start in starts]
    return values.groupBy("value").agg(*bits).groupBy(F.array(*[f"b{start}" for start in starts]).alias("held")).agg(F.count("*").alias("values"))


def discover_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Each ordered pair of columns of one type that share a value, with how many of the first's values the second has.

    ``complete`` if it has all, ``parent_unique`` if the second holds no value twice:
    both together make a foreign key. NULLs don't count; NaN equals NaN and 0.0 equals -0.0.
    """
    by_type: dict[str, list[tuple[str, DataFrame, str]]] = {}
    first = next(iter(tables.values()))
    filled = {}  # rows with a value, by table and column
    for table, df in tables.items():
        counts = df.agg(*[F.count(f"`{name}`") for name in df.columns]).first()
        filled |= {(table, name): rows for name, rows in zip(df.columns, counts)}
        for field in df.schema.fields:
            by_type.setdefault(field.dataType.simpleString(), []).append((table, df, field.name))
    rows = []
    for columns in by_type.values():
        count = len(columns)
        if count < 2:
            continue
        shared = [[0] * count for _ in range(count)]
        with configured(first.sparkSession, SMALL_PARTITIONS):
            patterns = _pattern_counts([(df, name) for _, df, name in columns]).collect()
        for held, values in patterns:
            own = [i for i in range(count) if held[i // BITS] >> i % BITS & 1]
            for i in own:
                for j in own:
                    shared[i][j] += values
        rows += [(columns[i][0], columns[i][2], columns[j][0], columns[j][2], shared[i][i], shared[i][j], shared[i][j] == shared[i][i],
                  shared[j][j] == filled[columns[j][0], columns[j][2]])
                 for i in range(count) for j in range(count) if i != j and shared[i][j]]
    return first.sparkSession.createDataFrame(rows, REFERENCE_SCHEMA)
