"""Which columns tell the rows of a table apart."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmerge.operators.merge import DEFAULT_DATE_COL

EXAMPLES = 8


def candidate_keys(rows: DataFrame, date_col: str = DEFAULT_DATE_COL) -> DataFrame:
    """``key_columns`` and ``null_rows`` of every smallest set of columns that tells different rows of a load date apart.

    Rows equal in all columns count as one, and NULL agrees with NULL. ``null_rows`` counts the different rows with a NULL
    in the set. Two different rows of a date rule out every set within the columns on which they agree. So each
    job tests only the smallest sets that no such pair has ruled out yet, and brings new pairs for those that fail. The
    date with the most rows is searched first; few sets are then left to test on the whole table, where each row
    is shuffled as a few hashes. The number of sets can double with each column, so this suits tables of a few
    dozen columns at most.
    """
    columns = [c for c in rows.columns if c != date_col]
    busiest = rows.groupBy(date_col).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), date_col).first()
    if busiest is None:
        return rows.sparkSession.createDataFrame([], "key_columns string, null_rows bigint")
    shared, turns = {frozenset()}, count()
    for part in (rows.where(F.col(date_col).eqNullSafe(F.lit(busiest[date_col]))), rows):
        unique: set[tuple[str, ...]] = set()
        while tried := [s for s in _smallest_outside(shared, columns) if s not in unique]:
            failed, agreed = _agreeing_rows(part, tried, columns, date_col, next(turns))
            unique |= set(tried) - failed
            shared |= agreed
    keys = _smallest_outside(shared, columns)
    nulls = [F.greatest(*(F.col(f"`{c}`").isNull() for c in (*s, s[0]))).alias(f"k{i}") for i, s in enumerate(keys)]
    different = rows.select(_hash(rows.columns).alias("__a"), _hash(rows.columns, "second").alias("__b"), *nulls).distinct()
    found = F.array(*(F.struct(F.lit(",".join(s)).alias("key_columns"), F.col(f"k{i}").alias("null_rows")) for i, s in enumerate(keys)))
    return different.agg(*(F.count_if(f"k{i}").alias(f"k{i}") for i in range(len(keys)))).select(F.inline(found))


def _hash(columns: Sequence[str], *salt: str | int) -> Column:
    """A hash of the values that also tells in which columns a NULL stands."""
    return F.xxhash64(*map(F.lit, salt), *(x for c in columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())))


def _smallest_outside(shared: set[frozenset[str]], columns: list[str]) -> list[tuple[str, ...]]:
    """The smallest sets of columns that lie within none of the ``shared`` sets."""
    found = [frozenset()]
    for s in sorted((s for s in shared if not any(s < other for other in shared)), key=len, reverse=True):
        outside = [f for f in found if not f <= s]
        wider = {f | {c} for f in found if f <= s for c in columns if c not in s}
        found = outside + [w for w in wider if not any(f <= w for f in outside)]
    return sorted(tuple(sorted(f, key=columns.index)) for f in found)


def _agreeing_rows(
    rows: DataFrame, sets: Sequence[tuple[str, ...]], columns: list[str], date_col: str, turn: int
) -> tuple[set[tuple[str, ...]], set[frozenset[str]]]:
    """The column sets on which two different rows of one date agree, and all columns on which some of these pairs agree.

    Groups are found by hash. Should two of them ever share one, their pair does not agree on the set, which is then
    tested again with the hashes of another ``turn``.
    """
    groups = F.posexplode(F.array(*(_hash([date_col, *s], turn, i) for i, s in enumerate(sets)))).alias("place", "group")
    agree = rows.select(_hash(rows.columns).alias("image"), groups).groupBy("place", "group").agg(F.min("image").alias("least"), F.max("image").alias("most"))
    pair = F.min(F.struct("least", "most")).alias("pair")
    pairs = agree.where("least <> most").groupBy("place", F.pmod("group", F.lit(EXAMPLES))).agg(pair).collect()  # a few per set
    if not pairs:
        return set(), set()
    images = sorted({image for r in pairs for image in r["pair"]})
    values = rows.select(_hash(rows.columns).alias("image"), *(_hash([c]).alias(f"c{i}") for i, c in enumerate(columns))).where(F.col("image").isin(images))
    values = {r["image"]: r[1:] for r in values.distinct().collect()}
    agreed = {frozenset(c for c, a, b in zip(columns, *(values[image] for image in r["pair"])) if a == b) for r in pairs}
    return {sets[r["place"]] for r in pairs}, agreed
