"""Reviews of a register before and after merges: schema drift, value changes, feeds, history and orphans."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmerge.functions.dates import is_iso_date
from snapmerge.functions.schema import align, merged_columns
from snapmerge.operators.merge import DEFAULT_DATE_COL

ROWS_PER_PARTITION = 100_000


def partitions_for(*frames: DataFrame) -> int:
    """How many partitions keep a task's share of all rows small, however many there are.

    Adaptive execution sizes partitions by their compressed bytes, which say little about the memory that rows with
    many repeated texts take once they are sorted or grouped.
    """
    return 1 + sum(df.count() for df in frames) // ROWS_PER_PARTITION


def schema_drift(current: DataFrame, landing: DataFrame, date_col: str = DEFAULT_DATE_COL) -> DataFrame:
    """For each ISO load date of ``landing``: the columns it adds, lacks or types differently.

    Only the schemas are compared; the data is read for its dates alone.
    """
    drift = []
    for m in merged_columns(current, landing.drop(date_col)):
        now = None if m.current_name is None else m.dtype.simpleString()
        new = None if m.delta_name is None else m.delta_dtype.simpleString()
        if now != new:
            drift.append((m.name, "added" if now is None else "missing" if new is None else "retyped", now, new))
    kind = "array<struct<column_name:string,change:string,current_type:string,landing_type:string>>"
    found = F.array(*(F.struct(*map(F.lit, d)) for d in drift)).cast(kind)
    return landing.where(is_iso_date(F.col(date_col))).select(date_col).distinct().select(date_col, F.inline(found))


def _uneven_values(old: DataFrame, new: DataFrame, keys: Sequence[str], parts: int) -> tuple[DataFrame, DataFrame]:
    """For two frames with the same columns: the keys and which side has them, and the column values of those keys
    whose rows are not the same on both sides.

    Rows are shuffled once, by key. Values are never gathered: each is marked with the sides that have it, so a key
    with very many rows needs no long list.
    """
    columns = [c for c in old.columns if c not in keys]
    marks = {"old": F.max("old").alias("old"), "new": F.max("new").alias("new")}
    sides = old.select("*", F.lit(1).alias("old"), F.lit(0).alias("new")).union(new.select("*", F.lit(0).alias("old"), F.lit(1).alias("new")))
    rows = sides.repartition(parts, *keys).groupBy(*old.columns).agg(*marks.values())
    uneven = rows.where("old <> new").select(*keys).distinct()
    values = F.array(*(F.struct(F.lit(i).alias("place"), F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(columns)))
    values = rows.join(uneven, list(keys), "left_semi").select(*keys, F.inline(values), "old", "new")
    return rows.groupBy(*keys).agg(*marks.values()), values.groupBy(*keys, "place", "column_name", "value").agg(*marks.values())


def column_changes(before: DataFrame, after: DataFrame, key: str = "ID") -> DataFrame:
    """Per column: keys found on both sides, and how many of them gain, lose or change their values.

    A key's values are compared as sets.
    """
    sides = []
    for df in align(before, after):
        columns = [c for c in df.columns if c.lower() != key.lower()]
        sides.append(df.where(F.col(key).isNotNull()).select(F.col(key).alias("__key"), *(F.col(f"`{c}`").cast("string").alias(c) for c in columns)))
    keys, values = _uneven_values(*sides, ["__key"], partitions_for(before, after))
    some = F.col("value").isNotNull().cast("int")
    changes = values.groupBy("__key", "column_name").agg(
        (F.max("old") + F.max("new") == 2).alias("both"),
        F.max(some * F.col("old")).alias("old"),
        F.max(some * F.col("new")).alias("new"),
        F.max(some * (F.col("old") != F.col("new")).cast("int")).alias("differs"),
    )
    rules = {"filled_keys": "old = 0 and new = 1", "emptied_keys": "old = 1 and new = 0", "changed_keys": "old = 1 and new = 1 and differs = 1"}
    counts = changes.where("both").groupBy("column_name").agg(*(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()))
    compared = keys.where("old + new = 2").agg(F.count(F.lit(1)).alias("compared_keys")).where("compared_keys > 0")
    names = F.array(*map(F.lit, sides[0].columns[1:]))
    zeros = (F.coalesce(name, F.lit(0)).alias(name) for name in rules)
    return compared.select(F.explode(names).alias("column_name"), "compared_keys").join(counts, "column_name", "left").select("column_name", "compared_keys", *zeros)


def feed_differences(old: DataFrame, new: DataFrame, key: str = "ID", date_col: str = DEFAULT_DATE_COL) -> DataFrame:
    """Keys on which two feeds of the same records disagree, per ISO load date that both have.

    ``outcome`` is ``old_only``, ``new_only`` or ``differs``; for the last, ``differing_columns`` lists the columns
    whose sets of values differ, by the names and order of ``old``. Columns that only one feed has are not compared.
    Values are compared as text, so a number equals its plain decimal form. Rows with a NULL key are left out.
    """
    names = {c.lower(): c for c in new.columns}
    shared = [c for c in old.columns if c.lower() in names and c.lower() not in (key.lower(), date_col.lower())]
    keys, sides = [date_col, key], []
    dates = [df.where(is_iso_date(F.col(date_col))).select(date_col).distinct() for df in (old, new)]
    both = F.broadcast(dates[0].join(dates[1], date_col, "left_semi"))  # one row a date; else all rows of a date would meet in one task
    for df in (old, new):
        texts = (F.col(f"`{c if df is old else names[c.lower()]}`").cast("string").alias(c) for c in shared)
        sides.append(df.where(F.col(key).isNotNull()).join(both, date_col, "left_semi").select(*keys, *texts))
    _, values = _uneven_values(*sides, keys, partitions_for(old, new))
    place = F.when(F.col("old") != F.col("new"), F.struct("place", "column_name"))
    found = values.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"), F.array_sort(F.collect_set(place)).alias("differ"))
    outcome = F.when(F.col("new") == 0, "old_only").when(F.col("old") == 0, "new_only").otherwise("differs")
    columns = F.when(F.col("old") == F.col("new"), F.array_join(F.col("differ")["column_name"], ","))
    return found.where("size(differ) > 0").select(*keys, outcome.alias("outcome"), columns.alias("differing_columns"))


def backfill_differences(current: DataFrame, landing: DataFrame, first_date: str, key: str = "ID", date_col: str = DEFAULT_DATE_COL) -> DataFrame:
    """Rows that a backfill of all load dates before ``first_date`` would remove from a snapshot or add to it.

    The snapshot is ``current`` with every date from ``first_date`` on merged into it; the backfill merges the earlier
    dates after them, so older rows replace newer ones. Returns each row held in different numbers, with
    ``rows_before`` and ``rows_after``. Nothing is written, and no snapshot is built: for each key that the backfill
    brings, the dates whose rows are held before and after it are looked up first. Rows are then joined by key and
    date, so that a key with very many rows is spread over its dates.
    """
    columns = current.columns
    late = (F.col("__date") > "") & (F.col("__date") < first_date)
    rows = landing.where(is_iso_date(F.col(date_col))).select(*columns, F.col(date_col).alias("__date"))
    latest = [F.max(F.when(when, F.col("__date"))).alias(name) for name, when in (("kept", ~late), ("late", late))]
    last = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(*latest)
    turns = "inline(array(struct(coalesce(kept, '') AS __held, 1L AS rows_before, 0L AS rows_after), struct(late AS __held, 0L AS rows_before, 1L AS rows_after)))"
    held = last.where("late is not null").select("__key", F.expr(turns))
    rows = rows.union(current.select(*columns, F.lit("").alias("__date")))
    parts = partitions_for(current, landing)
    keyed = rows.where(F.col(key).isNotNull()).repartition(parts, key, "__date")
    keyed = keyed.join(held.repartition(parts, "__key", "__held"), (F.col(key) == F.col("__key")) & (F.col("__date") == F.col("__held")))
    unkeyed = rows.where(F.col(key).isNull()).select(*columns, F.when(late, 0).otherwise(1).cast("bigint").alias("rows_before"), F.lit(1).cast("bigint"))
    counted = keyed.select(*columns, "rows_before", "rows_after").union(unkeyed).repartition(parts, *columns)
    return counted.groupBy(*columns).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")).where("rows_before <> rows_after")


def rows_as_of(current: DataFrame, landing: DataFrame, asked: DataFrame, key: str = "ID", date_col: str = DEFAULT_DATE_COL) -> DataFrame:
    """For each ``(key, day)`` in ``asked``: the key's distinct rows in the snapshot published on that day.

    ``day`` is a ``yyyy-MM-dd`` text. The snapshot is ``current`` with the ISO load dates of ``landing`` up to that day
    merged in order. A key's rows come from the last date that brought it, which is looked up first; the rows are
    then joined by key and date, so no range of dates is compared with rows. Keys not published give no row.
    """
    columns = current.columns
    rows = landing.where(is_iso_date(F.col(date_col))).select(*columns, F.col(date_col).alias("__date"))
    rows = rows.union(current.select(*columns, F.lit("").alias("__date"))).where(F.col(key).isNotNull())
    brought = rows.select(F.col(key).alias("__key"), "__date", F.lit(None).cast("string").alias("day")).distinct()
    events = brought.union(asked.select(key, "day", "day").where(F.col(key).isNotNull()).distinct())
    until = Window.partitionBy("__key").orderBy("__date", F.col("day").asc_nulls_first())  # one row per key and date: never many
    last = F.last(F.when(F.col("day").isNull(), F.col("__date")), ignorenulls=True).over(until)
    wanted = events.select("__key", "day", last.alias("__last")).where("day is not null and __last is not null")
    found = rows.join(wanted, (F.col(key) == F.col("__key")) & (F.col("__date") == F.col("__last")))
    return found.select("day", *columns).distinct()


def image_history(current: DataFrame, landing: DataFrame, key: str = "ID", date_col: str = DEFAULT_DATE_COL) -> DataFrame:
    """From which load date until which each distinct row was part of the published snapshot.

    A load date replaces the rows of the keys that it brings, so a row leaves with its key's next date
    unless that sends it again. ``VALID_FROM`` is NULL for rows of ``current``, and ``VALID_TO`` for rows
    still held. Rows with a NULL key are never replaced. No snapshot is built.
    """
    columns = current.columns
    images = landing.where(is_iso_date(F.col(date_col))).select(*columns, F.col(date_col).alias("_date"))
    images = images.union(current.select(*columns, F.lit("").alias("_date"))).distinct()
    of_key = Window.partitionBy(key).orderBy("_date")
    dates = images.where(F.col(key).isNotNull()).select(key, "_date").distinct()
    dates = dates.withColumns({"_turn": F.row_number().over(of_key), "_next": F.lead("_date").over(of_key)})
    sent = images.join(dates, [key, "_date"])
    run = F.col("_turn") - F.row_number().over(Window.partitionBy(*columns).orderBy("_date"))
    first = F.nullif(F.min("_date"), F.lit("")).alias("VALID_FROM")
    held = sent.withColumn("_run", run).groupBy(*columns, "_run").agg(first, F.max_by("_next", "_date").alias("VALID_TO")).drop("_run")
    unkeyed = images.where(F.col(key).isNull()).groupBy(*columns).agg(first, F.lit(None).cast("string").alias("VALID_TO"))
    return held.select(*columns, "VALID_FROM", "VALID_TO").union(unkeyed)


def rows_without_parent(rows: DataFrame, parents: DataFrame, reference: str, key: str = "ID") -> DataFrame:
    """Rows whose ``reference`` is not NULL and equals no ``key`` of ``parents``."""
    known = parents.select(F.col(key).alias("_parent")).where("_parent is not null")
    return rows.where(F.col(reference).isNotNull()).join(known, F.col(reference) == F.col("_parent"), "left_anti")


def rows_without_parent_by_date(
    rows: DataFrame, parents: DataFrame, dates: Sequence[str], reference: str, key: str = "ID", since: str = "since", date_col: str = "LOAD_DATE"
) -> DataFrame:
    """``rows_without_parent`` after each of ``dates``, for snapshots given with all rows that they ever held.

    ``since`` says which date brought a row, empty for the first ones. A row is held until the next date that brings
    its key, one with a NULL key for good. A parent's key stays once it has come.
    """
    brought = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(since).alias("_since")).distinct()
    brought = brought.withColumn("_until", F.lead("_since").over(Window.partitionBy("_key").orderBy("_since")))
    same = (F.col(key) == F.col("_key")) & (F.col(since) == F.col("_since"))
    held = rows.where(F.col(reference).isNotNull()).join(brought, same, "left").drop("_key", "_since")
    never = rows_without_parent(held, parents, reference, key).withColumn("_came", F.lit(None).cast("string"))
    came = parents.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_parent")).agg(F.min(since).alias("_came")).where("_came > ''")
    late = held.join(came, F.col(reference) == F.col("_parent")).drop("_parent")
    days = F.array(*map(F.lit, dates)).cast("array<string>")
    without = F.filter(days, lambda d: (d >= F.col(since)) & F.coalesce(d < F.col("_until"), F.lit(True)) & F.coalesce(d < F.col("_came"), F.lit(True)))
    return never.union(late).select(F.explode(without).alias(date_col), *(F.col(f"`{c}`") for c in rows.columns if c != since))


def union_reports(reports: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One report of several tables, with ``database`` and ``table_name`` in front."""
    named = [df.select(F.lit(db).alias("database"), F.lit(table).alias("table_name"), "*") for (db, table), df in reports.items()]
    return reduce(DataFrame.unionByName, named)
