"""The register's batch jobs: stage merges, publish commits, daily cycles, replays and configured pipelines.

Each job works table by table. All tables are resolved before the first write, so a missing table
fails the job before anything is written; each table is then written with one Spark action, a few
tables at a time. There is no transaction across tables: a job that stops part-way is repaired by
running it again, also after its driver was killed in the middle of a write, because a merge always starts
from the current snapshot and a commit always copies the whole staging table. Replays keep a progress log (``ProgressLog``) so that a restart resumes
where it stopped without merging any date twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmerge.functions.dates import check_load_date
from snapmerge.functions.derive import derive_columns
from snapmerge.functions.schema import same_types
from snapmerge.operators.merge import DEFAULT_DATE_COL, DEFAULT_KEYS, delta_for, upsert
from snapmerge.plans.catalog import (
    LogicalDatabase,
    Resource,
    has_partition,
    logical_databases,
    pending_tables,
    quote,
    staged_tables,
)
from snapmerge.plans.layers import is_layered, publish_staged, stage_layer, stage_layers
from snapmerge.sources.readers import read_source
from snapmerge.sources.writers import save_table, write_sink

Keys = Sequence[str] | Mapping[str, Sequence[str]]

# Tables written at the same time by one job. Each write is a distributed Spark job; running a few
# at once keeps executors busy when tables are small, without changing any table's result.
DEFAULT_TABLE_PARALLELISM = 4


def write_all(writes: Sequence[Callable[[], None]], parallelism: int = DEFAULT_TABLE_PARALLELISM) -> None:
    """Run independent table writes, up to ``parallelism`` at a time; re-raise the first failure."""
    if parallelism <= 1 or len(writes) <= 1:
        for w in writes:
            w()
        return
    with ThreadPoolExecutor(max_workers=min(parallelism, len(writes))) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


class MissingCurrentTable(RuntimeError):
    """A landing table has no current table. Treating it as empty would stage the delta alone
    and a later commit would replace the only full copy of the table with it."""


def _keys_for(keys: Keys, table: str) -> Sequence[str]:
    if isinstance(keys, Mapping):
        if table not in keys:
            raise ValueError(f"no merge key given for table {table!r}")
        return keys[table]
    return keys


def _ensure_database(spark: SparkSession, name: str) -> None:
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}")


def plan_merge(
    spark: SparkSession,
    resource: Resource,
    date: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    date_col: str = DEFAULT_DATE_COL,
    new_columns_as_string: bool = False,
) -> DataFrame:
    """The staged snapshot of one table for one date, as a lazy plan (nothing is written)."""
    current = _current_rows(spark, resource)
    delta = delta_for(spark.table(resource.landing), date, date_col)
    return upsert(current, delta, keys, new_columns_as_string)


def _current_rows(spark: SparkSession, resource: Resource) -> DataFrame:
    if not spark.catalog.tableExists(resource.current):
        raise MissingCurrentTable(f"current table {resource.db.current}.{resource.table} does not exist")
    return spark.table(resource.current)


def _stage(spark: SparkSession, resource: Resource, date: str, delta: DataFrame, keys: Sequence[str], new_columns_as_string: bool = False) -> None:
    """Stage what publishing one date needs: the merged snapshot, or only the date's rows where the snapshot has layers."""
    current = _current_rows(spark, resource)
    _ensure_database(spark, resource.db.staging)
    if is_layered(spark, resource):
        stage_layer(spark, resource, date, delta, keys, new_columns_as_string)
    else:
        save_table(upsert(current, delta, keys, new_columns_as_string), resource.staging, "overwrite")


def _publish(spark: SparkSession, resource: Resource, date: str | None = None) -> None:
    """Publish what the staging table holds; of several staged dates, only ``date`` if given."""
    if is_layered(spark, resource):
        publish_staged(spark, resource, date)
    else:
        save_table(spark.table(resource.staging), resource.current, "overwrite")


def merge_databases(
    spark: SparkSession,
    databases: Sequence[str],
    date: str,
    keys: Keys = DEFAULT_KEYS,
    date_col: str = DEFAULT_DATE_COL,
    new_columns_as_string: bool = False,
    prefix: str = "",
    tables: Sequence[str] | None = None,
    parallelism: int = DEFAULT_TABLE_PARALLELISM,
) -> list[Resource]:
    """Stage the upsert of ``date`` for every landing table of ``databases`` holding that date.

    For each such table the staged snapshot (current rows whose key equals no delta key, plus every
    delta row) replaces ``d_temp.t`` in a single write. Current tables are not changed. The date and
    the database list are checked before anything is read or written; every table is resolved before
    the first write. ``tables`` narrows the run to the given table names. Returns the staged tables.
    """
    check_load_date(date)
    logical_databases(databases, prefix)
    found = pending_tables(spark, databases, date, date_col, prefix, tables=tables)
    plans = [(r, plan_merge(spark, r, date, _keys_for(keys, r.table), date_col, new_columns_as_string)) for r in found]
    for db in {r.db.staging for r in found}:
        _ensure_database(spark, db)
    write_all([lambda r=r, staged=staged: save_table(staged, r.staging, "overwrite") for r, staged in plans], parallelism)
    return found


def commit_staged(
    spark: SparkSession,
    databases: Sequence[str],
    tables: Sequence[str] | None = None,
    prefix: str = "",
    parallelism: int = DEFAULT_TABLE_PARALLELISM,
) -> list[Resource]:
    """Publish staging tables: each ``d_temp.t`` replaces ``d_current.t``, data and schema.

    A missing current table is created. Staging is kept, so running the commit again after a stop
    repairs a current table that was dropped or half written. ``tables`` narrows the commit to the
    given table names. Returns the committed tables.
    """
    logical_databases(databases, prefix)
    found = staged_tables(spark, databases, prefix, tables)
    for db in {r.db.current for r in found}:
        _ensure_database(spark, db)
    write_all([lambda r=r: _publish(spark, r) for r in found], parallelism)
    return found


STAGED_DATE = "snapmerge.staged_date"


def run_cycle(
    spark: SparkSession,
    database: str,
    table: str,
    date: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    date_col: str = DEFAULT_DATE_COL,
    new_columns_as_string: bool = False,
    prefix: str = "",
) -> bool:
    """Merge one table for one date and publish it. Returns False when the date has no partition.

    The table is addressed directly, so no catalog listing runs; the partition check reads
    metadata only. Staging is marked with its load date, so a cycle that stopped while it replaced the
    current table is finished by the next one, and its date is not merged twice.
    """
    check_load_date(date)
    res = Resource(LogicalDatabase(database, prefix), table)
    if not has_partition(spark, res, date, date_col):
        return False
    _ensure_database(spark, res.db.current)
    if not spark.catalog.tableExists(res.current) and spark.catalog.tableExists(res.staging):
        # An earlier cycle stopped while it replaced the current table; staging still holds its result.
        marks = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {res.staging}").collect()}
        if STAGED_DATE in marks:
            _publish(spark, res)
            if marks[STAGED_DATE] == date:
                return True
    _stage(spark, res, date, delta_for(spark.table(res.landing), date, date_col), keys, new_columns_as_string)
    spark.sql(f"ALTER TABLE {res.staging} SET TBLPROPERTIES ('{STAGED_DATE}' = '{date}')")
    _publish(spark, res)
    return True


PROGRESS_SCHEMA = "database string, table_name string, load_date string, status string, source string, logged_at timestamp"
STAGED, PUBLISHED = "staged", "published"


class ProgressLog:
    """Per-date progress of one table's cycles, kept as small JSON files in a folder.

    A date is logged ``staged`` once its merged snapshot is in the staging table and ``published``
    once that snapshot has been copied over current. Because staging is derived from current and
    current changes only by the copy, a stop at any point is repaired by re-running from the log:
    a staged but unpublished date is only copied again (an idempotent step) and is never merged a
    second time, so no date is applied twice.
    """

    def __init__(self, spark: SparkSession, path: str | None, database: str, table: str):
        self.spark, self.path, self.database, self.table = spark, path, database, table
        self.status: dict[str, dict[str, str | None]] = {}
        if path:
            try:
                rows = (
                    spark.read.schema(PROGRESS_SCHEMA).json(path)
                    .where((F.col("database") == database) & (F.col("table_name") == table))
                    .select("load_date", "status", "source").distinct().collect()
                )
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise  # an unreadable log is not an empty one
                rows = []
            for r in rows:
                self.status.setdefault(r.load_date, {})[r.status] = r.source

    def has(self, date: str, status: str) -> bool:
        return status in self.status.get(date, {})

    def source_of(self, date: str, status: str) -> str | None:
        """What produced the step (for example a micro-batch id), when it was recorded."""
        return self.status.get(date, {}).get(status)

    def record(self, date: str, status: str, source: str | None = None) -> None:
        self.record_all([date], status, source)

    def record_all(self, dates: Sequence[str], status: str, source: str | None = None) -> None:
        """Log the same step of several dates in one write."""
        for d in dates:
            self.status.setdefault(d, {})[status] = source
        if self.path:
            self.spark.sql(
                "SELECT :db AS database, :t AS table_name, explode(:d) AS load_date, :s AS status, "
                "CAST(:src AS STRING) AS source, current_timestamp() AS logged_at",
                args={"db": self.database, "t": self.table, "d": list(dates), "s": status, "src": source},
            ).write.mode("append").json(self.path)


def published_dates(spark: SparkSession, progress_path: str, database: str, table: str) -> set[str]:
    """Load dates already published for a table, from a progress log folder (empty when absent)."""
    log = ProgressLog(spark, progress_path, database, table)
    return {d for d in log.status if log.has(d, PUBLISHED)}


def stage_and_publish(
    spark: SparkSession,
    resource: Resource,
    date: str,
    changes: Callable[[], DataFrame | None],
    keys: Sequence[str],
    log: ProgressLog,
    source: str | None = None,
) -> bool:
    """Apply one date exactly once: stage the merge of ``changes()`` (unless already staged), then publish.

    ``changes`` gives the date's rows lazily and may return None when the date has nothing to
    apply. ``source`` names what delivered the date's rows and is kept in the log. Returns True
    when this call published the date.
    """
    if log.has(date, PUBLISHED):
        return False
    if not log.has(date, STAGED):
        delta = changes()
        if delta is None:
            return False
        _stage(spark, resource, date, delta, keys)
        log.record(date, STAGED, source)
    _ensure_database(spark, resource.db.current)
    _publish(spark, resource, date)
    log.record(date, PUBLISHED, source)
    return True


def stage_together(
    spark: SparkSession, resource: Resource, changes: DataFrame, date_col: str, dates: Sequence[str], keys: Sequence[str], log: ProgressLog, source: str | None = None
) -> None:
    """Stage those of ``dates`` that the log does not have, in one pass over ``changes``, for ``stage_and_publish`` to publish.

    Does nothing where each date must be staged on its own: a plain snapshot's merge needs the date before it, and
    a value that cannot be converted must stop only its own date and later ones.
    """
    new = [d for d in dates if not log.has(d, STAGED)]
    if len(new) < 2 or not is_layered(spark, resource) or not same_types(spark.table(resource.current), changes.drop(date_col)):
        return
    _ensure_database(spark, resource.db.staging)
    stage_layers(spark, resource, date_col, changes.where(F.col(date_col).isin(new)), keys)
    log.record_all(new, STAGED, source)


def publish_outstanding(spark: SparkSession, resource: Resource, log: ProgressLog) -> list[str]:
    """Publish the dates that were staged but not published, before others replace them in staging."""
    waiting = sorted(d for d in log.status if log.has(d, STAGED) and not log.has(d, PUBLISHED))
    for d in waiting:
        stage_and_publish(spark, resource, d, lambda: None, (), log, log.source_of(d, STAGED))
    return waiting


def replay_dates(
    spark: SparkSession,
    database: str,
    table: str,
    dates: Sequence[str],
    keys: Sequence[str] = DEFAULT_KEYS,
    progress_path: str | None = None,
    date_col: str = DEFAULT_DATE_COL,
    prefix: str = "",
) -> list[str]:
    """Run the merge-and-publish cycle for each date in ascending order.

    The snapshot is published after every date, so each date sees the previous one's result and the
    last date run wins for every key it carries. Each date rewrites a plain current table; for many dates, keep the
    snapshot in layers (``create_layered``), which writes each date's rows only. With a ``progress_path`` every step is logged
    (see ``ProgressLog``): a replay that stopped first publishes the date it had staged, then resumes
    at the first date not yet published, and never merges a date twice. The log assumes no other job writes this table's staging zone while
    the replay runs. Returns the dates published in this call.
    """
    for d in dates:
        check_load_date(d)
    res = Resource(LogicalDatabase(database, prefix), table)
    log = ProgressLog(spark, progress_path, database, table)

    def changes_of(d: str) -> Callable[[], DataFrame | None]:
        return lambda: delta_for(spark.table(res.landing), d, date_col) if has_partition(spark, res, d, date_col) else None

    finished = publish_outstanding(spark, res, log)
    return finished + [d for d in sorted(set(dates)) if stage_and_publish(spark, res, d, changes_of(d), keys, log)]


def run_pipeline(
    spark: SparkSession,
    spec: Mapping[str, Any],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    show_rows: int = 20,
) -> DataFrame:
    """A configured job: read ``spec["input"]``, derive ``spec["transform"]["fields"]`` in order,
    apply the optional ``transform`` hook, show ``show_rows`` rows untruncated and write to
    ``spec["output"]`` when given. Returns the derived DataFrame.
    """
    if "input" not in spec:
        raise ValueError("a pipeline needs an input")
    fields = (spec.get("transform") or {}).get("fields", [])
    df = derive_columns(read_source(spark, spec["input"]), fields)
    if transform is not None:
        df = df.transform(transform)
    if show_rows:
        df.show(show_rows, truncate=False)
    if spec.get("output"):
        write_sink(df, spec["output"])
    return df
