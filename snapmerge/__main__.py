"""Command line for the register jobs, for use with ``spark-submit``.

    python -m snapmerge merge --date 2024-03-18 --databases rc,common
    python -m snapmerge commit --databases rc,common [--tables firma]
    python -m snapmerge pipeline --spec job.json

On a cluster, ship the package (``--py-files snapmerge.zip``) and submit ``snapmerge/__main__.py``
with the same arguments. The session comes from
``SparkSession.builder.getOrCreate()``, so master, catalog and checkpoint settings are those of the
submit environment.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from snapmerge.plans.jobs import commit_staged, merge_databases, run_pipeline


def _names(text: str) -> list[str]:
    return [t.strip() for t in text.split(",")] if text else []


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="snapmerge", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)
    m = sub.add_parser("merge", help="stage the upsert of one load date for every landing table holding it")
    m.add_argument("--date", required=True, help="load date, yyyy-MM-dd")
    m.add_argument("--databases", required=True, help="comma-separated logical databases")
    m.add_argument("--keys", default="ID", help="comma-separated key columns (default ID)")
    m.add_argument("--date-col", default="TECHNICAL_DATE")
    m.add_argument("--tables", default="", help="comma-separated table names to narrow the run")
    m.add_argument("--new-columns-as-string", action="store_true")
    m.add_argument("--prefix", default="", help="prefix of the catalog database names")
    c = sub.add_parser("commit", help="publish staging tables over current tables")
    c.add_argument("--databases", required=True)
    c.add_argument("--tables", default="")
    c.add_argument("--prefix", default="")
    r = sub.add_parser("pipeline", help="run a configured pipeline from a JSON spec")
    r.add_argument("--spec", required=True, help="path of a JSON file with input, transform and output")
    r.add_argument("--show", type=int, default=20, help="rows to show (0 for none)")
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> list[str]:
    """Run one job; returns the tables it wrote (``database.table``) or the pipeline's columns."""
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.getOrCreate()
    if args.job == "merge":
        done = merge_databases(
            spark,
            _names(args.databases),
            args.date,
            _names(args.keys),
            args.date_col,
            args.new_columns_as_string,
            args.prefix,
            _names(args.tables) or None,
        )
        return [f"{r.db.name}.{r.table}" for r in done]
    if args.job == "commit":
        done = commit_staged(spark, _names(args.databases), _names(args.tables) or None, args.prefix)
        return [f"{r.db.name}.{r.table}" for r in done]
    with open(args.spec, encoding="utf-8") as f:
        spec = json.load(f)
    return run_pipeline(spark, spec, show_rows=args.show).columns


if __name__ == "__main__":
    for line in main():
        print(line)
    sys.exit(0)
