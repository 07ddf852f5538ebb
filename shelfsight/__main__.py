"""Command line: run a named report or the dashboard refresh.

    python -m shelfsight list
    python -m shelfsight report period_kpis_sales --tables /data/retail --out /shared/kpis
    spark-submit --py-files shelfsight.zip shelfsight/__main__.py refresh --tables /data/retail --out /shared/dashboard

A report is written as Parquet to ``--out``, or shown in order of its columns when ``--out`` is left out. ``load`` writes
the typed sales table; with ``--loaded`` a report reads the lines from it:

    python -m shelfsight load --tables /data/retail --out /shared/sales
    python -m shelfsight report growth_brand_mtd --tables /data/retail --loaded /shared/sales
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql.types import AtomicType

from shelfsight.operators.load import load_lines, read_loaded
from shelfsight.plans import insights, inventory, lines, overview, pages, reviews, sales, streams
from shelfsight.session import build_session
from shelfsight.sources.tables import LoadedTables, read_order_lines

_MODULES = (reviews, sales, overview, inventory, lines, insights, streams, pages)


def reports() -> dict:
    """Every named job of the plans modules: functions of (spark, tables_dir) returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            job = getattr(module, name)
            if (inspect.isfunction(job) and not name.startswith("_") and job.__module__ == module.__name__
                    and [p.name for p in inspect.signature(job).parameters.values() if p.default is p.empty] == ["spark", "tables_dir"]):
                found[name] = job
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfsight", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named reports")
    run = sub.add_parser("report", help="run one named report")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding order_lines.parquet, brands.parquet, teams.parquet")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--loaded", help="read the order lines from the folder that 'load' wrote")
    load = sub.add_parser("load", help="write the typed sales table and the quarantine")
    load.add_argument("--tables", required=True)
    load.add_argument("--out", required=True)
    refresh = sub.add_parser("refresh", help="load the lines once and write the three dashboard pages")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--as-of", default=pages.AS_OF)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0
    spark = build_session()
    if args.command == "refresh":
        result = pages.refresh_dashboard(spark, args.tables, args.out, args.as_of)
        print(result)
        return 0
    if args.command == "load":
        print(load_lines(spark, read_order_lines(spark, args.tables), args.out, with_measures=True).root)
        return 0
    jobs = reports()
    if args.name not in jobs:
        parser.error(f"unknown report {args.name!r}; see 'list'")
    tables = args.tables
    if args.loaded:
        tables = LoadedTables(tables, lambda s: read_loaded(s, f"{args.loaded.rstrip('/')}/lines", with_measures=True))
    df = jobs[args.name](spark, tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.orderBy(*[f.name for f in df.schema if isinstance(f.dataType, AtomicType)]).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
