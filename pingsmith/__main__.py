"""Command line for the jobs: ``python -m pingsmith <command> ...`` or via spark-submit.

Commands::

    daily       enrolments, experiment events (decrypted) and the search log for one day
    containers  the container-study table for one day
    backfill    the three daily tables over a day range, resumable
    profile     replace the client-day profile table
    ingest      append landed JSON ping lines to a ping store, idempotently
    nightly     take in landed ping lines and bring the daily tables and the profile up to date
    query       run any registered job or report by name and show or write its rows

Input tables default to ``{tables}/{name}.parquet``; ``--pings`` and the like point
at other locations. The session comes from spark-submit, or a local one with
``--local``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pingsmith.operators import rollup as R
from pingsmith.plans import backfill, daily, ingest, nightly, operator_queries, queries, state_tables
from pingsmith.session import local_session
from pingsmith.sources.study import TABLES, StudyData
from pingsmith.streaming import queries as stream_queries


def _registered() -> dict:
    found = {}
    for module in (queries, operator_queries, stream_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pingsmith", description=__doc__.split("\n")[0])
    p.add_argument("--local", action="store_true", help="run on a local session instead of spark-submit's")
    p.add_argument("--tables", help="folder holding {name}.parquet input tables")
    p.add_argument("--since", default=R.SINCE, help="usage partitions after this yyyyMMdd day feed the profile")
    p.add_argument("--lookback-days", type=int, default=R.LOOKBACK_DAYS, help="usage days kept before a first day")
    p.add_argument("--pings-format", choices=("parquet", "json"), default="parquet")
    for t in TABLES:
        p.add_argument(f"--{t.replace('_', '-')}", dest=t, help=f"location of the {t} table")
    sub = p.add_subparsers(dest="command", required=True)

    d = sub.add_parser("daily")
    d.add_argument("--out", required=True)
    d.add_argument("--day", help="yyyyMMdd (default: yesterday in UTC)")
    d.add_argument("--dry-run", action="store_true", help="build the tables but write nothing")

    c = sub.add_parser("containers")
    c.add_argument("--out", required=True)
    c.add_argument("--day")
    c.add_argument("--dry-run", action="store_true")

    b = sub.add_parser("backfill")
    b.add_argument("--out", required=True)
    b.add_argument("--first", required=True)
    b.add_argument("--last", required=True)

    pr = sub.add_parser("profile")
    pr.add_argument("--out", required=True, help="path of the profile table")
    pr.add_argument("--compat", action="store_true")
    pr.add_argument("--dedupe-enrolments", action="store_true")

    i = sub.add_parser("ingest")
    i.add_argument("--store", required=True)
    i.add_argument("--quarantine", required=True)

    n = sub.add_parser("nightly")
    n.add_argument("--out", required=True, help="root folder that all nightly runs share")

    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(_registered()))
    q.add_argument("--show", type=int, default=20, help="rows to print")
    q.add_argument("--write", help="write the rows as Parquet here instead of printing")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = local_session() if args.local else SparkSession.builder.appName("pingsmith").getOrCreate()
    paths = {t: getattr(args, t) for t in TABLES if getattr(args, t)}
    data = StudyData(
        spark,
        args.tables,
        since=args.since,
        lookback_days=args.lookback_days,
        pings_format=args.pings_format,
        **paths,
    )

    if args.command == "daily":
        daily.daily_report(data, args.out, args.day, save=not args.dry_run).show()
    elif args.command == "containers":
        rows = daily.run_containers(data, args.out, args.day, save=not args.dry_run)
        print(f"container rows: {rows.count()}")
    elif args.command == "backfill":
        report = backfill.backfill(data, args.out, args.first, args.last)
        report.show(report.count())  # one row per table and day
    elif args.command == "profile":
        state_tables.write_profile(data, args.out, args.dedupe_enrolments, args.compat)
    elif args.command == "ingest":
        ingest.ingest_ping_lines(spark, ingest.landed_lines(spark, data.path("ping_lines")), args.store, args.quarantine)
    elif args.command == "nightly":
        nightly.NightlyRun(data, args.out).run()
        print(f"profile rows: {nightly.current_profile(spark, args.out).count()}")
    elif args.command == "query":
        if not args.tables:
            raise SystemExit("query needs --tables")
        df = _registered()[args.name](spark, args.tables)
        if args.write:
            df.write.parquet(args.write)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
