"""Command line: run the daily report, a backfill or the violations export.

    python -m indexguard daily    --tables DIR --out DIR [--as-of YYYY-MM-DD] [--now HH:MM]
    python -m indexguard backfill --tables DIR --out DIR --start YYYY-MM-DD --end YYYY-MM-DD
    python -m indexguard export   --tables DIR --out DIR [--as-of YYYY-MM-DD] [--now HH:MM]

``--tables`` holds ``{table}.parquet`` for every input table; ``--out`` receives
``status/``, ``report/`` and ``violations/`` (offending rows, the feed and the client's extract). The run date defaults to today.
``--suite KEY`` runs one suite of the day only, for example the import runs'.
``--feed DIR`` reads the corporate-action feed from the landed CSV files in that folder
instead of the ``ca_feed_lines`` table.
"""

from __future__ import annotations

import argparse
import datetime as dt

from indexguard.config import RunClock
from indexguard.plans import report
from indexguard.plans.suites import SUITES
from indexguard.session import build_session
from indexguard.sources.feed import landed_lines
from indexguard.sources.tables import Tables


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="indexguard")
    parser.add_argument("command", choices=["daily", "backfill", "export"])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--feed", help="folder of landed corporate-action feed files")
    parser.add_argument("--suite", choices=[suite.key for suite in SUITES])
    parser.add_argument("--as-of", type=_date, default=dt.date.today())
    parser.add_argument("--now", default="16:30", help="run time on the run date, HH:MM")
    parser.add_argument("--start", type=_date)
    parser.add_argument("--end", type=_date)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    tables = Tables.parquet(spark, args.tables)
    if args.feed and args.command != "daily":
        tables = tables.with_frames({"ca_feed_lines": landed_lines(spark, args.feed)})
    out = args.out.rstrip("/")
    clock = RunClock.at(args.as_of, args.now)
    if args.command == "daily":
        chosen = [suite for suite in SUITES if args.suite in (None, suite.key)]
        result = report.daily_run(tables, clock, out, args.feed, chosen)
    elif args.command == "export":
        result = report.violations_export(tables, clock, f"{out}/violations")
    else:
        if args.start is None or args.end is None:
            parser.error("backfill needs --start and --end")
        result = report.checks_backfill(tables, args.start, args.end, f"{out}/status", args.now)
    result.show(result.count(), truncate=False)


if __name__ == "__main__":
    main()
