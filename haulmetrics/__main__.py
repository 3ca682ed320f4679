"""Command line for the scheduled jobs, for use with ``spark-submit`` or ``python -m haulmetrics``.

    python -m haulmetrics daily-run --base TABLES --date 2024-03-15 --history OUT/history --exports OUT/exports
    python -m haulmetrics backfill  --base TABLES --first 2024-01-01 --last 2024-03-31 --history OUT/history
    python -m haulmetrics curate    --base TABLES --root OUT/layers
"""

from __future__ import annotations

import argparse
import json

from .layers.contracts import CONTRACTS
from .layers.loads import all_rejects, curate
from .plans import daily_run
from .session import build_session
from .sources import Tables


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="haulmetrics")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    jobs = parser.add_subparsers(dest="job", required=True)
    run = jobs.add_parser("daily-run", help="both reports for a date, replace it in history, export CSV")
    run.add_argument("--base", required=True)
    run.add_argument("--date", required=True)
    run.add_argument("--history", required=True)
    run.add_argument("--exports", required=True)
    fill = jobs.add_parser("backfill", help="fill both histories over a date range, resumable")
    fill.add_argument("--base", required=True)
    fill.add_argument("--first", required=True)
    fill.add_argument("--last", required=True)
    fill.add_argument("--history", required=True)
    fill.add_argument("--days-per-job", type=int, default=92)
    cur = jobs.add_parser("curate", help="type every raw entity into staging, curated and rejects tables")
    cur.add_argument("--base", required=True)
    cur.add_argument("--root", required=True)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> dict:
    args = parse(argv)
    spark = build_session(args.master)
    if args.job == "daily-run":
        history = daily_run.run_day(spark, args.base, args.date, args.history, args.exports)
        rows = history.rows_per_date().filter(f"report_date = DATE '{args.date}'").collect()
        summary = {r.report: r.rows for r in rows}
    elif args.job == "backfill":
        history = daily_run.backfill(spark, args.base, args.first, args.last, args.history,
                                     days_per_job=args.days_per_job)
        summary = {"dates": len(history.finished_dates())}
    else:
        raw = Tables(spark, args.base).raw_payloads
        for contract in CONTRACTS.values():
            curate(spark, raw, contract, args.root)
        summary = {"rejected": all_rejects(spark, raw, args.root).count()}
    print(json.dumps({"job": args.job, **summary}))
    return summary


if __name__ == "__main__":
    main()
