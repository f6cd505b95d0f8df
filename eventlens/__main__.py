"""Run one job over a folder of logs and write its result table.

    python -m eventlens run ad_clicks_by_province --logs /data/logs --out /data/results/ad_clicks
    python -m eventlens list
"""

from __future__ import annotations

import argparse

from eventlens.jobs import JOBS
from eventlens.session import build_session
from eventlens.sinks.tables import save_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run a job and write its result table (replacing an earlier run)")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--logs", required=True, help="folder holding one Parquet dataset per log")
    run.add_argument("--out", required=True, help="result table folder")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = build_session(master=args.master) if args.master else build_session()
    save_table(JOBS[args.job](spark, args.logs), args.out)


if __name__ == "__main__":
    main()
