"""Run one job from the command line.

    python -m strideline daily_health_summary /data/tables
    python -m strideline regime_study /data/tables --master local[8] --output /shared/strideline
    python -m strideline --list

The job's result is shown (``--show N`` rows) or written as CSV (``--csv PATH``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import daily, ingest, loadstudy, refresh, regimes, streams, study, telemetry, transitions
from .session import OUTPUT_DIR_KEY, build_session

_MODULES = [daily, regimes, loadstudy, study, telemetry, transitions, ingest, streams, refresh]


def jobs() -> dict:
    """Every public job of the plan modules taking ``(spark, data_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if params[:2] == ["spark", "data_dir"] and returns_frame and not name.endswith("_frame"):
                found.setdefault(name, fn)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strideline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]")
    parser.add_argument("--output", default=None, help="shared folder for marts, snapshots and results")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--csv", default=None, help="write the result as CSV to this new folder instead")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        for name, fn in table.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if not args.job or not args.data_dir or args.job not in table:
        parser.print_usage(sys.stderr)
        return 2
    conf = {OUTPUT_DIR_KEY: args.output} if args.output else {}
    spark = build_session(f"strideline-{args.job}", master=args.master, conf=conf)
    result = table[args.job](spark, args.data_dir)
    if args.csv:
        result.write.option("header", True).csv(args.csv)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
