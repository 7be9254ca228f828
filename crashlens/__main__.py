"""Run one crashlens job by name and store its result.

    python -m crashlens list
    python -m crashlens run daily_crash_trend --data /data/crash --out /out/trend --format parquet

``--data`` is a folder of ``<table>.parquet`` tables.  The result is written
with the result writer (one file unless ``--parallel`` is given).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crashlens.plans import coded, crashes, estimates, models, outcomes, quality, report, stated, storage
from crashlens.sources.sinks import SUPPORTED_FORMATS, save_result


def catalogue() -> dict:
    """Batch jobs by name: every public function of (spark, data_dir) in the plan modules."""
    jobs = {}
    for module, suffix in [(coded, ""), (stated, "_stated"), (crashes, ""), (outcomes, ""), (quality, ""),
                           (estimates, ""), (models, ""), (storage, ""), (report, "")]:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "data_dir"]:
                continue
            key = (name[:-4] if name.endswith("_job") else name) + suffix
            jobs[key] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and store its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of <table>.parquet tables")
    run.add_argument("--out", required=True, help="result folder")
    run.add_argument("--format", default="parquet", choices=SUPPORTED_FORMATS)
    run.add_argument("--parallel", action="store_true", help="one file per partition")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name}\t{(inspect.getdoc(jobs[name]) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m crashlens list'")
    from crashlens.session import build_session
    spark = build_session()
    try:
        save_result(jobs[args.job](spark, args.data), args.out, args.format, single_file=not args.parallel)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
