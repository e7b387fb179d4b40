"""Command line: run one report job over a data folder.

    python -m sentiloom <job> <data_dir> [--output PATH] [--format parquet|csv|json] [--show N]

``<job>`` is any ``run_<job>`` function of ``sentiloom.plans`` (``python -m sentiloom
--list`` prints them).  With ``--output`` the result is written there from the
executors; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from sentiloom import plans
from sentiloom.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"sentiloom.plans.{mod.name}")
        for name in dir(module):
            if name.startswith("run_") and callable(getattr(module, name)):
                jobs[name[4:]] = getattr(module, name)
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sentiloom", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
