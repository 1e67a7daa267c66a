"""Run one job from the command line and write its result.

    python -m buzzlens detect.find_buzzers /data/tables /data/out/potential_buzzers
    python -m buzzlens timeline.posting_sessions /data/tables /data/out/sessions --format csv

The job is named as ``<module>.<function>`` inside ``buzzlens.plans``; it is called with
the session and the tables folder, and its result is written as Parquet (default) or
headed CSV. ``--master`` and ``--conf key=value`` configure the session.
"""

from __future__ import annotations

import argparse
import importlib

from buzzlens.session import build_session
from buzzlens.sources.csv import write_csv


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m buzzlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in buzzlens.plans, e.g. detect.find_buzzers")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as <module>.<function>")
    job = getattr(importlib.import_module(f"buzzlens.plans.{module_name}"), function_name)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, **conf)
    result = job(spark, args.tables_dir)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
