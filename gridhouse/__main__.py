"""Run one warehouse job from the command line.

    python -m gridhouse JOB --root EXTRACTS [--out PATH] [--show N] [--master URL]
                            [--run-date DATE] [--tables PATH] [--database NAME]

JOB is one of the names printed by ``python -m gridhouse --list``. The job reads the
extracts under ``--root`` (one ``<table>.parquet`` dataset per table). Its result is written
as gzip Parquet to ``--out`` when given, otherwise ``--show`` rows are printed. Jobs that
publish tables write them under ``--tables`` (default: a new folder in the session's
``spark.checkpoint.dir``) and register them in ``--database``. Jobs that depend on the day
take it from ``--run-date`` (default: today).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from gridhouse.plans import (
    attribute_history,
    attribute_typing,
    capacity,
    demand_analytics,
    demand_forecast,
    entity_resolution,
    forecast_accuracy,
    fuel_dimensions,
    fuel_stocks,
    plant_profile,
    registry_checks,
)
from gridhouse.streaming import attribute_stream, demand_stream

MODULES = [plant_profile, fuel_dimensions, demand_forecast, demand_analytics, registry_checks,
           attribute_typing, attribute_history, entity_resolution, capacity, forecast_accuracy, fuel_stocks,
           demand_stream, attribute_stream]


def jobs() -> dict:
    """Every ``run_<job>(spark, root)`` of the plan and streaming modules, by job name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def job_options(job, run_date: dt.date, tables: str | None, database: str | None) -> dict:
    """The given options under the names of the job's parameters.

    An option that the job has no parameter for is an error, except the run date.
    """
    accepted = inspect.signature(job).parameters
    given = {name: value for name, value in (("out_dir", tables), ("database", database)) if value}
    unknown = sorted(set(given) - set(accepted))
    if unknown:
        raise ValueError(f"the job takes no {' and no '.join(unknown)}")
    return given | ({"run_date": run_date} if "run_date" in accepted else {})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m gridhouse", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--root", help="folder of extracts")
    parser.add_argument("--out", help="write the result here as gzip Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today(), help="day of the run (YYYY-MM-DD)")
    parser.add_argument("--tables", help="folder for the tables that the job publishes")
    parser.add_argument("--database", help="catalog database of the published tables")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing --root")
    job = available[args.job]
    try:
        options = job_options(job, args.run_date, args.tables, args.database)
    except ValueError as problem:
        parser.error(str(problem))
    from gridhouse.session import build_session
    from gridhouse.sinks.parquet import write_parquet

    spark = build_session(master=args.master, app_name=f"gridhouse-{args.job}")
    result = job(spark, args.root, **options)
    if args.out:
        write_parquet(result, args.out, "overwrite")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
