"""Command line: list the jobs, or run one and show or save its result.

    python -m tradelake list
    python -m tradelake run country_volume /data/landing --show 20
    python -m tradelake run tariff_timeline /data/landing --out /data/out/timeline --format parquet

A job is any public function of a ``tradelake.plans`` module that takes
``(spark, data_dir)`` (further parameters keep their defaults) and returns a
DataFrame.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tradelake.plans import (
    analysis,
    api,
    arrivals,
    census_reports,
    current_reports,
    dashboard,
    ingest_jobs,
    lakehouse,
    timeline,
    wits_reports,
)

MODULES = (census_reports, current_reports, wits_reports, timeline, analysis, api, arrivals, dashboard, ingest_jobs, lakehouse)


def jobs() -> dict[str, Callable]:
    """Job name -> function, for every ``(spark, data_dir)`` function of the plans."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_data = [p.name for p in params[:2]] == ["spark", "data_dir"]
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_data and rest_defaulted and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradelake", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder of the landing tables")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    run.add_argument("--out", help="save the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m tradelake list'")

    from tradelake.session import build_session
    spark = build_session(args.master, f"tradelake-{args.job}")
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
