"""Run one job from the command line.

    python -m shelfcast risk_ranking /data/inventory
    python -m shelfcast feature_matrix /data/inventory --out /data/features
    python -m shelfcast risk_ranking /data/inventory --param category=Toys
    python -m shelfcast --list

Without ``--out`` the first rows are printed; with it the full result is
written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from pyspark.sql import DataFrame

from shelfcast.plans import analytics, etl, features, forecasting, incremental, refresh, reports, supply
from shelfcast.session import build_session
from shelfcast.streaming import feed_streams

MODULES = [analytics, etl, refresh, incremental, features, reports, supply, forecasting, feed_streams]


def jobs() -> dict:
    """Every public job ``f(spark, base_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "base_dir"] and returns_frame:
                found[name] = fn
    return found


def _value(job, name: str, text: str):
    """``text`` as the type that the job declares for parameter ``name``."""
    declared = str(inspect.signature(job).parameters[name].annotation)
    for kind, read in (("datetime", datetime.fromisoformat), ("str", str), ("float", float), ("int", int)):
        if kind in declared:
            return read(text)
    raise ValueError(f"parameter {name} cannot be set from the command line")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfcast", description="Run a shelfcast job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in available or not args.base_dir:
        parser.error(f"unknown job or missing base_dir; try --list ({args.job})")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"shelfcast-{args.job}", master=args.master)
    result = available[args.job](spark, args.base_dir, **{k: _value(available[args.job], k, v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
