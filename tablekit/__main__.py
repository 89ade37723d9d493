"""Command line: run one job over a folder of feeds.

    python -m tablekit list
    python -m tablekit <job> <data_dir> [--out FOLDER] [--show N]

Without ``--out`` the first rows are printed; with it the result is published as Parquet.
The Spark session comes from the environment (spark-submit, or a local session).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tablekit.plans import bank, baskets, catalog, companies, hr, loads, names, order_history, references, sales, serial_load, sorting, staff, stored

MODULES = (loads, hr, sorting, names, bank, sales, baskets, order_history, staff, references, companies, catalog, stored, serial_load)


def jobs() -> dict[str, object]:
    """Public functions of the plan modules callable as (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablekit", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding one <table>.parquet per feed")
    parser.add_argument("--out", help="publish the result as Parquet at this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not publishing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            print(f"{name:40s} {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("unknown job or missing data_dir; see 'list'")

    from pyspark.sql import SparkSession

    from tablekit.sources.store import publish_parquet

    spark = SparkSession.builder.appName(f"tablekit-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        publish_parquet(result, args.out)
        print(f"published {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
