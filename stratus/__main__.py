"""Run one query against a folder of tables from the command line.

    python -m stratus daily_summary /data/weather --day 2025-04-15
    python -m stratus backlog_history /data/weather --out /data/reports/backlog
    python -m stratus --list

Extra ``--name value`` pairs become keyword arguments of the query. Without ``--out`` the first
rows are shown; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stratus.plans import collection, cycle, loading, monitoring, operations, reports, streams, upkeep

MODULES = [reports, operations, collection, loading, monitoring, streams, cycle, upkeep]


def available() -> dict[str, object]:
    """Query functions taking (spark, root, ...) from the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stratus", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args, extra = parser.parse_known_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.root:
        parser.error(f"unknown query {args.query!r} or missing table folder")
    kwargs = dict(zip([k.lstrip("-").replace("-", "_") for k in extra[::2]], extra[1::2]))
    for key, value in list(kwargs.items()):
        if value.isdigit():
            kwargs[key] = int(value)
    from stratus.session import build_session

    spark = build_session()
    df = queries[args.query](spark, args.root, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
