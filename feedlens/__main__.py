"""Command line: run a feed job on a folder of tables, for use with `spark-submit`.

    python -m feedlens list
    python -m feedlens run <job> <root> [--out <folder>] [--show N]
    python -m feedlens backfill <root> <store> <first_day> <last_day>

`run` takes any job of `feedlens.plans` by name (e.g. `theme_tone_top30`,
`profile_events`, `decode_actor_code`) and writes its result as Parquet to `--out`, or
shows its first rows.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = ["feed", "cleaning", "codes", "files", "profiles", "reports", "storage",
                "backfill"]


def jobs() -> dict:
    """Every public `(spark, root)` job of the plans modules, by name."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"feedlens.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and len(params) == 2:
                found.setdefault(attr, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    fill = sub.add_parser("backfill")
    for arg in ("root", "store", "first_day", "last_day"):
        fill.add_argument(arg)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return
    spark = SparkSession.builder.appName(f"feedlens-{args.command}").getOrCreate()
    if args.command == "backfill":
        from feedlens.plans.backfill import run_backfill

        result: DataFrame = run_backfill(spark, args.root, args.store, args.first_day,
                                         args.last_day)
    else:
        result = jobs()[args.job](spark, args.root)
    if getattr(args, "out", None):
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(getattr(args, "show", 20), truncate=False)


if __name__ == "__main__":
    main()
