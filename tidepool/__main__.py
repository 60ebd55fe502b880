"""Command line: ``python -m tidepool list`` names every job;
``python -m tidepool run JOB TABLES [--rows N] [--out PATH] [--runs PATH]`` runs one over
a folder of tables and shows its first rows or writes it as parquet."""

from __future__ import annotations

import argparse
import sys

from tidepool.plans import banking, clicks, fleet, logs, processing, purchases, risk, text, transit

MODULES = (risk, fleet, banking, clicks, purchases, logs, text, transit, processing)


def jobs() -> dict:
    """Every ``<name>_job`` function of the plan modules, by name, with the
    first line of its description (or of the operator it runs)."""
    found = {}
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_job") and callable(getattr(mod, attr)):
                name = attr[: -len("_job")]
                fn = getattr(mod, attr)
                doc = fn.__doc__ or getattr(getattr(mod, name, None), "__doc__", None) or ""
                found[name] = (fn, " ".join(doc.split()).split(". ")[0])
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidepool")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--out")
    run.add_argument("--runs", help="folder that keeps each job's progress, so that the next run goes on from there")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, (_, doc) in registry.items():
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job}; see: python -m tidepool list", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tidepool-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    if args.runs:
        spark.conf.set("spark.tidepool.runs", args.runs)
    df = registry[args.job][0](spark, args.tables)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
