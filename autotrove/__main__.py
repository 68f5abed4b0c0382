"""Command line: ``python -m autotrove <command> ...`` (or through ``spark-submit``).

    refresh  --raw PATH --out ROOT [--format parquet|csv|table]
        Rebuild the clean, benchmark and opportunity tables under ROOT.
    merge    --raw PATH --out ROOT [--format ...]
        Fold a new crawl delivery into the tables under ROOT.
    job NAME --data DIR --out PATH
        Run one job of autotrove.plans.jobs over the input folder DIR and
        store its result as Parquet at PATH (a new committed version).
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _jobs() -> dict:
    from autotrove.plans import jobs

    return {
        name: fn for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m autotrove", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "merge"):
        p = sub.add_parser(name)
        p.add_argument("--raw", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--format", default="parquet", choices=["parquet", "csv", "table"])
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"autotrove-{args.command}").getOrCreate()
    if args.command == "refresh":
        from autotrove.plans.refresh import refresh_listing_tables

        refresh_listing_tables(spark, args.raw, args.out, args.format).show(truncate=False)
    elif args.command == "merge":
        from autotrove.plans.incremental import merge_delivery
        from autotrove.sources.listings import read_raw_listings

        merge_delivery(spark, args.out, read_raw_listings(spark, args.raw, args.format),
                       delivery_id=args.raw).show(truncate=False)
    else:
        from autotrove.sources.tables import materialize_table

        registry = _jobs()
        if args.name not in registry:
            parser.error(f"unknown job {args.name}; known: {', '.join(sorted(registry))}")
        stored = materialize_table(spark, registry[args.name](spark, args.data), args.out, args.name)
        print(f"{args.name}: {stored.count()} rows stored under {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
