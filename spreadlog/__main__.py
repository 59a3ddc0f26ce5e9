"""Run one named query from the command line.

    python -m spreadlog QUERY DATA_DIR [--output PATH] [--format parquet|csv|json] [--show N]

``DATA_DIR`` holds the ``trade_records``, ``trade_log`` and
``trade_log_legacy`` Parquet tables.  Without ``--output`` the first rows
are printed; with it the whole result is written there.  ``--list`` prints
the query names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from spreadlog.plans import catalog


def available() -> dict:
    """Query name -> catalog function of (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__ or name == "records":
            continue
        out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    queries = available()
    parser = argparse.ArgumentParser(prog="python -m spreadlog", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?", choices=sorted(queries))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="folder to write the whole result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="print the query names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        width = max(map(len, queries))
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:<{width}}  {doc}")
        return
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    spark = SparkSession.builder.appName(f"spreadlog {args.query}").getOrCreate()
    result = queries[args.query](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
