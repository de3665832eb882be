"""Run one query over a folder of landed tables and write its result.

    python -m shopstream QUERY TABLES OUTPUT [--format parquet|json|csv]
    python -m shopstream --list

The Spark session comes from the environment (``spark-submit`` or a local
default); streaming jobs keep their files under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shopstream.plans import catalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopstream", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding the landed Parquet tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = catalog.QUERIES
    if args.list:
        for name, fn in sorted(queries.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.query and args.tables and args.output):
        parser.error("QUERY, TABLES and OUTPUT are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = SparkSession.builder.appName(f"shopstream-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.tables)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
