"""Run a catalog query from the command line and store its result.

    python -m paywatch list
    python -m paywatch run ledger_rejects --tables /data/payments --out /data/reports/ledger_rejects

`--tables` is the folder holding the stored tables; the result is written as Parquet to
`--out` (replacing it), or shown when `--out` is omitted. Jobs that write tables of their
own put them under the session's `spark.checkpoint.dir`.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from paywatch import catalog


def available() -> dict:
    """The catalog's queries by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="paywatch", description="Payment monitoring queries on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding txn_messages.parquet, txn_ledger.parquet, ...")
    run.add_argument("--out", help="write the result here as Parquet; show it when omitted")
    args = parser.parse_args(argv)

    queries = available()
    if args.command == "list":
        for name, fn in sorted(queries.items()):
            print(f"{name:26s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see `python -m paywatch list`")
    spark = SparkSession.builder.appName(f"paywatch-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
