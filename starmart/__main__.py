"""Command line: refresh marts from a folder of source extracts.

    python -m starmart --sources PATH --warehouse PATH \\
        [--load-time 2025-02-01T00:00:00] [--mart sales|shipments|inspections|retail|incremental|all]

Each mart is written to its own folder under the warehouse path, with one
audit log for the run; the table names and row counts are printed at the end.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from starmart import DEFAULT_LOAD_TIME
from starmart.plans import incremental, inspections, refresh, retail, sales, shipments
from starmart.sources.reader import read_sources

_REFRESH = {
    "sales": sales.refresh,
    "shipments": lambda ctx, src: shipments.refresh(ctx, src, with_territory=False),
    "inspections": inspections.refresh,
    "retail": retail.refresh,
    "incremental": incremental.refresh,
}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="starmart", description="Refresh star-schema marts from source extracts.")
    p.add_argument("--sources", required=True, help="folder with one <table>.parquet per source table")
    p.add_argument("--warehouse", required=True, help="warehouse root; each mart gets a folder under it")
    p.add_argument("--load-time", default=DEFAULT_LOAD_TIME.isoformat(), help="load time stamped on inserted rows (UTC)")
    p.add_argument("--mart", default="all", choices=["all", *_REFRESH])
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName("starmart-refresh").getOrCreate()
    ctxs = refresh.mart_contexts(spark, args.warehouse, datetime.fromisoformat(args.load_time))
    src = read_sources(spark, args.sources)
    if args.mart == "all":
        refresh.refresh_all(ctxs, src)
        refresh.written_tables(ctxs).show(truncate=False)
        return
    if args.mart == "shipments":
        # The territory dimension lives with the sales mart; load it there.
        sales.load_dim_territory(ctxs["sales"], src)
    _REFRESH[args.mart](ctxs[args.mart], src)
    for spec in refresh.MART_TABLES[args.mart]:
        print(spec.name, ctxs[args.mart].read(spec).count())


if __name__ == "__main__":
    main()
