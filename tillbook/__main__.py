"""Command line: ``python -m tillbook <command> ...``.

Commands:

* ``refresh DATA WAREHOUSE RUN_TS`` -- the nightly refresh of the tables in
  folder DATA into WAREHOUSE under RUN_TS (``YYYY-mm-ddTHH:MM:SS``); rerun
  with the same RUN_TS to finish a stopped run. Prints the table row counts.
* ``query NAME DATA`` -- run one query of :mod:`tillbook.plans.queries` on
  folder DATA and print its rows.
* ``sql WAREHOUSE STATEMENT`` -- run Spark SQL over the newest warehouse
  tables (``fact_sales``, ``dim_customers``, ...).
"""

from __future__ import annotations

import argparse
from datetime import datetime

from tillbook.plans import jobs, queries
from tillbook.session import build_session
from tillbook.sources.retail import read_retail_raw, read_table
from tillbook.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillbook")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("data")
    refresh.add_argument("warehouse")
    refresh.add_argument("run_ts", type=datetime.fromisoformat)
    query = sub.add_parser("query")
    query.add_argument("name")
    query.add_argument("data")
    sql = sub.add_parser("sql")
    sql.add_argument("warehouse")
    sql.add_argument("statement")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "refresh":
        wh = Warehouse(spark, args.warehouse)
        receipt = jobs.etl_full_refresh(
            wh,
            read_retail_raw(spark, args.data),
            args.run_ts,
            registry_prior=read_table(spark, args.data, "registry_prior"),
            quality_prior=read_table(spark, args.data, "quality_runs"),
        )
        receipt.show(truncate=False)
    elif args.command == "query":
        getattr(queries, args.name)(spark, args.data).show(50, truncate=False)
    else:
        jobs.register_views(Warehouse(spark, args.warehouse))
        spark.sql(args.statement).show(50, truncate=False)


if __name__ == "__main__":
    main()
