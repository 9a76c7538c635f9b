"""Run the repricing job from the command line (or through spark-submit).

    python -m repricer --source /data/sales --start-date 2025-01-01 \\
        --divisions 01,02 --order-types NP --price-lists 4,7

Reads ``<source>/<table>.parquet`` for the eight tables, writes a run folder
(under ``--runs-root`` or the session's checkpoint folder) and prints the run
folder, its message and its summary row.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from repricer.model import Scope
from repricer.plans.batch import run


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="repricer", description="Reprice open sales orders.")
    p.add_argument("--source", required=True, help="folder holding <table>.parquet for the eight tables")
    p.add_argument("--start-date", required=True, help="orders issued strictly after this date (YYYY-MM-DD)")
    p.add_argument("--divisions", required=True, help="comma-separated division codes")
    p.add_argument("--order-types", required=True, help="comma-separated order types")
    p.add_argument("--price-lists", required=True, help="comma-separated price lists, first has precedence")
    p.add_argument("--product-type", help="only products of this type")
    p.add_argument("--order-number", help="only this order number")
    p.add_argument("--product-id", help="only this product")
    p.add_argument("--runs-root", help="folder for run folders (default: under spark.checkpoint.dir)")
    return p.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName("repricer").getOrCreate()
    scope = Scope(
        start_date=args.start_date,
        divisions=args.divisions,
        order_types=args.order_types,
        price_lists=args.price_lists,
        product_type=args.product_type,
        order_number=args.order_number,
        product_id=args.product_id,
    )
    result = run(spark, args.source, scope, args.runs_root)
    report = {"run": result.path, "message": result.message, "summary": result.counters}
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main()
