"""The command-line run matches the library run it wraps."""

from __future__ import annotations

from repricer.__main__ import main
from repricer.plans.batch import reprice_pending_orders


def test_cli_runs_the_job(spark, sf0001, scratch):
    report = main(
        [
            "--source", sf0001, "--start-date", "2024-06-30", "--divisions", "01,02",
            "--order-types", "NP", "--price-lists", "4,7", "--runs-root", scratch,
        ],
        spark,
    )
    assert report["summary"] == reprice_pending_orders(spark, sf0001).first().asDict()
    assert report["run"].startswith(scratch) or scratch in report["run"]
