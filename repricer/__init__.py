"""repricer: reprice open sales orders from price lists, at scale, on Spark.

The job finds order lines that are neither fully invoiced nor fully delivered
and whose stored price differs from a chosen price list, applies the list
price, and carries the change through taxes, discounts, subtotals and order
totals in exact decimal arithmetic. See ``repricer.plans.job`` for the job
itself and ``repricer.catalog`` for the ready-made reports and checks.
"""

from repricer.model import BASE_SCOPE, LK, OK, Scope, Tables

__all__ = ["BASE_SCOPE", "LK", "OK", "Scope", "Tables"]
