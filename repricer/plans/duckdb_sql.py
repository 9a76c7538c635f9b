"""The repricing job written as plain SQL for DuckDB, step by step.

These statements state what the Spark job computes for the routine scope
(orders issued after 2024-06-30, divisions 01 and 02, order type NP, price
lists 4 then 7) over tables registered under their own names. Tests run them
in DuckDB and compare with the Spark results. They are written differently on
purpose: one CTE per step, candidate prices ranked with ``row_number()``,
totals summed over the rewritten lines, and the net unit price divided in
exact integers (DuckDB divides decimals as doubles).
"""

from __future__ import annotations

import re

_LK = "division_id, order_type, order_number, line_number"
_OK = "division_id, order_type, order_number"

def _quoted(values: tuple[str, ...]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def selection_ctes(
    divisions: tuple[str, ...] = ("01", "02"),
    price_lists: tuple[str, ...] = ("4", "7"),
    pending_filter: str = "",
) -> str:
    """Scope, pending lines, targets and affected orders of one run.

    ``pending_filter`` is an extra condition on the line ``l`` (one order
    number, one product, one product type).
    """
    ranks = " ".join(f"WHEN '{v}' THEN {i}" for i, v in enumerate(price_lists, 1))
    return f"""
scoped_orders AS (
    SELECT {_OK} FROM order_headers
    WHERE issue_date > DATE '2024-06-30'
      AND division_id IN ({_quoted(divisions)}) AND order_type IN ('NP')
),
pending AS (
    SELECT l.* FROM order_lines l
    WHERE l.qty_invoiced < l.qty_ordered AND l.qty_delivered < l.qty_ordered
      AND EXISTS (SELECT 1 FROM scoped_orders h
                  WHERE h.division_id = l.division_id AND h.order_type = l.order_type
                    AND h.order_number = l.order_number)
      AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
      {pending_filter}
),
chosen_prices AS (
    SELECT product_id, price_list_id, unit_price,
           CASE price_list_id {ranks} END AS list_rank
    FROM price_list_items WHERE price_list_id IN ({_quoted(price_lists)})
),
candidate_pairs AS (
    SELECT p.division_id, p.order_type, p.order_number, p.line_number,
           c.unit_price, c.price_list_id, c.list_rank
    FROM pending p JOIN chosen_prices c ON c.product_id = p.product_id
    WHERE coalesce(p.unit_price_excl_tax, -1) <> coalesce(c.unit_price, -1)
),
ranked_pairs AS (
    SELECT *,
           row_number() OVER (PARTITION BY {_LK}
                              ORDER BY list_rank, unit_price NULLS FIRST, price_list_id) AS rn,
           count(*) OVER (PARTITION BY {_LK}) AS n_candidates
    FROM candidate_pairs
),
targets AS (
    SELECT p.*, r.unit_price AS new_price, r.price_list_id AS new_price_list,
           r.n_candidates
    FROM pending p
    JOIN ranked_pairs r USING ({_LK})
    WHERE r.rn = 1
),
affected AS (SELECT DISTINCT {_OK} FROM targets)
"""


# Scope, pending lines, targets and affected orders of the routine run.
SELECTION_CTES = selection_ctes()

# Steps 1 to 10 on the target lines.
LINE_STEP_CTES = f"""
order_rates AS (
    SELECT {_OK}, sum(tax_rate) AS rate, 1 AS present
    FROM order_taxes GROUP BY {_OK}
),
line_rates AS (
    SELECT {_LK}, sum(discount_pct) AS dpct
    FROM order_line_discounts GROUP BY {_LK}
),
s1 AS (
    SELECT t.*, t.new_price AS p1, r.rate, coalesce(r.present, 0) = 1 AS has_tax,
           d.dpct
    FROM targets t
    LEFT JOIN order_rates r USING ({_OK})
    LEFT JOIN line_rates d USING ({_LK})
),
s2 AS (
    SELECT *, CASE WHEN has_tax
                   THEN round(CAST(coalesce(p1, 0) AS DECIMAL(38, 4))
                              * coalesce(rate, 0) * 0.01, 2)::DECIMAL(18, 2)
                   ELSE unit_tax_amount END AS u2
    FROM s1
),
s3 AS (
    SELECT *, round(CAST(coalesce(p1, 0) AS DECIMAL(38, 4)) + coalesce(u2, 0), 2)::DECIMAL(18, 2) AS u3,
              round(CAST(coalesce(p1, 0) AS DECIMAL(38, 4)) * coalesce(qty_ordered, 0), 2)::DECIMAL(18, 2) AS u4
    FROM s2
),
s5 AS (
    SELECT *, round(CAST(coalesce(u3, 0) AS DECIMAL(38, 2)) * coalesce(qty_ordered, 0), 2)::DECIMAL(18, 2) AS u5
    FROM s3
),
s6 AS (
    SELECT *, round(CAST(coalesce(u4, 0) AS DECIMAL(38, 2)) * coalesce(dpct, 0) * 0.01, 2)::DECIMAL(18, 2) AS u6,
              round(CAST(coalesce(u5, 0) AS DECIMAL(38, 2)) * coalesce(dpct, 0) * 0.01, 2)::DECIMAL(18, 2) AS u7
    FROM s5
),
s8 AS (
    SELECT *, round(CAST(coalesce(u4, 0) AS DECIMAL(38, 2)) - coalesce(u6, 0), 2)::DECIMAL(18, 2) AS u8,
              round(CAST(coalesce(u5, 0) AS DECIMAL(38, 2)) - coalesce(u7, 0), 2)::DECIMAL(18, 2) AS u9,
              CAST(round(coalesce(p1, 0) * 10000) AS HUGEINT) AS big_p,
              CAST(round(coalesce(u6, 0) * 100) AS HUGEINT) AS big_a,
              CAST(round(qty_ordered * 1000) AS HUGEINT) AS big_q
    FROM s6
),
s10 AS (
    SELECT *, CASE WHEN qty_ordered IS NULL OR qty_ordered = 0 THEN NULL
                   ELSE CAST(
                        sign(big_p * big_q - 100000 * big_a) * sign(100 * big_q)
                        * ((2 * abs(big_p * big_q - 100000 * big_a) + abs(100 * big_q))
                           // (2 * abs(100 * big_q)))
                        AS DECIMAL(38, 0)) * 0.01
              END::DECIMAL(18, 2) AS u10
    FROM s8
),
repriced AS (
    SELECT {_LK}, product_id, unit_price_excl_tax AS old_price, n_candidates, has_tax,
           p1, u2, u3, u4, u5, u6, u7, u8, u9, u10
    FROM s10
)
"""

# Steps 11 to 17: totals over the rewritten lines, then the child tables.
ORDER_STEP_CTES = f"""
new_lines AS (
    SELECT l.*, r.line_number IS NOT NULL AS is_target,
           CASE WHEN r.line_number IS NOT NULL THEN r.u8 ELSE l.net_subtotal_excl_tax END AS new_net_excl,
           CASE WHEN r.line_number IS NOT NULL THEN r.u9 ELSE l.net_subtotal_incl_tax END AS new_net_incl
    FROM order_lines l
    LEFT JOIN repriced r USING ({_LK})
),
totals AS (
    SELECT {_OK}, sum(coalesce(new_net_excl, 0)) AS e, sum(coalesce(new_net_incl, 0)) AS i
    FROM new_lines
    WHERE ({_OK}) IN (SELECT ({_OK}) FROM affected)
    GROUP BY {_OK}
),
positive_header_rates AS (
    SELECT {_OK}, sum(discount_pct) AS s
    FROM order_header_discounts WHERE discount_pct > 0 GROUP BY {_OK}
)
"""

_CTES = "WITH " + ",".join([SELECTION_CTES, LINE_STEP_CTES, ORDER_STEP_CTES])

STALE_PRICE_LINES_SQL = f"""
WITH {SELECTION_CTES}
SELECT {_LK}, product_id,
       unit_price_excl_tax::DECIMAL(18, 4) AS old_price,
       new_price::DECIMAL(18, 4) AS new_price,
       n_candidates::BIGINT AS n_candidates
FROM targets
"""

PENDING_LINES_SQL = f"""
WITH {SELECTION_CTES}
SELECT {_LK}, product_id, qty_ordered,
       (qty_ordered - qty_invoiced)::DECIMAL(13, 3) AS open_to_invoice,
       (qty_ordered - qty_delivered)::DECIMAL(13, 3) AS open_to_deliver,
       unit_price_excl_tax
FROM pending
"""

AFFECTED_ORDERS_SQL = f"""
WITH {SELECTION_CTES}
SELECT a.division_id, a.order_type, a.order_number,
       (SELECT count(*) FROM targets t
        WHERE t.division_id = a.division_id AND t.order_type = a.order_type
          AND t.order_number = a.order_number)::BIGINT AS n_targets,
       (SELECT count(*) FROM order_lines l
        WHERE l.division_id = a.division_id AND l.order_type = a.order_type
          AND l.order_number = a.order_number)::BIGINT AS n_lines
FROM affected a
"""

REPRICED_TARGET_LINES_SQL = f"""
{_CTES}
SELECT {_LK}, old_price::DECIMAL(18, 4) AS old_price,
       p1::DECIMAL(18, 4) AS unit_price_excl_tax,
       u2 AS unit_tax_amount, u3 AS unit_price_incl_tax,
       u4 AS gross_subtotal_excl_tax, u5 AS gross_subtotal_incl_tax,
       u6 AS line_discount_excl_tax, u7 AS line_discount_incl_tax,
       u8 AS net_subtotal_excl_tax, u9 AS net_subtotal_incl_tax,
       u10 AS net_unit_price_excl_tax
FROM repriced
"""

REPRICED_ORDER_LINES_SQL = f"""
{_CTES}
SELECT l.division_id, l.order_type, l.order_number, l.line_number, l.product_id,
       l.qty_ordered, l.qty_invoiced, l.qty_delivered,
       CASE WHEN r.line_number IS NULL THEN l.unit_price_excl_tax ELSE r.p1 END::DECIMAL(18, 4) AS unit_price_excl_tax,
       CASE WHEN r.line_number IS NULL THEN l.unit_tax_amount ELSE r.u2 END AS unit_tax_amount,
       CASE WHEN r.line_number IS NULL THEN l.unit_price_incl_tax ELSE r.u3 END AS unit_price_incl_tax,
       CASE WHEN r.line_number IS NULL THEN l.gross_subtotal_excl_tax ELSE r.u4 END AS gross_subtotal_excl_tax,
       CASE WHEN r.line_number IS NULL THEN l.gross_subtotal_incl_tax ELSE r.u5 END AS gross_subtotal_incl_tax,
       CASE WHEN r.line_number IS NULL THEN l.line_discount_excl_tax ELSE r.u6 END AS line_discount_excl_tax,
       CASE WHEN r.line_number IS NULL THEN l.line_discount_incl_tax ELSE r.u7 END AS line_discount_incl_tax,
       CASE WHEN r.line_number IS NULL THEN l.net_subtotal_excl_tax ELSE r.u8 END AS net_subtotal_excl_tax,
       CASE WHEN r.line_number IS NULL THEN l.net_subtotal_incl_tax ELSE r.u9 END AS net_subtotal_incl_tax,
       CASE WHEN r.line_number IS NULL THEN l.net_unit_price_excl_tax ELSE r.u10 END AS net_unit_price_excl_tax,
       l.line_note, l.modified_at
FROM order_lines l
LEFT JOIN repriced r USING ({_LK})
"""

REPRICED_ORDER_HEADERS_SQL = f"""
{_CTES}
SELECT h.division_id, h.order_type, h.order_number, h.issue_date, h.customer_code,
       h.currency_code,
       CASE WHEN t.division_id IS NULL THEN h.total_excl_tax ELSE t.e END::DECIMAL(18, 2) AS total_excl_tax,
       CASE WHEN t.division_id IS NULL THEN h.total_incl_tax ELSE t.i END::DECIMAL(18, 2) AS total_incl_tax,
       h.order_note, h.modified_at
FROM order_headers h
LEFT JOIN totals t
  ON t.division_id = h.division_id AND t.order_type = h.order_type AND t.order_number = h.order_number
"""

REPRICED_ORDER_LINE_DISCOUNTS_SQL = f"""
{_CTES}
SELECT d.division_id, d.order_type, d.order_number, d.line_number, d.discount_id, d.discount_pct,
       CASE WHEN r.line_number IS NULL THEN d.discount_amount_excl_tax ELSE r.u6 END AS discount_amount_excl_tax,
       CASE WHEN r.line_number IS NULL THEN d.discount_amount_incl_tax ELSE r.u7 END AS discount_amount_incl_tax
FROM order_line_discounts d
LEFT JOIN repriced r
  ON r.division_id = d.division_id AND r.order_type = d.order_type
 AND r.order_number = d.order_number AND r.line_number = d.line_number
"""

REPRICED_ORDER_HEADER_DISCOUNTS_SQL = f"""
{_CTES}
SELECT d.division_id, d.order_type, d.order_number, d.discount_id, d.discount_pct,
       CASE WHEN t.division_id IS NOT NULL AND d.discount_pct > 0
            THEN round(CAST(t.e AS DECIMAL(38, 2)) * s.s * 0.01, 2)
            ELSE d.discount_amount_excl_tax END::DECIMAL(18, 2) AS discount_amount_excl_tax,
       CASE WHEN t.division_id IS NOT NULL AND d.discount_pct > 0
            THEN round(CAST(t.i AS DECIMAL(38, 2)) * s.s * 0.01, 2)
            ELSE d.discount_amount_incl_tax END::DECIMAL(18, 2) AS discount_amount_incl_tax
FROM order_header_discounts d
LEFT JOIN totals t
  ON t.division_id = d.division_id AND t.order_type = d.order_type AND t.order_number = d.order_number
LEFT JOIN positive_header_rates s
  ON s.division_id = d.division_id AND s.order_type = d.order_type AND s.order_number = d.order_number
"""

REPRICED_ORDER_LINE_TAXES_SQL = f"""
{_CTES},
based AS (
    SELECT x.*, CASE WHEN r.line_number IS NULL THEN x.taxable_amount ELSE r.u8 END AS new_base
    FROM order_line_taxes x
    LEFT JOIN repriced r
      ON r.division_id = x.division_id AND r.order_type = x.order_type
     AND r.order_number = x.order_number AND r.line_number = x.line_number
)
SELECT b.division_id, b.order_type, b.order_number, b.line_number, b.tax_id, b.tax_rate,
       b.new_base::DECIMAL(18, 2) AS taxable_amount,
       CASE WHEN a.division_id IS NULL THEN b.tax_amount
            ELSE round(CAST(coalesce(b.new_base, 0) AS DECIMAL(38, 2)) * coalesce(b.tax_rate, 0) * 0.01, 2)
       END::DECIMAL(18, 2) AS tax_amount
FROM based b
LEFT JOIN affected a
  ON a.division_id = b.division_id AND a.order_type = b.order_type AND a.order_number = b.order_number
"""

REPRICED_ORDER_TAXES_SQL = f"""
{_CTES}
SELECT x.division_id, x.order_type, x.order_number, x.tax_id, x.tax_rate,
       CASE WHEN t.division_id IS NULL THEN x.taxable_amount ELSE t.e END::DECIMAL(18, 2) AS taxable_amount,
       CASE WHEN t.division_id IS NULL THEN x.tax_amount
            ELSE round(CAST(t.e AS DECIMAL(38, 2)) * coalesce(x.tax_rate, 0) * 0.01, 2)
       END::DECIMAL(18, 2) AS tax_amount
FROM order_taxes x
LEFT JOIN totals t
  ON t.division_id = x.division_id AND t.order_type = x.order_type AND t.order_number = x.order_number
"""

def reprice_summary_sql(**scope) -> str:
    """The 18 counters of one run; ``scope`` as in ``selection_ctes``."""
    ctes = "WITH " + ",".join([selection_ctes(**scope), LINE_STEP_CTES, ORDER_STEP_CTES])
    return f"""
{ctes}
SELECT
  (SELECT coalesce(sum(n_candidates), 0) FROM repriced)::BIGINT AS TargetLines,
  (SELECT count(*) FROM affected)::BIGINT AS AffectedOrders,
  (SELECT count(*) FROM repriced)::BIGINT AS Step1_UnitPriceUpdated,
  (SELECT count(*) FROM repriced WHERE has_tax)::BIGINT AS Step2_UnitTaxRecalc,
  (SELECT count(*) FROM repriced)::BIGINT AS Step3_UnitPriceInclTax,
  (SELECT count(*) FROM repriced)::BIGINT AS Step4_GrossSubtotalExcl,
  (SELECT count(*) FROM repriced)::BIGINT AS Step5_GrossSubtotalIncl,
  (SELECT count(*) FROM repriced)::BIGINT AS Step6_7_LineDiscounts,
  (SELECT count(*) FROM repriced)::BIGINT AS Step8_NetSubtotalExcl,
  (SELECT count(*) FROM repriced)::BIGINT AS Step9_NetSubtotalIncl,
  (SELECT count(*) FROM repriced)::BIGINT AS Step10_NetUnitPriceExcl,
  (SELECT count(*) FROM order_headers h WHERE ({_OK}) IN (SELECT ({_OK}) FROM affected))::BIGINT
      AS Step11_HeaderTotals,
  (SELECT count(*) FROM order_line_discounts d
    WHERE ({_LK}) IN (SELECT ({_LK}) FROM repriced))::BIGINT AS Step12_DiscountSync,
  (SELECT count(*) FROM order_header_discounts d
    WHERE d.discount_pct > 0 AND ({_OK}) IN (SELECT ({_OK}) FROM affected))::BIGINT
      AS Step13_HeaderDiscounts,
  (SELECT count(*) FROM order_line_taxes x
    WHERE ({_LK}) IN (SELECT ({_LK}) FROM repriced))::BIGINT AS Step14_LineTaxBase,
  (SELECT count(*) FROM order_line_taxes x
    WHERE ({_OK}) IN (SELECT ({_OK}) FROM affected))::BIGINT AS Step15_LineTaxAmount,
  (SELECT count(*) FROM order_taxes x
    WHERE ({_OK}) IN (SELECT ({_OK}) FROM affected))::BIGINT AS Step16_HeaderTaxBase,
  (SELECT count(*) FROM order_taxes x
    WHERE ({_OK}) IN (SELECT ({_OK}) FROM affected))::BIGINT AS Step17_HeaderTaxAmount
"""


REPRICE_SUMMARY_SQL = reprice_summary_sql()

REPRICE_PRODUCT_TYPE_SQL = reprice_summary_sql(
    pending_filter="AND EXISTS (SELECT 1 FROM products t WHERE t.product_id = l.product_id"
    " AND t.product_type = 'PROMO')"
)

REPRICE_NO_TARGETS_SQL = reprice_summary_sql(price_lists=("99",))

# The order number and the product with the most targets of the routine run
# (ties: the smallest), the parameters of the single-order and single-product runs.
_BUSIEST_ORDER = f"""(WITH {SELECTION_CTES}
    SELECT order_number FROM targets GROUP BY order_number
    ORDER BY count(*) DESC, order_number LIMIT 1)"""
_BUSIEST_PRODUCT = f"""(WITH {SELECTION_CTES}
    SELECT product_id FROM targets GROUP BY product_id
    ORDER BY count(*) DESC, product_id LIMIT 1)"""

REPRICE_SINGLE_ORDER_SQL = reprice_summary_sql(pending_filter=f"AND l.order_number = {_BUSIEST_ORDER}")

REPRICE_SINGLE_PRODUCT_SQL = reprice_summary_sql(pending_filter=f"AND l.product_id = {_BUSIEST_PRODUCT}")

REPRICE_PER_DIVISION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS division_id, * FROM ({reprice_summary_sql(divisions=(d,))})"
    for d in ("01", "02", "03", "04", "05", "06")
)

# Pending lines with their target status and stored values, for the reports.
_CLASSIFIED = f"""
{_CTES},
classified AS (
    SELECT p.*, r.line_number IS NOT NULL AS is_target,
           r.u4 AS new_gross_excl, r.u8 AS new_net_excl
    FROM pending p LEFT JOIN repriced r USING ({_LK})
),
order_impact AS (
    SELECT t.division_id, t.order_type, t.order_number, h.customer_code,
           h.total_excl_tax AS old_total_excl, h.total_incl_tax AS old_total_incl,
           t.e::DECIMAL(18, 2) AS new_total_excl, t.i::DECIMAL(18, 2) AS new_total_incl,
           (t.e::DECIMAL(18, 2) - coalesce(h.total_excl_tax, 0))::DECIMAL(19, 2) AS delta_excl
    FROM totals t JOIN order_headers h USING ({_OK})
)
"""

NULL_PRICE_TARGETS_SQL = f"""
WITH {SELECTION_CTES}
SELECT {_LK}, product_id, unit_price_excl_tax AS old_price FROM targets WHERE new_price IS NULL
"""

UNPRICED_PENDING_LINES_SQL = f"""
WITH {SELECTION_CTES}
SELECT {_LK}, product_id, unit_price_excl_tax FROM pending p
WHERE NOT EXISTS (SELECT 1 FROM chosen_prices c WHERE c.product_id = p.product_id)
"""

PRICE_LIST_CONFLICTS_SQL = f"""
WITH {SELECTION_CTES},
per_product AS (
    SELECT product_id, count(*) AS n_rows,
           count(DISTINCT unit_price) + max(CASE WHEN unit_price IS NULL THEN 1 ELSE 0 END) AS n_prices,
           min(unit_price) AS min_price, max(unit_price) AS max_price
    FROM chosen_prices GROUP BY product_id
)
SELECT x.product_id, x.n_rows::BIGINT AS n_rows, x.n_prices::BIGINT AS n_prices,
       x.min_price, x.max_price,
       (SELECT count(*) FROM pending p WHERE p.product_id = x.product_id)::BIGINT AS pending_lines
FROM per_product x WHERE x.n_prices >= 2
"""

DUPLICATE_PRICE_ROWS_SQL = """
SELECT price_list_id, product_id, count(*)::BIGINT AS n_rows,
       (count(DISTINCT unit_price) + max(CASE WHEN unit_price IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_prices
FROM price_list_items GROUP BY price_list_id, product_id HAVING count(*) > 1
"""

UNKNOWN_PRODUCT_LINES_SQL = f"""
SELECT {_LK}, l.product_id,
       (l.product_id IS NOT NULL AND EXISTS (
            SELECT 1 FROM products p WHERE lower(trim(p.product_id)) = lower(trim(l.product_id)))) AS fixable
FROM order_lines l
WHERE l.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
"""

ORPHAN_ORDER_LINES_SQL = f"""
SELECT {_LK}, product_id FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.division_id = l.division_id
                  AND h.order_type = l.order_type AND h.order_number = l.order_number)
"""

ORPHAN_CHILD_ROWS_SQL = f"""
SELECT 'order_taxes' AS table_name, count(*)::BIGINT AS orphan_rows FROM order_taxes c
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.division_id = c.division_id
                  AND h.order_type = c.order_type AND h.order_number = c.order_number)
UNION ALL
SELECT 'order_header_discounts', count(*)::BIGINT FROM order_header_discounts c
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.division_id = c.division_id
                  AND h.order_type = c.order_type AND h.order_number = c.order_number)
UNION ALL
SELECT 'order_line_taxes', count(*)::BIGINT FROM order_line_taxes c
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.division_id = c.division_id
                  AND l.order_type = c.order_type AND l.order_number = c.order_number
                  AND l.line_number = c.line_number)
UNION ALL
SELECT 'order_line_discounts', count(*)::BIGINT FROM order_line_discounts c
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.division_id = c.division_id
                  AND l.order_type = c.order_type AND l.order_number = c.order_number
                  AND l.line_number = c.line_number)
"""


def _repeats(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
       count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_groups,
       coalesce(sum(n - 1), 0)::BIGINT AS extra_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) g"""


DUPLICATE_CHILD_ROWS_SQL = "\nUNION ALL".join(
    _repeats(t.strip())
    for t in "order_taxes, order_line_taxes, order_line_discounts, order_header_discounts, price_list_items".split(",")
)

LINE_AMOUNT_CONSISTENCY_SQL = f"""
WITH checks AS (
    SELECT {_LK},
        coalesce(unit_price_incl_tax = round(CAST(unit_price_excl_tax AS DECIMAL(38, 4)) + coalesce(unit_tax_amount, 0), 2), false) AS incl_ok,
        coalesce(gross_subtotal_excl_tax = round(CAST(unit_price_excl_tax AS DECIMAL(38, 4)) * coalesce(qty_ordered, 0), 2), false) AS gross_excl_ok,
        coalesce(gross_subtotal_incl_tax = round(CAST(coalesce(unit_price_incl_tax, 0) AS DECIMAL(38, 2)) * coalesce(qty_ordered, 0), 2), false) AS gross_incl_ok,
        coalesce(net_subtotal_excl_tax = coalesce(gross_subtotal_excl_tax, 0) - coalesce(line_discount_excl_tax, 0), false) AS net_excl_ok,
        coalesce(net_subtotal_incl_tax = coalesce(gross_subtotal_incl_tax, 0) - coalesce(line_discount_incl_tax, 0), false) AS net_incl_ok
    FROM order_lines WHERE unit_price_excl_tax IS NOT NULL
)
SELECT * FROM checks
WHERE NOT (incl_ok AND gross_excl_ok AND gross_incl_ok AND net_excl_ok AND net_incl_ok)
"""

HEADER_TOTAL_CONSISTENCY_SQL = f"""
WITH sums AS (
    SELECT h.division_id, h.order_type, h.order_number, h.total_excl_tax, h.total_incl_tax,
           (SELECT coalesce(sum(coalesce(net_subtotal_excl_tax, 0)), 0) FROM order_lines l
             WHERE l.division_id = h.division_id AND l.order_type = h.order_type
               AND l.order_number = h.order_number)::DECIMAL(28, 2) AS lines_net_excl,
           (SELECT coalesce(sum(coalesce(net_subtotal_incl_tax, 0)), 0) FROM order_lines l
             WHERE l.division_id = h.division_id AND l.order_type = h.order_type
               AND l.order_number = h.order_number)::DECIMAL(28, 2) AS lines_net_incl
    FROM order_headers h
)
SELECT * FROM sums
WHERE total_excl_tax IS NULL OR total_incl_tax IS NULL
   OR total_excl_tax <> lines_net_excl OR total_incl_tax <> lines_net_incl
"""

DISCOUNT_ROWS_MISMATCH_SQL = f"""
WITH rows_ AS (
    SELECT {_LK}, sum(coalesce(discount_amount_excl_tax, 0))::DECIMAL(28, 2) AS rows_sum,
           count(*)::BIGINT AS n_rows
    FROM order_line_discounts GROUP BY {_LK}
)
SELECT l.division_id, l.order_type, l.order_number, l.line_number, l.line_discount_excl_tax,
       r.rows_sum, r.n_rows
FROM order_lines l JOIN rows_ r USING ({_LK})
WHERE r.rows_sum <> coalesce(l.line_discount_excl_tax, 0)
"""

ORDERS_WITHOUT_TAX_ROWS_SQL = f"""
WITH {SELECTION_CTES}
SELECT {_OK}, count(*)::BIGINT AS n_targets FROM targets t
WHERE NOT EXISTS (SELECT 1 FROM order_taxes x WHERE x.division_id = t.division_id
                  AND x.order_type = t.order_type AND x.order_number = t.order_number)
GROUP BY {_OK}
"""

ZERO_QUANTITY_PENDING_LINES_SQL = f"""
SELECT {_LK}, qty_invoiced, qty_delivered FROM order_lines
WHERE qty_ordered = 0 AND qty_invoiced < 0 AND qty_delivered < 0
"""


def _rate_classes(table: str, col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, cls AS rate_class, count(*)::BIGINT AS n_rows
FROM (SELECT CASE WHEN {col} IS NULL THEN 'null' WHEN {col} = 0 THEN 'zero'
                  WHEN {col} < 0 THEN 'negative' END AS cls FROM {table}) x
WHERE cls IS NOT NULL GROUP BY cls"""


IRREGULAR_RATE_ROWS_SQL = "\nUNION ALL".join(
    [
        _rate_classes("order_taxes", "tax_rate"),
        _rate_classes("order_line_taxes", "tax_rate"),
        _rate_classes("order_line_discounts", "discount_pct"),
        _rate_classes("order_header_discounts", "discount_pct"),
    ]
)

NEAR_MISS_CODES_SQL = f"""
SELECT {_LK} FROM order_lines l
WHERE trim(l.division_id) IN ('01', '02') AND upper(trim(l.order_type)) = 'NP'
  AND NOT (l.division_id IN ('01', '02') AND l.order_type IN ('NP'))
  AND EXISTS (SELECT 1 FROM order_headers h WHERE h.division_id = l.division_id
              AND h.order_type = l.order_type AND h.order_number = l.order_number)
"""

STALE_TAX_LINES_SQL = f"""
{_CLASSIFIED}
SELECT c.division_id, c.order_type, c.order_number, c.line_number, c.unit_tax_amount,
       round(CAST(coalesce(c.unit_price_excl_tax, 0) AS DECIMAL(38, 4)) * coalesce(r.rate, 0) * 0.01, 2)::DECIMAL(18, 2)
           AS expected_unit_tax
FROM classified c JOIN order_rates r USING ({_OK})
WHERE NOT c.is_target
  AND coalesce(c.unit_tax_amount, 0)
      <> round(CAST(coalesce(c.unit_price_excl_tax, 0) AS DECIMAL(38, 4)) * coalesce(r.rate, 0) * 0.01, 2)
"""

PRICE_LIST_COVERAGE_SQL = """
SELECT price_list_id, count(*)::BIGINT AS n_rows, count(DISTINCT product_id)::BIGINT AS n_products,
       count(DISTINCT CASE WHEN product_id IN (SELECT product_id FROM products) THEN product_id END)::BIGINT AS n_known,
       count(*) FILTER (WHERE unit_price IS NULL)::BIGINT AS null_prices,
       count(*) FILTER (WHERE unit_price = -1)::BIGINT AS placeholder_prices,
       (count(DISTINCT CASE WHEN product_id IN (SELECT product_id FROM products) THEN product_id END)
        / (SELECT count(*) FROM products))::DOUBLE AS coverage
FROM price_list_items GROUP BY price_list_id
"""

VALIDATE_ORDER_KEYS_SQL = f"""
SELECT 'order_headers' AS table_name, count(*)::BIGINT AS key_values_repeated,
       coalesce(sum(n), 0)::BIGINT AS rows_in_repeats
FROM (SELECT count(*) AS n FROM order_headers GROUP BY {_OK} HAVING count(*) > 1) x
UNION ALL
SELECT 'order_lines', count(*)::BIGINT, coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(*) AS n FROM order_lines GROUP BY {_LK} HAVING count(*) > 1) x
UNION ALL
SELECT 'products', count(*)::BIGINT, coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(*) AS n FROM products GROUP BY product_id HAVING count(*) > 1) x
"""

PENDING_BACKLOG_SQL = f"""
SELECT l.division_id, l.order_type, date_trunc('month', h.issue_date)::DATE AS issue_month,
       count(*)::BIGINT AS n_lines,
       count(DISTINCT (l.division_id, l.order_type, l.order_number))::BIGINT AS n_orders,
       sum(l.qty_ordered - l.qty_invoiced)::DECIMAL(23, 3) AS open_to_invoice,
       sum(coalesce(l.net_subtotal_excl_tax, 0))::DECIMAL(28, 2) AS open_net_excl
FROM order_lines l JOIN order_headers h USING ({_OK})
WHERE l.qty_invoiced < l.qty_ordered AND l.qty_delivered < l.qty_ordered
GROUP BY ALL
"""

PENDING_VALUE_BY_PRODUCT_TYPE_SQL = f"""
{_CLASSIFIED}
SELECT p.product_type, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE c.is_target)::BIGINT AS n_targets,
       sum(coalesce(c.net_subtotal_excl_tax, 0))::DECIMAL(28, 2) AS net_before,
       sum(coalesce(CASE WHEN c.is_target THEN c.new_net_excl ELSE c.net_subtotal_excl_tax END, 0))::DECIMAL(28, 2) AS net_after
FROM classified c JOIN products p USING (product_id)
GROUP BY p.product_type
"""

PRICE_DRIFT_BY_PRODUCT_SQL = f"""
{_CLASSIFIED}
SELECT product_id, count(*)::BIGINT AS n_targets,
       sum(coalesce(gross_subtotal_excl_tax, 0))::DECIMAL(28, 2) AS gross_before,
       sum(coalesce(new_gross_excl, 0))::DECIMAL(28, 2) AS gross_after,
       (sum(coalesce(new_gross_excl, 0)) - sum(coalesce(gross_subtotal_excl_tax, 0)))::DECIMAL(29, 2) AS drift
FROM classified WHERE is_target GROUP BY product_id
"""

REPRICING_IMPACT_BY_ORDER_SQL = f"""
{_CLASSIFIED}
SELECT {_OK}, old_total_excl, old_total_incl, new_total_excl, new_total_incl, delta_excl
FROM order_impact
"""

REPRICING_IMPACT_BY_DIVISION_SQL = f"""
{_CLASSIFIED}
SELECT division_id, order_type, count(*)::BIGINT AS n_orders, sum(delta_excl)::DECIMAL(29, 2) AS delta_excl
FROM order_impact GROUP BY division_id, order_type
"""

REPRICING_IMPACT_BY_CUSTOMER_SQL = f"""
{_CLASSIFIED}
SELECT customer_code, count(*)::BIGINT AS n_orders, sum(delta_excl)::DECIMAL(29, 2) AS delta_excl
FROM order_impact GROUP BY customer_code
"""

TOP_ORDERS_BY_REPRICING_IMPACT_SQL = f"""
{_CLASSIFIED}
SELECT (row_number() OVER (ORDER BY abs(delta_excl) DESC, division_id, order_type, order_number))::INTEGER AS rank,
       {_OK}, delta_excl
FROM order_impact
ORDER BY rank LIMIT 100
"""

TOP_PRODUCTS_BY_STALE_LINES_SQL = f"""
WITH {SELECTION_CTES},
per_product AS (SELECT product_id, count(*) AS n_targets FROM targets GROUP BY product_id)
SELECT (row_number() OVER (ORDER BY n_targets DESC, product_id))::INTEGER AS rank,
       product_id, n_targets::BIGINT AS n_targets
FROM per_product ORDER BY rank LIMIT 20
"""

TAX_METHOD_DIVERGENCE_SQL = f"""
{_CTES},
lines_after AS (
    SELECT l.division_id, l.order_type, l.order_number, l.qty_ordered,
           CASE WHEN r.line_number IS NULL THEN l.unit_tax_amount ELSE r.u2 END AS unit_tax
    FROM order_lines l LEFT JOIN repriced r USING ({_LK})
),
line_taxes_after AS (
    SELECT x.division_id, x.order_type, x.order_number,
           round(CAST(coalesce(CASE WHEN r.line_number IS NULL THEN x.taxable_amount ELSE r.u8 END, 0) AS DECIMAL(38, 2))
                 * coalesce(x.tax_rate, 0) * 0.01, 2) AS tax
    FROM order_line_taxes x LEFT JOIN repriced r USING ({_LK})
),
order_taxes_after AS (
    SELECT x.division_id, x.order_type, x.order_number,
           round(CAST(t.e AS DECIMAL(38, 2)) * coalesce(x.tax_rate, 0) * 0.01, 2) AS tax
    FROM order_taxes x JOIN totals t USING ({_OK})
),
parts AS (
    SELECT a.division_id, a.order_type, a.order_number,
        coalesce((SELECT sum(round(CAST(coalesce(unit_tax, 0) AS DECIMAL(38, 2)) * coalesce(qty_ordered, 0), 2))
                  FROM lines_after l WHERE l.division_id = a.division_id AND l.order_type = a.order_type
                    AND l.order_number = a.order_number), 0)::DECIMAL(28, 2) AS unit_based,
        coalesce((SELECT sum(tax) FROM line_taxes_after l WHERE l.division_id = a.division_id
                    AND l.order_type = a.order_type AND l.order_number = a.order_number), 0)::DECIMAL(28, 2) AS line_based,
        coalesce((SELECT sum(tax) FROM order_taxes_after l WHERE l.division_id = a.division_id
                    AND l.order_type = a.order_type AND l.order_number = a.order_number), 0)::DECIMAL(28, 2) AS order_based
    FROM affected a
)
SELECT *, (greatest(unit_based, line_based, order_based) - least(unit_based, line_based, order_based))::DECIMAL(28, 2) AS gap
FROM parts
"""

NEW_PRICE_SOURCE_BY_LIST_SQL = f"""
WITH {SELECTION_CTES}
SELECT new_price_list AS price_list_id, count(*)::BIGINT AS n_targets,
       count(*) FILTER (WHERE new_price IS NULL)::BIGINT AS null_new_prices
FROM targets GROUP BY new_price_list
"""

STALE_PRICE_AGE_SQL = f"""
WITH {SELECTION_CTES}
SELECT floor((DATE '2026-01-01' - h.issue_date) / 30)::INTEGER AS age_months,
       count(*)::BIGINT AS n_targets,
       count(DISTINCT (t.division_id, t.order_type, t.order_number))::BIGINT AS n_orders
FROM targets t JOIN order_headers h USING ({_OK})
GROUP BY 1
"""

REPRICE_STABLE_PRECEDENCE_SQL = f"""
WITH {SELECTION_CTES},
precedence AS (
    SELECT product_id, unit_price AS precedence_price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id
                                     ORDER BY list_rank, unit_price NULLS FIRST, price_list_id) AS rn
        FROM chosen_prices) x
    WHERE rn = 1
)
SELECT {_LK}, p.product_id, p.unit_price_excl_tax AS old_price, r.precedence_price AS new_price
FROM pending p JOIN precedence r USING (product_id)
WHERE coalesce(p.unit_price_excl_tax, -1) <> coalesce(r.precedence_price, -1)
"""

ORDER_LINE_CHANGES_SQL = f"""
{_CTES}
SELECT l.division_id, l.order_type, l.order_number, l.line_number, l.product_id,
       l.qty_ordered, l.qty_invoiced, l.qty_delivered,
       r.p1::DECIMAL(18, 4) AS unit_price_excl_tax, r.u2 AS unit_tax_amount, r.u3 AS unit_price_incl_tax,
       r.u4 AS gross_subtotal_excl_tax, r.u5 AS gross_subtotal_incl_tax,
       r.u6 AS line_discount_excl_tax, r.u7 AS line_discount_incl_tax,
       r.u8 AS net_subtotal_excl_tax, r.u9 AS net_subtotal_incl_tax, r.u10 AS net_unit_price_excl_tax,
       l.line_note, l.modified_at
FROM order_lines l JOIN repriced r USING ({_LK})
WHERE l.unit_price_excl_tax IS DISTINCT FROM r.p1
   OR l.unit_tax_amount IS DISTINCT FROM r.u2 OR l.unit_price_incl_tax IS DISTINCT FROM r.u3
   OR l.gross_subtotal_excl_tax IS DISTINCT FROM r.u4 OR l.gross_subtotal_incl_tax IS DISTINCT FROM r.u5
   OR l.line_discount_excl_tax IS DISTINCT FROM r.u6 OR l.line_discount_incl_tax IS DISTINCT FROM r.u7
   OR l.net_subtotal_excl_tax IS DISTINCT FROM r.u8 OR l.net_subtotal_incl_tax IS DISTINCT FROM r.u9
   OR l.net_unit_price_excl_tax IS DISTINCT FROM r.u10
"""

STREAM_STALE_LINE_DETECTION_SQL = f"""
WITH {SELECTION_CTES}
SELECT {_LK}, product_id, unit_price_excl_tax AS old_price, new_price,
       n_candidates::BIGINT AS n_candidates, modified_at
FROM targets
"""

DISTINCT_PRICE_ROWS_SQL = """
SELECT DISTINCT price_list_id, product_id, unit_price, modified_at FROM price_list_items
"""

PENDING_VALUE_DAILY_SQL = """
SELECT CAST(timezone('UTC', modified_at) AS DATE) AS day, division_id,
       count(*)::BIGINT AS n_lines,
       sum(coalesce(net_subtotal_excl_tax, 0))::DECIMAL(28, 2) AS open_net_excl
FROM order_lines
WHERE qty_invoiced < qty_ordered AND qty_delivered < qty_ordered
GROUP BY ALL
"""

PRICE_CHANGE_TRIGGERS_SQL = f"""
WITH {SELECTION_CTES}
SELECT t.product_id, count(*)::BIGINT AS n_targets,
       (SELECT max(modified_at) FROM price_list_items p
         WHERE p.product_id = t.product_id AND p.price_list_id IN ('4', '7')) AS last_change
FROM targets t GROUP BY t.product_id
"""

ORDER_TAX_CONSISTENCY_SQL = f"""
WITH checked AS (
    SELECT x.division_id, x.order_type, x.order_number, x.tax_id, x.tax_rate, x.taxable_amount,
           x.tax_amount, h.total_excl_tax AS order_total_excl_tax,
           coalesce(x.taxable_amount = h.total_excl_tax, false) AS base_ok,
           coalesce(x.tax_amount = round(CAST(coalesce(x.taxable_amount, 0) AS DECIMAL(38, 2))
                                         * coalesce(x.tax_rate, 0) * 0.01, 2), false) AS tax_ok
    FROM order_taxes x JOIN order_headers h USING ({_OK})
)
SELECT * FROM checked WHERE NOT (base_ok AND tax_ok)
"""

_TABLE_KEY_COLUMNS = {
    "order_headers": _OK,
    "order_lines": _LK,
    "order_taxes": _OK,
    "order_line_taxes": _LK,
    "order_line_discounts": _LK,
    "order_header_discounts": _OK,
    "products": "product_id",
    "price_list_items": "price_list_id, product_id",
}


def _load_report(table: str, keys: str) -> str:
    null_key = " OR ".join(f"{k.strip()} IS NULL" for k in keys.split(","))
    return f"""
SELECT '{table}' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE {null_key})::BIGINT AS null_key_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))::BIGINT AS repeated_rows
FROM {table}"""


LOAD_ORDER_TABLES_SQL = "\nUNION ALL".join(_load_report(t, k) for t, k in _TABLE_KEY_COLUMNS.items())


def _rerun_sql() -> str:
    """The second run's counters: run 1's six outputs stand in for the six tables."""
    outputs = {
        "order_lines": REPRICED_ORDER_LINES_SQL,
        "order_headers": REPRICED_ORDER_HEADERS_SQL,
        "order_line_discounts": REPRICED_ORDER_LINE_DISCOUNTS_SQL,
        "order_header_discounts": REPRICED_ORDER_HEADER_DISCOUNTS_SQL,
        "order_line_taxes": REPRICED_ORDER_LINE_TAXES_SQL,
        "order_taxes": REPRICED_ORDER_TAXES_SQL,
    }
    first = ",\n".join(f"first_{name} AS ({statement})" for name, statement in outputs.items())
    second = reprice_summary_sql()
    for name in outputs:
        second = re.sub(rf"\b{name}\b", f"first_{name}", second)
    assert second.lstrip().startswith("WITH ")
    return f"WITH {first},\n{second.lstrip()[len('WITH '):]}"


REPRICE_RERUN_SQL = _rerun_sql()

UPSERT_REPRICED_ROWS_SQL = f"""
{_CTES},
line_changes AS (
    SELECT count(*) FILTER (WHERE r.line_number IS NOT NULL AND (
               l.unit_price_excl_tax IS DISTINCT FROM r.p1 OR l.unit_tax_amount IS DISTINCT FROM r.u2
            OR l.unit_price_incl_tax IS DISTINCT FROM r.u3 OR l.gross_subtotal_excl_tax IS DISTINCT FROM r.u4
            OR l.gross_subtotal_incl_tax IS DISTINCT FROM r.u5 OR l.line_discount_excl_tax IS DISTINCT FROM r.u6
            OR l.line_discount_incl_tax IS DISTINCT FROM r.u7 OR l.net_subtotal_excl_tax IS DISTINCT FROM r.u8
            OR l.net_subtotal_incl_tax IS DISTINCT FROM r.u9 OR l.net_unit_price_excl_tax IS DISTINCT FROM r.u10))
           AS changed, count(*) AS n
    FROM order_lines l LEFT JOIN repriced r USING ({_LK})
),
header_changes AS (
    SELECT count(*) FILTER (WHERE t.division_id IS NOT NULL AND (
               h.total_excl_tax IS DISTINCT FROM t.e::DECIMAL(18, 2)
            OR h.total_incl_tax IS DISTINCT FROM t.i::DECIMAL(18, 2))) AS changed, count(*) AS n
    FROM order_headers h LEFT JOIN totals t USING ({_OK})
),
line_discount_changes AS (
    SELECT count(*) FILTER (WHERE r.line_number IS NOT NULL AND (
               d.discount_amount_excl_tax IS DISTINCT FROM r.u6
            OR d.discount_amount_incl_tax IS DISTINCT FROM r.u7)) AS changed, count(*) AS n
    FROM order_line_discounts d
    LEFT JOIN repriced r
      ON r.division_id = d.division_id AND r.order_type = d.order_type
     AND r.order_number = d.order_number AND r.line_number = d.line_number
),
header_discount_changes AS (
    SELECT count(*) FILTER (WHERE t.division_id IS NOT NULL AND d.discount_pct > 0 AND (
               d.discount_amount_excl_tax IS DISTINCT FROM round(CAST(t.e AS DECIMAL(38, 2)) * s.s * 0.01, 2)
            OR d.discount_amount_incl_tax IS DISTINCT FROM round(CAST(t.i AS DECIMAL(38, 2)) * s.s * 0.01, 2)))
           AS changed, count(*) AS n
    FROM order_header_discounts d
    LEFT JOIN totals t
      ON t.division_id = d.division_id AND t.order_type = d.order_type AND t.order_number = d.order_number
    LEFT JOIN positive_header_rates s
      ON s.division_id = d.division_id AND s.order_type = d.order_type AND s.order_number = d.order_number
),
line_tax_rows AS (
    SELECT x.*, CASE WHEN r.line_number IS NULL THEN x.taxable_amount ELSE r.u8 END AS new_base,
           a.division_id IS NOT NULL AS is_affected
    FROM order_line_taxes x
    LEFT JOIN repriced r
      ON r.division_id = x.division_id AND r.order_type = x.order_type
     AND r.order_number = x.order_number AND r.line_number = x.line_number
    LEFT JOIN affected a
      ON a.division_id = x.division_id AND a.order_type = x.order_type AND a.order_number = x.order_number
),
line_tax_changes AS (
    SELECT count(*) FILTER (WHERE new_base IS DISTINCT FROM taxable_amount
            OR (is_affected AND tax_amount IS DISTINCT FROM
                round(CAST(coalesce(new_base, 0) AS DECIMAL(38, 2)) * coalesce(tax_rate, 0) * 0.01, 2)))
           AS changed, count(*) AS n
    FROM line_tax_rows
),
order_tax_changes AS (
    SELECT count(*) FILTER (WHERE t.division_id IS NOT NULL AND (
               x.taxable_amount IS DISTINCT FROM t.e::DECIMAL(18, 2)
            OR x.tax_amount IS DISTINCT FROM round(CAST(t.e AS DECIMAL(38, 2)) * coalesce(x.tax_rate, 0) * 0.01, 2)))
           AS changed, count(*) AS n
    FROM order_taxes x
    LEFT JOIN totals t
      ON t.division_id = x.division_id AND t.order_type = x.order_type AND t.order_number = x.order_number
)
SELECT 'order_lines' AS table_name, n::BIGINT AS rows_before, n::BIGINT AS rows_after, changed::BIGINT AS rows_changed FROM line_changes
UNION ALL SELECT 'order_headers', n, n, changed FROM header_changes
UNION ALL SELECT 'order_line_discounts', n, n, changed FROM line_discount_changes
UNION ALL SELECT 'order_header_discounts', n, n, changed FROM header_discount_changes
UNION ALL SELECT 'order_line_taxes', n, n, changed FROM line_tax_changes
UNION ALL SELECT 'order_taxes', n, n, changed FROM order_tax_changes
"""

INVOICED_AT_OLD_PRICE_SQL = f"""
{_CTES}
SELECT l.division_id, l.order_type, l.order_number, l.line_number, h.customer_code, h.currency_code,
       l.qty_invoiced, l.net_unit_price_excl_tax AS old_net_unit_price, r.u10 AS new_net_unit_price,
       round(CAST(l.qty_invoiced AS DECIMAL(19, 3)) * CAST(r.u10 - l.net_unit_price_excl_tax AS DECIMAL(19, 2)), 2)
           ::DECIMAL(28, 2) AS correction_excl
FROM repriced r JOIN order_lines l USING ({_LK}) JOIN order_headers h USING ({_OK})
WHERE l.qty_invoiced > 0
"""

POSSIBLE_AGREED_PRICES_SQL = f"""
WITH {SELECTION_CTES},
set_times AS (
    SELECT {_LK}, min(c.modified_at) AS price_set_at
    FROM targets t JOIN price_list_items c
      ON c.product_id = t.product_id AND c.price_list_id = t.new_price_list
     AND c.unit_price IS NOT DISTINCT FROM t.new_price
    GROUP BY {_LK}
)
SELECT {_LK}, t.product_id, h.customer_code, h.issue_date,
       t.unit_price_excl_tax AS old_price, t.new_price, s.price_set_at
FROM targets t JOIN set_times s USING ({_LK}) JOIN order_headers h USING ({_OK})
WHERE t.unit_price_excl_tax <> -1 AND s.price_set_at < CAST(h.issue_date AS TIMESTAMPTZ)
"""

COMPARE_PRICE_LISTS_SQL = f"""
WITH {SELECTION_CTES},
lists AS (SELECT DISTINCT price_list_id FROM price_list_items),
discounts AS (SELECT {_LK}, sum(discount_pct) AS d FROM order_line_discounts GROUP BY {_LK}),
scenario AS (
    SELECT s.price_list_id, p.*, coalesce(d.d, 0) AS d,
           EXISTS (SELECT 1 FROM price_list_items c
                   WHERE c.price_list_id = s.price_list_id AND c.product_id = p.product_id) AS is_priced,
           EXISTS (SELECT 1 FROM price_list_items c
                   WHERE c.price_list_id = s.price_list_id AND c.product_id = p.product_id
                     AND coalesce(c.unit_price, -1) <> coalesce(p.unit_price_excl_tax, -1)) AS is_target,
           (SELECT coalesce(min(coalesce(c.unit_price, -1e12)), 0) FROM price_list_items c
            WHERE c.price_list_id = s.price_list_id AND c.product_id = p.product_id
              AND coalesce(c.unit_price, -1) <> coalesce(p.unit_price_excl_tax, -1)) AS lowest
    FROM lists s CROSS JOIN pending p LEFT JOIN discounts d USING ({_LK})
),
valued AS (
    SELECT *, round(CAST(CASE WHEN lowest = -1e12 THEN 0 ELSE lowest END AS DECIMAL(18, 4))
                    * qty_ordered, 2)::DECIMAL(18, 2) AS gross
    FROM scenario
),
netted AS (
    SELECT *, coalesce(net_subtotal_excl_tax, 0) AS old_net,
           CASE WHEN is_target THEN gross - round(gross * CAST(d AS DECIMAL(12, 4)) * 0.01, 2)::DECIMAL(18, 2)
                ELSE coalesce(net_subtotal_excl_tax, 0) END AS new_net
    FROM valued
)
SELECT s.price_list_id,
       count(*) FILTER (is_target)::BIGINT AS n_targets,
       count(DISTINCT ({_OK})) FILTER (is_target)::BIGINT AS n_orders,
       count(*) FILTER (NOT is_priced)::BIGINT AS n_unpriced,
       coalesce(sum(new_net), 0)::DECIMAL(28, 2) AS net_excl,
       coalesce(sum(new_net) - sum(old_net), 0)::DECIMAL(29, 2) AS delta_excl
FROM lists s LEFT JOIN netted n ON n.price_list_id = s.price_list_id
GROUP BY s.price_list_id
"""

CURRENT_PRICE_LISTS_SQL = """
WITH usable AS (
    SELECT trim(price_list_id, ' ') AS list, product_id, unit_price, modified_at
    FROM price_list_items
    WHERE unit_price <> -1 AND product_id IN (SELECT product_id FROM products)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY list, product_id
                                 ORDER BY modified_at DESC NULLS LAST, unit_price) AS place
    FROM usable
)
SELECT list AS price_list_id, product_id, unit_price, modified_at AS set_at,
       (SELECT count(DISTINCT u.unit_price) - 1 FROM usable u
        WHERE u.list = r.list AND u.product_id = r.product_id)::BIGINT AS n_replaced
FROM ranked r WHERE place = 1
"""


def run_ctes(targets: str) -> str:
    """All steps of a run over the lines that ``targets`` selects from the pending ones."""
    pending = SELECTION_CTES[: SELECTION_CTES.index("chosen_prices AS")]
    affected = f"affected AS (SELECT DISTINCT {_OK} FROM targets)"
    return "WITH " + ",".join([pending + f"targets AS ({targets})", affected, LINE_STEP_CTES, ORDER_STEP_CTES])


def _count_changes(name: str, statement: str, table: str) -> str:
    """Rows per order that a written table holds and the stored one doesn't, as a CTE."""
    body = statement.replace(_CTES, "").strip().removeprefix(",")
    extra, select = body.split(")\nSELECT", 1) if body.lstrip().startswith("based") else ("", body)
    ctes = f"{extra})," if extra else ""
    rows = f"SELECT{select}" if extra else select
    return f"{ctes} {name} AS (SELECT {_OK}, count(*) AS n FROM (({rows}) EXCEPT ALL SELECT * FROM {table}) GROUP BY {_OK})"


RECALCULATE_OPEN_ORDERS_SQL = f"""
{run_ctes("SELECT *, unit_price_excl_tax AS new_price, 1 AS n_candidates FROM pending")},
{_count_changes("c1", REPRICED_ORDER_LINES_SQL, "order_lines")},
{_count_changes("c2", REPRICED_ORDER_LINE_DISCOUNTS_SQL, "order_line_discounts")},
{_count_changes("c3", REPRICED_ORDER_HEADER_DISCOUNTS_SQL, "order_header_discounts")},
{_count_changes("c4", REPRICED_ORDER_LINE_TAXES_SQL, "order_line_taxes")},
{_count_changes("c5", REPRICED_ORDER_TAXES_SQL, "order_taxes")}
SELECT {_OK}, h.total_excl_tax AS old_total_excl, h.total_incl_tax AS old_total_incl,
       t.e::DECIMAL(18, 2) AS new_total_excl, t.i::DECIMAL(18, 2) AS new_total_incl,
       coalesce(c1.n, 0)::BIGINT AS lines_changed,
       (coalesce(c2.n, 0) + coalesce(c3.n, 0))::BIGINT AS discount_rows_changed,
       (coalesce(c4.n, 0) + coalesce(c5.n, 0))::BIGINT AS tax_rows_changed
FROM totals t JOIN order_headers h USING ({_OK})
LEFT JOIN c1 USING ({_OK}) LEFT JOIN c2 USING ({_OK}) LEFT JOIN c3 USING ({_OK})
LEFT JOIN c4 USING ({_OK}) LEFT JOIN c5 USING ({_OK})
"""
