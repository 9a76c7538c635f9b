"""Keyed updates of whole tables, and the child-table steps of a repricing run.

``apply_updates`` is the DataFrame form of ``UPDATE ... FROM ... JOIN``: rows
that match a key of a key-unique change set get new values, all other rows
and columns pass through unchanged, repeated rows stay separate rows. A
null new value is written as null (this is not a coalesce). The result also
carries the match flag, so a caller can count matched rows in the same pass.

Change sets (repriced targets, affected orders, new totals) are keyed on the
line or order key and hold one row per key; they are broadcast after a size
check and otherwise joined with a shuffle on that key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repricer.functions.money import null_safe_differs, pct, r2, z
from repricer.model import LK, MONEY, OK, REPRICED_LINE_COLUMNS, Scope
from repricer.operators.joins import change_side, fits_broadcast
from repricer.operators.selection import listed_codes

SUMMED_RATE_TYPE = "decimal(12,4)"


def apply_updates(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    flag: str,
    condition: Column | None = None,
    changes_rows: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rewrite matched rows of ``table``; keep the rest; add boolean ``flag``.

    ``changes`` must be unique on ``keys``; its other columns must not clash
    with ``table``'s. ``assignments`` map a column of ``table`` to its new
    value, written in terms of both frames' columns. ``condition`` narrows
    which matched rows are rewritten. ``carry`` names columns of ``changes``
    to keep in the result (they should start with ``_``, as flags do).
    A second flag, ``<flag>_changed``, tells whether the row's values differ
    from before (null-safe).
    """
    marker = f"{flag}__m"
    marked = change_side(changes.withColumn(marker, F.lit(True)), changes_rows)
    joined = table.join(marked, list(keys), "left")
    matched = F.col(marker).isNotNull()
    if condition is not None:
        matched = matched & F.coalesce(condition, F.lit(False))
    types = dict(table.dtypes)
    out = []
    changed = F.lit(False)
    for name in table.columns:
        if name in assignments:
            new = F.when(matched, assignments[name]).otherwise(F.col(name)).cast(types[name])
            out.append(new.alias(name))
            changed = changed | null_safe_differs(new, F.col(name))
        else:
            out.append(F.col(name))
    return joined.select(
        *out,
        matched.alias(flag),
        changed.alias(f"{flag}_changed"),
        *[F.col(c) for c in carry],
    )


def row_changed(df: DataFrame) -> Column:
    """Whether an updated row's values differ from before, by its ``_changed`` flags."""
    changed = F.lit(False)
    for col in df.columns:
        if col.startswith("_") and col.endswith("_changed"):
            changed = changed | F.col(col)
    return changed


def repriced_order_lines(lines: DataFrame, repriced: DataFrame, n_targets: int | None = None) -> DataFrame:
    """order_lines with the targets' ten columns replaced; flags ``_target``, ``_new_has_tax``."""
    changes = repriced.select(
        *LK,
        *[F.col(c).alias(f"_new_{c}") for c in REPRICED_LINE_COLUMNS],
        F.col("has_order_tax").alias("_new_has_tax"),
    )
    out = apply_updates(
        lines,
        changes,
        LK,
        {c: F.col(f"_new_{c}") for c in REPRICED_LINE_COLUMNS},
        flag="_target",
        changes_rows=n_targets,
        carry=("_new_has_tax",),
    )
    return out


def order_totals(
    lines: DataFrame,
    repriced: DataFrame,
    affected: DataFrame,
    n_orders: int | None = None,
    scope: Scope | None = None,
) -> DataFrame:
    """New net totals of each affected order, over all of its lines.

    Computed as the stored sum over the order's lines plus the targets'
    changes, both partially aggregated before the shuffle on the order key,
    so that neither a hot order nor the full line table is ever shuffled.
    ``n_orders`` (an upper bound on the affected orders, if known) spares
    the size check.

    When the affected orders can be broadcast, lines are filtered to them
    before aggregating. When they cannot, every order in the scope's divisions
    and order types is summed first and the per-order sums are joined, so the
    shuffle carries one partial sum per order and partition instead of every line.
    """
    sums = [
        F.sum(z(F.col("net_subtotal_excl_tax"))).alias("_stored_excl"),
        F.sum(z(F.col("net_subtotal_incl_tax"))).alias("_stored_incl"),
    ]
    if fits_broadcast(affected, n_orders):
        stored = lines.join(F.broadcast(affected), list(OK), "left_semi").groupBy(*OK).agg(*sums)
    else:
        in_scope = lines if scope is None else lines.filter(listed_codes(scope))
        stored = in_scope.groupBy(*OK).agg(*sums)
    delta = repriced.groupBy(*OK).agg(
        F.sum(z(F.col("net_subtotal_excl_tax")) - z(F.col("old_net_subtotal_excl_tax"))).alias("_d_excl"),
        F.sum(z(F.col("net_subtotal_incl_tax")) - z(F.col("old_net_subtotal_incl_tax"))).alias("_d_incl"),
    )
    joined = affected.join(stored, list(OK), "left").join(delta, list(OK), "left")
    return joined.select(
        *OK,
        (z(F.col("_stored_excl")) + z(F.col("_d_excl"))).cast(MONEY).alias("new_total_excl"),
        (z(F.col("_stored_incl")) + z(F.col("_d_incl"))).cast(MONEY).alias("new_total_incl"),
    )


def repriced_order_headers(headers: DataFrame, totals: DataFrame, n_orders: int | None = None) -> DataFrame:
    """Headers of affected orders get the new totals; flag ``_affected``."""
    return apply_updates(
        headers,
        totals,
        OK,
        {"total_excl_tax": F.col("new_total_excl"), "total_incl_tax": F.col("new_total_incl")},
        flag="_affected",
        changes_rows=n_orders,
    )


def repriced_line_discounts(
    line_discounts: DataFrame, repriced: DataFrame, n_targets: int | None = None
) -> DataFrame:
    """Every discount row of a target line carries the line's whole new discount."""
    changes = repriced.select(
        *LK,
        F.col("line_discount_excl_tax").alias("_new_disc_excl"),
        F.col("line_discount_incl_tax").alias("_new_disc_incl"),
    )
    return apply_updates(
        line_discounts,
        changes,
        LK,
        {
            "discount_amount_excl_tax": F.col("_new_disc_excl"),
            "discount_amount_incl_tax": F.col("_new_disc_incl"),
        },
        flag="_target",
        changes_rows=n_targets,
    )


def positive_header_discount_rates(
    header_discounts: DataFrame, affected: DataFrame, n_orders: int | None = None
) -> DataFrame:
    """Per affected order: sum of its positive header discount rates (repeats count)."""
    positive = header_discounts.filter(F.col("discount_pct") > 0)
    if fits_broadcast(affected, n_orders):
        positive = positive.join(F.broadcast(affected), list(OK), "left_semi")
    return positive.groupBy(*OK).agg(F.sum("discount_pct").cast(SUMMED_RATE_TYPE).alias("_hd_rate"))


def repriced_header_discounts(
    header_discounts: DataFrame, totals: DataFrame, n_orders: int | None = None
) -> DataFrame:
    """Positive discount rows of affected orders: whole discount on the new totals."""
    rates = positive_header_discount_rates(header_discounts, totals.select(*OK), n_orders)
    changes = totals.join(rates, list(OK), "left")
    s = pct(z(F.col("_hd_rate")))
    return apply_updates(
        header_discounts,
        changes,
        OK,
        {
            "discount_amount_excl_tax": r2(F.col("new_total_excl") * s),
            "discount_amount_incl_tax": r2(F.col("new_total_incl") * s),
        },
        flag="_affected_positive",
        condition=F.col("discount_pct") > 0,
        changes_rows=n_orders,
    )


def repriced_line_taxes(
    line_taxes: DataFrame,
    repriced: DataFrame,
    affected: DataFrame,
    n_targets: int | None = None,
    n_orders: int | None = None,
) -> DataFrame:
    """New tax base on target lines' rows; recomputed tax on every affected order's row."""
    bases = repriced.select(*LK, F.col("net_subtotal_excl_tax").alias("_new_base"))
    step14 = apply_updates(
        line_taxes,
        bases,
        LK,
        {"taxable_amount": F.col("_new_base")},
        flag="_target",
        changes_rows=n_targets,
    )
    return apply_updates(
        step14,
        affected,
        OK,
        {"tax_amount": r2(z(F.col("taxable_amount")) * pct(z(F.col("tax_rate"))))},
        flag="_affected",
        changes_rows=n_orders,
    )


def repriced_order_taxes(order_taxes: DataFrame, totals: DataFrame, n_orders: int | None = None) -> DataFrame:
    """Tax rows of affected orders: base = new order total, tax recomputed."""
    return apply_updates(
        order_taxes,
        totals,
        OK,
        {
            "taxable_amount": F.col("new_total_excl"),
            "tax_amount": r2(z(F.col("new_total_excl").cast(MONEY)) * pct(z(F.col("tax_rate")))),
        },
        flag="_affected",
        changes_rows=n_orders,
    )
