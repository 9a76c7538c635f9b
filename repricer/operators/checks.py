"""Key checks the repricing job relies on before it writes anything.

Headers must be unique on the order key, lines on the line key and products
on product_id; otherwise the keyed updates would fan out. Each check reads
only the key columns and shuffles two hashes of them per row; only rows whose
key hashes are shared are grouped on the keys themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repricer.model import LK, OK, Tables
from repricer.operators.repeats import key_repeat_stats

UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("order_headers", OK),
    ("order_lines", LK),
    ("products", ("product_id",)),
)


class KeyRepeatError(ValueError):
    """A table the job updates by key holds a key value more than once."""


def key_repeats(df: DataFrame, keys: tuple[str, ...], table_name: str) -> DataFrame:
    """One row: distinct key values held by more than one row, and those rows."""
    return key_repeat_stats(df, list(keys)).select(
        F.lit(table_name).alias("table_name"), "key_values_repeated", "rows_in_repeats"
    )


def validate_order_keys(t: Tables) -> DataFrame:
    """Repeats per keyed table: headers on OK, lines on LK, products on product_id."""
    parts = [key_repeats(t.get(name), keys, name) for name, keys in UNIQUE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensure_unique_keys(t: Tables) -> None:
    """Raise ``KeyRepeatError`` if any keyed table repeats a key value."""
    bad = [r for r in validate_order_keys(t).collect() if r["key_values_repeated"] > 0]
    if bad:
        detail = ", ".join(
            f"{r['table_name']}: {r['key_values_repeated']} key values in {r['rows_in_repeats']} rows"
            for r in bad
        )
        raise KeyRepeatError(f"repeated keys, nothing written ({detail})")
