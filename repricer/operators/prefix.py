"""Running sums within groups that stay parallel when one group is huge.

A window partitioned by the group key sends each group to one task, so a
group holding a third of all rows would run on one core. Instead the rows
are range-partitioned on (group, order): a large group spans several
partitions, and the rows of any partition come before those of the next.
Each task sums within its own slice of a group; a small table of per-slice
totals (at most one row per partition and group) then supplies the total of
the earlier slices of the same group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repricer.sources.workspace import reuse


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """``df`` with ``out`` = sum of ``value`` over earlier rows of the same group.

    Rows are ordered by ``order`` within each group of ``keys``; rows equal
    in ``order`` are taken in an arbitrary but consistent order. With
    ``inclusive`` the row's own value is included.
    """
    ranged = df.withColumn("_v", F.coalesce(value, F.lit(0))).repartitionByRange(*keys, *order)
    # Materialised so that both uses below see the same slice of every row.
    ranged = reuse(ranged.withColumn("_slice", F.spark_partition_id()))
    upper = Window.currentRow if inclusive else -1
    within = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, upper)
    )
    local = ranged.withColumn("_local", F.coalesce(F.sum("_v").over(within), F.lit(0)))
    slices = ranged.groupBy("_slice", *keys).agg(F.sum("_v").alias("_slice_total"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_slice", *keys, F.coalesce(F.sum("_slice_total").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = local.join(offsets, ["_slice", *keys])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop(
        "_v", "_slice", "_local", "_offset"
    )
