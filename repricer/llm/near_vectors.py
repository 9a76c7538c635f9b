"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order.
No two pivots are similar, so a dense group has few of its own and shares them.
Inverted lists from each pivot to its vectors bring together candidates;
those that share enough pivots are verified by their exact cosine. A list is
worked on in blocks of bounded size, so one that holds a third of the table
spreads over many tasks, and only link counts and labels leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repricer.llm.components import connected_components
from repricer.llm.staging import staged

PIVOTS = 4096  # at most; 4 * sqrt(vectors) below that
NEAREST = 10  # pivots that describe a vector; with 6, links are lost once there are thousands of pivots
LEAST_SHARED = 2
BLOCK = 2000
SIMILAR = 0.9


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows at length 1, in double precision; scaled first so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), "f8").reshape(len(column), -1)


def apart(points: np.ndarray, similar: float) -> np.ndarray:
    """The points without those that are similar to an earlier one that stays."""
    near = points @ points.T >= similar
    stays = np.ones(len(points), bool)
    for k in range(len(points)):
        if stays[k]:
            stays[k + 1 :] &= ~near[k, k + 1 :]
    return points[stays]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots, the nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]


def links_in_block(rows: pd.DataFrame, least_shared: int, similar: float) -> pd.DataFrame:
    """Links between a block's two sides: how many each vector has, and a label that joins linked ones.

    A pair that meets in several lists counts only in the one of its smallest
    shared pivot.
    """
    vectors, codes = np.stack(rows["vector"]), np.stack(rows["pivots"])
    pivot, i, j = (int(rows[c].iloc[0]) for c in ("pivot", "i", "j"))
    numbers, places = np.unique(codes, return_inverse=True)
    has = np.zeros((len(rows), len(numbers)), "f4")
    has[np.arange(len(rows))[:, None], places.reshape(codes.shape)] = 1
    earlier = has[:, numbers < pivot]
    linked = (vectors @ vectors.T >= similar) & (has @ has.T >= least_shared) & (earlier @ earlier.T == 0)
    side = rows["side"].to_numpy()
    if i != j:
        linked &= side[:, None] != side
    np.fill_diagonal(linked, False)
    nodes = rows["node"].to_numpy()
    label = nodes.copy()
    while True:
        reached = np.minimum(label, np.where(linked, label, np.iinfo("i8").max).min(axis=1))
        if (reached == label).all():
            break
        label = reached
    counts = linked @ rows["copies"].to_numpy()
    some = counts > 0
    return pd.DataFrame({"node": nodes[some], "links": counts[some], "label": label[some]})


def near_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    similar: float = SIMILAR,
    pivots: int = PIVOTS,
) -> DataFrame:
    """One row per vector with its links (cosine >= ``similar``) and component.

    Returns ``id_col``, ``n_links``, ``component_id`` (smallest id reachable)
    and ``kept``. Vectors that are null, zero, of another length than most, or
    hold null or non-finite components are linked with nothing. Equal vectors
    are one node of the index and count each other as links. Rows without an
    id take part; repeated ids are each reported.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0)
    rows = staged(
        table.select(F.col(id_col).cast("long").alias("id"), F.when(usable, vector).alias("vector")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "near-vectors",
    )
    sizes = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count()
    common = sizes.orderBy(F.desc("count"), "n").first()
    rows = rows.withColumn("vector", F.when(F.size("vector") == (common["n"] if common else 0), F.col("vector")))
    nodes = staged(
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.min("row").alias("node"), F.min("id").alias("least_id"), F.count(F.lit(1)).alias("copies")),
        "near-vectors",
    )
    wanted = min(pivots, int(4 * nodes.count() ** 0.5) + 1)
    chosen = nodes.orderBy(F.xxhash64("node")).limit(wanted).select("vector").collect()
    if not chosen:
        return table.select(
            F.col(id_col), F.lit(0).cast("long").alias("n_links"), F.col(id_col).cast("long").alias("component_id"), F.lit(True).alias("kept")
        )
    reference = apart(unit(np.array([r["vector"] for r in chosen])), similar)
    points = table.sparkSession.sparkContext.broadcast(reference)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                vectors = unit(matrix(part.column("vector")))
                codes = nearest_pivots(vectors, points.value, NEAREST)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("copies"), pa.array(list(vectors)), pa.array(list(codes.astype("i4")))],
                    names=["node", "copies", "vector", "pivots"],
                )

    index = staged(
        nodes.select("node", "copies", "vector").mapInArrow(
            described, "node long, copies long, vector array<double>, pivots array<int>"
        ),
        "near-vectors",
    )
    posted = index.select("*", F.explode("pivots").alias("pivot"))
    blocks = index.select(F.explode("pivots").alias("pivot")).groupBy("pivot").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")
    )  # at most one row per pivot
    side = F.pmod(F.xxhash64("node", "pivot"), F.col("blocks")).cast("int")
    met = (
        posted.join(F.broadcast(blocks), "pivot")
        .withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("side", "other"))
        .withColumn("j", F.greatest("side", "other"))
        .select("node", "copies", "vector", "pivots", "pivot", "i", "j", "side")
    )
    least = min(LEAST_SHARED, len(reference))
    links = staged(
        met.groupBy("pivot", "i", "j").applyInPandas(
            lambda block: links_in_block(block, least, similar), "node long, links long, label long"
        ),
        "near-vectors",
    )
    component = connected_components(links.select(F.col("node").alias("a"), F.col("label").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        nodes.join(counts, "node", "left")
        .join(component, "node", "left")
        .select("vector", "least_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("top"))
    )
    tops = named.groupBy("top").agg(F.min("least_id").alias("component_id"))
    named = staged(named.join(tops, "top").select("vector", "n_links", "component_id"), "near-vectors")
    own = F.when(F.col("vector").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.join(named, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"),
        F.col("id").eqNullSafe(own).alias("kept"),
    )
