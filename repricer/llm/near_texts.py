"""Near-duplicate documents by bottom-k sketches of one hash function.

Each document keeps the ``SKETCH`` smallest hashes of its distinct five-word
shingles. Inverted lists of these values give pairs to look at, the sketch of
each pair's union estimates its similarity, and the exact similarity of the
full sets decides. Documents with the same shingle set are one node, so exact
copies make no pairs.

First each member of a list meets only the list's hubs, which joins most
groups at the cost of a few pairs a member. Then only lists that still hold
several components matter, and of each document only those of its rarest
values, as many as similar documents need to meet in one of them. In a short
list every pair is looked at. The members of a long one are compared with each
other by their full sets, in blocks of bounded size, and only links that join
two components leave a block. So no pair of a list is left out, whatever the
list's length; the time of a list that stays mixed grows with its square.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repricer.llm.components import connected_components
from repricer.llm.shingles import shingle_sets
from repricer.llm.staging import staged

SKETCH = 32
# Similar pairs share about 24 of their union's 32 smallest hashes; fewer than
# 12 happens less than once in a million pairs.
LEAST_SHARED = 12
SHORT_LIST = 16
PERCENT = 75
# Shingles that one task compares at once; a document counts as 100 at least.
BLOCK = 250_000


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.empty(0, "i8")])))


def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest and sketch of each document's shingles."""
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for found in shingle_sets(batch.column(1)):
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            sketches.append(found[:SKETCH].copy())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(sketches)],
            names=["id", "n_shingles", "digest", "sketch"],
        )


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and whole shingle set of each document."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            found = list(shingle_sets(batch.column(0).slice(at, 500)))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())],
                names=["digest", "shingles"],
            )


def with_held_values(nodes: DataFrame) -> DataFrame:
    """``nodes`` that can have a near copy, with the sketch values that others hold too.

    ``held`` has each such value and the number of nodes ``n`` that hold it.
    ``central`` is highest for nodes whose values are the most common,
    ``copied`` for those with the most exact copies.
    """
    posted = nodes.select("node", F.explode("sketch").alias("value"))
    lists = posted.groupBy("value").agg(F.count(F.lit(1)).cast("int").alias("n")).where("n > 1")
    held = (
        posted.join(lists, "value")
        .groupBy("node")
        .agg(F.collect_list(F.struct("value", "n")).alias("held"), F.sum(F.log2("n")).alias("weight"))
    )
    tie = F.xxhash64("node") / 2.0**80
    return (
        nodes.join(held, "node")
        .where(F.size("held") * SKETCH >= LEAST_SHARED * F.size("sketch"))
        .select("node", F.col("size").cast("int").alias("size"), "held",
                (F.col("weight") / F.size("sketch") + tie).alias("central"), (F.log2("copies") + tie).alias("copied"))
    )


def pairs_with_hubs(members: DataFrame, hubs: tuple[str, ...], percent: int) -> DataFrame:
    """Pairs (a < b) of each member of a list (``key``) with the list's hubs of about its size.

    Linked documents differ in size by a quarter at most, so each band of sizes
    has its own hubs and meets those of the bands beside it. A hub is the member
    for which one of the columns ``hubs`` is highest.
    """
    banded = members.withColumn("band", F.floor(F.log("size") / math.log(100 / percent)))
    chosen = banded.groupBy("key", "band").agg(
        F.array_distinct(F.array(*(F.max_by(F.struct("node", "size", "component"), h) for h in hubs))).alias("hubs")
    )
    near = chosen.select("key", F.explode(F.array(*(F.col("band") + k for k in (-1, 0, 1)))).alias("band"), F.explode("hubs").alias("hub"))
    return between_components(banded.join(near, ["key", "band"]), F.struct("node", "size", "component"), F.col("hub"), percent)


def between_components(met: DataFrame, x: Column, y: Column, percent: int) -> DataFrame:
    """Pairs (a < b) of nodes that are not linked yet and whose sizes allow it."""
    apart = x["component"] != y["component"]
    sizes = 100 * F.least(x["size"], y["size"]) >= percent * F.greatest(x["size"], y["size"])
    return met.where(apart & sizes).select(F.least(x["node"], y["node"]).alias("a"), F.greatest(x["node"], y["node"]).alias("b"))


def mixed_lists(nodes: DataFrame) -> DataFrame:
    """The members of lists (``key``) that hold several components, with the list's length ``n`` and ``weight``.

    Similar sketches share ``LEAST_SHARED`` of ``SKETCH`` values. When each node leaves
    out fewer than that, its most common ones, similar nodes still meet in a list.
    """
    by_rarity = F.array_sort(F.transform("held", lambda h: F.struct(h["n"].alias("n"), h["value"].alias("value"))))
    shared = F.ceil(F.least(F.col("size"), F.lit(SKETCH)) * LEAST_SHARED / SKETCH).cast("int")
    rarest = F.slice(by_rarity, F.lit(1), F.size("held") - shared + 1)
    members = nodes.select("node", "size", "component", F.explode(rarest["value"]).alias("key"))
    lists = members.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.greatest("size", F.lit(100))).alias("weight"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    return members.join(lists.where("mixed").drop("mixed"), "key")


def pairs_of_short_lists(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) of different components in lists of up to ``SHORT_LIST`` members."""
    short = members.where(F.col("n") <= SHORT_LIST)
    side = lambda name: short.select("key", F.struct("node", "size", "component").alias(name))
    both = side("x").join(side("y"), "key").where("x.node < y.node")
    return between_components(both, F.col("x"), F.col("y"), percent).distinct()


def in_blocks(members: DataFrame) -> DataFrame:
    """Members of long lists, dealt so that any two of a list are in one block (``key``, ``i``, ``j``).

    A list too heavy for one block is cut into halves of blocks, and each half meets every other.
    """
    halves = F.when(F.col("weight") <= BLOCK, 1).otherwise(F.ceil(F.col("weight") * 2 / BLOCK))
    dealt = members.where(F.col("n") > SHORT_LIST).select(
        "node", "component", "key", halves.alias("halves"), F.pmod(F.xxhash64("node", "key"), halves).alias("own")
    )
    others = F.filter(F.sequence(F.lit(0), F.col("halves") - 1), lambda k: (k != F.col("own")) | (F.col("halves") == 1))
    return dealt.withColumn("other", F.explode(others)).select(
        "node", "component", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share (at [x, y] for x < y)."""
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    _, place, holders = np.unique(values, return_inverse=True, return_counts=True)
    counts = np.zeros((len(sets), len(sets)), "f4")
    # Values of many sets are counted by a matrix product, those of few pair by pair.
    often = holders > 16
    column = np.cumsum(often) - 1
    at, by = column[place[often[place]]], owners[often[place]]
    for first in range(0, int(often.sum()), 1024):
        here = slice(*np.searchsorted(at, [first, first + 1024]))
        holds = np.zeros((len(sets), 1024), "f4")
        holds[by[here], at[here] - first] = 1
        counts += holds @ holds.T
    values, owners = values[~often[place]], owners[~often[place]]
    for gap in range(1, 16):
        same = np.flatnonzero(values[gap:] == values[:-gap])
        np.add.at(counts, (owners[same], owners[same + gap]), 1)
    return counts


def joining_links(block: pa.Table, percent: int) -> pa.Table:
    """Links between members of a block that are similar by their full sets, just enough to join their components."""
    nodes, component = block["node"].to_numpy(), block["component"].to_numpy().copy()
    sets = [np.frombuffer(s.as_buffer(), "i8") for s in block["shingles"]]
    sizes, counts = np.array([len(s) for s in sets]), common_counts(sets)
    links = []
    for x in range(len(sets) - 1):
        both = counts[x, x + 1 :].astype("i8")
        near = x + 1 + np.flatnonzero(100 * both >= percent * (sizes[x] + sizes[x + 1 :] - both))
        for y in near[np.unique(component[near], return_index=True)[1]]:
            if component[x] != component[y]:
                links.append((nodes[x], nodes[y]))
                component[component == component[y]] = component[x]
    a, b = np.array(links, "i8").reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def alike_by_sketch(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs whose union sketch allows that they are similar."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("sketch").alias(f"{name}_sketch"))
    both = F.array_intersect("a_sketch", "b_sketch")
    lowest = F.slice(F.sort_array(F.array_union("a_sketch", "b_sketch")), 1, SKETCH)
    shared = F.size(F.array_intersect(both, lowest))
    # Unions smaller than a sketch are known in full: the share must be as large.
    enough = shared * SKETCH >= LEAST_SHARED * F.size(lowest)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(enough).select("a", "b")


def compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs that are similar by their full sets."""
    for batch in (whole.slice(at, 250) for whole in batches for at in range(0, whole.num_rows, 250)):
        linked = []
        for left, right in zip(batch.column("a_shingles"), batch.column("b_shingles"), strict=True):
            x, y = np.frombuffer(left.as_buffer(), "i8"), np.frombuffer(right.as_buffer(), "i8")
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """``nodes`` with the ``component`` of each, its own number if it has none."""
    component = F.coalesce("component", "node").alias("component")
    return nodes.join(components, "node", "left").select(*nodes.columns, component)


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT
) -> DataFrame:
    """One row per document with the component of near-duplicates it belongs to.

    Documents are linked when 100 * shared shingles >= ``percent`` * all
    shingles of both. Returns ``id_col``, ``n_shingles`` (distinct),
    ``component_id`` (smallest id reachable) and ``kept`` (it is that
    document). Null and empty texts are linked with nothing. Rows without an
    id take part, but another row's id names their component where there is
    one. Rows that repeat an id are each reported.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = staged(
        texts.mapInArrow(profiles, "id long, n_shingles long, digest binary, sketch array<long>").withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "near-texts",
    )
    nodes = staged(
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.min("id").alias("least_id"), F.first("sketch").alias("sketch"),
             F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("size")),
        "near-texts",
    )
    held = staged(with_held_values(nodes), "near-texts")
    members = held.select("node", "size", "central", "copied", F.col("node").alias("component"), F.explode("held.value").alias("key"))
    first = staged(alike_by_sketch(pairs_with_hubs(members, ("central", "copied"), percent).distinct(), nodes), "near-texts")
    joined = connected_components(verified(first, nodes, texts, percent))
    labelled = staged(with_components(held, joined), "near-texts")
    mixed = staged(mixed_lists(labelled), "near-texts")
    rest = pairs_of_short_lists(mixed, percent).join(first, ["a", "b"], "left_anti")
    rest = staged(alike_by_sketch(rest, nodes), "near-texts")
    blocks = in_blocks(mixed)
    sets = full_sets_of(blocks.select("node").distinct(), nodes, texts)
    joining = blocks.join(sets, "node").groupBy("key", "i", "j").applyInArrow(
        lambda block: joining_links(block, percent), "a long, b long"
    )
    links = verified(rest, nodes, texts, percent).unionByName(joining).unionByName(joined.toDF("a", "b"))
    labelled = staged(with_components(nodes, connected_components(links)), "near-texts")
    tops = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = labelled.join(tops, "component").select("digest", "component_id")
    own = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return rows.join(staged(named, "near-texts"), "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept")
    )


def full_sets_of(some: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and its whole shingle set, made again for just the documents of ``some`` nodes."""
    wanted = staged(nodes.join(some, "node", "left_semi").select("node", "digest", "least_id"), "near-texts")
    ids = wanted.select(F.col("least_id").alias("wanted_id")).distinct()
    again = texts.join(ids, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
    return staged(
        again.mapInArrow(full_sets, "digest binary, shingles binary")
        .join(wanted, "digest")
        .dropDuplicates(["node"])
        .select("node", "shingles"),
        "near-texts",
    )


def verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar by their full shingle sets."""
    sets = full_sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, texts)
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .mapInArrow(lambda part: compared(part, percent), "a long, b long")
    )
