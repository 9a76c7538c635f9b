"""Near-duplicates of documents and vectors, and components, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from repricer.llm import near_texts as search
from repricer.llm.components import connected_components
from repricer.llm.near_texts import near_copies
from repricer.llm.near_vectors import near_vectors
from tests.llm.rows import ODD_TEXTS, documents, with_odd_ids


def components(nodes, linked):
    """Smallest node reachable from each node."""
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_texts():
    """Random texts, a passage that many share, and copies with a few words changed."""
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    passage = " ".join(word() for _ in range(40))
    texts = [" ".join(word() for _ in range(random.randint(1, 60))) for _ in range(60)]
    texts += [f"{passage} {' '.join(word() for _ in range(random.randint(0, 30)))}" for _ in range(80)]
    base = [word() for _ in range(120)]
    for _ in range(120):
        copy = base.copy()
        for _ in range(random.randint(0, 8)):
            copy[random.randrange(len(copy))] = word()
        texts.append(" ".join(copy[: random.choice((120, 120, 100))]))
    return texts + texts[:20] + [t.upper() for t in texts[20:30]]


def test_documents_match_brute_force(spark):
    docs = with_odd_ids(documents(spark, ODD_TEXTS + near_texts()))
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect() if r["doc_id"] is not None}
    ids = sorted(i for i in sets if sets[i])
    linked = [
        (a, b) for a in ids for b in ids
        if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = components(sets, linked)
    rows = near_copies(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r["doc_id"] is not None:
            assert tuple(r)[1:] == (len(sets[r["doc_id"]]), want[r["doc_id"]], want[r["doc_id"]] == r["doc_id"])


def of_passages(n, passages, each, own):
    """``n`` random texts, each of some common passages and ``own`` words at the end."""
    rng = random.Random(3)
    words = lambda count: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(count))
    common = [words(20) for _ in range(passages)]
    return [" ".join([*(common[p] for p in sorted(rng.sample(range(passages), each))), words(own)]) for _ in range(n)]


def assert_components(spark, texts):
    sets = [shingles(t) for t in texts]
    linked = [
        (a, b) for b in range(len(texts)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    assert linked
    found = {r["doc_id"]: r["component_id"] for r in near_copies(documents(spark, texts)).collect()}
    assert found == components(range(len(texts)), linked)


def test_copies_made_of_common_passages(spark):
    assert_components(spark, of_passages(300, 8, 4, own=4))


def test_all_members_of_a_long_list_are_compared(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 2000)
    held = [{"value": 7, "n": 60}, {"value": 8, "n": 60}]
    nodes = spark.createDataFrame(
        [(i, 5, i, held) for i in range(60)], "node long, size int, component long, held array<struct<value long, n int>>"
    )
    blocks = {}
    for r in search.in_blocks(search.mixed_lists(nodes)).collect():
        blocks.setdefault((r["key"], r["i"], r["j"]), set()).add(r["node"])
    assert max(map(len, blocks.values())) < 60
    met = {(a, b) for block in blocks.values() for a in block for b in block if a < b}
    assert len(met) == 60 * 59 // 2


def test_links_that_join_a_block():
    rng = np.random.default_rng(6)
    bases = [rng.integers(0, 10**6, 60) for _ in range(6)]
    sets = [np.unique(np.append(rng.permutation(bases[i % 6])[: rng.integers(48, 60)], i)) for i in range(150)]
    near = [
        (a, b) for b in range(150) for a in range(b)
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))
    ]
    block = pa.table({"node": range(150), "component": range(150), "shingles": [s.astype("i8").tobytes() for s in sets]})
    links = list(zip(*search.joining_links(block, 75).to_pydict().values(), strict=True))
    want = components(range(150), near)
    assert set(links) <= set(near) and components(range(150), links) == want
    assert len(links) == 150 - len(set(want.values()))


def test_no_documents(spark):
    assert near_copies(documents(spark, [])).collect() == []
    assert [r["component_id"] for r in near_copies(documents(spark, [None, "", "a b"])).orderBy("doc_id").collect()] == [0, 1, 2]


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = [c + rng.normal(size=16) * rng.choice([0.1, 0.3, 0.45]) for c in centres for _ in range(rng.integers(1, 25))]
    vectors += [vectors[0], vectors[1] * 7] + [rng.normal(size=16) for _ in range(60)]
    values = [v.tolist() for v in vectors]
    odd = [None, [0.0] * 16, [], [1.0, 2.0], [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] + [0.0] * 15]
    rows = [(i, v, i % 3, "x") for i, v in enumerate(values + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    assert len(found) == len(rows)
    n = [found[i]["n_links"] for i in range(len(vectors))]
    assert (n <= near.sum(1)).all() and sum(n) >= 0.97 * near.sum()
    want = components(range(len(rows)), zip(*np.nonzero(near), strict=True))
    assert sum(found[i]["component_id"] == want[i] for i in want) >= 0.97 * len(rows)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(len(vectors), len(rows)))
    assert near_vectors(table.limit(0)).collect() == []


def test_links_of_a_dense_group(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=64)
    dense = [centre + 0.25 * rng.normal(size=64) for _ in range(2000)]
    units = np.array(dense + [rng.normal(size=64) for _ in range(4000)])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(units)], "vec_id long, embedding array<double>")
    links = sum(r["n_links"] for r in near_vectors(table).collect())
    assert links >= 0.9 * ((units @ units.T >= 0.9).sum() - len(units))


def test_components(spark):
    random.seed(4)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    want = components({n for link in links for n in link}, links)
    assert {n: found.get(n, n) for n in want} == want
