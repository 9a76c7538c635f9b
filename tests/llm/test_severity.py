"""Severity model: held-out accuracy on made-up insults, ordered grades, odd rows."""

from __future__ import annotations

import random

from repricer.llm.severity import fit_severity, grade_toxicity, text_features, train_severity
from tests.llm.rows import ODD_TEXTS, documents, with_odd_ids


def made_up_texts(seed: int, n: int = 400):
    """Random words; toxic texts also hold invented insults with random endings."""
    random.seed(seed)
    word = lambda: "".join(random.choices("abcdefghij", k=random.randint(2, 6)))
    texts, toxic = [], []
    for i in range(n):
        words = [word() for _ in range(random.randint(10, 80))]
        if i % 4 == 0:
            words += [random.choice(("zorgo", "quabb")) + word() for _ in range(random.randint(1, 8))]
        random.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(i % 4 == 0)
    return texts, toxic


def test_held_out_accuracy_and_order():
    texts, toxic = made_up_texts(1)
    model = fit_severity([text_features(t) for t in texts], toxic)
    texts, toxic = made_up_texts(2)
    above = [model.above(t) for t in texts]
    right = sum((p[0] >= 0.5) == t for p, t in zip(above, toxic, strict=True))
    assert right >= 0.97 * len(texts)
    assert model.thresholds.tolist() == sorted(model.thresholds)
    assert model.above("zorgoab").sum() < model.above("zorgoab quabbcd zorgoef quabbgh zorgoij").sum()


def test_documents_and_labels(spark):
    texts, toxic = made_up_texts(3)
    docs = with_odd_ids(documents(spark, texts + ODD_TEXTS))
    labels = spark.createDataFrame(
        [*((i, 1, int(t)) for i, t in enumerate(toxic)), (None, 1, 1), (7, None, None), (10**6, 1, 1), (len(texts), 0, 0)],
        "doc_id long, quality int, toxic int",
    )
    rows = grade_toxicity(docs, train_severity(docs, labels)).collect()
    assert len(rows) == docs.count()
    found = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    assert sum(found[i]["toxic"] == t for i, t in enumerate(toxic)) >= 0.97 * len(toxic)
    assert all((r["grade"] > 0) == r["toxic"] and 0 <= r["severity"] <= 3 for r in rows)
    assert not any(found[len(texts) + i]["toxic"] for i in range(len(ODD_TEXTS)))


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ["one", None])
    model = train_severity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["toxic"] for r in grade_toxicity(docs, model).collect()] == [False, False]
    assert grade_toxicity(documents(spark, []), model).collect() == []
