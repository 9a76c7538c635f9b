"""Each stage of the corpus pipeline on made-up documents, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from repricer.llm.staging import staged
from tests.llm.rows import ODD_TEXTS, documents, with_odd_ids
from tests.llm.test_severity import made_up_texts


def test_stages(spark, tmp_path):
    texts, toxic = made_up_texts(4)
    words = [f"w{i * i % 997}" for i in range(100)]
    mail = "Write to ann@example.org about the garden"  # an invented address
    added = [texts[1].replace(" ", "\t"), " ".join(words), " ".join([*words[:-1], "changed"]), mail]
    copy, first, near, private = range(len(texts), len(texts) + 4)
    docs = with_odd_ids(documents(spark, texts + added + ODD_TEXTS)).withColumn("n_chars", F.length("text"))
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    stages, ids, columns = dict(STAGES), {}, docs.columns
    before = {r["doc_id"] for r in docs.collect()}
    for name, stage in stages.items():
        docs = staged(stage(spark, docs, str(tmp_path)), "test")
        ids[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == columns, name
        if name == "personal data":
            rows = {r["doc_id"]: r for r in docs.collect()}
            assert "@" not in rows[private]["text"] and "garden" in rows[private]["text"]
            assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows.values())

    gone = before - ids["toxicity"]
    assert len(gone & {i for i, t in enumerate(toxic) if t}) >= 0.97 * sum(toxic)
    assert len(gone - {i for i, t in enumerate(toxic) if t}) <= 0.01 * len(toxic)
    assert copy not in ids["exact copies"] and {1, first, near, private} <= ids["exact copies"]
    assert ids["exact copies"] - ids["near copies"] == {near}
    assert ids["packing"] == ids["personal data"] == ids["near copies"]


def test_stages_without_documents(spark, tmp_path):
    docs = documents(spark, []).withColumn("n_chars", F.length("text"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, str(tmp_path)), "test")
        assert docs.isEmpty()
