"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept; ``run`` writes
every stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repricer.llm.exact_copies import exact_copies
from repricer.llm.near_texts import near_copies
from repricer.llm.packing import pack_documents
from repricer.llm.personal_data import without_personal_data
from repricer.llm.severity import grade_toxicity, train_severity
from repricer.llm.staging import staged
from repricer.llm.tokenizers import tokenizer_file


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; documents without an id stay."""
    gone = staged(dropped.select(F.col("doc_id").alias("gone")).where("gone is not null").distinct(), "dropped")
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, trained on the labelled ones, doesn't call toxic."""
    model = train_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, grade_toxicity(docs, model).where("toxic"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return without(docs, exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without(docs, near_copies(docs).where("not kept"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced and lengths brought up to date."""
    cleaned = without_personal_data(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
