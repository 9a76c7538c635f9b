"""The operators applied to whole tables of a folder; each returns one row per input row or more."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from repricer.llm.exact_copies import exact_copies
from repricer.llm.near_texts import near_copies
from repricer.llm.near_vectors import near_vectors
from repricer.llm.packing import pack_documents
from repricer.llm.page_text import extract_main_text, train_pages
from repricer.llm.personal_data import find_personal_data
from repricer.llm.phrases import collocations
from repricer.llm.piece_transducer import encode_pieces
from repricer.llm.secret_scan import scan_secrets
from repricer.llm.severity import grade_toxicity, train_severity
from repricer.llm.token_files import token_index, write_tokens
from repricer.llm.tokenizers import tokenizer_file
from repricer.sources.workspace import work_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document, by a model trained on the labelled ones."""
    docs = table(spark, folder, "documents")
    return grade_toxicity(docs, train_severity(docs, table(spark, folder, "labels")))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(table(spark, folder, "documents"))


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every text."""
    return exact_copies(table(spark, folder, "documents"))


def stored_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to files and reads their index back."""
    path = work_folder(spark, "token-files")
    write_tokens(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_index(spark, path)


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates of every document."""
    return near_copies(table(spark, folder, "documents"))


def near_vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The links and component of every embedding."""
    return near_vectors(table(spark, folder, "embeddings"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    return extract_main_text(pages, train_pages(pages))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding gives its text back."""
    return encode_pieces(table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best."""
    return collocations(table(spark, folder, "documents"))
