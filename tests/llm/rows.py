"""Small document tables for the tests, with nulls, repeats and clashing columns."""

from __future__ import annotations

# Made-up texts: odd white space, other scripts, unusual lengths.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "one",
    "one\ttwo  three",
    "one two three",
    "Größe café İstanbul 中文字 😀 é",
    "x" * 3000,
    "a b " * 4000,
    "\x00\x1c control \x85 bytes",
    "<|endoftext|> <s> </s>",
    "it's 10.50% we'll we'LL 12345678901234567890",
    " " * 3000 + "end",
]


def documents(spark, texts, first: int = 0):
    """Documents with extra columns whose names the operators also use inside."""
    rows = [(first + i, t, "x", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, digest int, kept boolean")


def with_odd_ids(docs):
    """The same rows with one repeated row and one without an id."""
    again = docs.where("doc_id = 4")
    return docs.unionByName(again).unionByName(again.selectExpr("cast(null as long) doc_id", *docs.columns[1:]))
