"""Finding and removing personal data, with terms that give people away.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Names near them can reveal the same person even when the number is
gone: over the whole corpus, the operator measures how many bits a name says
about a protected value (pointwise mutual information of their documents)
and treats names beyond a disclosure threshold as personal data too.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repricer.llm.spans import Span, Taken, digest, joined
from repricer.llm.staging import staged

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Digit runs are taken whole, which keeps very long ones cheap.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Whole words; names among them start with a capital or a letter of a script without case.
WORD = re.compile(r"(?<![^\W\d_])[^\W\d_]{2,}")

MIN_TEXTS = 3  # different texts in which they must meet
MIN_SHARE = 0.5  # of the name's texts
MIN_BITS = 3.0


def emails(text: str) -> Iterator[Span]:
    """Addresses found from their @ sign: a match is the longest run before it and a domain after it."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        last = domain.end() if domain else last
        if domain:
            yield Span("email", start, last)
        at = text.find("@", max(last, at + 1))


def luhn(digits: str) -> bool:
    """Whether a payment card's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Findings of the fixed patterns, by kind, then start."""
    spans = list(emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            spans.append(Span("card", *m.span()))
    if "+" in text:
        spans += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def may_be_name(word: str) -> bool:
    """Whether a word of three letters, or two in a script without case, doesn't start in lower case."""
    return not word[0].islower() and (len(word) > 2 or not word[0].isupper())


def name_spans(text: str, base: list[Span]) -> list[Span]:
    taken = Taken(base)
    return [Span("term", *m.span()) for m in WORD.finditer(text) if may_be_name(m[0]) and not taken.overlaps(*m.span())]


SCANNED = (
    "id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, text_key binary,"
    "names array<struct<term string, start long, end long>>, protected array<string>"
)


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's findings, its names and its protected values."""
    name_type = pa.struct([("term", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in (whole.slice(at, 200) for whole in batches for at in range(0, whole.num_rows, 200)):
        found, names, protected, keys = [], [], [], []
        for value in batch.column(1):
            text = value.as_py() or ""
            base = pattern_spans(text)
            named = name_spans(text, base)
            found.append(base)
            keys.append(hashlib.sha256(text.encode()).digest()[:16] if named or base else None)
            names.append([{"term": text[s.start : s.end], "start": s.start, "end": s.end} for s in named])
            protected.append(sorted({text[s.start : s.end] for s in base}))
        counts = [Counter(s.kind for s in spans) for spans in found]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                *(pa.array([c[k] for c in counts], pa.int64()) for k in KINDS),
                pa.array([digest(spans) for spans in found], pa.string()),
                pa.array([joined(spans) for spans in found], pa.string()),
                pa.array(keys, pa.binary()),
                pa.array(names, pa.list_(name_type)),
                pa.array(protected, pa.list_(pa.string())),
            ],
            names=["id", *(f"n_{k}" for k in KINDS), "base_sha256", "base", "text_key", "names", "protected"],
        )


def revealing_terms(scanned: DataFrame) -> DataFrame:
    """Names that disclose a protected value, from counts over all scanned texts.

    Copies of a text count once.
    """
    n_texts = scanned.count()
    texts = scanned.where("text_key is not null").select(
        F.col("text_key").alias("text"), F.array_distinct("names.term").alias("terms"), "protected"
    )
    texts = staged(texts.dropDuplicates(["text"]), "personal-data")

    def counted(column: str, name: str) -> DataFrame:
        # Bounds that every disclosing pair keeps, so that few words and values are paired.
        most = n_texts / 2**MIN_BITS
        counts = texts.select(F.explode(column).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias(f"n_{name}"))
        return staged(counts.where(F.col(f"n_{name}").between(MIN_TEXTS, most)), "personal-data")

    of_term, of_value = counted("terms", "term"), counted("protected", "value")
    both = texts.where(F.size("protected") > 0)
    terms = both.select("text", F.explode("terms").alias("term")).join(of_term.select("term"), "term")
    values = both.select("text", F.explode("protected").alias("value")).join(of_value.select("value"), "value")
    pairs = terms.join(values, "text")
    together = pairs.groupBy("term", "value").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= MIN_TEXTS)
    bits = F.log2(F.col("n_both") * F.lit(float(n_texts)) / (F.col("n_term") * F.col("n_value")))
    return (
        together.join(of_term, "term")
        .join(of_value, "value")
        .where((F.col("n_both") >= MIN_SHARE * F.col("n_term")) & (bits >= MIN_BITS))
        .select("term")
        .distinct()
    )


def _scanned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return staged(rows.mapInArrow(scan, SCANNED).withColumn("row", F.monotonically_increasing_id()), "personal-data")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the personal data found in its whole text.

    Returns ``id_col``, n_email, n_ip, n_card, n_phone, base_sha256 (of the
    fixed patterns' spans), spans (all, as kind:start:end, revealing names
    last as ``term``) and n_term. A null text counts as empty; repeated and
    missing ids keep their rows; an empty table gives an empty result.
    """
    scanned = _scanned(docs, id_col, text_col)
    named = (
        scanned.select("row", F.explode("names").alias("n"))
        .select("row", "n.term", "n.start", "n.end")
        .join(staged(revealing_terms(scanned), "personal-data"), "term")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
    )
    text_form = F.transform("found", lambda s: F.concat_ws(":", F.lit("term"), s["start"], s["end"]))
    base = F.when(F.col("base") != "", F.col("base"))
    return scanned.join(named, "row", "left").select(
        F.col("id").alias(id_col),
        *(f"n_{k}" for k in KINDS),
        "base_sha256",
        F.concat_ws(",", base, F.array_join(text_form, ",")).alias("spans"),
        F.coalesce(F.size("found"), F.lit(0)).cast("long").alias("n_term"),
    )


def redact(text: str, terms: set[str]) -> str:
    """The text with personal data replaced by its kind in brackets, revealing names by ``[NAME]``."""
    base = pattern_spans(text)
    if not base and not terms:
        return text
    named = [s for s in name_spans(text, base) if text[s.start : s.end] in terms]
    out, at = [], 0
    for span in sorted(base + named, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            out += [text[at : span.start], f"[{'NAME' if span.kind == 'term' else span.kind.upper()}]"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing names replaced in ``text_col``.

    All rows and columns stay. A null text stays null.
    """
    scanned = _scanned(docs, id_col, text_col)
    terms = staged(
        scanned.select("id", F.explode("names.term").alias("term"))
        .join(revealing_terms(scanned), "term")
        .groupBy("id")
        .agg(F.collect_set("term").alias("found")),
        "personal-data",
    )

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series(
            [None if t is None else redact(t, set(() if f is None else f)) for t, f in zip(texts, found, strict=True)],
            dtype=object,
        )

    rows = docs.alias("rows").join(terms.alias("terms"), F.col(f"rows.{id_col}").eqNullSafe(F.col("terms.id")), "left")
    return rows.select(
        *(
            cleaned(F.col(f"rows.`{c}`"), F.col("terms.found")).alias(c) if c == text_col else F.col(f"rows.`{c}`")
            for c in docs.columns
        )
    )
