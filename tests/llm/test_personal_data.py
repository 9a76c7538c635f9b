"""Personal data findings against plain regular expressions; names that reveal people.

All addresses, numbers and names here are made up for the tests.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from repricer.llm.personal_data import find_personal_data, luhn, pattern_spans, without_personal_data
from tests.llm.rows import ODD_TEXTS, documents, with_odd_ids

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


PARTS = ["4111 1111-1111 1111", "4111111111111111", "+1 (555) 010-2000", "10.0.0.1", "256.1.1.1", "1", "23", ".", "-",
         " ", "@", "ann", "mail.example.com", "+", "(", ")", "é", "\n", "0", "a@b.c", "%"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=20).map("".join))
def test_patterns_match_plain_search(text):
    want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]
    assert list(map(tuple, pattern_spans(text))) == want


def test_very_long_runs_stay_cheap():
    assert pattern_spans("1" * 300_000 + "." + "a" * 300_000) == []


def people(spark):
    """A name that always stands near one address, a common name, and fillers."""
    texts = [f"text {i} says that Zorblat wrote from z@mail.example.com about {i}" for i in range(6)]
    texts += [f"text {i} says that Smith wrote from s{i}@mail.example.com" for i in range(40)]
    texts += [f"note {i} says that Zorblat is away" for i in range(2)] + [f"filler {i}" for i in range(60)]
    return documents(spark, ODD_TEXTS + texts)


def test_revealing_names_are_found_wherever_they_stand(spark):
    docs = with_odd_ids(people(spark))
    rows = find_personal_data(docs).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(rows) == docs.count()
    named = {r["doc_id"] for r in rows if r["n_term"]}
    assert named == {i for i, t in texts.items() if t and "Zorblat" in t}
    assert all("term:" in r["spans"] for r in rows if r["n_term"])


def test_revealing_names_are_redacted_in_every_place_and_script(spark):
    places = ["{} wrote", "Name: {}", "by Dr. {}", "by J. {}", "({})", '"{}"', "so\n{}"]
    names = ["Zorblat", "Émiloz", "Жорблат", "佐藤花子"]
    texts = [f"{p.format(n)} {k}@mail.example.com" for k, n in enumerate(names) for p in places]
    cleaned = without_personal_data(documents(spark, texts + [f"filler {i}" for i in range(200)])).collect()
    got = {r["doc_id"]: r["text"] for r in cleaned}
    for i in range(len(texts)):
        assert "[NAME]" in got[i] and not any(n in got[i] for n in names)


def test_names_far_from_the_address_they_reveal(spark):
    texts = [f"from z@mail.example.com {'word ' * 100}{i} says that Zorblat" for i in range(6)]
    rows = find_personal_data(documents(spark, texts + [f"filler {i}" for i in range(60)])).collect()
    assert {r["doc_id"] for r in rows if r["n_term"]} == set(range(6))


def test_copies_of_one_text_reveal_nothing(spark):
    docs = documents(spark, ["we know that Quixon wrote from q@mail.example.com"] * 50 + ["other"] * 50)
    assert sum(r["n_term"] for r in find_personal_data(docs).collect()) == 0


def test_redacted_texts(spark):
    docs = people(spark)
    cleaned = without_personal_data(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == docs.count()
    texts = {r["doc_id"]: (r["text"], r["id"]) for r in cleaned.collect()}
    for r in docs.collect():
        want = r["text"] and re.sub(r"\w+@[\w.]+", "[EMAIL]", r["text"]).replace("Zorblat", "[NAME]")
        assert texts[r["doc_id"]] == (want, r["id"])


def test_empty_table(spark):
    empty = documents(spark, [])
    assert find_personal_data(empty).collect() == [] and without_personal_data(empty).collect() == []
