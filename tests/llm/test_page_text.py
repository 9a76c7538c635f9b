"""Main text of pages: a known layout, unseen layouts, exact marginals, odd rows."""

from __future__ import annotations

import itertools
import math

import pytest

from repricer.llm.page_text import extract_main_text, fit_pages, main_text, page_tree, train_pages, untrained


def page(k: int, before: str = "<article>", after: str = "</article>") -> str:
    """A made-up page with menus, adverts and comments around its text."""
    text = f"<h1>Title {k}</h1><p>First &amp; <b>bold</b>est  sentence\nnumber {k}.<p>Second<br>one, a <a href=x>link</a>."
    return (
        f"<!DOCTYPE html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        f"<!-- <p>no</p> --><div class='ad'>Buy {k} now.</div>{before}{text}{after}"
        f"<div class=comments><p>I like this text a lot, thank you.</p></div><footer>&copy; Site {k}</footer>"
    )


def wanted(k: int) -> str:
    return f"Title {k}\nFirst & boldest sentence number {k}.\nSecond one, a link."


@pytest.fixture(scope="module")
def model():
    return fit_pages([page(k) for k in range(60)])


def test_known_and_unseen_layouts(model):
    assert main_text(page(99), model) == wanted(99)
    for before, after in (('<div id="content">', "</div>"), ("<main><section>", "</section></main>"), ("<div class=post-body>", "</div>")):
        assert main_text(page(99, before, after), model) == wanted(99)


def test_marginals_are_exact(model):
    nodes = page_tree("<main><p>One.<div class=ad>Two</div></main>x")
    own = [sum(model.weights.get(f, 0.0) for f in n.features) for n in nodes]
    total, content = 0.0, [0.0] * len(nodes)
    for states in itertools.product((0, 1), repeat=len(nodes)):
        score = sum(o * s for o, s in zip(own, states, strict=True))
        for k, node in enumerate(nodes[1:], 1):
            both = (states[node.parent], states[k])
            score += (0, *model.pairs[node.features[0]])[2 * both[0] + both[1]]
        total += math.exp(score)
        content = [c + s * math.exp(score) for c, s in zip(content, states, strict=True)]
    assert model.marginals(nodes)[0] == pytest.approx([c / total for c in content])


def test_hidden_elements_without_an_end_tag(model):
    whole = page(99)
    assert "</head>" in whole and main_text(whole.replace("</head>", ""), model) == wanted(99)
    assert main_text(whole.replace("<nav>", '<svg viewBox="0 0 1 1"/><nav>').replace("<footer>", "<svg><text>no</text></svg><footer>"), model) == wanted(99)
    assert main_text(whole.replace("<nav>", "<nav><button>"), model) == wanted(99)
    assert page_tree("<p>a<script>b<p>c")[-1].text == "a"


@pytest.fixture(scope="module")
def model_of_table(spark, sf001):
    return train_pages(spark.read.parquet(f"{sf001}/pages.parquet"))


FLOOD = "The river rose again on Tuesday, and the town closed its lower bridge."


@pytest.mark.parametrize(
    ("inner", "lines"),
    [
        (f"<p>{FLOOD}</p><ul><li>Lower bridge</li><li>Mill road</li></ul><p>{FLOOD}</p>", [FLOOD, "Lower bridge", "Mill road", FLOOD]),
        (f"<div><div><p>{FLOOD}</p><p>{FLOOD}</p></div></div>", [FLOOD, FLOOD]),
        (f"<p title=it's>{FLOOD}</p><p>It's over.</p>", [FLOOD, "It's over."]),
        (f"<p>{FLOOD}</p><table><tr><th>Day</th><td>4.1 m</td></tr></table>", [FLOOD, "Day", "4.1 m"]),
    ],
)
def test_lists_tables_and_nested_blocks_of_an_article(model_of_table, inner, lines):
    """Made-up articles in forms that the training table lacks."""
    menu = "<nav><ul><li><a href=/>Home</a></li><li><a href=/news>News</a></li></ul></nav>"
    html = f"<html><body>{menu}<article><h1>High water</h1>{inner}</article><footer><p>Imprint</p></footer></body></html>"
    assert main_text(html, model_of_table) == "\n".join(["High water", *lines])


def test_odd_pages():
    for text in (None, "", "<", "<<p", "</div></p>", "<p " + "a='" * 3000, "<div>" * 5000, "&#x110000; &bogus; &"):
        assert isinstance(main_text(text, untrained()), str)


def test_table(spark):
    rows = [(k, f"u{k}", page(k), "x") for k in range(30)] + [(1, None, None, None), (None, "u", page(5), "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages, train_pages(pages)).collect()
    assert len(found) == len(rows)
    assert all(r["text"] == wanted(int(r["url"][1:])) for r in found if r["url"] and r["url"] != "u")
    assert [r["n_chars"] for r in found if r["url"] is None] == [0]
    assert extract_main_text(pages.limit(0), train_pages(pages.limit(0))).collect() == []
