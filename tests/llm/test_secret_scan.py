"""Credential findings against plain regular expressions and worked examples.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from repricer.llm.secret_scan import find_secrets, pattern_spans, scan_secrets
from tests.llm.rows import ODD_TEXTS, documents, with_odd_ids

PLAIN = {
    "assign": r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                out.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


PARTS = ["password", "Secret", "api_key", "apikey", "TOKEN", "toKen", "=", ":", " ", '"', "'", "abc", "a1b2c3",
         "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "g", "\n", "é", "ſecret", "_", "."]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
def test_patterns_match_plain_search(text):
    assert list(map(tuple, pattern_spans(text))) == plain_spans(text)
    base, spans = find_secrets(text)
    assert [s for s in spans if s.kind != "literal"] == base


def literals(text):
    return [text[s.start : s.end] for s in find_secrets(text)[1] if s.kind == "literal"]


def test_lexer_follows_names():
    assert literals('DB_PASSPHRASE = "k9#Vq2!mZ8"\ncolour = "k9#Vq2!mZ8"') == ["k9#Vq2!mZ8"]
    assert literals('part = "x7Kq!92Lm"\nother = part\nclient_credentials = other') == ["x7Kq!92Lm"]
    assert literals('a = "Zk4$"\nb = a + "unused"\nprivateKey = "q8!Lm2@xPz" + a') == ["q8!Lm2@xPz"]
    assert literals("auth:\n  signing-passphrase: Wq8%zK2pL0x\n") == ["Wq8%zK2pL0x"]


def test_literals_are_read_to_their_closing_quote():
    long = "Ab3+" * 400
    assert literals(f'private_key_pwd = "{long}"') == [long]
    assert literals('db_pwd = "ab,cd!9Xk2"\ndb_pwd = \'q;8!Lm2@xPz\'') == ["ab,cd!9Xk2", "q;8!Lm2@xPz"]


def test_later_assignments_of_a_line_are_read():
    assert literals('{"db": {"pwd": "q8!Lm2@xPz"}}') == ["q8!Lm2@xPz"]
    assert literals("USER=bob DB_PWD=q8!Lm2@xPz") == ["q8!Lm2@xPz"]
    assert literals('DB_PWD: str = "q8!Lm2@xPz"\nsettings: pwd="x7Kq!92Lm"') == ["q8!Lm2@xPz", "x7Kq!92Lm"]


def test_forms_of_names_and_literals():
    value = "q8!Lm2@xPz"
    for form in (
        'os.environ["DB_PWD"] = "{}"', "config['db_pwd'] = '{}'", 'db_pwd = ("{}")', 'db_pwd = (\n    "{}"\n)',
        'db_pwd = f"{}"', "db_pwd = b'{}'", 'db_pwd = rb"{}"', 'db_pwd = """{}"""', "db_pwd = '''{}'''",
        "--db-pwd={}", "run 10:db_pwd={}", "DB_PWD: dict[str, str] | None = '{}'", "user=ann,db_pwd={},host=x",
    ):
        assert literals(form.replace("{}", value)) == [value], form
    assert literals("DB_PWD=q8!Lm,2@xPz\n") == ["q8!Lm,2@xPz"]


def test_names_of_any_length():
    name = "part_" * 60
    assert literals(f'{name}pwd = "q8!Lm2@xPz"') == ["q8!Lm2@xPz"]
    assert literals(f'{name}a = "q8!Lm2@xPz"\n{name}b = "x7Kq!92Lm"\ndb_pwd = {name}a') == ["q8!Lm2@xPz"]


def test_long_texts_take_linear_time():
    for part in ("a9", "a:b[", 'a="', "a=(", "x,", "a: b|", "a = '''", "-.", "pwd = q8!Lm2@xPz\n"):
        begun = time.process_time()
        find_secrets(part * (1_000_000 // len(part)))
        assert time.process_time() - begun < 20, part


def test_lexer_leaves_ordinary_values():
    assert literals('title = "A long title of a page"\nkey: value\nsecretary = "Ann-Marie7"') == []
    assert literals('password_hint = "changeme"\ncredential = "${VAULT_REF}"') == []


def test_long_chain_of_constants():
    text = 'n0 = "q8!Lm2@xPz"\n' + "".join(f"n{i + 1} = n{i} + n{i}\n" for i in range(5000)) + "credential = n5000"
    assert literals(text) == ["q8!Lm2@xPz"]


def test_all_documents_are_scanned(spark):
    docs = with_odd_ids(documents(spark, [*ODD_TEXTS, "word " * 50_000 + "token = 'abcdef123'"]))
    rows = scan_secrets(docs).collect()
    assert len(rows) == docs.count()
    assert [r["spans"] for r in rows if r["n_assign"]] == ["assign:250000:250018"]
    assert scan_secrets(documents(spark, [])).collect() == []
