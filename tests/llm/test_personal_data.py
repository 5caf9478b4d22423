"""All addresses, numbers and tokens here are made up for the tests."""

import random
import re

from jobmart.llm.personal_data import (base_spans, mask_personal_data, personal_data, trusted_patterns)

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def test_spans_equal_the_plain_patterns():
    r = random.Random(1)
    for _ in range(3000):
        text = "".join(r.choice("a1.@-@+9 %25") for _ in range(r.randint(0, 40)))
        got = base_spans(text)
        assert [s[1:] for s in got if s[0] == "email"] == [m.span() for m in re.finditer(EMAIL, text)]
        assert [s[1:] for s in got if s[0] == "ip"] == [
            m.span() for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_numbers():
    text = "é 4539 1488 0343 6467 or 4539148803436468, +1 (555) 555-0100 and +12"
    assert base_spans(text) == [("card", 2, 21), ("phone", 43, 60)]
    assert base_spans("9" * 5000 + "a" * 200_000 + "@") == []


def tokens(n, size):
    r = random.Random(2)
    return ["".join(r.choice("0123456789abcdef") for _ in range(size - 2)) + "a1" for _ in range(n)]


def test_context_finds_unseen_identifiers(spark, make_docs):
    docs = [(k, f'Use key = "{t}" here') for k, t in enumerate(tokens(8, 40))]
    docs += [(50, "KEY =  \"ab12-cd34\"."), (51, "room: 20240101 of them"), (52, None), (53, "")]
    frame = make_docs(docs)
    patterns = trusted_patterns(frame)
    assert patterns == {'key="'}
    rows = {r.doc_id: r for r in personal_data(frame, patterns).collect()}
    assert rows[50].spans == "secret:8:17" and rows[51].spans == "" and rows[52].n_secret == 0
    clean = mask_personal_data(frame, patterns)
    assert clean.columns == frame.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in clean.collect()}
    assert texts[50] == ('KEY =  "<SECRET>".', 18) and texts[51][0] == docs[9][1] and texts[52] == (None, None)
    assert trusted_patterns(frame.limit(0)) == set()


def test_found_values_lead_to_further_patterns(spark, make_docs):
    short = [f"ab{k}-cd{k}xy" for k in range(12)]
    docs = [(k, f'key = "{t}"') for k, t in enumerate(tokens(20, 40) + short[:4])]
    docs += [(100 + k, f"password: {t}") for k, t in enumerate(short[:8])]
    docs += [(200 + k, f"login <{t}>") for k, t in enumerate(short[4:])]
    docs += [(300 + k, f"room: 2024010{k}") for k in range(9)] + [(400, None)]
    frame = make_docs(docs)
    patterns = trusted_patterns(frame)
    assert patterns == {'key="', "password:", "login<"}
    found = {r.doc_id for r in personal_data(frame, patterns).collect() if r.n_secret}
    assert found == {i for i, _ in docs if i < 300}


def test_three_seeds_are_enough_at_every_size(spark, make_docs):
    many = "\n".join(f'key = "{t}"' for t in tokens(160_000, 32))
    few = "\n".join(f"pin: {t}" for t in tokens(160_003, 32)[-3:])
    assert trusted_patterns(make_docs([(1, many), (2, few)])) == {'key="', "pin:"}


def test_table_of_patterns_gives_the_same(spark, make_docs):
    docs = [(k, f'Use key = "{t}" or <{t}>') for k, t in enumerate(tokens(8, 40))]
    frame = make_docs(docs + [(50, 'key = "ab12-cd34"'), (50, "none 1"), (None, 'key = "ab12-cd34"'), (51, None)])
    patterns, table = trusted_patterns(frame), trusted_patterns(frame, most=0)
    assert {r.pattern for r in table.collect()} == patterns
    for work in (personal_data, mask_personal_data):
        one, other = work(frame, patterns), work(frame, table)
        assert one.columns == other.columns and sorted(map(str, one.collect())) == sorted(map(str, other.collect()))


def test_checksums_are_no_secrets(spark, make_docs):
    # Made-up checksums and keys.
    value = lambda k: f"{k:02d}ab" * 10
    docs = make_docs([(k, f"checksum: {value(k)} and apikey={value(k + 40)}") for k in range(8)])
    assert trusted_patterns(docs) == {"apikey="}
