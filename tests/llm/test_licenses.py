import random
import re

from jobmart.llm.licenses import NAMING, PHRASES, TEMPLATES, license_labels, matching_blocks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def sample():
    r = random.Random(3)
    parts = ["GNU General Public License", "Apache License,", "CC-BY", "cc", "by", "MIT", "License", "\n", "é", "the",
             *[t for _, t in TEMPLATES], *[t.rsplit(" ", 1)[0] for _, t in TEMPLATES]]
    docs = [(k, " ".join(r.choice(parts) for _ in range(r.randint(0, 9)))) for k in range(300)]
    return docs + [(900, None), (901, ""), (902, "mit license mit license"), (903, "x" * 300_000), (904, "permit license")]


def places(text):
    w, found = words(text), []
    for phrase, label in PHRASES.items():
        p = phrase.split()
        found += [(k, label) for k in range(len(w)) if w[k:k + len(p)] == p]
    return len(w), len(found), min(found, default=(None,))[0], max(found, default=(None,))[0], ",".join(
        sorted({label for _, label in found}))


def test_phrases_equal_brute_force(spark, make_docs):
    docs = sample()
    rows = license_labels(make_docs(docs)).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {i: places(t) for i, t in docs} and len(rows) == len(docs)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)


def test_blocks_equal_brute_force(spark, make_docs):
    docs, want = sample(), set()
    for i, text in docs:
        lines = [words(line) for line in (text or "").split("\n")]
        for n, line in enumerate(lines):
            for label, t in TEMPLATES:
                own = set(t.split())
                block = set(line + [w for x in lines[n + 1:] for w in x][:len(t.split()) - 1]) if line else set()
                if 100 * len(own & block) >= 80 * len(own) and own & NAMING <= block:
                    want.add((i, n, label))
    assert {(r.doc_id, r.line, r.label) for r in matching_blocks(make_docs(docs)).collect()} == want
    assert license_labels(make_docs(docs).limit(0)).count() == 0


def labels(make_docs, texts):
    return [r.labels for r in sorted(license_labels(make_docs(list(enumerate(texts)))).collect())]


def test_notices_wrapped_over_lines(spark, make_docs):
    permission = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    assert labels(make_docs, [
        "x\nThis work is licensed under a Creative Commons\nAttribution 4.0 International License\ny",
        permission.replace(" a copy", "\n# a copy"), permission.replace(" ", "\n\n"),
        "This work\n" + "is licensed under other terms " * 9 + "\nCreative Commons"]) == ["cc-by", "mit", "mit", ""]


def test_a_label_needs_the_words_that_name_its_license(spark, make_docs):
    assert labels(make_docs, ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Released under the Apache License",
                              "Released under the MIT"]) == ["cc-by,cc-by-nc", "cc-by,cc-by-sa", "apache", "mit"]
