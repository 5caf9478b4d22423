import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from jobmart.llm.quality import counts, fit_quality, keep_quality, quality_rules
from jobmart.llm.toxicity import fit_toxicity, toxicity
from jobmart.llm.words import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    w = WORD.findall(text)
    runs = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
    inside = {k + j for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_counts_equal_brute_force():
    r = random.Random(4)
    texts = ["".join(r.choice(["a", "é", "B", " ", "\n", "$", "a b c ", "\t"]) for _ in range(r.randint(0, 60)))
             for _ in range(500)] + [None, "", "x" * 3_000_000, "a b c a b c"]
    found = [np.stack(counts(b), 1) for b in blocks(pa.array(texts), 2000)]
    assert [tuple(x) for x in np.concatenate(found).tolist()] == [expected(t) for t in texts]


def labelled(spark, make_docs):
    """Made-up prose in which one word marks toxic and signs mark bad texts."""
    r = random.Random(6)
    docs, labels = [], []
    for k in range(600):
        words = ["".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 7))) for _ in range(80)]
        toxic, good = k % 5 == 0, k % 3 > 0
        if toxic:
            words[r.randrange(80)] = "vilewretch"
        docs.append((k, ("" if good else "$% ").join(w + " " for w in words)))
        labels.append((k, int(good), int(toxic)))
    return make_docs(docs), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_toxicity_on_held_out_rows(spark, make_docs):
    docs, labels = labelled(spark, make_docs)
    model = fit_toxicity(docs, labels.where("doc_id < 400"))
    rows = toxicity(docs.unionByName(make_docs([(900, None), (901, "")])), model).collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.doc_id % 5 == 0 and r.doc_id < 900) for r in rows if r.doc_id >= 400)
    none = fit_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity(docs, none).collect()} == {0.5}


def test_two_words_that_are_toxic_only_together(spark, make_docs):
    r = random.Random(8)
    docs, labels = [], []
    for k in range(1500):
        words = ["".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 7))) for _ in range(60)]
        kind = k % 5  # both words, one of them, or none
        for at, word, kinds in ((5, "strangers", (0, 1, 2)), (40, "vanish", (0, 3))):
            if kind in kinds:
                words[at] = word
        docs.append((k, " ".join(words)))
        labels.append((k, int(kind == 0)))
    docs, labels = make_docs(docs), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    rows = toxicity(docs, fit_toxicity(docs, labels.where("doc_id < 1000"))).where("doc_id >= 1000").collect()
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in rows) >= 0.98 * len(rows)


def test_quality_on_held_out_rows(spark, make_docs):
    docs, labels = labelled(spark, make_docs)
    model = fit_quality(docs, labels.where("doc_id < 400"))
    rows = quality_rules(docs.unionByName(make_docs([(900, None), (901, "few words")])), model).collect()
    held = [r for r in rows if r.doc_id >= 400]
    assert sum(r.kept == (r.doc_id % 3 > 0 and r.doc_id < 900) for r in held) >= len(held) - 2
    kept = keep_quality(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)
    assert quality_rules(docs.limit(0), fit_quality(docs, labels.limit(0))).count() == 0
