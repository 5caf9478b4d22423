import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobmart.llm.class_model import exchange_classes, text_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def sample():
    """Made-up sentences in which nouns follow adjectives."""
    r = random.Random(2)
    docs = [(k, " ".join(f"{r.choice(['Big', 'old', 'é'])} n{r.randint(0, 60)}" for _ in range(r.randint(0, 80))))
            for k in range(400)]
    return docs + [(900, None), (901, ""), (902, "never seen"), (903, "w " * 60_000)] + [(910 + k, docs[5][1]) for k in range(9)]


def test_counts_and_base_score_equal_brute_force(spark, make_docs):
    docs = sample()
    rows = {r.doc_id: r for r in text_scores(make_docs(docs).selectExpr("*", "doc_id % 10 != 0 as train").repartition(4)).collect()}
    count = Counter(t for i, text in docs if i % 10 for t in tokens(text))
    n, v = sum(count.values()), len(count)
    for i, text in docs:
        own = tokens(text)
        base = sum(math.log10((count[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(count[t] > 0 for t in own), n)
        assert rows[i].base_score == pytest.approx(base)
    held = [r for i, r in rows.items() if i % 10 == 0 and i < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.05 * sum(r.n_tokens for r in held)


def test_without_training(spark, make_docs):
    docs = make_docs([(1, "a b"), (2, None)]).selectExpr("*", "false as train")
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in text_scores(docs).collect()} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert text_scores(docs.limit(0)).count() == 0


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((9, 9))
    pairs[np.ix_([0, 2, 4, 6], [1, 3, 5, 7])] = pairs[np.ix_([1, 3, 5, 7], [0, 2, 4, 6])] = 10
    own = exchange_classes(pairs, classes=3)
    assert len(set(own[[0, 2, 4, 6]])) == len(set(own[[1, 3, 5, 7]])) == 1 and own[0] != own[1]


def test_partitions_change_no_score(spark, make_docs):
    docs = make_docs(sample()[:200]).selectExpr("*", "doc_id % 10 != 0 as train")
    one, many = ({r.doc_id: r.score for r in text_scores(docs.repartition(n)).collect()} for n in (1, 40))
    assert many == pytest.approx(one)


def two_kinds(n=1000):
    """Made-up texts in which words of two kinds alternate; endings tell nothing."""
    r = random.Random(5)
    word = lambda kind: f"{kind}{r.randrange(n)}xx"
    return [(k, " ".join(word("a") + " " + word("b") for _ in range(100))) for k in range(400)]


@pytest.mark.parametrize("frequent", [1 << 16, 1200])
def test_every_training_word_has_a_class_by_its_neighbours(spark, make_docs, frequent):
    docs = make_docs(two_kinds()).selectExpr("*", "doc_id % 10 != 0 as train")
    rows = text_scores(docs, frequent).where("not train").collect()
    # Knowing which kind comes next is worth log10(2) = 0.30 a word.
    assert sum(r.score - r.base_score for r in rows) > 0.2 * sum(r.n_tokens for r in rows)
