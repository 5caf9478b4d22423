"""Token counts against the library's on whole texts.  All texts are made up."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from jobmart.llm.token_counts import Counter, common_words, nothing, token_counts
from jobmart.llm.words import blocks


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    parts = ["the", "The", "it's", "can'TS", "HOUSE", "zxqwv", " ", "  ", "\n", "\t", "é", "Été", "á", " ", "≠",
             "…", ",", "...", "'", "12", "3.4", "漢字", "\x1c", "\x85", "<|", "<|endoftext|>", "<|ENDOFTEXT|>", "|>", "🙂", "$$"]
    made = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(2000)]
    plain = [p for p in parts if "|" not in p]
    return made + ["".join(draw.choice(plain) for _ in range(25)) for _ in range(2000)] + ["", "long " * 50_000, "x" * 100_000]


@pytest.mark.parametrize("remembered", [1 << 20, 50])
def test_counts_equal_the_library(definition, texts, remembered):
    library = Tokenizer.from_str(definition)
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    for common in (common_words(definition), nothing()):
        own = Counter(definition, common, remembered)
        assert [n for b in blocks(pa.array(texts), 3000) for n in own.count(b).tolist()] == want


def test_common_words_need_no_encoding(definition):
    own = Counter(definition, common_words(definition))
    assert own.count(next(blocks(pa.array(["The house and the garden"])))).tolist() == [5]
    assert not len(own.own.names)


def test_table(spark, make_docs, definition):
    tokenizer = spark.sparkContext.broadcast((definition, common_words(definition)))
    docs = make_docs([(1, "the house"), (1, "the house"), (None, None), (3, ""), (4, "Été the the"), (5, " ")])
    rows = [tuple(r) for r in token_counts(docs, tokenizer, limit=2).collect()]
    assert sorted(rows, key=str) == sorted(
        [(1, 9, 2, False), (1, 9, 2, False), (None, 0, 0, False), (3, 0, 0, False), (4, 13, 4, True), (5, 1, 0, False)], key=str)
    assert token_counts(docs.limit(0), tokenizer).count() == 0
