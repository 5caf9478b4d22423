import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from jobmart.llm.packing import first_fit_decreasing, packed_sequences, pieces
from jobmart.llm.token_ids import PieceCoder, tokenizer_file
from jobmart.llm.words import blocks


def texts(seed=1):
    r = random.Random(seed)
    parts = ["the", "The", "it's", "can'TS", " ", "  ", "\n", "\t", " \n ", "é", "Été", "á", " ", "　",
             "…", ",", "...", "'", "12", "3.4", "漢字", "\x1c", "\x85", "<|", "<|endoftext|>", "|>", "🙂", "Ω", "ß", "$$$"]
    made = ["".join(r.choice(parts) for _ in range(r.randint(0, 25))) for _ in range(1500)]
    plain = [p for p in parts if "|" not in p]
    return made + ["".join(r.choice(plain) for _ in range(25)) for _ in range(1500)] + [None, "", "long " * 50_000]


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_equal_the_library(name, spaces):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        definition = f.read()
    own, library = PieceCoder(definition, spaces), Tokenizer.from_str(definition)
    for rows in (texts(), texts(2)):
        for block in blocks(pa.array(rows), 3000):
            ids, bounds = own.encode(block)
            for k in range(block.n):
                want = library.encode(block.text(k), add_special_tokens=False).ids
                assert ids[bounds[k]:bounds[k + 1]].tolist() == want, repr(block.text(k)[:200])


def test_first_fit_decreasing():
    r = np.random.default_rng(1)
    sizes = r.integers(1, 101, 700)
    where, offset = first_fit_decreasing(sizes, 100)
    free, want = [], {}
    for k in np.argsort(-sizes, kind="stable"):
        b = next((b for b, x in enumerate(free) if x >= sizes[k]), len(free))
        if b == len(free):
            free.append(100)
        want[k] = (b, 100 - free[b])
        free[b] -= sizes[k]
    assert [want[k] for k in range(700)] == list(zip(where, offset))


def test_every_id_lies_in_one_piece(spark, make_docs):
    rows = [(k, t) for k, t in enumerate(texts()[:200] + [None, "", "word and " * 9000])]
    tokenizer = tokenizer_file(spark, "byte_bpe_50k.json")
    found = packed_sequences(pieces(make_docs(rows), tokenizer, with_ids=True), group=64).collect()
    library, docs, sequences = Tokenizer.from_str(tokenizer.value), {}, {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, np.uint16)
        before = docs.setdefault(r.doc_id, [])
        assert r.start == len(before) and r.length == len(ids) <= 2048
        assert r.ids_crc32 == zlib.crc32(ids.astype("<u4").tobytes())
        before += ids.tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, text in rows:
        assert docs[k] == library.encode(text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert packed_sequences(pieces(make_docs(rows).limit(0), tokenizer)).count() == 0
