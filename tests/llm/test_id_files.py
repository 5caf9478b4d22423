import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobmart.llm.id_coder import decode, encode
from jobmart.llm.id_files import read_ids, write_ids
from jobmart.llm.token_ids import tokenizer_file
from jobmart.session import new_work_folder


def test_round_trip():
    r = np.random.default_rng(1)
    phrases = r.integers(0, 65536, (50, 40))
    for ids in (np.zeros(0), np.array([65535]), np.zeros(100_000), np.full(3000, 65535), r.integers(0, 65536, 70_000),
                r.zipf(1.3, 200_000) % 65536, phrases[r.integers(0, 50, 4000)].reshape(-1), np.arange(5000) % 7):
        ids = ids.astype(np.uint16)
        assert (decode(encode(ids)) == ids).all()


def test_size_and_damage():
    r = np.random.default_rng(2)
    ids = r.integers(0, 60_000, (50, 40))[r.integers(0, 50, 8000)].reshape(-1).astype(np.uint16)
    data = encode(ids)
    assert len(data) < 0.15 * ids.nbytes
    with pytest.raises(ValueError):  # a byte damaged on purpose
        decode(data[:-500] + bytes([data[-500] ^ 1]) + data[-499:])


def test_files_hold_every_document(spark, make_docs):
    r = random.Random(1)
    rows = [(k * 3, " ".join(r.choice(["The", "cat's", "é", "12", "…"]) for _ in range(r.randint(0, 30))))
            for k in range(300)] + [(1, None), (2, ""), (4, "long " * 40_000)]
    tokenizer = tokenizer_file(spark, "word_bpe_49k.json")
    library = Tokenizer.from_str(tokenizer.value)
    path = new_work_folder(spark, "ids") + "/all"
    write_ids(make_docs(rows).repartition(7), tokenizer, path)
    found, start = {r.doc_id: r for r in read_ids(spark, path, with_ids=True).collect()}, 0
    for k, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32, found[k].ids) == (start, len(ids), crc, ids)
        start += len(ids)
    write_ids(make_docs(rows).limit(0), tokenizer, path + "-none")
    assert read_ids(spark, path + "-none").count() == 0
