import hashlib
import random
import re

from jobmart.llm.decontamination import contamination, decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    out = {}
    for i, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, t in items:
            v = words(t)
            n = min(10, len(v))
            grams = {tuple(v[k:k + n]) for k in range(len(v) - n + 1)} if n else set()
            for k in range(len(w) - n + 1 if n else 0):
                if tuple(w[k:k + n]) in grams:
                    hit.update(range(k, k + n))
                    ids.add(str(item))
        sha = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out[i] = (len(w), len(hit), len(ids), sha, bool(hit))
    return out


def sample(seed=3):
    r = random.Random(seed)
    vocabulary = ["a", "Bé", "c", "D9", "été", "f"]
    text = lambda n: " ".join(r.choice(vocabulary) + r.choice(["", ",", "\n"]) for _ in range(n))
    items = [(k, text(r.choice([0, 2, 5, 12, 30]))) for k in range(12)] + [(50, None), (60, "only É here")]
    docs = [(k, text(r.randint(0, 60))) for k in range(40)]
    docs += [(100, None), (101, ""), (102, "only É here"), (103, "ONLY É here."), (104, "only é here"),
             (105, "zz " * 5000 + items[4][1]), (106, "x" * 100_000)]
    docs += [(200 + k, "q " * k + " ".join(words(t)) + " q") for k, t in items]
    return docs, items


def test_report_equals_brute_force(spark, make_docs):
    docs, items = sample()
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    for part_bytes in (1 << 20, 40):  # one part, and several
        rows = contamination(make_docs(docs), bench, part_bytes).collect()
        assert {r.doc_id: tuple(r[1:6]) for r in rows} == expected(docs, items)


def test_longest_match_and_place(spark, make_docs):
    item = "one two three four five six seven eight nine ten eleven twelve"
    bench = spark.createDataFrame([("i", item)], "item_id string, text string")
    row = contamination(make_docs([(1, f"zero {item} end")]), bench).first()
    assert [tuple(m) for m in row.matches] == [("i", 1, 12)] and row.longest_match == 12


def test_clean_documents_stay_whole(spark, make_docs):
    docs, items = sample()
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    frame = make_docs(docs)
    kept = decontaminate(frame, bench, 40)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in expected(docs, items).items() if not x[4]}
    assert contamination(frame.limit(0), bench).count() == 0
    assert contamination(frame, bench.limit(0)).where("contaminated").count() == 0
