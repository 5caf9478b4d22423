import random
import re

from jobmart.llm.jaccard_join import drop_near_duplicates, near_duplicates
from jobmart.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def expected(docs):
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def sample(seed=5):
    r = random.Random(seed)
    word = lambda: r.choice("the of and to in is it".split()) if r.random() < .4 else f"w{r.randint(0, 3000)}"
    docs = []
    for size in (3, 5, 9, 30, 60, 200):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for _ in range(12):  # near copies on both sides of the threshold
                copy = list(base)
                for _ in range(r.choice([0, 0, 1, 2, size // 40, size // 25])):
                    copy[r.randrange(size)] = word()
                docs.append(" ".join(copy[:r.choice([size, size, size - size // 9])]))
    passage = " ".join(word() for _ in range(40))
    docs += [passage + " " + " ".join(word() for _ in range(r.randint(0, 12))) for _ in range(60)]
    docs += [None, "", " \n", "A b", "a  B", "same words here and now"] + ["Same\twords here and now"] * 50
    r.shuffle(docs)
    return list(enumerate(docs))


def test_components_equal_brute_force(spark, make_docs):
    docs = sample()
    rows = near_duplicates(make_docs(docs).repartition(5)).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(docs)


def test_frequent_shingles_lose_no_link(spark, make_docs):
    docs = sample(8)
    rows = near_duplicates(make_docs(docs).coalesce(1)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected(docs)


def test_one_of_each_group_stays(spark, make_docs):
    frame = make_docs([(1, "a b c"), (2, "A b c"), (2, "its own text"), (3, None), (3, None), (4, ""), (None, "a b c"),
                       (None, "no id"), (None, "no  ID"), (None, "no id either"), (5, "other"), (5, "other"), (6, "OTHER")])
    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    nameless = [t for i, t in rows if i is None]
    assert sorted((r for r in rows if r[0]), key=str) == [
        (1, "a b c"), (2, "its own text"), (3, None), (3, None), (4, ""), (5, "other")]
    assert len(nameless) == 2 and "no id either" in nameless
    assert drop_near_duplicates(frame.limit(0)).count() == 0 and near_duplicates(frame.limit(0)).count() == 0


def test_groups_with_repeated_ids_keep_one_text_each(spark, make_docs):
    docs = sample(5)
    group = expected(docs)
    r = random.Random(5)
    names = {k: r.choice([None, *range(1, 40)]) for k, _ in docs}
    frame = make_docs([(names[k], text) for k, text in docs])
    left = [(row.doc_id, row.text) for row in drop_near_duplicates(frame).collect()]
    component = {text: group[k][1] for k, text in docs if group[k][0]}
    wordless = [k for k, _ in docs if not group[k][0]]
    assert sorted(component[t] for _, t in left if t in component) == sorted(set(component.values()))
    assert len(left) == len(set(component.values())) + len(wordless)


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(k, 0) for k in range(300)}


def test_size_estimate_does_not_grow_with_the_rounds(spark, capsys):
    estimates = []
    for length in (20, 300):
        edges = spark.range(1, length).selectExpr("id as a", "id - 1 as b")
        connected_components(edges).explain("cost")
        estimates.append(re.search("sizeInBytes=([^,)]+)", capsys.readouterr().out)[1])
    assert estimates[0] == estimates[1]
