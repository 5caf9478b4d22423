"""The pipeline from start to end on a small folder.  All texts, names and keys
are made up for the test."""

import random

import corpus_pipeline


def words(draw, n):
    return " ".join("".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(3, 8))) for _ in range(n))


def write(spark, folder, docs, labels, benchmark):
    for name, rows, schema in [
            ("documents", docs, "doc_id bigint, text string, lang string, source string, n_chars bigint, start string, text_hash int"),
            ("labels", labels, "doc_id bigint, quality int, toxic int"), ("benchmark", benchmark, "item_id string, text string")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(9)
    good = {k: words(draw, 90) for k in range(1, 301)}
    exam = words(draw, 30)
    texts = list(good.items()) + [(k, "$% " * 5 + words(draw, 90)) for k in range(301, 501)]
    labels = [(k, int(k <= 300), 0) for k, _ in texts] + [(None, 1, None)]
    texts += [(600, good[1] + " end"), (1, good[2]), (700, f"{good[3][:200]} {exam} {good[4][:200]}"), (701, words(draw, 80) + " mail me: ann@example.org"),
              (None, words(draw, 90)), (None, None), (702, None), (703, ""), (704, "short"), (701, words(draw, 85))]
    folder = str(tmp_path / "tables")
    write(spark, folder, [(k, t, None, None, None, "x", 1) for k, t in texts], labels, [("exam", exam), (None, None)])
    found = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in found}
    assert kept >= {*range(5, 300), None, 701}  # clean documents stay, also without an id or with a repeated one
    assert not kept & {*range(301, 501), 600, 700, 702, 703, 704}
    # Two texts named 701 stay, and two named 1, of which one is also the second document's.
    assert [sum(r.start == 0 for r in found if r.doc_id == k) for k in (1, 2, 701)] == [2, 0, 2]
    room = {}
    for r in found:
        room[r.sequence_id] = room.get(r.sequence_id, 0) + r.length
    assert max(room.values()) <= 2048


def test_empty_tables(spark, tmp_path):
    folder = str(tmp_path / "tables")
    write(spark, folder, [], [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
