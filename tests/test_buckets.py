"""Stores whose facts lie in buckets by ad.  The deliveries are made up."""

import pytest

from builders import company, deliveries, posting, skill
from jobmart.plans import read
from jobmart.plans.ingest import ingest_directory, ingest_snapshot
from jobmart.plans.warehouse import Warehouse

S1, S2 = "ITQ1_2025_1", "ITQ1_2025_2"


@pytest.fixture(scope="module")
def given(spark):
    return deliveries(
        spark, [posting(s, i, str(i)) for s in (S1, S2) for i in range(1, 30)], [company(S1, 1, "1", "ACME")],
        [skill(s, str(i), k) for s in (S1, S2) for i in range(1, 30) for k in ("K1", f"K{i}")])


def content(store):
    star = store.star()
    return [sorted(map(tuple, t.collect()), key=str) for t in (star.fact_postings, star.fact_skills)]


def test_skills_meet_postings_without_a_shuffle(spark, tmp_path, given):
    plain = Warehouse.create(spark, str(tmp_path / "plain"))
    store = Warehouse.create(spark, str(tmp_path / "it's bucketed"), buckets=4)
    for s in (plain, store):
        ingest_directory(s, given).collect()
    assert content(store) == content(plain)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    plans = []
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for s in (plain, store):
            star = s.star()
            joined = read.skills_with_postings(star.fact_skills, star.fact_postings, months=[2])
            plans.append(joined._jdf.queryExecution().executedPlan().toString())
            assert joined.count() == 57  # ad 1 lists K1 twice
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "Exchange" in plans[0] and "Exchange" not in plans[1]
    # The month's filter still selects folders, not rows: one of two in both facts.
    assert "(1 paths)" in plans[1] and "(2 paths)" not in plans[1]


def test_later_sessions_and_reloads(spark, tmp_path, given):
    root = str(tmp_path / "store")
    store = Warehouse.create(spark, root, buckets=4)
    ingest_directory(store, given, [S1]).collect()
    assert store.star().fact_postings.count() == 29
    # Another session knows nothing of the first one's catalog, but finds the buckets.
    later = Warehouse.create(spark.newSession(), root)
    assert later.buckets == 4
    ingest_directory(later, given, [S2]).collect()
    assert later.star().fact_postings.count() == store.star().fact_postings.count() == 58
    ingest_snapshot(later, deliveries(spark, [posting(S1, 1, "7")]), S1, overwrite=True).collect()
    assert store.star().fact_postings.count() == 30 and store.star().fact_skills.count() == 57
    assert {r.removed for r in later.remove_replaced_loads().collect()} == {False}
    assert {r.removed for r in store.remove_replaced_loads().collect()} == {True}
    assert content(store) == content(later)


def test_buckets_are_fixed_at_creation(spark, tmp_path):
    Warehouse.create(spark, str(tmp_path / "a"), buckets=4)
    Warehouse.create(spark, str(tmp_path / "b"))
    assert Warehouse(spark, str(tmp_path / "b")).buckets is None
    for name, buckets in [("a", 8), ("b", 4)]:
        with pytest.raises(ValueError, match="buckets"):
            Warehouse.create(spark, str(tmp_path / name), buckets=buckets)
