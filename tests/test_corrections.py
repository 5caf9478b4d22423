"""Corrected, incomplete and undelivered snapshots, and what they leave in the
store.  Ads, archives and sizes are made up for the tests."""

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from builders import company, deliveries, posting, skill
from jobmart.operators.validate import required_columns_report
from jobmart.plans.archives import archive_faults, ingest_archives
from jobmart.plans.ingest import SnapshotError, ingest_directory, ingest_snapshot, record_snapshots
from jobmart.plans.star import build_star
from jobmart.plans.sync import reload_corrections, sync
from jobmart.plans.warehouse import Warehouse
from jobmart.sources.deliveries import Deliveries
from jobmart.sources.zipcsv import archive_listing, scan_headers
from jobmart.streaming.incremental import LISTING_SCHEMA

S1, S2, S3 = "ITQ1_2025_1", "ITQ1_2025_2", "ITQ1_2025_3"
KINDS = ["postings", "postings_raw", "skills"]


@pytest.fixture(scope="module")
def given(spark):
    return deliveries(spark, [posting(S1, 1, "1", idsector="5", sector="one"), posting(S2, 1, "2"), posting(S2, 2, "3")],
                      [company(S1, 1, "1", "ACME")], [skill(S1, "1", "K1"), skill(S2, "2", "K1")])


def on_disk(store):
    return {(r.table_name, r.snapshot_id, r.load_id): r.n_rows for r in store.stored_loads().collect()}


def listing(spark, sizes):
    rows = [(f"in/{sid}_{kind}.zip", size, dt.datetime(2025, 5, 1)) for (sid, kind), size in sizes.items()]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_undelivered_snapshots_leave_no_trace(spark, tmp_path, given):
    store = Warehouse.create(spark, str(tmp_path / "store"))
    assert ingest_directory(store, given, [S3]).count() == 0
    with pytest.raises(SnapshotError, match="not been delivered"):
        ingest_snapshot(store, given, S3)
    assert store.catalog_history().count() == 0
    # An archive listing is a delivery, even without a row in it.
    listed = listing(spark, {(S3, k): 1 for k in KINDS})
    assert [(r.status, r.n_postings) for r in sync(store, listed, given).collect()] == [("ingested", 0)]


def test_corrected_archives_replace_their_snapshot_or_keep_it(spark, tmp_path, given):
    store = Warehouse.create(spark, str(tmp_path / "store"))
    ingest_directory(store, given).collect()
    sizes = {(s, k): 10 for s in (S1, S2, S3) for k in KINDS}
    staged = spark.createDataFrame([(f"{s}_{k}.zip", n) for (s, k), n in sizes.items() if (s, k) != (S2, "postings")],
                                   "name string, size_bytes bigint")
    # The first snapshot gains an ad; the second one's new skill row has no posting; the third was never loaded.
    new = deliveries(spark, [posting(S1, 1, "1", idsector="5", sector="new"), posting(S1, 2, "9"), posting(S2, 1, "2")],
                     [company(S1, 1, "9", "New")], [skill(S1, "9", "K2"), skill(S2, "3", "K1")])
    corrected = sizes | {(S1, "postings"): 11, (S1, "skills"): 9, (S2, "skills"): 12, (S2, "postings"): 3, (S3, "skills"): 4}
    rows = [tuple(r) for r in reload_corrections(store, listing(spark, corrected), new, staged).collect()]
    assert rows == [(S1, ["postings", "skills"], "ingested", 1, 1, 2, 1), (S2, ["skills"], "failed", 2, 1, 2, 1)]
    star = store.star()
    assert {(r.snapshot_id, r.general_id) for r in star.fact_postings.collect()} == {(S1, "1"), (S1, "9"), (S2, "2"), (S2, "3")}
    assert [r.sector for r in star.dim("dim_sector").collect()] == ["one"]
    assert reload_corrections(store, listing(spark, sizes), new, staged).count() == 0


def test_replaced_and_interrupted_loads_are_removed(spark, tmp_path, given):
    store = Warehouse.create(spark, str(tmp_path / "store"))
    ingest_directory(store, given).collect()
    first = store.current_loads()[0].split("/")[1]
    ingest_directory(store, Deliveries(given.postings, given.companies, given.skills.where(F.lit(False))), [S1], overwrite=True).collect()
    # An interrupted load: facts and a dimension key, but no catalog row.
    lost = store.begin_load()
    star = build_star(given)
    store.append_fact("fact_postings", star.fact_postings, lost)
    store.append_dimension("dim_source", spark.createDataFrame([("lost", "a", "b")], store.dimension("dim_source").schema), lost)
    seen = lambda: {n: sorted(map(str, t.collect())) for n, t in store.star().tables().items()}
    before = seen()
    assert "lost" not in str(before["dim_source"])

    assert store.remove_replaced_loads(dt.timedelta(hours=1)).count() == 0
    later = Warehouse(spark, store.root)  # did not write the loads itself: it lists them only
    listed = {(r.table_name, r.snapshot_id, r.removed) for r in later.remove_replaced_loads().collect()}
    assert listed == {("fact_postings", S1, False), ("fact_skills", S1, False), ("fact_postings", S2, False)}
    assert len(on_disk(store)) == 7
    assert all(r.removed for r in store.remove_replaced_loads().collect())
    second = next(p.split("/")[1] for p in store.current_loads() if p.startswith(S1 + "/"))
    assert on_disk(store) == {("fact_postings", S1, second): 1, ("fact_postings", S2, first): 2, ("fact_skills", S2, first): 1}
    assert store.remove_replaced_loads().count() == 0 and seen() == before


def test_recorded_snapshots(spark, tmp_path, given):
    store = Warehouse.create(spark, str(tmp_path / "store"))
    star = build_star(given)
    ids = spark.createDataFrame([(S1,), (S2,), (S2,), (S3,)], "snapshot_id string")
    rows = record_snapshots(store, star.fact_postings, star.fact_skills, ids).drop("ingested_at", "engine_version").collect()
    assert sorted(map(tuple, rows)) == [
        (S1, "ITQ1", 2025, 1, 1, 1, f"{S1}_postings.zip", f"{S1}_skills.zip"),
        (S2, "ITQ1", 2025, 2, 2, 1, f"{S2}_postings.zip", f"{S2}_skills.zip"),
        (S3, "ITQ1", 2025, 3, 0, 0, f"{S3}_postings.zip", f"{S3}_skills.zip")]
    assert store.star().fact_postings.count() == 3


DATES = "year_grab_date,month_grab_date,day_grab_date,year_expire_date,month_expire_date,day_expire_date"
# Made-up archives: for each snapshot and kind the files inside.
ARCHIVES = {
    (S1, "postings"): [f"idsector,{DATES},extra,general_id\n7,2025,1,3,2025,2,3,x,1\n7,2025,1,1,2025,2,1,x,1\n"],
    (S1, "postings_raw"): ['general_id,companyname\n1,"A, B"\n'], (S1, "skills"): ["GENERAL_ID,idescoskill_level_3\n1,K1\n"],
    (S2, "postings"): [f"General_ID,{DATES}\n1,2025,1,3,2025,2,3\n"], (S2, "skills"): ["general_id\n1\n"],
    (S3, "postings"): [f"general_id,{DATES}\n"], (S3, "postings_raw"): ["general_id,companyname\n"] * 2,
    (S3, "skills"): ["general_id,IDESCOSKILL_LEVEL_3\n"],
    ("ITQ1_2025_4", "skills"): ["general_id,IDESCOSKILL_LEVEL_3\n"],
}


def test_archives_name_what_they_lack(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for (sid, kind), files in ARCHIVES.items():
        with zipfile.ZipFile(folder / f"{sid}_{kind}.zip", "w") as z:
            for n, text in enumerate(files):
                z.writestr(f"{n}.csv", text)
    (folder / "ITQ1_2025_5_postings.zip").write_bytes(b"PK made-up broken archive")
    archives = archive_listing(spark, str(folder))
    columns = {(r.snapshot_id, r.kind): (r.missing, r.passes) for r in required_columns_report(scan_headers(archives)).collect()}
    assert columns[S2, "postings"] == (["general_id"], False) and columns[S1, "postings"] == ([], True)
    faults = {r.snapshot_id: r for r in archive_faults(archives).collect()}
    assert set(faults) == {S1, S2, S3, "ITQ1_2025_5"}

    store = Warehouse.create(spark, str(tmp_path / "store"))
    rows = {r.snapshot_id: r for r in ingest_archives(store, archives).collect()}
    assert tuple(rows[S1])[1:] == ("ingested", [], [], None, 1, 1, 1)
    assert tuple(rows[S2])[1:4] == ("failed", ["postings_raw"], ["postings.general_id", "skills.idescoskill_level_3"])
    assert "found 2" in rows[S3].error and rows[S3].missing_columns == [] and rows[S3].n_postings is None
    assert rows["ITQ1_2025_5"].missing_archives == ["postings_raw", "skills"]
    assert [r.snapshot_id for r in store.catalog_history().collect()] == [S1]
    assert {r.snapshot_id for r in store.stored_loads().collect()} == {S1}
