"""Store, ingest, manifests, sync, zipped CSV and streaming on small inputs
built here (made-up ads, file names and sizes)."""

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from builders import company, deliveries, posting, skill
from jobmart import schema as S
from jobmart.plans.ingest import SnapshotError, ingest_directory, ingest_snapshot, serial_load
from jobmart.plans.sync import sync, totals, with_totals
from jobmart.plans.warehouse import Warehouse
from jobmart.sources.deliveries import Deliveries
from jobmart.sources.zipcsv import scan_deliveries, scan_headers, scan_zip_csv
from jobmart.streaming.incremental import LISTING_SCHEMA, start_incremental_ingest

S1, S2, S10 = "ITQ1_2025_1", "ITQ1_2025_2", "ITQ1_2025_10"


def three_snapshots(spark):
    return deliveries(
        spark,
        [posting(S1, 1, "1", idsector="5", sector="jan"), posting(S1, 2, "2"),
         posting(S2, 1, "1", idsector="5", sector="feb"), posting(S2, 2, "3", idsector="6"),
         posting(S10, 1, "4", idsector="6", sector="oct"), posting(S10, 2, None)],
        [company(S1, 1, "1", "ACME"), company(S2, 1, "3", "Beta")],
        [skill(S1, "1", "K1", esco_v0101_green="Y"), skill(S1, "2", "K2"),
         skill(S2, "3", "K1"), skill(S10, "4", "K3")])


def test_ingest_directory_loads_good_and_reports_bad(spark, tmp_path):
    store = Warehouse.create(spark, str(tmp_path / "store"))
    d = three_snapshots(spark)
    got = {r.snapshot_id: (r.status, r.n_postings, r.n_skills)
           for r in ingest_directory(store, d).collect()}
    assert got == {S1: ("ingested", 2, 2), S2: ("ingested", 2, 1), S10: ("failed", None, None)}
    star = store.star()
    assert star.fact_postings.count() == 4 and star.fact_skills.count() == 3
    assert {r.snapshot_id for r in star.catalog.collect()} == {S1, S2}
    assert [r.sector for r in star.dim("dim_sector").where(F.col("idsector") == "5").collect()] \
        == ["jan"]
    # A second run loads nothing.
    again = {r.status for r in ingest_directory(store, d).collect() if r.snapshot_id != S10}
    assert again == {"skipped"}
    assert store.star().fact_postings.count() == 4


def test_ingest_snapshot_rules(spark, tmp_path):
    store = Warehouse.create(spark, str(tmp_path / "store"))
    d = three_snapshots(spark)
    with pytest.raises(ValueError, match="snapshot_id"):
        ingest_snapshot(store, d, "itq1-2025-1")
    row = ingest_snapshot(store, d, S1).collect()[0]
    assert (row.region_code, row.year, row.month, row.n_postings) == ("ITQ1", 2025, 1, 2)
    with pytest.raises(SnapshotError):
        ingest_snapshot(store, d, S1)
    with pytest.raises(SnapshotError):
        ingest_snapshot(store, d, S10)
    assert store.catalog().count() == 1


def test_overwrite_replaces_facts_even_when_empty_and_failed_reload_keeps_old(spark, tmp_path):
    store = Warehouse.create(spark, str(tmp_path / "store"))
    d = three_snapshots(spark)
    ingest_directory(store, d, [S1]).collect()
    dims_before = store.dimension("dim_sector").count()
    no_skills = Deliveries(d.postings, d.companies, d.skills.where(F.col("snapshot_id") != S1))
    ingest_snapshot(store, no_skills, S1, overwrite=True).collect()
    star = store.star()
    assert star.fact_postings.count() == 2 and star.fact_skills.count() == 0
    assert star.catalog.count() == 1 and store.dimension("dim_sector").count() == dims_before
    orphan = Deliveries(d.postings, d.companies, d.skills.unionByName(
        d.skills.where(F.col("snapshot_id") == S1).limit(1).withColumn("general_id", F.lit("99"))))
    with pytest.raises(SnapshotError):
        ingest_snapshot(store, orphan, S1, overwrite=True)
    star = store.star()
    assert (star.fact_postings.count(), star.fact_skills.count(), star.catalog.count()) == (2, 0, 1)


def test_reloading_one_snapshot_of_a_run_keeps_the_others(spark, tmp_path):
    store = Warehouse.create(spark, str(tmp_path / "store"))
    d = three_snapshots(spark)
    ingest_directory(store, d).collect()
    no_skills = Deliveries(d.postings, d.companies, d.skills.where(F.col("snapshot_id") != S1))
    ingest_snapshot(store, no_skills, S1, overwrite=True).collect()
    star = store.star()
    per = {r.snapshot_id: r["count"] for r in star.fact_postings.groupBy("snapshot_id").count()
           .collect()}
    assert per == {S1: 2, S2: 2}
    assert {r.snapshot_id for r in star.fact_skills.collect()} == {S2}


def test_serial_load_equals_batch(spark, tmp_path):
    d = three_snapshots(spark)
    batch = Warehouse.create(spark, str(tmp_path / "batch"))
    ingest_directory(batch, d).collect()
    serial = Warehouse.create(spark, str(tmp_path / "serial"))
    serial_load(serial, d, [S10, S2, S1]).collect()
    for name in ["dim_sector", "dim_esco_skill", "dim_geography"]:
        a = sorted(tuple(r) for r in batch.dimension(name).collect())
        b = sorted(tuple(r) for r in serial.dimension(name).collect())
        assert a == b


def test_empty_input_gives_typed_empty_summary(spark, tmp_path):
    store = Warehouse.create(spark, str(tmp_path / "store"))
    d = three_snapshots(spark).only([])
    out = ingest_directory(store, d)
    assert out.count() == 0 and out.columns == ["snapshot_id", "status", "error", "n_postings",
                                                "n_skills"]


def listing(spark, names):
    t = dt.datetime(2026, 1, 1)
    rows = [(f"landing/deliveries/{n}", 100 + i, t + dt.timedelta(hours=i))
            for i, n in enumerate(names)]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


NAMES = [f"{S1}_postings.zip", f"{S1}_postings_raw.zip", f"{S1}_skills.zip",
         f"{S2}_postings.zip", f"{S2}_postings_raw.zip", f"{S2}_skills.zip",
         f"{S10}_postings.zip", f"{S10}_skills.zip",
         "README.txt", f"{S10}_postings_raw.zip.part", "itq1_2025_3_postings.zip",
         "ITQ1_2025_06_postings.zip", "ITQ2_2025_13_postings.zip", "ITQ1_2025_4_extra.zip"]


def test_sync_is_idempotent(spark, tmp_path):
    store = Warehouse.create(spark, str(tmp_path / "store"))
    lst = listing(spark, NAMES)
    first = {r.snapshot_id: (r.status, r.ingested) for r in
             sync(store, lst, three_snapshots(spark)).collect()}
    assert first == {S1: ("ingested", True), S2: ("ingested", True)}
    report = sync(store, lst, three_snapshots(spark))
    assert totals(report) == {"changed": 0, "ingested": 0}
    rows = with_totals(report).collect()
    assert rows[-1].status == "total" and rows[-1].n_postings == 0
    listed_only = sync(Warehouse.create(spark, str(tmp_path / "s2")), lst,
                       three_snapshots(spark), ingest=False)
    assert totals(listed_only)["ingested"] == 0


def make_zip(path, entries):
    with zipfile.ZipFile(path, "w") as z:
        for name, text in entries:
            z.writestr(name, text)


# Made-up CSV content: quotes, commas, a newline inside a value, the euro sign.
CSV = ('general_id,companyname,title,description\n'
       '1,"ACME, S.p.A.","Dev ""senior""","line one\nline two, 30.000 €"\n'
       '2,,,\n')


def test_zip_scan_keeps_text_and_reports_bad_archives(spark, tmp_path):
    make_zip(tmp_path / f"{S1}_postings_raw.zip", [("a.csv", CSV)])
    make_zip(tmp_path / f"{S2}_postings_raw.zip", [("a.csv", CSV), ("b.csv", CSV)])
    (tmp_path / f"{S10}_postings_raw.zip").write_bytes(b"PK\x03\x04 not really a zip")
    arch = spark.createDataFrame(
        [(str(tmp_path / f"{s}_postings_raw.zip"), s) for s in [S1, S2, S10]],
        "path string, snapshot_id string")
    rows = scan_zip_csv(arch, ["general_id", "companyname", "title", "description"]).collect()
    good = sorted((r._row, r.general_id, r.companyname, r.title, r.description)
                  for r in rows if r.snapshot_id == S1)
    assert good == [(1, "1", "ACME, S.p.A.", 'Dev "senior"', "line one\nline two, 30.000 €"),
                    (2, "2", None, None, None)]
    errors = {r.snapshot_id for r in rows if r.error is not None}
    assert errors == {S2, S10}
    assert all(r.general_id is None for r in rows if r.error is not None)


def test_many_small_archives_share_the_tasks_of_a_shuffle(spark, tmp_path):
    paths = [(str(tmp_path / f"ITQ{k}_2026_1_postings_raw.zip"), f"ITQ{k}_2026_1", "postings_raw") for k in range(40)]
    for path, _, _ in paths:
        make_zip(path, [("a.csv", CSV)])
    arch = spark.createDataFrame(paths, "path string, snapshot_id string, kind string")
    for rows, n in [(scan_zip_csv(arch, ["general_id"]), 80), (scan_headers(arch), 40)]:
        tasks = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == n and 4 <= len(tasks) <= 8


def test_zip_deliveries_ingest(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    header = ",".join(["general_id", "year_grab_date", "month_grab_date", "day_grab_date",
                       "year_expire_date", "month_expire_date", "day_expire_date", "idsector"])
    make_zip(folder / f"{S1}_postings.zip",
             [("p.csv", header + "\n1,2025,1,3,2025,2,3,000007\n1,2025,1,5,2025,2,5,000007\n")])
    make_zip(folder / f"{S1}_postings_raw.zip", [("r.csv", CSV)])
    make_zip(folder / f"{S1}_skills.zip",
             [("s.csv", "general_id,IDESCOSKILL_LEVEL_3,ESCO_V0101_GREEN\n1,K1,Y\n1,K1,Y\n")])
    make_zip(folder / f"{S2}_postings.zip", [("p.csv", header + "\n5,2025,2,1,2025,3,1,1\n")])
    make_zip(folder / f"{S2}_postings_raw.zip", [("r.csv", CSV)])
    (folder / f"{S2}_skills.zip").write_bytes(b"broken")
    from jobmart.sources.zipcsv import archive_listing
    arch = archive_listing(spark, str(folder))
    store = Warehouse.create(spark, str(tmp_path / "store"))
    out = {r.snapshot_id: (r.status, r.n_postings, r.n_skills)
           for r in ingest_directory(store, scan_deliveries(arch), [S1, S2]).collect()}
    assert out == {S1: ("ingested", 1, 1), S2: ("failed", None, None)}
    fp = store.star().fact_postings.collect()[0]
    assert (fp.grab_date, fp.idsector, fp.companyname) == (dt.date(2025, 1, 5), "000007",
                                                           "ACME, S.p.A.")


def test_stream_replayed_batch_lists_its_files_once(spark, tmp_path):
    from jobmart.streaming.incremental import arrivals_path
    store = Warehouse.create(spark, str(tmp_path / "store"))
    source, ckpt = str(tmp_path / "arrivals"), str(tmp_path / "ckpt")
    d = three_snapshots(spark)
    listing(spark, NAMES[:3]).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(LISTING_SCHEMA).parquet(source)
    start_incremental_ingest(store, stream, d, ckpt).awaitTermination()
    # Forget the commit of the batch, as after a crash before it: the batch runs again.
    import shutil
    shutil.rmtree(f"{ckpt}/commits")
    start_incremental_ingest(store, stream, d, ckpt).awaitTermination()
    seen = spark.read.parquet(arrivals_path(store))
    assert seen.count() == 3 and seen.select("path").distinct().count() == 3
    assert [(r.snapshot_id, r.n_postings) for r in store.catalog().collect()] == [(S1, 2)]


def test_plain_csv_deliveries_bind_each_file_by_its_header(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Two snapshots whose postings files order their columns differently.
    (folder / f"{S1}_postings.csv").write_text(
        "general_id,year_grab_date,month_grab_date,day_grab_date,year_expire_date,"
        "month_expire_date,day_expire_date,idsector\n"
        "1,2025,1,3,2025,2,3,000007\n2,2025,1,4,2025,2,4,12\n")
    (folder / f"{S2}_postings.csv").write_text(
        "idsector,day_expire_date,month_expire_date,year_expire_date,day_grab_date,"
        "month_grab_date,year_grab_date,general_id\n"
        "0009,1,3,2025,1,2,2025,5\n")
    for sid in (S1, S2):
        (folder / f"{sid}_postings_raw.csv").write_text(CSV)
    (folder / f"{S1}_skills.csv").write_text("general_id,IDESCOSKILL_LEVEL_3\n1,K1\n2,K2\n")
    (folder / f"{S2}_skills.csv").write_text("IDESCOSKILL_LEVEL_3,general_id\nK2,5\n")
    from jobmart.sources.zipcsv import delivery_listing
    d = scan_deliveries(delivery_listing(spark, str(folder)))
    got = sorted((r.snapshot_id, r._row, r.general_id, r.idsector, r.day_grab_date)
                 for r in d.postings.collect())
    assert got == [(S1, 1, "1", "000007", "3"), (S1, 2, "2", "12", "4"),
                   (S2, 1, "5", "0009", "1")]
    names = {(r.snapshot_id, r.general_id): r.companyname for r in d.companies.collect()}
    assert names[(S1, "1")] == "ACME, S.p.A."
    store = Warehouse.create(spark, str(tmp_path / "store"))
    out = {r.snapshot_id: (r.status, r.n_postings, r.n_skills)
           for r in ingest_directory(store, d, [S1, S2]).collect()}
    assert out == {S1: ("ingested", 2, 2), S2: ("ingested", 1, 1)}
    sectors = {r.general_id: r.idsector for r in store.star().fact_postings.collect()}
    assert sectors == {"1": "000007", "2": "12", "5": "0009"}


def test_zip_ingest_without_a_list_reports_a_corrupt_postings_archive(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    header = ",".join(["general_id", "year_grab_date", "month_grab_date", "day_grab_date",
                       "year_expire_date", "month_expire_date", "day_expire_date"])
    make_zip(folder / f"{S1}_postings.zip", [("p.csv", header + "\n1,2025,1,3,2025,2,3\n")])
    make_zip(folder / f"{S1}_postings_raw.zip", [("r.csv", CSV)])
    make_zip(folder / f"{S1}_skills.zip", [("s.csv", "general_id,IDESCOSKILL_LEVEL_3\n1,K1\n")])
    (folder / f"{S2}_postings.zip").write_bytes(b"PK\x03\x04 made-up broken archive")
    make_zip(folder / f"{S2}_postings_raw.zip", [("r.csv", CSV)])
    make_zip(folder / f"{S2}_skills.zip", [("s.csv", "general_id,IDESCOSKILL_LEVEL_3\n")])
    from jobmart.sources.zipcsv import archive_listing
    store = Warehouse.create(spark, str(tmp_path / "store"))
    out = {r.snapshot_id: (r.status, r.n_postings) for r in
           ingest_directory(store, scan_deliveries(archive_listing(spark, str(folder)))).collect()}
    assert out == {S1: ("ingested", 1), S2: ("failed", None)}
    assert [p.name for p in (tmp_path / "store" / "_staging").iterdir()] == []


def test_stream_ingests_once_when_third_archive_lands(spark, tmp_path):
    store = Warehouse.create(spark, str(tmp_path / "store"))
    source, ckpt = str(tmp_path / "arrivals"), str(tmp_path / "ckpt")
    d = three_snapshots(spark)

    def land(names):
        listing(spark, names).coalesce(1).write.mode("append").parquet(source)

    def drain():
        stream = spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", 1) \
            .parquet(source)
        start_incremental_ingest(store, stream, d, ckpt).awaitTermination()

    land(NAMES[:2] + NAMES[3:6])
    drain()
    assert [r.snapshot_id for r in store.catalog().collect()] == [S2]
    land([NAMES[2]])
    drain()
    drain()
    cat = sorted((r.snapshot_id, r.n_postings) for r in store.catalog().collect())
    assert cat == [(S1, 2), (S2, 2)]
    assert store.catalog_history().count() == 2




POSTINGS_HEADER = "general_id," + ",".join(S.GRAB_PARTS + S.EXPIRE_PARTS)


@pytest.mark.parametrize("change, error", [
    ({}, None),
    ({"skills": "general_id,idescoskill_level_3\n1,K1\n"}, None),
    ({"skills": None}, "missing archive(s): skills"),
    ({"postings_raw": "general_id,title\n1,x\n"}, "companyname"),
    ({"postings": POSTINGS_HEADER.replace("day_grab_date", "other") + "\n1,2025,1,3,2025,2,3\n"}, "day_grab_date"),
])
def test_incomplete_archives_fail_their_snapshot(spark, tmp_path, change, error):
    files = {"postings": POSTINGS_HEADER + "\n1,2025,1,3,2025,2,3\n", "postings_raw": CSV,
             "skills": "IDESCOSKILL_LEVEL_3,GENERAL_ID\nK1,1\n"} | change
    for kind, text in files.items():
        if text:
            make_zip(tmp_path / f"{S1}_{kind}.zip", [("f.csv", text)])
    from jobmart.sources.zipcsv import archive_listing
    store = Warehouse.create(spark, str(tmp_path / "store"))
    row = ingest_directory(store, scan_deliveries(archive_listing(spark, str(tmp_path)))).collect()[0]
    assert row.status == ("failed" if error else "ingested")
    assert error in row.error if error else row.n_skills == 1


def test_rows_longer_than_a_block_decode(tmp_path):
    from jobmart.sources.zipcsv import decode_archive
    make_zip(tmp_path / "a.zip", [("f.csv", "a,b\n" + "1,x\n" * 500 + "2," + "y" * 9000 + "\n3,z\n")])
    rows = [r for b in decode_archive(str(tmp_path / "a.zip"), S1, ["a", "b"], block_size=1000) for r in b.to_pylist()]
    assert [r["_row"] for r in rows] == list(range(1, 503)) and [len(r["b"]) for r in rows[-2:]] == [9000, 1]
