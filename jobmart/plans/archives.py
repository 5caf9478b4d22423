"""Loading delivered archives, with what each delivery lacks.

The headers of all archives are read first, one short task a file.  Snapshots
whose archives or columns are incomplete fail there, so only whole deliveries
are decoded and loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.operators.validate import required_columns_report
from jobmart.plans.ingest import load_order_key, load_snapshots
from jobmart.plans.warehouse import Warehouse
from jobmart.sources.zipcsv import scan_deliveries, scan_headers

REPORT_SCHEMA = ("snapshot_id string, status string, missing_archives array<string>, missing_columns array<string>, "
                 "error string, n_postings bigint, n_skills bigint, n_companies bigint")


def archive_faults(archives: DataFrame) -> DataFrame:
    """Per snapshot with a postings archive: the kinds it lacks
    (missing_archives), the required columns its files lack as kind.column
    (missing_columns), both sorted, and what is wrong with its files (error).

    ``archives`` lists path, snapshot_id and kind, one file each."""
    headers = scan_headers(archives)
    lacking = required_columns_report(headers).select(
        "snapshot_id", "kind", F.transform("missing", lambda c: F.concat("kind", F.lit("."), c)).alias("columns"),
        F.lit(None).cast("string").alias("error"))
    broken = headers.where(F.col("error").isNotNull()).select(
        "snapshot_id", "kind", F.array().cast("array<string>").alias("columns"), "error")
    kinds = F.array(*[F.lit(k) for k in S.ARCHIVE_KINDS])
    return (lacking.unionByName(broken).groupBy("snapshot_id").agg(
        F.collect_set("kind").alias("kinds"), F.flatten(F.collect_list("columns")).alias("columns"),
        F.array_sort(F.collect_set("error")).alias("errors"))
        .where(F.array_contains("kinds", "postings"))
        .select("snapshot_id", F.array_sort(F.array_except(kinds, "kinds")).alias("missing_archives"),
                F.array_sort("columns").alias("missing_columns"),
                F.when(F.size("errors") > 0, F.array_join("errors", "; ")).alias("error")))


def ingest_archives(store: Warehouse, archives: DataFrame, overwrite: bool = False) -> DataFrame:
    """Loads every listed snapshot whose three archives are whole.

    Returns one row per snapshot with a postings archive: status as in
    :func:`~jobmart.plans.ingest.ingest_directory`, what it lacks, the reason of
    a failure, and the stored postings, skill facts and postings with a company
    name.  Failed snapshots leave nothing in the store."""
    rows, whole = {}, []
    for r in archive_faults(archives).collect():  # one row per snapshot
        reasons = [f"missing {what}: {', '.join(names)}" for what, names in
                   [("archives", r.missing_archives), ("columns", r.missing_columns)] if names]
        reasons += [r.error] if r.error else []
        if reasons:
            rows[r.snapshot_id] = ("failed", r.missing_archives, r.missing_columns, "; ".join(reasons), None, None, None)
        else:
            whole.append(r.snapshot_id)
    if whole:
        deliveries = scan_deliveries(archives.where(F.col("snapshot_id").isin(whole)))
        loaded = load_snapshots(store, deliveries, whole, overwrite).collect()
        named = {r.snapshot_id: r.n for r in store.fact("fact_postings").where(F.col("snapshot_id").isin(whole))
                 .groupBy("snapshot_id").agg(F.count("companyname").alias("n")).collect()}
        for r in loaded:
            n = named.get(r.snapshot_id, 0) if r.status == "ingested" else None
            rows[r.snapshot_id] = (r.status, [], [], r.error, r.n_postings, r.n_skills, n)
    return store.spark.createDataFrame(
        [(sid, *rows[sid]) for sid in sorted(rows, key=load_order_key)], REPORT_SCHEMA)
