"""Incremental, idempotent loading from a delivery folder listing.

A sync works out which delivered snapshots are complete and not yet
catalogued, ingests only those, and reports per snapshot whether its
archives changed since they were staged and whether it loaded.  Running it
twice loads nothing the second time: the catalog is the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.plans.ingest import load_order_key, load_snapshots
from jobmart.plans.manifest import (archives, changed_archives, complete_snapshots, corrected_archives,
                                   pending_snapshots)
from jobmart.plans.warehouse import Warehouse
from jobmart.sources.deliveries import Deliveries

SYNC_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.StringType()), T.StructField("changed", T.BooleanType()),
    T.StructField("status", T.StringType()), T.StructField("ingested", T.BooleanType()),
    T.StructField("n_postings", T.LongType()), T.StructField("n_skills", T.LongType()),
])

DeliverySource = Deliveries | Callable[[DataFrame], Deliveries]


def _deliveries_for(source: DeliverySource, pending_archives: DataFrame,
                    ids: list[str]) -> Deliveries:
    if isinstance(source, Deliveries):
        return source.only(ids)
    return source(pending_archives)


def sync(store: Warehouse, listing: DataFrame, deliveries: DeliverySource,
         staged: DataFrame | None = None, region_code: str | None = None,
         snapshots: list[str] | None = None, ingest: bool = True,
         overwrite: bool = False) -> DataFrame:
    """One sync run.

    ``deliveries`` is either the delivered rows of any snapshots (filtered
    here to the pending ones) or a function from the pending archives
    (path, name, size_bytes, snapshot_id, kind) to their decoded rows, e.g.
    :func:`jobmart.sources.zipcsv.scan_deliveries`.

    Returns one row per complete snapshot: catalogued ones 'skipped' with
    ``changed`` and ``ingested`` false; others with ``changed`` (an archive
    has no staged copy of equal name and size), ``status`` as in
    :func:`~jobmart.plans.ingest.ingest_directory` and ``ingested`` true only on success.  With
    ``ingest=False`` nothing loads and pending snapshots have a null status."""
    spark = store.spark
    complete = complete_snapshots(listing, snapshots, region_code)
    catalog = store.catalog()
    pending = [r.snapshot_id for r in pending_snapshots(complete, catalog, overwrite).collect()]
    every = [r.snapshot_id for r in complete.collect()]
    changed = {r.snapshot_id for r in
               changed_archives(listing, staged).select("snapshot_id").distinct().collect()}

    loaded: dict[str, tuple] = {}
    if ingest and pending:
        pending_archives = archives(listing, region_code).where(F.col("snapshot_id").isin(pending))
        d = _deliveries_for(deliveries, pending_archives, pending)
        for r in load_snapshots(store, d, pending, overwrite).collect():
            loaded[r.snapshot_id] = (r.status, r.n_postings, r.n_skills)

    rows = []
    for sid in sorted(every, key=load_order_key):
        if sid not in pending:
            rows.append((sid, False, "skipped", False, None, None))
        elif sid in loaded:
            status, n_p, n_s = loaded[sid]
            ok = status == "ingested"
            rows.append((sid, sid in changed, status, ok, n_p if ok else None,
                         n_s if ok else None))
        else:
            rows.append((sid, sid in changed, None, False, None, None))
    return spark.createDataFrame(rows, SYNC_SCHEMA)


RELOAD_SCHEMA = ("snapshot_id string, corrected array<string>, status string, old_n_postings bigint, "
                 "old_n_skills bigint, n_postings bigint, n_skills bigint")


def reload_corrections(store: Warehouse, listing: DataFrame, deliveries: DeliverySource,
                       staged: DataFrame, region_code: str | None = None) -> DataFrame:
    """Loads stored snapshots anew whose archives were delivered again in
    corrected form, which :func:`sync` passes over because they are catalogued.

    ``staged`` lists the copies that were last loaded (name, size_bytes) and
    ``deliveries`` is as in :func:`sync`.  A snapshot is only replaced once its
    new delivery has passed validation; one that fails keeps its old facts and
    catalog row.

    Returns one row per complete, catalogued snapshot with a corrected archive:
    their kinds (corrected), status 'ingested' or 'failed', and the catalog's
    counts before and after."""
    complete = complete_snapshots(listing, None, region_code)
    found = (corrected_archives(listing, staged).groupBy("snapshot_id")
             .agg(F.array_sort(F.collect_set("kind")).alias("corrected"))
             .join(complete, "snapshot_id", "left_semi")
             .join(store.catalog().select("snapshot_id", "n_postings", "n_skills"), "snapshot_id")
             .collect())  # one row per corrected snapshot
    ids = [r.snapshot_id for r in found]
    after = {}
    if ids:
        wanted = archives(listing, region_code).where(F.col("snapshot_id").isin(ids))
        after = {r.snapshot_id: r for r in
                 load_snapshots(store, _deliveries_for(deliveries, wanted, ids), ids, overwrite=True).collect()}
    rows = []
    for r in sorted(found, key=lambda r: load_order_key(r.snapshot_id)):
        new = after[r.snapshot_id]
        counts = (new.n_postings, new.n_skills) if new.status == "ingested" else (r.n_postings, r.n_skills)
        rows.append((r.snapshot_id, r.corrected, new.status, r.n_postings, r.n_skills, *counts))
    return store.spark.createDataFrame(rows, RELOAD_SCHEMA)


def with_totals(report: DataFrame) -> DataFrame:
    """The sync report plus a totals row (snapshot_id null, status 'total')
    summing the counts of ingested snapshots."""
    totals = report.where(F.col("ingested")).agg(
        F.sum("n_postings").cast("long").alias("n_postings"),
        F.sum("n_skills").cast("long").alias("n_skills"))
    totals = totals.select(
        F.lit(None).cast("string").alias("snapshot_id"), F.lit(None).cast("boolean").alias("changed"),
        F.lit("total").alias("status"), F.lit(None).cast("boolean").alias("ingested"),
        F.coalesce("n_postings", F.lit(0).cast("long")).alias("n_postings"),
        F.coalesce("n_skills", F.lit(0).cast("long")).alias("n_skills"))
    return report.unionByName(totals)


def totals(report: DataFrame) -> dict[str, int]:
    """Numbers of changed and ingested snapshots of a sync report."""
    r = report.agg(F.count_if(F.col("changed")).alias("changed"),
                   F.count_if(F.col("ingested")).alias("ingested")).collect()[0]
    return {"changed": r.changed, "ingested": r.ingested}
