"""Loading delivered snapshots into a stored star schema.

All requested snapshots load in one set-based run: one dedup shuffle, one
fact-skill distinct, one validation pass and one write per table, whatever
the number of snapshots.  Per-snapshot outcomes are small metadata (one row
per snapshot) and are the only thing collected to the driver.

Order of a run:

1. Skip snapshots already catalogued (unless ``overwrite``).
2. Stage the deduplicated postings and the skill facts once, under the
   store's staging folder, so later steps reread them instead of
   recomputing.  The staging folder is removed at the end of the run.
3. Validate every snapshot; failing ones are dropped before any write.
4. Append both facts under a new load id, then the unseen dimension keys,
   then the catalog rows.  Until the catalog rows exist the new facts are
   invisible, so a crash mid-run publishes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.functions.snapshots import (UNPARSED_ORDER, check_snapshot_id, is_valid_snapshot_id,
                                         period_columns)
from jobmart.operators.dedup import dedup_latest
from jobmart.operators.dimensions import build_dimension, dim_esco_skill, upsert_dimension
from jobmart.operators.facts import attach_company, fact_skills, shape_fact_postings
from jobmart.operators.validate import snapshot_load_stats
from jobmart.plans.warehouse import Warehouse
from jobmart.session import remove_folder, run_together
from jobmart.sources.deliveries import Deliveries

log = logging.getLogger(__name__)

# Concurrent write jobs of one load (two facts, eleven dimensions).
WRITE_THREADS = 6


class SnapshotError(RuntimeError):
    """A snapshot cannot be ingested."""


def load_order_key(snapshot_id: str) -> tuple:
    """Python twin of the load order: year, month, region code, id."""
    parts = snapshot_id.split("_")
    try:
        return (int(parts[1]), int(parts[2]), parts[0], snapshot_id)
    except (IndexError, ValueError):
        return (UNPARSED_ORDER, UNPARSED_ORDER, snapshot_id, snapshot_id)


def catalog_rows(fact_postings: DataFrame, fact_skills_df: DataFrame, snapshot_ids: DataFrame,
                 ingested_at: dt.datetime | None = None, load_id: str | None = None,
                 engine_version: str = S.ENGINE_VERSION) -> DataFrame:
    """One catalog row per snapshot of ``snapshot_ids``: id parts, post-dedup
    counts (0 when a fact has no row), archive names, load time and engine
    version."""
    n_post = fact_postings.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n_postings"))
    n_skill = fact_skills_df.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n_skills"))
    p = period_columns("snapshot_id")
    when = (F.lit(ingested_at).cast("timestamp") if ingested_at is not None
            else F.current_timestamp())
    return (snapshot_ids.select("snapshot_id").distinct()
            .join(n_post, "snapshot_id", "left").join(n_skill, "snapshot_id", "left")
            .select("snapshot_id", p["region_code"].alias("region_code"),
                    p["year"].alias("year"), p["month"].alias("month"),
                    when.alias("ingested_at"),
                    F.coalesce("n_postings", F.lit(0).cast("long")).alias("n_postings"),
                    F.coalesce("n_skills", F.lit(0).cast("long")).alias("n_skills"),
                    F.concat("snapshot_id", F.lit("_postings.zip")).alias("source_zip_postings"),
                    F.concat("snapshot_id", F.lit("_skills.zip")).alias("source_zip_skills"),
                    F.lit(engine_version).alias("engine_version"),
                    F.lit(load_id).cast("string").alias("load_id")))


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    rows = sorted(rows, key=lambda r: load_order_key(r[0]))
    return spark.createDataFrame(rows, S.INGEST_SUMMARY_SCHEMA)


def _run_together(jobs: list) -> None:
    run_together(jobs, WRITE_THREADS)


def ingest_directory(store: Warehouse, deliveries: Deliveries, snapshots: list[str] | None = None,
                     overwrite: bool = False,
                     engine_version: str = S.ENGINE_VERSION) -> DataFrame:
    """Ingests all or the chosen delivered snapshots in one run.

    Returns one row per delivered snapshot that is asked for: ``status`` is
    'ingested', 'skipped' (already catalogued, no overwrite) or 'failed' (with
    ``error``); counts are set for ingested snapshots only.  A failure never
    stops the other snapshots, and leaves the store unchanged for itself.
    One that was asked for but not delivered has no row and leaves no trace, so
    that a later run takes its delivery."""
    found = delivered_snapshot_ids(deliveries if snapshots is None else deliveries.only(snapshots))
    return load_snapshots(store, deliveries, found, overwrite, engine_version)


def load_snapshots(store: Warehouse, deliveries: Deliveries, snapshots: list[str],
                   overwrite: bool = False, engine_version: str = S.ENGINE_VERSION) -> DataFrame:
    """:func:`ingest_directory` for snapshots that are known to be delivered,
    e.g. from a listing of archives; they load even without a postings row."""
    spark = store.spark
    requested = sorted(set(snapshots), key=load_order_key)
    if not requested:
        return _summary(spark, [])

    known = {r.snapshot_id for r in store.catalog().select("snapshot_id").collect()}
    outcome: dict[str, tuple] = {}
    to_load = []
    for sid in requested:
        if not is_valid_snapshot_id(sid):
            outcome[sid] = (sid, "failed", "snapshot_id does not match <REGION>_<YYYY>_<M>",
                            None, None)
        elif sid in known and not overwrite:
            outcome[sid] = (sid, "skipped", None, None, None)
        else:
            to_load.append(sid)

    if to_load:
        outcome.update(_load(store, deliveries.only(to_load), to_load, engine_version))
    return _summary(spark, [outcome[s] for s in requested])


def delivered_snapshot_ids(deliveries: Deliveries) -> list[str]:
    """Snapshots with postings rows or, for files that are decoded on read,
    with a postings file in the listing, so nothing is decoded to find them and
    an unreadable delivery is reported rather than skipped.  One row per
    snapshot reaches the driver."""
    files = (deliveries.postings if deliveries.archives is None
             else deliveries.archives.where(F.col("kind") == "postings"))
    ids = files.select("snapshot_id")
    return [r.snapshot_id for r in ids.distinct().collect() if r.snapshot_id is not None]


def _load(store: Warehouse, d: Deliveries, to_load: list[str],
          engine_version: str) -> dict[str, tuple]:
    spark = store.spark
    load_id = store.begin_load()
    staging = f"{store.root}/_staging/{load_id}"
    try:
        if d.archives is not None:
            d = d.staged(f"{staging}/decoded")
        # Stage once: both are reread by validation, the writes and the dimensions.
        # The company is attached while the deduplicated rows are still
        # partitioned by (snapshot_id, general_id), so that join shuffles only
        # the company side.
        _run_together([
            lambda: (attach_company(dedup_latest(d.postings), d.companies)
                     .write.parquet(f"{staging}/deduped")),
            lambda: fact_skills(d.skills).write.parquet(f"{staging}/fact_skills")])
        deduped = spark.read.parquet(f"{staging}/deduped")
        fs = spark.read.parquet(f"{staging}/fact_skills")
        fp = shape_fact_postings(deduped)

        stats = {r.snapshot_id: r for r in
                 snapshot_load_stats(d.postings, deduped.select(*S.KEYS), fs).collect()}
        failures = {sid: r.error for sid, r in stats.items() if r.error is not None}
        if d.errors is not None:
            for r in d.errors.collect():
                failures[r.snapshot_id] = "; ".join(
                    x for x in [failures.get(r.snapshot_id), r.error] if x)
        out = {}
        for sid in to_load:
            if sid in failures:
                out[sid] = (sid, "failed", failures[sid], None, None)
        good = [s for s in to_load if s not in failures]
        for sid, error in sorted(failures.items()):
            log.warning("snapshot %s not loaded: %s", sid, error)
        if not good:
            return out

        keep = F.col("snapshot_id").isin(good)
        good_deduped = deduped.where(keep)

        published = store.published_loads()

        def dimension_rows(spec: S.DimensionSpec) -> DataFrame:
            """Unseen keys only, first value in load order."""
            incoming = (dim_esco_skill(d.skills.where(keep)) if spec is S.SKILL_DIMENSION
                        else build_dimension(good_deduped, spec))
            return upsert_dimension(store.dimension(spec.name, published), incoming, spec.key)

        writes = [lambda: store.append_fact("fact_postings", fp.where(keep), load_id),
                  lambda: store.append_fact("fact_skills", fs.where(keep), load_id)]
        writes += [lambda spec=spec: store.append_dimension(spec.name, dimension_rows(spec), load_id)
                   for spec in S.ALL_DIMENSIONS]
        # The thirteen writes are independent small jobs; submitting them
        # together overlaps their fixed costs.  All finish before the catalog.
        _run_together(writes)

        # Catalog last: one row per loaded snapshot, counts from the staged facts.
        for sid in good:
            st = stats.get(sid)
            n_p, n_s = (st.n_postings, st.n_skills) if st is not None else (0, 0)
            out[sid] = (sid, "ingested", None, n_p, n_s)
        loaded = spark.createDataFrame([(sid,) for sid in good], "snapshot_id string")
        store.append_catalog(catalog_rows(fp.where(keep), fs.where(keep), loaded,
                                          dt.datetime.now(dt.timezone.utc), load_id, engine_version))
        return out
    finally:
        remove_folder(spark, staging)


def ingest_snapshot(store: Warehouse, deliveries: Deliveries, snapshot_id: str,
                    overwrite: bool = False) -> DataFrame:
    """Loads one snapshot, all or nothing, and returns its summary row
    (snapshot_id, region_code, year, month, n_postings, n_skills,
    ingested_at).  A malformed id, an already catalogued snapshot without
    ``overwrite``, or a failing delivery raises and changes nothing."""
    check_snapshot_id(snapshot_id)
    known = store.catalog().where(F.col("snapshot_id") == snapshot_id).limit(1).count() > 0
    if known and not overwrite:
        raise SnapshotError(f"snapshot {snapshot_id} is already loaded; pass overwrite=True")
    found = ingest_directory(store, deliveries, [snapshot_id], overwrite=True).collect()
    if not found:
        raise SnapshotError(f"snapshot {snapshot_id} has not been delivered")
    result = found[0]
    if result.status != "ingested":
        raise SnapshotError(f"snapshot {snapshot_id} failed: {result.error}")
    return (store.catalog().where(F.col("snapshot_id") == snapshot_id)
            .select("snapshot_id", "region_code", "year", "month", "n_postings", "n_skills",
                    "ingested_at"))


def record_snapshots(store: Warehouse, fact_postings: DataFrame, fact_skills_df: DataFrame,
                     snapshot_ids: DataFrame) -> DataFrame:
    """Stores the facts of some snapshots without validating them, then their
    catalog rows, and returns those as stored."""
    load_id = store.begin_load()
    wanted = snapshot_ids.select("snapshot_id").distinct()
    _run_together([lambda: store.append_fact("fact_postings", fact_postings.join(wanted, "snapshot_id", "left_semi"), load_id),
                   lambda: store.append_fact("fact_skills", fact_skills_df.join(wanted, "snapshot_id", "left_semi"), load_id)])
    stored = [store.facts_of_load(t, load_id) for t in store.FACTS]
    store.append_catalog(catalog_rows(*stored, wanted, dt.datetime.now(dt.timezone.utc), load_id))
    return store.catalog().where(F.col("load_id") == load_id).drop("load_id")


def serial_load(store: Warehouse, deliveries: Deliveries, snapshots: list[str],
                overwrite: bool = False) -> DataFrame:
    """Loads snapshots one at a time in load order, each upsert seeing the
    dimensions the previous loads left.  Gives the same store as one
    :func:`ingest_directory` run; useful to replay a history step by step."""
    parts = [ingest_directory(store, deliveries, [s], overwrite)
             for s in sorted(set(snapshots), key=load_order_key)]
    out = store.spark.createDataFrame([], S.INGEST_SUMMARY_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out

