"""The stored star schema: Parquet tables under one root folder.

Layout::

    <root>/fact_postings/snapshot_id=<id>/load_id=<run>/part-*.parquet
    <root>/fact_skills/snapshot_id=<id>/load_id=<run>/part-*.parquet
    <root>/dim_<name>/load_id=<run>/part-*.parquet                 (insert-only)
    <root>/dim_snapshot/snapshot_id=<id>/part-*.parquet            (the catalog)
    <root>/layout/part-*.parquet                (only where facts are in buckets)

Nothing is ever rewritten in place.  Each ingest run writes its facts and the
dimension keys it saw first under a new ``load_id`` and appends one catalog row
per snapshot; the current catalog row of a snapshot is its latest one, and
readers see only the facts of the current loads and the keys of loads that
the catalog names.  So a half-written run stays invisible (its catalog
rows come last), a reload replaces a snapshot even when the new delivery is
empty, and a lost executor or a crashed run never leaves a partially
deleted partition behind.  Replaced and interrupted loads stay on disk until
:meth:`Warehouse.remove_replaced_loads` takes them away.  One writer at a time.

A store may keep both facts in buckets by ad.  Skills then meet their postings
without a shuffle, at the price of one file per snapshot and bucket.  Sessions
that read it need ``spark.sql.requireAllClusterKeysForCoPartition`` set to false,
since facts also join by snapshot, which no bucket is made of.  A bucketed
scan runs one task per bucket, so choose a number that keeps a bucket of all
snapshots together within what one task can sort: 4,000 for a few terabytes, and
none for a store that fits a few machines.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart import schema as S
from jobmart.plans.star import Star
from jobmart.session import folder_exists, remove_folder, run_together, spread

_LOAD = T.StructField("load_id", T.StringType(), True)
# Separator of the (snapshot_id, load_id) partition key; never part of either.
_SEP = "/"


def _partition_key(snapshot_id: str, load_id: str) -> str:
    return f"{snapshot_id}{_SEP}{load_id}"


def _with_load(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, _LOAD])


class Warehouse:
    """A star schema stored under ``root`` (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The loads that this object began: the only ones whose files it may delete.
        self.own_loads: set[str] = set()

    # -- paths and schemas ---------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @staticmethod
    def stored_schema(table: str) -> T.StructType:
        if table == "fact_postings":
            return _with_load(S.FACT_POSTINGS_SCHEMA)
        if table == "fact_skills":
            return _with_load(S.FACT_SKILLS_SCHEMA)
        if table == "dim_snapshot":
            return _with_load(S.CATALOG_SCHEMA)
        return _with_load({d.name: d for d in S.ALL_DIMENSIONS}[table].schema)

    TABLES = ["fact_postings", "fact_skills", *[d.name for d in S.ALL_DIMENSIONS], "dim_snapshot"]
    FACTS = ["fact_postings", "fact_skills"]
    PARTITIONS = {"fact_postings": ["snapshot_id", "load_id"],
                  "fact_skills": ["snapshot_id", "load_id"],
                  **{d.name: ["load_id"] for d in S.ALL_DIMENSIONS},
                  "dim_snapshot": ["snapshot_id"]}

    # -- creation ------------------------------------------------------------

    @classmethod
    def create(cls, spark: SparkSession, root: str, catalog: DataFrame | None = None,
               buckets: int | None = None) -> "Warehouse":
        """Creates the 14 empty tables where absent and returns the store.

        ``buckets`` keeps the facts in that many buckets by ad.  The store
        remembers it; it can't be changed for a store that exists.

        ``catalog`` takes over the catalog rows of an earlier store, so the
        snapshots it lists count as loaded (their facts stay where they are)."""
        store = cls(spark, root)
        if buckets is not None and not folder_exists(spark, store.path("fact_postings")):
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(store.path("layout"))
        if buckets is not None and store.buckets != buckets:
            raise ValueError(f"the store at {store.root} has {store.buckets or 'no'} buckets, not {buckets}")

        def create_table(table: str) -> None:
            empty = spark.createDataFrame([], cls.stored_schema(table))
            empty.write.mode("ignore").partitionBy(*cls.PARTITIONS[table]).parquet(store.path(table))

        run_together([lambda t=t: create_table(t) for t in cls.TABLES])
        if catalog is not None:
            store.append_catalog(catalog)
        return store

    # -- reading -------------------------------------------------------------

    def _read(self, table: str) -> DataFrame:
        return (self.spark.read.schema(self.stored_schema(table))
                .option("basePath", self.path(table)).parquet(self.path(table)))

    @cached_property
    def buckets(self) -> int | None:
        """How many buckets by ad each fact has; None without buckets."""
        if not folder_exists(self.spark, self.path("layout")):
            return None
        return self.spark.read.parquet(self.path("layout")).first().buckets

    def _bucketed(self, table: str) -> str:
        """Name of a bucketed fact in the session's catalog, which is where Spark
        looks for buckets.  The entry only points at the store's files and is
        made anew wherever it is missing."""
        name = f"{table}_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.stored_schema(table))
        location = self.path(table).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                       f"PARTITIONED BY ({', '.join(self.PARTITIONS[table])}) "
                       f"CLUSTERED BY (general_id) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        return name

    def _read_fact(self, table: str) -> DataFrame:
        """All loads of a fact, with its buckets if it has any."""
        if self.buckets is None:
            return self._read(table)
        name = self._bucketed(table)
        self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")  # other sessions write too
        return self.spark.table(name)

    def catalog_history(self) -> DataFrame:
        """Every catalog row ever written, superseded ones included."""
        return self._read("dim_snapshot")

    def catalog(self) -> DataFrame:
        """The current catalog: the latest row per snapshot."""
        w = Window.partitionBy("snapshot_id").orderBy(
            F.col("ingested_at").desc(), F.col("load_id").desc_nulls_last())
        return (self.catalog_history().withColumn("_n", F.row_number().over(w))
                .where(F.col("_n") == 1).select(*S.CATALOG_COLUMNS, "load_id"))

    def current_loads(self) -> list[str]:
        """Current (snapshot, load) pairs as partition keys, one per stored
        snapshot.  A run loads many snapshots under one load id, and a later
        reload of one of them supersedes only that snapshot's partition."""
        rows = (self.catalog().where(F.col("load_id").isNotNull())
                .select("snapshot_id", "load_id").collect())
        return [_partition_key(r.snapshot_id, r.load_id) for r in rows]

    def _current(self, table: str, cols: list[str], loads: list[str]) -> DataFrame:
        """Rows of the current loads.  The filter reads only the two partition
        columns, so superseded and unpublished loads are pruned at listing."""
        key = F.concat_ws(_SEP, F.col("snapshot_id"), F.col("load_id"))
        return self._read_fact(table).where(key.isin(loads)).select(*cols)

    def fact(self, table: str) -> DataFrame:
        """Current rows of a fact."""
        cols = S.FACT_POSTINGS_COLUMNS if table == "fact_postings" else S.FACT_SKILLS_COLUMNS
        return self._current(table, cols, self.current_loads())

    def facts_of_load(self, table: str, load_id: str) -> DataFrame:
        """What one load wrote, published or not."""
        return self._read(table).where(F.col("load_id") == load_id)

    def published_loads(self) -> list[str]:
        """Every load that has a catalog row, replaced ones included: the
        dimension keys it was first to see stay."""
        return [r.load_id for r in self.catalog_history().where(F.col("load_id").isNotNull())
                .select("load_id").distinct().collect()]

    def dimension(self, name: str, published: list[str] | None = None) -> DataFrame:
        """A dimension's rows, but for those of loads that were never finished.
        ``published`` may pass :meth:`published_loads` for several reads."""
        published = self.published_loads() if published is None else published
        rows = self._read(name)
        return (rows.where(F.col("load_id").isNull() | F.col("load_id").isin(published))
                .select(*[c for c in rows.columns if c != "load_id"]))

    def star(self) -> Star:
        loads, published = self.current_loads(), self.published_loads()
        return Star(self._current("fact_postings", S.FACT_POSTINGS_COLUMNS, loads),
                    self._current("fact_skills", S.FACT_SKILLS_COLUMNS, loads),
                    {d.name: self.dimension(d.name, published) for d in S.ALL_DIMENSIONS},
                    self.catalog().drop("load_id"))

    # -- writing -------------------------------------------------------------

    def begin_load(self) -> str:
        """The id under which one run writes."""
        load_id = uuid.uuid4().hex
        self.own_loads.add(load_id)
        return load_id

    def append_fact(self, table: str, df: DataFrame, load_id: str) -> None:
        """Appends rows of one run.  ``rebalance`` lets AQE split a snapshot
        holding a large share of the rows over several tasks and files, and
        pack small snapshots together."""
        if self.buckets is not None:
            name = self._bucketed(table)
            bucket = F.pmod(F.hash("general_id"), F.lit(self.buckets))  # Spark's own rule: one file per bucket
            (df.withColumn("load_id", F.lit(load_id)).withColumn("_bucket", bucket)
             .hint("rebalance", "snapshot_id", "_bucket")
             .select(*self.spark.table(name).columns).write.insertInto(name))
            return
        (df.withColumn("load_id", F.lit(load_id))
         .hint("rebalance", "snapshot_id")
         .write.mode("append").partitionBy("snapshot_id", "load_id")
         .parquet(self.path(table)))

    def append_dimension(self, name: str, rows: DataFrame, load_id: str | None = None) -> None:
        """Appends keys that the dimension lacks.  Those of a load show once the
        catalog has a row of it; those without a load show at once."""
        (rows.withColumn("load_id", F.lit(load_id).cast("string"))
         .write.mode("append").partitionBy("load_id").parquet(self.path(name)))

    def append_catalog(self, rows: DataFrame) -> None:
        """Appends catalog rows; a snapshot's latest row becomes current."""
        cols = [*S.CATALOG_COLUMNS, "load_id"]
        if "load_id" not in rows.columns:
            rows = rows.withColumn("load_id", F.lit(None).cast("string"))
        (spread(rows.select(*cols), "snapshot_id").write.mode("append")
         .partitionBy(*self.PARTITIONS["dim_snapshot"]).parquet(self.path("dim_snapshot")))

    # -- removing ------------------------------------------------------------

    def stored_loads(self) -> DataFrame:
        """What lies on disk, whether readers see it or not: table_name,
        snapshot_id, load_id, n_rows and written_at.  Only the files' footers
        are read."""
        parts = [self._read(t).groupBy("snapshot_id", "load_id")
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.max("_metadata.file_modification_time").alias("written_at"))
                 .select(F.lit(t).alias("table_name"), "snapshot_id", "load_id", "n_rows", "written_at")
                 for t in self.FACTS]
        return parts[0].unionByName(parts[1])

    def replaced_loads(self, older_than: dt.timedelta = dt.timedelta(0)) -> DataFrame:
        """Facts on disk that no reader will ask for again: those of snapshots
        loaded anew, and those of interrupted loads, which no catalog row
        covers.  ``gone_at`` is when the next load took over, or when an
        interrupted one last wrote; ``older_than`` leaves out what readers that
        began before may still need."""
        order = Window.partitionBy("snapshot_id").orderBy("ingested_at", F.asc_nulls_first("load_id"))
        history = (self.catalog_history()
                   .select("snapshot_id", "load_id", F.lead("ingested_at").over(order).alias("replaced_at"),
                           F.lit(True).alias("finished")))
        gone_at = F.when(F.col("finished"), F.col("replaced_at")).otherwise(F.col("written_at"))
        before = F.lit(dt.datetime.now(dt.timezone.utc) - older_than).cast("timestamp")
        return (self.stored_loads().join(history, ["snapshot_id", "load_id"], "left")
                .withColumn("gone_at", gone_at).where(F.col("gone_at") <= before)
                .select("table_name", "snapshot_id", "load_id", "n_rows", "gone_at"))

    def remove_replaced_loads(self, older_than: dt.timedelta = dt.timedelta(0)) -> DataFrame:
        """Deletes the facts of :meth:`replaced_loads` that this object wrote.

        Returns all of them with whether they were removed; what earlier runs
        left is only listed, for whoever looks after the storage.  Current
        facts, dimensions and the catalog stay as they are, so readers see the
        same before and after.  Don't run it beside a load."""
        rows = []
        for r in self.replaced_loads(older_than).collect():  # one row per replaced load and table
            own = r.load_id in self.own_loads
            if own:
                remove_folder(self.spark, f"{self.path(r.table_name)}/snapshot_id={r.snapshot_id}/load_id={r.load_id}")
            rows.append((r.table_name, r.snapshot_id, r.load_id, r.n_rows, r.gone_at, own))
        return self.spark.createDataFrame(
            rows, "table_name string, snapshot_id string, load_id string, n_rows bigint, gone_at timestamp, removed boolean")
