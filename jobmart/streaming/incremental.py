"""Streaming entry point: ingest snapshots as their archives land.

The stream carries listing rows (``path, size_bytes, modified_at``) of newly
landed files, in any batching.  A micro-batch is only a trigger: its rows
are appended to the store's arrivals table, then a sync runs over every
arrival so far, ingesting each snapshot whose three archives are all there
and which the catalog does not hold yet.  The catalog is the state, so a
replayed batch or a restart after a stop ingests nothing twice; the
streaming checkpoint only remembers which files the source has passed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobmart.plans.sync import DeliverySource, sync
from jobmart.plans.warehouse import Warehouse

LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"


def landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Files landing in a folder, as a stream of listing rows.  Archives must
    land by atomic rename, so a listed file is complete."""
    return (spark.readStream.format("binaryFile").option("pathGlobFilter", "*.zip")
            .load(folder)
            .select("path", F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at")))


def arrivals_path(store: Warehouse) -> str:
    return store.path("_arrivals")


def start_incremental_ingest(store: Warehouse, listing_stream: DataFrame,
                             deliveries: DeliverySource, checkpoint_location: str,
                             available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Starts the stream; returns the running query.

    ``available_now`` drains what has landed and stops (a scheduled run);
    otherwise ``processing_time`` (e.g. '1 hour') keeps it running."""
    spark = store.spark
    arrivals = arrivals_path(store)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, overwritten: a batch replayed after a
        # crash replaces its own rows instead of listing its files twice.
        (batch.select("path", "size_bytes", "modified_at")
         .write.mode("overwrite").parquet(f"{arrivals}/batch_id={batch_id}"))
        seen = (spark.read.schema(LISTING_SCHEMA + ", batch_id bigint")
                .option("basePath", arrivals).parquet(arrivals)
                .select("path", "size_bytes", "modified_at").distinct())
        sync(store, seen, deliveries, staged=None)

    writer = (listing_stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
