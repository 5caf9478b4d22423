"""Dimensions: shared by all snapshots, insert-only, first value wins.

One key can arrive with several labels (other case, accents, trailing
blanks).  The stored row never changes; among new rows the key takes the
whole row of its earliest snapshot in load order (year, month, region code,
snapshot id), and there the latest grab, then the earliest file row.

Every rule here is an aggregate of ``min(struct(order, row))`` per key.  It
combines partially on the map side, so a key held by a third of all
postings (a common contract type, one popular skill) never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.functions.columns import desc_rank, parse_int
from jobmart.functions.snapshots import load_order


def _posting_order() -> Column:
    """Which deduplicated posting row supplies a key's labels."""
    return F.struct(
        load_order("snapshot_id").alias("snapshot"),
        desc_rank(parse_int("year_grab_date")).alias("y"),
        desc_rank(parse_int("month_grab_date")).alias("m"),
        desc_rank(parse_int("day_grab_date")).alias("d"),
        F.col("_row").alias("row"),
    )


def build_dimension(deduped: DataFrame, spec: S.DimensionSpec) -> DataFrame:
    """One row per non-null key among deduplicated postings, all attributes
    from the key's first row in load order."""
    first = F.min(F.struct(_posting_order().alias("o"),
                           F.struct(*spec.attributes).alias("v"))).alias("_first")
    # Rows that differ in position only are reduced by a hash aggregate, so
    # the ordered minimum sorts few rows.
    rows = (deduped.where(F.col(spec.key).isNotNull())
            .groupBy(spec.key, *spec.attributes, "snapshot_id", *S.GRAB_PARTS)
            .agg(F.min("_row").alias("_row")))
    return (rows
            .groupBy(spec.key).agg(first)
            .select(spec.key, *[F.col(f"_first.v.{a}").alias(a) for a in spec.attributes]))


def posting_dimensions(deduped: DataFrame) -> dict[str, DataFrame]:
    """The ten posting dimensions, lazily, by table name."""
    return {spec.name: build_dimension(deduped, spec) for spec in S.POSTING_DIMENSIONS}


def dim_esco_skill(skills: DataFrame) -> DataFrame:
    """One row per non-null skill id with its 29 properties.

    Each property is a non-null value from the skill's rows in its earliest
    snapshot; later snapshots never replace it.  Rows with a null posting id
    still count.

    The skill rows are wide (long descriptions), so the earliest snapshot of
    each skill is found on narrow columns first: one ``min(load_order)``
    aggregate that combines on the map side, leaving one row per skill.  The
    wide rows are then filtered by a semi join against that result (bounded
    by the skill taxonomy, so AQE broadcasts it) before the only wide
    shuffle, which carries just the earliest snapshot's rows."""
    key, props = S.SKILL_KEY, S.SKILL_PROPERTIES
    rows = skills.where(F.col(key).isNotNull()).select(key, "snapshot_id", *props)
    first = (rows.select(key, "snapshot_id").distinct()
             .groupBy(key).agg(F.min(load_order("snapshot_id")).alias("_first"))
             .select(key, F.col("_first.s").alias("snapshot_id")))
    return (rows.join(first, [key, "snapshot_id"], "left_semi")
            .groupBy(key).agg(*[F.max(c).alias(c) for c in props]))


def upsert_dimension(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose key ``stored`` lacks: the rows to append.

    Stored rows are never updated; appending the result makes a re-run a
    no-op.  The anti join reads only the stored key column."""
    return incoming.join(stored.select(key), on=key, how="left_anti")


def key_first_snapshots(deduped: DataFrame, skills: DataFrame) -> DataFrame:
    """For every key of the eleven dimensions, the first snapshot in load
    order whose deduplicated postings (skill rows, for skills) hold it.

    This is the key set a serial load leaves behind: loading snapshots one
    at a time and inserting only unseen keys stores each key from its first
    snapshot.  One union and one partial aggregate replace the loop."""
    keys = F.array(*[
        F.struct(F.lit(spec.name).alias("dimension"), F.col(spec.key).alias("key_value"))
        for spec in S.POSTING_DIMENSIONS])
    posting_keys = (deduped.select("snapshot_id", F.inline(keys))
                    .where(F.col("key_value").isNotNull()))
    skill_keys = (skills.where(F.col(S.SKILL_KEY).isNotNull())
                  .select("snapshot_id", F.lit(S.SKILL_DIMENSION.name).alias("dimension"),
                          F.col(S.SKILL_KEY).alias("key_value")))
    first = F.min(load_order("snapshot_id")).alias("_first")
    return (posting_keys.unionByName(skill_keys).distinct()
            .groupBy("dimension", "key_value").agg(first)
            .select("dimension", "key_value", F.col("_first.s").alias("first_snapshot_id")))
