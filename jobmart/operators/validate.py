"""Checks run before a snapshot is written, and data-quality reports.

A snapshot is loaded all or nothing: it fails when a posting has no id or
when a skill row names an ad its own postings file lacks.  The checks are
per-snapshot aggregates, so one bad delivery never blocks the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.functions.columns import assemble_date, parse_int
from jobmart.functions.snapshots import period_columns

KEYS = S.KEYS


def check_unique_postings(fact_postings: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct ads and whether they are equal.

    Counted in two partial aggregates (per ad, then per snapshot) rather
    than a distinct count, so the work spreads over all tasks."""
    per_ad = fact_postings.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("c"))
    return (per_ad.groupBy("snapshot_id")
            .agg(F.sum("c").cast("long").alias("n_post"),
                 F.count("general_id").alias("n_post_unique"))
            .withColumn("passes", F.col("n_post") == F.col("n_post_unique")))


def orphan_skill_counts(fact_postings: DataFrame, fact_skills: DataFrame) -> DataFrame:
    """Per snapshot with orphans: skill facts whose ad has no posting in the
    same snapshot.  Skills are first reduced to one row per ad, so the anti
    join shuffles one row per ad."""
    per_ad = fact_skills.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("c"))
    return (per_ad.join(fact_postings.select(*KEYS), KEYS, "left_anti")
            .groupBy("snapshot_id").agg(F.sum("c").cast("long").alias("n_orphan_skills")))


def check_orphan_skills(fact_postings: DataFrame, fact_skills: DataFrame,
                        snapshot_ids: DataFrame) -> DataFrame:
    """Per snapshot of ``snapshot_ids``: orphan skill facts and whether there
    are none.  ``snapshot_ids`` lists the delivered snapshots (one column)."""
    orphans = orphan_skill_counts(fact_postings, fact_skills)
    return (snapshot_ids.select("snapshot_id").distinct()
            .join(orphans, "snapshot_id", "left")
            .select("snapshot_id",
                    F.coalesce("n_orphan_skills", F.lit(0).cast("long")).alias("n_orphan_skills"))
            .withColumn("passes", F.col("n_orphan_skills") == 0))


def delivered_snapshots(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Distinct snapshot ids present in the postings or skills files."""
    return (postings.select("snapshot_id").unionByName(skills.select("snapshot_id"))
            .distinct())


def snapshot_failures(postings: DataFrame, fact_postings: DataFrame,
                      fact_skills: DataFrame) -> DataFrame:
    """Per delivered snapshot whether it may load, and why not.

    ``error`` is null for a loadable snapshot; otherwise it names the rows
    without an id and the orphan skill facts."""
    null_ids = (postings.groupBy("snapshot_id")
                .agg(F.count_if(F.col("general_id").isNull()).alias("n_null_id")))
    orphans = orphan_skill_counts(fact_postings, fact_skills)
    both = (null_ids.join(orphans, "snapshot_id", "full")
            .select("snapshot_id",
                    F.coalesce("n_null_id", F.lit(0)).alias("n_null_id"),
                    F.coalesce("n_orphan_skills", F.lit(0)).alias("n_orphan_skills")))
    error = F.concat_ws(
        "; ",
        F.when(F.col("n_null_id") > 0,
               F.format_string("%d postings row(s) without general_id", F.col("n_null_id"))),
        F.when(F.col("n_orphan_skills") > 0,
               F.format_string("%d skill row(s) without their posting",
                               F.col("n_orphan_skills"))))
    return both.select("snapshot_id",
                       F.when((F.col("n_null_id") > 0) | (F.col("n_orphan_skills") > 0), error)
                       .alias("error"))


def snapshot_load_stats(postings: DataFrame, fact_postings: DataFrame,
                        fact_skills: DataFrame) -> DataFrame:
    """Per delivered snapshot, in one job: the validation outcome (``error``,
    null when it may load) and the post-dedup counts its catalog row records
    (``n_postings``: distinct ads, ``n_skills``: skill facts)."""
    failures = snapshot_failures(postings, fact_postings, fact_skills)
    repeated = F.when(~F.col("passes"), F.format_string(
        "%d posting(s) repeat an ad", F.col("n_post") - F.col("n_post_unique")))
    n_post = check_unique_postings(fact_postings).select(
        "snapshot_id", F.col("n_post").alias("n_postings"), repeated.alias("repeated"))
    n_skill = fact_skills.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n_skills"))
    return (failures.join(n_post, "snapshot_id", "left").join(n_skill, "snapshot_id", "left")
            .select("snapshot_id",
                    F.nullif(F.concat_ws("; ", "error", "repeated"), F.lit("")).alias("error"),
                    F.coalesce("n_postings", F.lit(0).cast("long")).alias("n_postings"),
                    F.coalesce("n_skills", F.lit(0).cast("long")).alias("n_skills")))


def check_keys(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """Per table: rows, rows with a null key column, and rows beyond the
    first per key value."""
    parts = []
    for name, df in tables.items():
        cols = keys[name]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        per_key = (df.groupBy(*cols)
                   .agg(F.count(F.lit(1)).alias("c"), F.max(any_null).alias("null_key")))
        parts.append(per_key.agg(
            F.sum("c").cast("long").alias("n_rows"),
            F.sum(F.when(F.col("null_key"), F.col("c")).otherwise(0)).cast("long")
            .alias("n_null_keys"),
            F.sum(F.col("c") - 1).cast("long").alias("n_duplicate_keys"))
            .select(F.lit(name).alias("table_name"), "n_rows", "n_null_keys", "n_duplicate_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"),
                      F.coalesce("n_null_keys", F.lit(0).cast("long")).alias("n_null_keys"),
                      F.coalesce("n_duplicate_keys", F.lit(0).cast("long"))
                      .alias("n_duplicate_keys"))


def star_keys() -> dict[str, list[str]]:
    """Primary keys of the star tables."""
    out = {"fact_postings": KEYS, "fact_skills": S.FACT_SKILLS_COLUMNS}
    out.update({d.name: [d.key] for d in S.ALL_DIMENSIONS})
    out["dim_snapshot"] = ["snapshot_id"]
    return out


def required_columns_report(headers: DataFrame) -> DataFrame:
    """Per delivered file (``snapshot_id``, ``kind``, ``header`` array): the
    required columns its header lacks, sorted, and whether it passes.

    Names must match exactly, in skills files regardless of case, as the
    readers bind them.  Files without a readable header pass here; they fail
    for that."""
    required = F.create_map(
        F.lit("postings"), F.array(*[F.lit(c) for c in S.POSTINGS_REQUIRED]),
        F.lit("postings_raw"), F.array(*[F.lit(c) for c in S.COMPANIES_REQUIRED]),
        F.lit("skills"), F.array(*[F.lit(c) for c in S.SKILLS_REQUIRED]))
    need = F.coalesce(required[F.col("kind")], F.array().cast("array<string>"))
    names = F.when(F.col("kind") == "skills", F.transform("header", F.lower)).otherwise(F.col("header"))
    missing = F.when(F.col("header").isNull(), F.array().cast("array<string>")).otherwise(F.array_except(need, names))
    return (headers.select("snapshot_id", "kind", F.array_sort(missing).alias("missing"))
            .withColumn("passes", F.size("missing") == 0))


def id_parity(load_a: DataFrame, load_b: DataFrame) -> DataFrame:
    """Reconciles two loads given as (snapshot_id, general_id) rows: per
    snapshot the distinct ads of each and those present in only one.

    A tagged union and one aggregate per ad replace a full outer join."""
    tagged = (load_a.select(*KEYS, F.lit(1).alias("a"), F.lit(0).alias("b"))
              .unionByName(load_b.select(*KEYS, F.lit(0).alias("a"), F.lit(1).alias("b"))))
    per_ad = tagged.groupBy(*KEYS).agg(F.max("a").alias("a"), F.max("b").alias("b"))
    return per_ad.groupBy("snapshot_id").agg(
        F.sum("a").cast("long").alias("n_a"), F.sum("b").cast("long").alias("n_b"),
        F.count_if((F.col("a") == 1) & (F.col("b") == 0)).alias("n_only_a"),
        F.count_if((F.col("a") == 0) & (F.col("b") == 1)).alias("n_only_b"))


def snapshot_quality(postings: DataFrame, fact_postings: DataFrame,
                     fact_skills: DataFrame) -> DataFrame:
    """Per delivered postings snapshot: rows, rows without an id, repeated
    rows of an ad, impossible grab and expiry dates, rows grabbed before the
    snapshot's month, and orphan skill facts."""
    p = period_columns("snapshot_id")
    snap_idx = p["year"] * 12 + p["month"]
    grab_idx = parse_int("year_grab_date") * 12 + parse_int("month_grab_date")

    def bad(parts: list[str]) -> F.Column:
        present = F.col(parts[0]).isNotNull() & F.col(parts[1]).isNotNull() \
            & F.col(parts[2]).isNotNull()
        return F.when(present & assemble_date(*parts).isNull(), 1).otherwise(0)

    rows = postings.select(
        "snapshot_id", "general_id",
        bad(S.GRAB_PARTS).alias("bad_grab"), bad(S.EXPIRE_PARTS).alias("bad_expire"),
        F.when(grab_idx < snap_idx, 1).otherwise(0).alias("late"))
    per_ad = rows.groupBy("snapshot_id", "general_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("bad_grab").alias("bad_grab"),
        F.sum("bad_expire").alias("bad_expire"), F.sum("late").alias("late"))
    per_snapshot = per_ad.groupBy("snapshot_id").agg(
        F.sum("c").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("general_id").isNull(), F.col("c")).otherwise(0)).cast("long")
        .alias("n_null_id"),
        F.sum(F.when(F.col("general_id").isNotNull(), F.col("c") - 1).otherwise(0)).cast("long")
        .alias("n_repeat_rows"),
        F.sum("bad_grab").cast("long").alias("n_bad_grab_date"),
        F.sum("bad_expire").cast("long").alias("n_bad_expire_date"),
        F.sum("late").cast("long").alias("n_late"))
    orphans = orphan_skill_counts(fact_postings, fact_skills)
    return (per_snapshot.join(orphans, "snapshot_id", "left")
            .withColumn("n_orphan_skills",
                        F.coalesce("n_orphan_skills", F.lit(0).cast("long"))))


def label_drift(deduped: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per snapshot and posting dimension: the keys the snapshot delivers
    (``n_keys``) and how many of them arrive with labels other than the
    stored dimension row (``n_drifted``).

    Dimensions keep the first labels of a key, so a renamed occupation or a
    corrected city chain is silently ignored by later loads; this report
    shows where that happens.  Labels compare as a whole, null-safely.

    The ten keys of a posting are stacked in one pass and reduced to
    distinct (snapshot, dimension, key, labels) rows, which combine on the
    map side; only those meet the stored dimensions, which are bounded by
    their taxonomies."""
    def labels(spec: S.DimensionSpec) -> F.Column:
        return F.to_json(F.struct(*spec.attributes))

    delivered = (deduped.select("snapshot_id", F.inline(F.array(*[
        F.struct(F.lit(spec.name).alias("dimension"), F.col(spec.key).cast("string").alias("key"),
                 labels(spec).alias("labels"))
        for spec in S.POSTING_DIMENSIONS])))
        .where(F.col("key").isNotNull()).distinct())
    stored = reduce(DataFrame.unionByName, [
        dimensions[spec.name].select(F.lit(spec.name).alias("dimension"),
                                     F.col(spec.key).cast("string").alias("key"),
                                     labels(spec).alias("stored_labels"))
        for spec in S.POSTING_DIMENSIONS])
    differs = F.max((F.col("labels") != F.col("stored_labels")).cast("int")).alias("_drift")
    return (delivered.join(stored, ["dimension", "key"], "inner")
            .groupBy("snapshot_id", "dimension", "key").agg(differs)
            .groupBy("snapshot_id", "dimension")
            .agg(F.count(F.lit(1)).alias("n_keys"), F.sum("_drift").cast("long").alias("n_drifted"))
            .orderBy("snapshot_id", "dimension"))
