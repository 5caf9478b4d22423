"""Ads followed over time and across ids: the versions an ad went through,
and the vacancies that several ads advertise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.functions.columns import clean_text
from jobmart.functions.snapshots import period_columns, region_of
from jobmart.operators.components import connected_components

# What an ad offers: everything but its keys and dates.
TERMS = S.FACT_POSTINGS_COLUMNS[S.FACT_POSTINGS_COLUMNS.index("idcity"):]


def ad_history(fact_postings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The versions of each ad in each region, one row per version.

    A version lasts while successive snapshots of the region carry the ad with
    equal terms.  ``changed`` names the terms that differ from the version
    before: empty if the ad was only away for a while, null for the first.
    ``snapshots`` holds the snapshot_id of every snapshot with postings, which
    tells an ad that was away from one whose region had no delivery."""
    period = period_columns()
    in_region = Window.partitionBy(region_of("snapshot_id")).orderBy(
        period["year"], period["month"], "snapshot_id")
    places = (snapshots.select("snapshot_id").distinct()
              .select("snapshot_id", F.row_number().over(in_region).alias("place")))
    ad = ["region_code", "general_id"]
    in_time = Window.partitionBy(*ad).orderBy("place")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(t).eqNullSafe(F.col(f"before.{t}")), F.lit(t)) for t in sorted(TERMS)]))
    starts = (F.col("before").isNull() | (F.col("before.place") + 1 < F.col("place"))
              | (F.size("changed") > 0))
    return (fact_postings.select(*ad, "snapshot_id", *TERMS).join(places, "snapshot_id")
            .withColumn("before", F.lag(F.struct("place", *TERMS)).over(in_time))
            .withColumn("changed", F.when(F.col("before").isNotNull(), differing))
            .withColumn("version", F.sum(starts.cast("int")).over(in_time).cast("int"))
            .groupBy(*ad, "version")
            .agg(F.min_by("snapshot_id", "place").alias("first_snapshot_id"),
                 F.max_by("snapshot_id", "place").alias("last_snapshot_id"),
                 F.count(F.lit(1)).alias("n_snapshots"),
                 F.min_by("changed", "place").alias("changed"),
                 *[F.first(t).alias(t) for t in TERMS]))


def match_vacancies(fact_postings: DataFrame, titles: DataFrame) -> DataFrame:
    """The vacancy of every ad: general_id, vacancy_id (the smallest id among
    the vacancy's ads) and n_ads.

    Ads of one snapshot advertise the same vacancy if employer, city and title
    are known and equal, whatever their case; such links carry on from ad to ad
    and over all snapshots.  ``titles`` has the title of each ad and snapshot.

    Every ad is linked with the smallest id of its group only, so a large group
    makes as many links as it has ads."""
    place = ["snapshot_id", "employer", "idcity", "title"]
    ads = (fact_postings.select(*S.KEYS, F.lower("companyname").alias("employer"), "idcity")
           .join(titles.select(*S.KEYS, F.lower(clean_text("title")).alias("title")), S.KEYS, "left")
           .checkpoint())
    known = ads.dropna(subset=place)
    first = known.groupBy(*place).agg(F.min("general_id").alias("b"))
    links = (known.join(first, place).where("general_id != b")
             .select(F.col("general_id").alias("a"), "b").distinct())
    vacancies = (ads.select("general_id").distinct()
                 .join(connected_components(links).withColumnRenamed("node", "general_id"), "general_id", "left")
                 .select("general_id", F.coalesce("component", "general_id").alias("vacancy_id")))
    sizes = vacancies.groupBy("vacancy_id").agg(F.count(F.lit(1)).alias("n_ads"))
    return vacancies.join(sizes, "vacancy_id").select("general_id", "vacancy_id", "n_ads")


# ---------------------------------------------------------------------------
# The history in DuckDB SQL over the star tables, for the tests.

AD_HISTORY_SQL = f"""
, places AS (SELECT snapshot_id, row_number() OVER (PARTITION BY region_code ORDER BY
             CAST(split_part(snapshot_id, '_', 2) AS INTEGER), CAST(split_part(snapshot_id, '_', 3) AS INTEGER),
             snapshot_id) AS place FROM (SELECT DISTINCT snapshot_id, region_code FROM fact_postings))
, steps AS (SELECT *, lag(place) OVER ad AS place_before,
            {", ".join(f"lag({t}) OVER ad AS {t}_before" for t in TERMS)}
            FROM fact_postings JOIN places USING (snapshot_id)
            WINDOW ad AS (PARTITION BY region_code, general_id ORDER BY place))
, compared AS (SELECT *, list_filter([{", ".join(
    f"CASE WHEN {t} IS DISTINCT FROM {t}_before THEN '{t}' END" for t in sorted(TERMS))}],
    lambda t: t IS NOT NULL) AS differing FROM steps)
, versions AS (SELECT *, sum(CASE WHEN place_before = place - 1 AND len(differing) = 0 THEN 0 ELSE 1 END)
               OVER (PARTITION BY region_code, general_id ORDER BY place) AS version FROM compared)
SELECT region_code, general_id, CAST(version AS INTEGER) AS version,
       arg_min(snapshot_id, place) AS first_snapshot_id, arg_max(snapshot_id, place) AS last_snapshot_id,
       count(*) AS n_snapshots, CASE WHEN version > 1 THEN arg_min(differing, place) END AS changed,
       {", ".join(TERMS)}
FROM versions GROUP BY region_code, general_id, version, {", ".join(TERMS)}"""
