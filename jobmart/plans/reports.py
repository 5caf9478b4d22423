"""Labour-market reports over the star schema.

Every report takes the fact and dimension DataFrames it needs, so it runs
on a stored star or on one derived from deliveries.  Filters go in before
the call (see :mod:`jobmart.plans.read`), where they prune partitions.

Two habits keep them cheap at scale:

* Skill reports first reduce ``fact_skills`` to one row per posting (a
  partially combined count), so the fact-to-fact join shuffles one row per
  ad instead of about nine.
* Dimensions are joined without hints: stored ones are broadcast by their
  file size, derived ones by AQE once their measured size is known, and a
  dimension above the threshold falls back to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.functions.snapshots import load_order, period_columns

KEYS = S.KEYS


def _top(df: DataFrame, k: int, count_col: str, key: str) -> DataFrame:
    """The k rows with the largest count, ties by key ascending, null last.
    Plans as one TakeOrderedAndProject: each task keeps k rows."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last()).limit(k)


def _occupation_of_postings(fact_postings: DataFrame, dim_esco_occupation: DataFrame,
                            *extra: str) -> DataFrame:
    """Postings with their level-4 ESCO occupation (null when unknown)."""
    occ = dim_esco_occupation.select("idesco_level_5", "idesco_level_4")
    return (fact_postings.select(*KEYS, "idesco_level_5", *extra)
            .join(occ, "idesco_level_5", "left"))


def _skills_per_posting(fact_skills: DataFrame, flags: dict[str, Column] | None = None,
                        dim_esco_skill: DataFrame | None = None) -> DataFrame:
    """One row per (snapshot_id, general_id) with its number of skill rows and,
    for each flag, how many of them carry it."""
    fs = fact_skills.select(*KEYS, S.SKILL_KEY)
    if flags:
        fs = fs.join(dim_esco_skill, S.SKILL_KEY, "left")
    aggs = [F.count(F.lit(1)).alias("n_skill_rows")]
    aggs += [F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in (flags or {}).items()]
    return fs.groupBy(*KEYS).agg(*aggs)


def green_share_by_sector(fact_postings: DataFrame, fact_skills: DataFrame,
                          dim_sector: DataFrame, dim_esco_skill: DataFrame) -> DataFrame:
    """Per macro sector of the posting's sector, the share of its skill rows
    flagged green ('Y'; null and other flags count as not green)."""
    per_post = _skills_per_posting(
        fact_skills, {"n_green": F.col("esco_v0101_green") == "Y"},
        dim_esco_skill.select(S.SKILL_KEY, "esco_v0101_green"))
    sector = dim_sector.select("idsector", "idmacro_sector", "macro_sector")
    posts = fact_postings.select(*KEYS, "idsector").join(sector, "idsector", "left")
    return (per_post.join(posts, KEYS, "inner")
            .groupBy("idmacro_sector")
            .agg(F.min("macro_sector").alias("macro_sector"),
                 (F.sum("n_green") / F.sum("n_skill_rows")).cast("double").alias("green_share"),
                 F.sum("n_skill_rows").cast("long").alias("n_skill_rows"))
            .orderBy(F.col("green_share").desc(), F.col("idmacro_sector").asc_nulls_last()))


def green_share_trend(fact_postings: DataFrame, fact_skills: DataFrame,
                      dim_esco_skill: DataFrame) -> DataFrame:
    """Per snapshot period (region, year, month), the share of skill rows
    flagged green among those whose posting is stored."""
    per_post = _skills_per_posting(
        fact_skills, {"n_green": F.col("esco_v0101_green") == "Y"},
        dim_esco_skill.select(S.SKILL_KEY, "esco_v0101_green"))
    p = period_columns("snapshot_id")
    return (per_post.join(fact_postings.select(*KEYS), KEYS, "left_semi")
            .groupBy(p["region_code"].alias("region_code"), p["year"].alias("year"),
                     p["month"].alias("month"))
            .agg((F.sum("n_green") / F.sum("n_skill_rows")).cast("double").alias("green_share"),
                 F.sum("n_skill_rows").cast("long").alias("n_skill_rows"))
            .orderBy("region_code", "year", "month"))


def digital_skill_share_by_occupation(fact_postings: DataFrame, fact_skills: DataFrame,
                                      dim_esco_occupation: DataFrame,
                                      dim_esco_skill: DataFrame) -> DataFrame:
    """Per level-4 occupation, the share of its skill rows that are digital
    skills (a non-null digital pillar)."""
    per_post = _skills_per_posting(
        fact_skills, {"n_digital": F.col("pillar_digitalskills").isNotNull()},
        dim_esco_skill.select(S.SKILL_KEY, "pillar_digitalskills"))
    posts = _occupation_of_postings(fact_postings, dim_esco_occupation)
    return (per_post.join(posts, KEYS, "inner")
            .groupBy("idesco_level_4")
            .agg((F.sum("n_digital") / F.sum("n_skill_rows")).cast("double").alias("digital_share"),
                 F.sum("n_skill_rows").cast("long").alias("n_skill_rows"))
            .orderBy(F.col("n_skill_rows").desc(), F.col("idesco_level_4").asc_nulls_last()))


def salary_by_occupation(fact_postings: DataFrame, dim_esco_occupation: DataFrame) -> DataFrame:
    """Per level-4 occupation: postings, postings stating a salary, and the
    mean stated yearly salary."""
    posts = _occupation_of_postings(fact_postings, dim_esco_occupation, "salaryvalue")
    return (posts.groupBy("idesco_level_4")
            .agg(F.count(F.lit(1)).alias("n_postings"),
                 F.count("salaryvalue").alias("n_salary"),
                 F.avg("salaryvalue").alias("avg_salary"))
            .orderBy(F.col("n_postings").desc(), F.col("idesco_level_4").asc_nulls_last()))


def skills_per_occupation(fact_postings: DataFrame, fact_skills: DataFrame,
                          dim_esco_occupation: DataFrame) -> DataFrame:
    """Skill rows per level-4 occupation of their posting; orphans excluded."""
    per_post = _skills_per_posting(fact_skills)
    posts = _occupation_of_postings(fact_postings, dim_esco_occupation)
    return (per_post.join(posts, KEYS, "inner")
            .groupBy("idesco_level_4")
            .agg(F.sum("n_skill_rows").cast("long").alias("n"))
            .orderBy(F.col("n").desc(), F.col("idesco_level_4").asc_nulls_last()))


def top_occupations(fact_postings: DataFrame, dim_esco_occupation: DataFrame,
                    k: int = 10) -> DataFrame:
    """The k level-4 ESCO occupations with most postings (unknown ones form
    the null group), with a label the dimension holds for each."""
    occ = dim_esco_occupation.select("idesco_level_5", "idesco_level_4", "esco_level_4")
    counts = (fact_postings.select("idesco_level_5").join(occ, "idesco_level_5", "left")
              .groupBy("idesco_level_4")
              .agg(F.min("esco_level_4").alias("esco_level_4"), F.count(F.lit(1)).alias("n")))
    return _top(counts, k, "n", "idesco_level_4").select("idesco_level_4", "esco_level_4", "n")


def top_occupations_level5(fact_postings: DataFrame, k: int = 10) -> DataFrame:
    """The k level-5 ESCO codes with most postings, straight from the fact."""
    counts = fact_postings.groupBy("idesco_level_5").agg(F.count(F.lit(1)).alias("n"))
    return _top(counts, k, "n", "idesco_level_5")


def first_top_occupation(fact_postings: DataFrame, dim_esco_occupation: DataFrame) -> DataFrame:
    """One row: the most frequent known level-4 occupation."""
    return (top_occupations(fact_postings, dim_esco_occupation)
            .where(F.col("idesco_level_4").isNotNull())
            .orderBy(F.col("n").desc(), F.col("idesco_level_4").asc())
            .limit(1).select("idesco_level_4"))


def top_skills_for_occupation(fact_postings: DataFrame, fact_skills: DataFrame,
                              dim_esco_occupation: DataFrame, dim_esco_skill: DataFrame,
                              occupation: str | DataFrame, k: int = 20) -> DataFrame:
    """The k skills with most rows among postings of one level-4 occupation.

    ``occupation`` is a code, or a DataFrame holding it (for example
    :func:`first_top_occupation`), which keeps the whole report lazy; with
    several codes their postings count together."""
    posts = _occupation_of_postings(fact_postings, dim_esco_occupation)
    if isinstance(occupation, DataFrame):
        posts = posts.join(occupation.select("idesco_level_4"), "idesco_level_4", "left_semi")
    else:
        posts = posts.where(F.col("idesco_level_4") == occupation)
    counts = (fact_skills.select(*KEYS, S.SKILL_KEY)
              .join(posts.select(*KEYS), KEYS, "left_semi")
              .groupBy(S.SKILL_KEY).agg(F.count(F.lit(1)).alias("n")))
    top = _top(counts, k, "n", S.SKILL_KEY)
    labels = dim_esco_skill.select(S.SKILL_KEY, "escoskill_level_3")
    return (top.join(labels, S.SKILL_KEY, "left")
            .select(S.SKILL_KEY, "escoskill_level_3", "n")
            .orderBy(F.col("n").desc(), F.col(S.SKILL_KEY).asc()))


def top_skills_all_occupations(fact_postings: DataFrame, fact_skills: DataFrame,
                               dim_esco_occupation: DataFrame, k: int = 20) -> DataFrame:
    """For every known level-4 occupation, its k most demanded skills, ranked.

    Counting per (occupation, skill) combines partially, so a dominant
    occupation is spread over all tasks; the ranking window then sees at
    most one row per distinct skill of an occupation."""
    posts = (_occupation_of_postings(fact_postings, dim_esco_occupation)
             .where(F.col("idesco_level_4").isNotNull()).select(*KEYS, "idesco_level_4"))
    counts = (fact_skills.select(*KEYS, S.SKILL_KEY).join(posts, KEYS, "inner")
              .groupBy("idesco_level_4", S.SKILL_KEY).agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("idesco_level_4").orderBy(F.col("n").desc(), F.col(S.SKILL_KEY).asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("idesco_level_4", F.col("rank").cast("int").alias("rank"), S.SKILL_KEY, "n"))


def postings_by_macro_sector(fact_postings: DataFrame, dim_sector: DataFrame) -> DataFrame:
    """Postings per macro sector of their sector (unknown sectors: null group)."""
    sector = dim_sector.select("idsector", "idmacro_sector")
    return (fact_postings.select("idsector").join(sector, "idsector", "left")
            .groupBy("idmacro_sector").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("idmacro_sector").asc_nulls_last()))


def distinct_postings(fact_postings: DataFrame) -> DataFrame:
    """Rows and distinct ads per region, plus a null-region row for all of
    them together; an ad counts once however many snapshots carry it."""
    per_ad = (fact_postings.groupBy("region_code", "general_id")
              .agg(F.count(F.lit(1)).alias("c")))
    per_region = per_ad.groupBy("region_code").agg(
        F.sum("c").cast("long").alias("n_postings"), F.count(F.lit(1)).alias("n_distinct"))
    overall = (per_ad.groupBy("general_id").agg(F.sum("c").alias("c"))
               .agg(F.sum("c").cast("long").alias("n_postings"),
                    F.count(F.lit(1)).alias("n_distinct"))
               .select(F.lit(None).cast("string").alias("region_code"), "n_postings",
                       "n_distinct"))
    return per_region.unionByName(overall).orderBy(F.col("region_code").asc_nulls_last())


def top_companies(fact_postings: DataFrame, k: int = 20) -> DataFrame:
    """The k companies with most postings; names compare exactly."""
    counts = (fact_postings.where(F.col("companyname").isNotNull())
              .groupBy("companyname").agg(F.count(F.lit(1)).alias("n")))
    return _top(counts, k, "n", "companyname")


def skills_by_region(fact_skills: DataFrame, k: int = 10) -> DataFrame:
    """The k most demanded skills of each region, ranked from 1."""
    p = period_columns("snapshot_id")
    counts = (fact_skills.groupBy(p["region_code"].alias("region_code"), S.SKILL_KEY)
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("region_code").orderBy(F.col("n").desc(), F.col(S.SKILL_KEY).asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("region_code", F.col("rank").cast("int").alias("rank"), S.SKILL_KEY, "n"))


def postings_by_region_month(fact_postings: DataFrame) -> DataFrame:
    """Per region and snapshot month: postings, and the ads new that month
    (no posting in the same region's snapshot of the previous month).

    The months of each ad meet in one aggregate, where each looks for the one
    before it."""
    p = period_columns("snapshot_id")
    posts = fact_postings.select(p["region_code"].alias("region_code"), "general_id",
                                 F.struct(p["year"].alias("year"), p["month"].alias("month")).alias("at"))
    index = lambda at: at["year"] * 12 + at["month"]
    ads = posts.groupBy("region_code", "general_id").agg(F.collect_list("at").alias("months"))
    at = ads.select("region_code", F.transform("months", index).alias("seen"), F.explode("months").alias("at"))
    known = F.col("at.month").between(1, 12) & F.array_contains("seen", index(F.col("at")) - 1)
    return (at.groupBy("region_code", "at.year", "at.month")
            .agg(F.count(F.lit(1)).alias("n_postings"), F.count_if(~F.coalesce(known, F.lit(False))).alias("n_new"))
            .orderBy("region_code", "year", "month"))


def ad_persistence(fact_postings: DataFrame) -> DataFrame:
    """Per (region, ad): how many snapshots carry it, and the first and last
    snapshot period."""
    p = period_columns("snapshot_id")
    period = F.struct(p["year"].alias("year"), p["month"].alias("month"))
    return (fact_postings.groupBy("region_code", "general_id")
            .agg(F.count(F.lit(1)).alias("n_snapshots"),
                 F.min(period).alias("_first"), F.max(period).alias("_last"))
            .select("region_code", "general_id", "n_snapshots",
                    F.col("_first.year").alias("first_year"),
                    F.col("_first.month").alias("first_month"),
                    F.col("_last.year").alias("last_year"),
                    F.col("_last.month").alias("last_month")))


def approx_distinct_postings(fact_postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ads per region (HyperLogLog++, relative standard
    deviation ``rsd``): fixed memory per region however large the store."""
    return (fact_postings.groupBy("region_code")
            .agg(F.approx_count_distinct("general_id", rsd).cast("long").alias("approx_distinct"))
            .orderBy("region_code"))


def approx_salary_quantiles(fact_postings: DataFrame, dim_sector: DataFrame,
                            accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles of stated salary per macro sector (rank error
    about n/accuracy), with the exact number of salaries."""
    sector = dim_sector.select("idsector", "idmacro_sector")
    q = F.percentile_approx("salaryvalue", [0.25, 0.5, 0.75], accuracy)
    return (fact_postings.where(F.col("salaryvalue").isNotNull())
            .select("idsector", "salaryvalue").join(sector, "idsector", "left")
            .groupBy("idmacro_sector")
            .agg(F.count(F.lit(1)).alias("n_salary"), q.alias("_q"))
            .select("idmacro_sector", "n_salary", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
            .orderBy(F.col("idmacro_sector").asc_nulls_last()))


def skill_demand_change(fact_skills: DataFrame) -> DataFrame:
    """Month-over-month change in skill mentions, per region and skill.

    One row per region, observed month and skill mentioned in that month or
    in the month before: ``n`` skill rows this month (0 when none),
    ``n_prev`` in the previous calendar month (null when the region has no
    skill rows that month) and ``change = n - n_prev``.  A month is observed
    for a region when it has skill rows; snapshots of one region and period
    count together.

    Everything after the first aggregate works on (region, month, skill)
    counts, bounded by regions x months x the skill taxonomy, so the outer
    join shuffles counts rather than skill rows."""
    p = period_columns("snapshot_id")
    month_index = (p["year"] * 12 + p["month"] - 1).alias("_m")
    counts = (fact_skills.groupBy(p["region_code"].alias("region_code"), month_index, S.SKILL_KEY)
              .agg(F.count(F.lit(1)).alias("n")))
    observed = counts.select("region_code", "_m").distinct()
    previous = counts.select("region_code", (F.col("_m") + 1).alias("_m"), S.SKILL_KEY,
                             F.col("n").alias("n_prev"))
    prev_observed = observed.select("region_code", (F.col("_m") + 1).alias("_m"),
                                    F.lit(True).alias("_prev_seen"))
    cells = (counts.join(previous, ["region_code", "_m", S.SKILL_KEY], "full")
             .join(observed, ["region_code", "_m"], "left_semi")
             .join(prev_observed, ["region_code", "_m"], "left"))
    n = F.coalesce(F.col("n"), F.lit(0).cast("long"))
    n_prev = F.when(F.col("_prev_seen"), F.coalesce(F.col("n_prev"), F.lit(0).cast("long")))
    return cells.select(
        "region_code",
        F.floor(F.col("_m") / 12).cast("int").alias("year"),
        (F.pmod(F.col("_m"), F.lit(12)) + 1).cast("int").alias("month"),
        S.SKILL_KEY, n.alias("n"), n_prev.alias("n_prev"), (n - n_prev).alias("change"))


def occupation_contract_mix(fact_postings: DataFrame, dim_esco_occupation: DataFrame,
                            dim_contract: DataFrame) -> DataFrame:
    """Per level-4 occupation, the postings of each contract type and their
    share of the occupation's postings; unknown occupations and postings
    without a contract form null groups.

    The share's window runs over the aggregated counts, so each of its
    partitions holds one row per contract type, however many postings an
    occupation has."""
    counts = (_occupation_of_postings(fact_postings, dim_esco_occupation, "idcontract")
              .groupBy("idesco_level_4", "idcontract").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("idesco_level_4"))
    labels = dim_contract.select("idcontract", "contract")
    return (counts.join(labels, "idcontract", "left")
            .select("idesco_level_4", "idcontract", "contract", "n",
                    (F.col("n") / total).cast("double").alias("share"))
            .orderBy(F.col("idesco_level_4").asc_nulls_last(), F.col("n").desc(),
                     F.col("idcontract").asc_nulls_last()))


def salary_by_region_month(fact_postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region and snapshot month: postings, postings stating a salary,
    and the mean, smallest, median and largest stated salary.

    The median comes from a mergeable quantile sketch (``percentile_approx``),
    so a region holding most of the postings is summarised in fixed memory
    per task instead of being sorted in one; its rank error is at most
    n/``accuracy`` and it is exact for groups of fewer than ``accuracy``
    salaries.  It is the lower median: a stated value, never an average of
    two."""
    p = period_columns("snapshot_id")
    salary = F.col("salaryvalue")
    return (fact_postings.groupBy(p["region_code"].alias("region_code"),
                                  p["year"].alias("year"), p["month"].alias("month"))
            .agg(F.count(F.lit(1)).alias("n_postings"), F.count(salary).alias("n_salary"),
                 F.avg(salary).alias("avg_salary"), F.min(salary).alias("min_salary"),
                 F.percentile_approx(salary, 0.5, accuracy).alias("median_salary"),
                 F.max(salary).alias("max_salary"))
            .orderBy("region_code", "year", "month"))


def vacancy_duration_by_occupation(fact_postings: DataFrame,
                                   dim_esco_occupation: DataFrame) -> DataFrame:
    """How long ads stay online, per level-4 occupation: the ads, and the
    mean and largest number of snapshots carrying an ad.  An ad is a
    (region, general_id) pair and takes the occupation of its latest
    snapshot in load order; unknown occupations form the null group.

    The first aggregate is keyed by ad, so it combines partially and no
    group is larger than the snapshots of one ad."""
    per_ad = (fact_postings.groupBy("region_code", "general_id")
              .agg(F.count(F.lit(1)).alias("n_snapshots"),
                   F.max_by("idesco_level_5", load_order("snapshot_id")).alias("idesco_level_5")))
    occ = dim_esco_occupation.select("idesco_level_5", "idesco_level_4")
    return (per_ad.join(occ, "idesco_level_5", "left")
            .groupBy("idesco_level_4")
            .agg(F.count(F.lit(1)).alias("n_ads"),
                 F.avg("n_snapshots").alias("avg_snapshots"),
                 F.max("n_snapshots").alias("max_snapshots"))
            .orderBy(F.col("n_ads").desc(), F.col("idesco_level_4").asc_nulls_last()))


def company_skill_profile(fact_postings: DataFrame, fact_skills: DataFrame,
                          dim_esco_skill: DataFrame, k_companies: int = 10,
                          k_skills: int = 10) -> DataFrame:
    """The ``k_skills`` most demanded skills of each of the ``k_companies``
    companies with most postings, ranked from 1, with the skill label.

    Only the k company names are broadcast (a proven size bound).  Skill
    rows meet their postings on the posting key, so a company holding a
    third of all postings is spread over every task; the count per
    (company, skill) combines partially and the ranking window sees one row
    per distinct skill of a company."""
    top = top_companies(fact_postings, k_companies).select("companyname")
    posts = (fact_postings.select(*KEYS, "companyname")
             .join(F.broadcast(top), "companyname", "left_semi"))
    counts = (fact_skills.select(*KEYS, S.SKILL_KEY).join(posts, KEYS, "inner")
              .groupBy("companyname", S.SKILL_KEY).agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("companyname").orderBy(F.col("n").desc(), F.col(S.SKILL_KEY).asc())
    labels = dim_esco_skill.select(S.SKILL_KEY, "escoskill_level_3")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k_skills)
            .join(labels, S.SKILL_KEY, "left")
            .select("companyname", F.col("rank").cast("int").alias("rank"), S.SKILL_KEY,
                    "escoskill_level_3", "n"))


def posting_lifetime_by_source(fact_postings: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Per job board: postings, postings with both a grab and an expiry
    date, the mean, smallest and largest number of days between them, and
    how many expire before they were grabbed (a sign of bad dates at that
    source).  Postings without a source form the null group."""
    days = F.datediff("expire_date", "grab_date")
    labels = dim_source.select("source", "source_category_analysis")
    return (fact_postings.groupBy("source")
            .agg(F.count(F.lit(1)).alias("n_postings"), F.count(days).alias("n_dated"),
                 F.avg(days).alias("avg_days"), F.min(days).alias("min_days"),
                 F.max(days).alias("max_days"), F.count_if(days < 0).alias("n_negative"))
            .join(labels, "source", "left")
            .select("source", "source_category_analysis", "n_postings", "n_dated", "avg_days",
                    "min_days", "max_days", "n_negative")
            .orderBy(F.col("n_postings").desc(), F.col("source").asc_nulls_last()))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of each report, to be prefixed with
# jobmart.plans.star.STAR_SQL; tests compare the Spark jobs with it.

_SKILL_ROWS_OF_POSTINGS = (
    "FROM fact_skills fs JOIN fact_postings fp USING (snapshot_id, general_id) "
    "LEFT JOIN dim_esco_skill sk USING (idescoskill_level_3) ")
_LEVEL4 = "LEFT JOIN dim_esco_occupation eo ON fp.idesco_level_5 = eo.idesco_level_5 "

GREEN_SHARE_BY_SECTOR_SQL = (
    "SELECT ds.idmacro_sector, min(ds.macro_sector) AS macro_sector, "
    "avg(CASE WHEN sk.esco_v0101_green = 'Y' THEN 1.0 ELSE 0.0 END)::DOUBLE AS green_share, "
    "count(*) AS n_skill_rows " + _SKILL_ROWS_OF_POSTINGS
    + "LEFT JOIN dim_sector ds ON fp.idsector = ds.idsector GROUP BY ds.idmacro_sector")

GREEN_SHARE_TREND_SQL = (
    "SELECT split_part(snapshot_id, '_', 1) AS region_code, "
    "CAST(split_part(snapshot_id, '_', 2) AS INTEGER) AS year, "
    "CAST(split_part(snapshot_id, '_', 3) AS INTEGER) AS month, "
    "avg(CASE WHEN sk.esco_v0101_green = 'Y' THEN 1.0 ELSE 0.0 END)::DOUBLE AS green_share, "
    "count(*) AS n_skill_rows " + _SKILL_ROWS_OF_POSTINGS + "GROUP BY ALL")

DIGITAL_SKILL_SHARE_BY_OCCUPATION_SQL = (
    "SELECT eo.idesco_level_4, "
    "avg(CASE WHEN sk.pillar_digitalskills IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE AS digital_share, "
    "count(*) AS n_skill_rows " + _SKILL_ROWS_OF_POSTINGS + _LEVEL4 + "GROUP BY ALL")

SALARY_BY_OCCUPATION_SQL = (
    "SELECT eo.idesco_level_4, count(*) AS n_postings, count(salaryvalue) AS n_salary, "
    "avg(salaryvalue) AS avg_salary FROM fact_postings fp " + _LEVEL4 + "GROUP BY ALL")

SKILLS_PER_OCCUPATION_SQL = (
    "SELECT eo.idesco_level_4, count(*) AS n " + _SKILL_ROWS_OF_POSTINGS + _LEVEL4 + "GROUP BY ALL")

TOP_OCCUPATIONS_SQL = (
    "SELECT eo.idesco_level_4, min(eo.esco_level_4) AS esco_level_4, count(*) AS n "
    "FROM fact_postings fp " + _LEVEL4
    + "GROUP BY ALL ORDER BY n DESC, idesco_level_4 ASC NULLS LAST LIMIT 10")

TOP_OCCUPATIONS_LEVEL5_SQL = (
    "SELECT idesco_level_5, count(*) AS n FROM fact_postings GROUP BY ALL "
    "ORDER BY n DESC, idesco_level_5 ASC NULLS LAST LIMIT 10")

TOP_SKILLS_FOR_OCCUPATION_SQL = (
    ", occ AS (" + TOP_OCCUPATIONS_SQL + "), o AS (SELECT idesco_level_4 FROM occ "
    "WHERE idesco_level_4 IS NOT NULL ORDER BY n DESC, idesco_level_4 LIMIT 1) "
    "SELECT fs.idescoskill_level_3, min(sk.escoskill_level_3) AS escoskill_level_3, count(*) AS n "
    + _SKILL_ROWS_OF_POSTINGS + _LEVEL4
    + "WHERE eo.idesco_level_4 = (SELECT idesco_level_4 FROM o) "
    "GROUP BY ALL ORDER BY n DESC, idescoskill_level_3 LIMIT 20")

TOP_SKILLS_ALL_OCCUPATIONS_SQL = (
    "SELECT idesco_level_4, CAST(rank AS INTEGER) AS rank, idescoskill_level_3, n FROM ("
    "SELECT *, row_number() OVER (PARTITION BY idesco_level_4 ORDER BY n DESC, idescoskill_level_3) AS rank "
    "FROM (SELECT eo.idesco_level_4, fs.idescoskill_level_3, count(*) AS n "
    + _SKILL_ROWS_OF_POSTINGS + _LEVEL4
    + "WHERE eo.idesco_level_4 IS NOT NULL GROUP BY ALL)) WHERE rank <= 20")

POSTINGS_BY_MACRO_SECTOR_SQL = (
    "SELECT ds.idmacro_sector, count(*) AS n FROM fact_postings fp "
    "LEFT JOIN dim_sector ds ON fp.idsector = ds.idsector GROUP BY ALL "
    "ORDER BY n DESC, idmacro_sector ASC NULLS LAST")

DISTINCT_POSTINGS_SQL = (
    "SELECT region_code, count(*) AS n_postings, count(DISTINCT general_id) AS n_distinct "
    "FROM fact_postings GROUP BY ROLLUP (region_code)")

TOP_COMPANIES_SQL = (
    "SELECT companyname, count(*) AS n FROM fact_postings WHERE companyname IS NOT NULL "
    "GROUP BY ALL ORDER BY n DESC, companyname COLLATE \"binary\" LIMIT 20")

SKILLS_BY_REGION_SQL = (
    "SELECT region_code, CAST(rank AS INTEGER) AS rank, idescoskill_level_3, n FROM ("
    "SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY n DESC, idescoskill_level_3) AS rank "
    "FROM (SELECT split_part(snapshot_id, '_', 1) AS region_code, idescoskill_level_3, count(*) AS n "
    "FROM fact_skills GROUP BY ALL)) WHERE rank <= 10")

POSTINGS_BY_REGION_MONTH_SQL = (
    ", fpp AS (SELECT region_code, CAST(split_part(snapshot_id, '_', 2) AS INTEGER) AS year, "
    "CAST(split_part(snapshot_id, '_', 3) AS INTEGER) AS month, general_id FROM fact_postings) "
    "SELECT region_code, year, month, count(*) AS n_postings, "
    "count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fpp q WHERE q.region_code = fpp.region_code "
    "AND q.general_id = fpp.general_id AND q.year * 12 + q.month = fpp.year * 12 + fpp.month - 1)) AS n_new "
    "FROM fpp GROUP BY ALL")

AD_PERSISTENCE_SQL = (
    ", fpp AS (SELECT region_code, general_id, CAST(split_part(snapshot_id, '_', 2) AS INTEGER) AS y, "
    "CAST(split_part(snapshot_id, '_', 3) AS INTEGER) AS m FROM fact_postings) "
    "SELECT region_code, general_id, count(*) AS n_snapshots, "
    "arg_min(y, y * 12 + m) AS first_year, arg_min(m, y * 12 + m) AS first_month, "
    "arg_max(y, y * 12 + m) AS last_year, arg_max(m, y * 12 + m) AS last_month FROM fpp GROUP BY ALL")

_PERIOD_OF_SNAPSHOT = (
    "CAST(split_part(snapshot_id, '_', 2) AS INTEGER) AS y, "
    "CAST(split_part(snapshot_id, '_', 3) AS INTEGER) AS m")

SKILL_DEMAND_CHANGE_SQL = (
    ", c AS (SELECT split_part(snapshot_id, '_', 1) AS region_code, "
    "CAST(split_part(snapshot_id, '_', 2) AS INTEGER) * 12 "
    "+ CAST(split_part(snapshot_id, '_', 3) AS INTEGER) - 1 AS mi, idescoskill_level_3, "
    "count(*) AS n FROM fact_skills GROUP BY ALL), "
    "obs AS (SELECT DISTINCT region_code, mi FROM c), "
    "cells AS (SELECT region_code, mi, idescoskill_level_3 FROM c "
    "UNION SELECT region_code, mi + 1, idescoskill_level_3 FROM c) "
    "SELECT k.region_code, CAST(k.mi // 12 AS INTEGER) AS year, CAST(k.mi % 12 + 1 AS INTEGER) AS month, "
    "k.idescoskill_level_3, coalesce(cur.n, 0) AS n, "
    "CASE WHEN po.mi IS NOT NULL THEN coalesce(pr.n, 0) END AS n_prev, "
    "coalesce(cur.n, 0) - CASE WHEN po.mi IS NOT NULL THEN coalesce(pr.n, 0) END AS change "
    "FROM cells k JOIN obs o ON o.region_code = k.region_code AND o.mi = k.mi "
    "LEFT JOIN c cur ON cur.region_code = k.region_code AND cur.mi = k.mi "
    "AND cur.idescoskill_level_3 IS NOT DISTINCT FROM k.idescoskill_level_3 "
    "LEFT JOIN c pr ON pr.region_code = k.region_code AND pr.mi = k.mi - 1 "
    "AND pr.idescoskill_level_3 IS NOT DISTINCT FROM k.idescoskill_level_3 "
    "LEFT JOIN obs po ON po.region_code = k.region_code AND po.mi = k.mi - 1")

OCCUPATION_CONTRACT_MIX_SQL = (
    "SELECT eo.idesco_level_4, fp.idcontract, min(dc.contract) AS contract, count(*) AS n, "
    "(count(*) / sum(count(*)) OVER (PARTITION BY eo.idesco_level_4))::DOUBLE AS share "
    "FROM fact_postings fp " + _LEVEL4
    + "LEFT JOIN dim_contract dc ON fp.idcontract = dc.idcontract "
    "GROUP BY eo.idesco_level_4, fp.idcontract")

SALARY_BY_REGION_MONTH_SQL = (
    "SELECT region_code, CAST(split_part(snapshot_id, '_', 2) AS INTEGER) AS year, "
    "CAST(split_part(snapshot_id, '_', 3) AS INTEGER) AS month, count(*) AS n_postings, "
    "count(salaryvalue) AS n_salary, avg(salaryvalue) AS avg_salary, min(salaryvalue) AS min_salary, "
    "quantile_disc(salaryvalue, 0.5) AS median_salary, max(salaryvalue) AS max_salary "
    "FROM fact_postings GROUP BY ALL")

VACANCY_DURATION_BY_OCCUPATION_SQL = (
    ", a AS (SELECT region_code, general_id, idesco_level_5, "
    "count(*) OVER (PARTITION BY region_code, general_id) AS n_snapshots, "
    "row_number() OVER (PARTITION BY region_code, general_id ORDER BY y DESC, m DESC, "
    "snapshot_id COLLATE \"binary\" DESC) AS rn FROM (SELECT *, " + _PERIOD_OF_SNAPSHOT
    + " FROM fact_postings)) "
    "SELECT eo.idesco_level_4, count(*) AS n_ads, avg(n_snapshots) AS avg_snapshots, "
    "max(n_snapshots) AS max_snapshots FROM a "
    "LEFT JOIN dim_esco_occupation eo ON a.idesco_level_5 = eo.idesco_level_5 "
    "WHERE rn = 1 GROUP BY ALL")

COMPANY_SKILL_PROFILE_SQL = (
    ", tc AS (SELECT companyname FROM fact_postings WHERE companyname IS NOT NULL GROUP BY ALL "
    "ORDER BY count(*) DESC, companyname COLLATE \"binary\" LIMIT 10), "
    "c AS (SELECT fp.companyname, fs.idescoskill_level_3, count(*) AS n FROM fact_skills fs "
    "JOIN fact_postings fp USING (snapshot_id, general_id) "
    "WHERE fp.companyname IN (SELECT companyname FROM tc) GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY companyname "
    "ORDER BY n DESC, idescoskill_level_3) AS rank FROM c) "
    "SELECT r.companyname, CAST(r.rank AS INTEGER) AS rank, r.idescoskill_level_3, "
    "sk.escoskill_level_3, r.n FROM r LEFT JOIN dim_esco_skill sk USING (idescoskill_level_3) "
    "WHERE r.rank <= 10")

POSTING_LIFETIME_BY_SOURCE_SQL = (
    ", g AS (SELECT source, date_diff('day', grab_date, expire_date) AS days FROM fact_postings) "
    "SELECT g.source, min(ds.source_category_analysis) AS source_category_analysis, "
    "count(*) AS n_postings, count(days) AS n_dated, avg(days) AS avg_days, "
    "CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days, "
    "count(*) FILTER (WHERE days < 0) AS n_negative "
    "FROM g LEFT JOIN dim_source ds ON g.source = ds.source GROUP BY g.source")
