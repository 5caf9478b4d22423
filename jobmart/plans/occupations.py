"""Reports that compare occupations: who hires for them, where they are in
demand and will be next, which skills they share or pay for, and which
occupation an uncoded posting has.

Occupations are level-4 ESCO codes, found through the stored dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.functions.columns import WHITE_SPACE, clean_text
from jobmart.functions.snapshots import period_columns

KEYS = S.KEYS


def _coded(fact_postings: DataFrame, dim_esco_occupation: DataFrame, *columns: str) -> DataFrame:
    """Postings with a known level-4 occupation."""
    occupation = (dim_esco_occupation.where(F.col("idesco_level_4").isNotNull())
                  .select("idesco_level_5", "idesco_level_4"))
    return (fact_postings.select("idesco_level_5", *columns)
            .join(occupation, "idesco_level_5").drop("idesco_level_5"))


def employer_concentration(fact_postings: DataFrame, dim_esco_occupation: DataFrame,
                           dim_geography: DataFrame) -> DataFrame:
    """Per snapshot, province and occupation: postings, distinct employers and
    the sum of the employers' squared shares (1: a single employer).

    Employer names compare in lower case; postings without an employer,
    province or occupation are left out."""
    province = (dim_geography.where(F.col("idprovince").isNotNull()).select("idcity", "idprovince"))
    group = ["snapshot_id", "idprovince", "idesco_level_4"]
    per_employer = (_coded(fact_postings.where(F.col("companyname").isNotNull()), dim_esco_occupation,
                           "snapshot_id", "idcity", "companyname")
                    .join(province, "idcity")
                    .groupBy(*group, F.lower("companyname").alias("employer"))
                    .agg(F.count(F.lit(1)).alias("n")))
    n = F.col("n").cast("double")
    return (per_employer.groupBy(*group)
            .agg(F.sum("n").alias("n_postings"), F.count(F.lit(1)).alias("n_companies"),
                 (F.sum(n * n) / (F.sum(n) * F.sum(n))).alias("hhi")))


def regional_specialisation(fact_postings: DataFrame, dim_esco_occupation: DataFrame) -> DataFrame:
    """Per region and occupation: postings, and the occupation's share of the
    region's postings over its share of all postings (above 1: specialised).

    The windows see one row per region and occupation, never postings."""
    counts = (_coded(fact_postings, dim_esco_occupation, "region_code")
              .groupBy("region_code", "idesco_level_4").agg(F.count(F.lit(1)).alias("n_postings")))
    total = lambda *by: F.sum("n_postings").over(Window.partitionBy(*by))
    return counts.select(
        "region_code", "idesco_level_4", "n_postings",
        ((F.col("n_postings") / total("region_code")) / (total("idesco_level_4") / total()))
        .alias("location_quotient"))


def skill_cooccurrence(fact_skills: DataFrame) -> DataFrame:
    """Per pair of skills that one posting asks for together: postings with
    both, with each, and how much more often they meet than by chance (lift).

    Pairs are formed inside one posting's short skill list and counted before
    they are shuffled."""
    lists = fact_skills.groupBy(*KEYS).agg(F.array_sort(F.collect_set(S.SKILL_KEY)).alias("skills"))
    pairs = (lists.select("skills", F.posexplode("skills").alias("at", "skill_a"))
             .select("skill_a", F.explode(F.expr("slice(skills, at + 2, size(skills))")).alias("skill_b"))
             .groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("n_both")))
    single = fact_skills.groupBy(S.SKILL_KEY).agg(F.count(F.lit(1)).alias("n"))
    count = lambda s: single.select(F.col(S.SKILL_KEY).alias(f"skill_{s}"), F.col("n").alias(f"n_{s}"))
    postings = lists.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (pairs.join(count("a"), "skill_a").join(count("b"), "skill_b")
            .select("skill_a", "skill_b", "n_both", "n_a", "n_b",
                    (F.col("n_both") * postings / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def related_occupations(fact_postings: DataFrame, fact_skills: DataFrame,
                        dim_esco_occupation: DataFrame) -> DataFrame:
    """Pairs of occupations by the typical skills they have in common.

    A skill is typical where its share of the occupation's mentions is above
    its share of all mentions, compared as exact fractions.  similarity is
    the number of common typical skills over those typical of either."""
    mentions = (fact_skills.select(*KEYS, S.SKILL_KEY)
                .join(_coded(fact_postings, dim_esco_occupation, *KEYS), KEYS)
                .groupBy("idesco_level_4", S.SKILL_KEY).agg(F.count(F.lit(1)).alias("n")))
    total = lambda by: F.sum("n").over(Window.partitionBy(by)).cast("decimal(18,0)")
    every = mentions.agg(F.sum("n").cast("decimal(18,0)")).scalar()
    typical = (mentions.select("idesco_level_4", S.SKILL_KEY,
                               (F.col("n").cast("decimal(18,0)") * every
                                > total("idesco_level_4") * total(S.SKILL_KEY)).alias("typical"))
               .where("typical")
               .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("idesco_level_4"))))
    side = lambda s: typical.select(S.SKILL_KEY, F.col("idesco_level_4").alias(f"occupation_{s}"),
                                    F.col("n").alias(f"n_{s}"))
    return (side("a").join(side("b"), S.SKILL_KEY).where("occupation_a < occupation_b")
            .groupBy("occupation_a", "occupation_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_shared"))
            .select("occupation_a", "occupation_b", "n_shared",
                    (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("similarity")))


def skill_salary_premium(fact_postings: DataFrame, fact_skills: DataFrame,
                         dim_esco_occupation: DataFrame) -> DataFrame:
    """Per skill: the paid postings that ask for it, and the mean of their
    salaries relative to the mean salary of their occupation (above 1: better
    pay than is usual for the work).

    Paid postings state a salary above 0 and have a known occupation.  Salaries
    are summed per skill and occupation before they are compared, so only these
    sums meet the occupations' means."""
    paid = _coded(fact_postings.where("salaryvalue > 0"), dim_esco_occupation, *KEYS, "salaryvalue")
    usual = paid.groupBy("idesco_level_4").agg(F.avg("salaryvalue").alias("usual"))
    return (fact_skills.select(*KEYS, S.SKILL_KEY).join(paid, KEYS)
            .groupBy(S.SKILL_KEY, "idesco_level_4")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("salaryvalue").alias("salaries"))
            .join(usual, "idesco_level_4").groupBy(S.SKILL_KEY)
            .agg(F.sum("n").alias("n_postings"),
                 (F.sum(F.col("salaries") / F.col("usual")) / F.sum("n")).alias("salary_ratio")))


def month_number(snapshot_id: str = "snapshot_id") -> Column:
    """Months since year 0 of a snapshot's period, so that they can be counted."""
    period = period_columns(snapshot_id)
    return period["year"] * 12 + period["month"]


def forecast_demand(fact_postings: DataFrame, dim_esco_occupation: DataFrame, target: Column) -> DataFrame:
    """Postings to expect in the month ``target`` (see :func:`month_number`),
    per region and occupation with postings in any month before.

    The forecast weighs the last month's postings with the mean of all months
    before the target.  Both weights come from least squares over all regions,
    occupations and earlier months, each forecast from the months before it.
    Where these can't tell the weights, as with two months or fewer, the last
    month is repeated.  Later months are never read."""
    cell = ["region_code", "idesco_level_4"]
    counts = (_coded(fact_postings, dim_esco_occupation, "region_code", "snapshot_id")
              .withColumn("month", month_number()).where(F.col("month") < target)
              .groupBy(*cell, "month").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    begin = counts.agg(F.min("month")).scalar()
    before = Window.partitionBy(*cell).orderBy("month")
    months = (counts.groupBy(*cell)
              .agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"))
              .select(*cell, "by_month", F.explode(F.sequence(begin, target)).alias("month"))
              .select(*cell, "month", F.coalesce(F.col("by_month")[F.col("month")], F.lit(0)).cast("double").alias("n"))
              .select(*cell, "month", "n", F.lag("n").over(before).alias("last"),
                      F.avg("n").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("mean"))
              .where("mean > 0"))
    product = lambda a, b: F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}")
    sums = months.where(F.col("month") < target).agg(
        product("last", "last"), product("last", "mean"), product("mean", "mean"),
        product("last", "n"), product("mean", "n"))
    # The normal equations of two weights; equal columns leave no determinant.
    determinant = F.expr("last_last * mean_mean - last_mean * last_mean")
    solvable = determinant > 1e-9 * F.expr("last_last * mean_mean")
    weights = sums.select(F.when(solvable, F.struct(
        (F.expr("last_n * mean_mean - mean_n * last_mean") / determinant).alias("last"),
        (F.expr("mean_n * last_last - last_n * last_mean") / determinant).alias("mean"))).alias("w")).scalar()
    weighed = weights["last"] * F.col("last") + weights["mean"] * F.col("mean")
    return (months.where(F.col("month") == target)
            .select(*cell, F.greatest(F.coalesce(weighed, "last"), F.lit(0.0)).alias("forecast")))


def first_titles(raw_postings: DataFrame) -> DataFrame:
    """Title of each ad's first raw row, as delivered."""
    return (raw_postings.select("snapshot_id", clean_text("general_id").alias("general_id"), "title", "file_row")
            .where(F.col("general_id").isNotNull()).groupBy(*KEYS)
            .agg(F.min(F.struct("file_row", "title")).alias("first"))
            .select(*KEYS, "first.title"))


def posting_titles(raw_postings: DataFrame) -> DataFrame:
    """Title of each ad's first raw row, in lower case and trimmed."""
    return first_titles(raw_postings).withColumn("title", F.lower(F.trim("title", F.lit(WHITE_SPACE))))


def code_occupations(fact_postings: DataFrame, dim_esco_occupation: DataFrame,
                     titles: DataFrame) -> DataFrame:
    """An occupation for every posting without one.

    Coded postings vote: the most frequent occupation (ties: the smallest
    code) among those with the same title counts first, then with the same
    national occupation code, then with the same sector, then among all.  Null
    only where no posting is coded."""
    evidence = ["title", "cp2021_id_level_5", "idsector"]
    occupation = dim_esco_occupation.select("idesco_level_5", "idesco_level_4")
    # Four votes and the answer read these few columns; the join is done once.
    posts = (fact_postings.select(*KEYS, "idesco_level_5", *evidence[1:])
             .join(occupation, "idesco_level_5", "left").join(titles, KEYS, "left")
             .select(*KEYS, "idesco_level_4", *evidence).checkpoint())
    coded = posts.where(F.col("idesco_level_4").isNotNull())
    best = F.min(F.struct(-F.col("n"), "idesco_level_4"))["idesco_level_4"]
    out = posts.where(F.col("idesco_level_4").isNull()).drop("idesco_level_4")
    for c in evidence:
        votes = (coded.where(F.col(c).isNotNull()).groupBy(c, "idesco_level_4")
                 .agg(F.count(F.lit(1)).alias("n")).groupBy(c).agg(best.alias(f"by_{c}")))
        out = out.join(votes, c, "left")
    overall = coded.groupBy("idesco_level_4").agg(F.count(F.lit(1)).alias("n")).agg(best).scalar()
    return out.select(*KEYS, F.coalesce(*(F.col(f"by_{c}") for c in evidence), overall).alias("idesco_level_4"))


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL over the star tables, for the tests.

_CODED_SQL = ("(SELECT f.*, o.idesco_level_4 FROM fact_postings f JOIN dim_esco_occupation o "
              "USING (idesco_level_5) WHERE o.idesco_level_4 IS NOT NULL)")

EMPLOYER_CONCENTRATION_SQL = f"""
SELECT snapshot_id, idprovince, idesco_level_4, CAST(sum(n) AS BIGINT) AS n_postings,
       count(*) AS n_companies, sum(n * n) / (sum(n) * sum(n)) AS hhi
FROM (SELECT snapshot_id, idprovince, idesco_level_4, lower(companyname), count(*) AS n
      FROM {_CODED_SQL} JOIN dim_geography USING (idcity)
      WHERE idprovince IS NOT NULL AND companyname IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

REGIONAL_SPECIALISATION_SQL = f"""
SELECT region_code, idesco_level_4, n AS n_postings,
       (n / sum(n) OVER (PARTITION BY region_code))
       / (sum(n) OVER (PARTITION BY idesco_level_4) / sum(n) OVER ()) AS location_quotient
FROM (SELECT region_code, idesco_level_4, count(*) AS n FROM {_CODED_SQL} GROUP BY ALL)"""

SKILL_SALARY_PREMIUM_SQL = f"""
SELECT idescoskill_level_3, count(*) AS n_postings, avg(ratio) AS salary_ratio
FROM fact_skills JOIN (SELECT snapshot_id, general_id,
                              salaryvalue / avg(salaryvalue) OVER (PARTITION BY idesco_level_4) AS ratio
                       FROM {_CODED_SQL} WHERE salaryvalue > 0) USING (snapshot_id, general_id)
GROUP BY ALL"""

SKILL_COOCCURRENCE_SQL = """
, singles AS (SELECT idescoskill_level_3 AS s, count(*) AS n FROM fact_skills GROUP BY ALL)
SELECT skill_a, skill_b, n_both, a.n AS n_a, b.n AS n_b,
       n_both * (SELECT count(*) FROM (SELECT DISTINCT snapshot_id, general_id FROM fact_skills))
       / (a.n * b.n) AS lift
FROM (SELECT x.idescoskill_level_3 AS skill_a, y.idescoskill_level_3 AS skill_b, count(*) AS n_both
      FROM fact_skills x JOIN fact_skills y USING (snapshot_id, general_id)
      WHERE x.idescoskill_level_3 < y.idescoskill_level_3 GROUP BY ALL)
JOIN singles a ON a.s = skill_a JOIN singles b ON b.s = skill_b"""

RELATED_OCCUPATIONS_SQL = f"""
, mentions AS (SELECT idesco_level_4 AS o, idescoskill_level_3 AS s, count(*) AS n
               FROM fact_skills JOIN {_CODED_SQL} USING (snapshot_id, general_id) GROUP BY ALL)
, typical AS (SELECT o, s FROM (SELECT o, s, n * sum(n) OVER () > sum(n) OVER (PARTITION BY o)
              * sum(n) OVER (PARTITION BY s) AS yes FROM mentions) WHERE yes)
, sizes AS (SELECT o, count(*) AS n FROM typical GROUP BY ALL)
SELECT occupation_a, occupation_b, n_shared, n_shared / (a.n + b.n - n_shared) AS similarity
FROM (SELECT x.o AS occupation_a, y.o AS occupation_b, count(*) AS n_shared
      FROM typical x JOIN typical y USING (s) WHERE x.o < y.o GROUP BY ALL)
JOIN sizes a ON a.o = occupation_a JOIN sizes b ON b.o = occupation_b"""
