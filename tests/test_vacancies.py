"""Ad histories, vacancies under several ids, salaries by skill and demand
forecasts.  Ids, names and figures are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from folders import data_dir
from jobmart.plans import jobs, occupations, vacancies
from jobmart.plans.star import STAR_SQL
from jobmart.schema import FACT_POSTINGS_SCHEMA

TABLES = ["odd", "sf0.001"]


def facts(spark, rows):
    """Posting facts with the given columns; all others are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in FACT_POSTINGS_SCHEMA) for r in rows],
                                 FACT_POSTINGS_SCHEMA)


@pytest.mark.parametrize("tables", TABLES)
def test_ad_history_equals_reference_sql(spark, tables):
    folder = data_dir(tables)
    assert_same(jobs.ad_history(spark, folder), duck(folder, STAR_SQL + vacancies.AD_HISTORY_SQL))


@pytest.mark.parametrize("tables", TABLES)
def test_salary_premium_equals_reference_sql(spark, tables):
    folder = data_dir(tables)
    assert_same(jobs.skill_salary_premium(spark, folder),
                duck(folder, STAR_SQL + occupations.SKILL_SALARY_PREMIUM_SQL))


def test_versions_of_an_ad(spark):
    ad = {"region_code": "R", "general_id": "1"}
    other = {"region_code": "R", "general_id": "2", "snapshot_id": "R_2025_11"}
    got = vacancies.ad_history(facts(spark, [
        {**ad, "snapshot_id": "R_2025_9", "source": "x"}, {**ad, "snapshot_id": "R_2025_10", "source": "x"},
        other,  # the ad is away for one month, and comes back unchanged
        {**ad, "snapshot_id": "R_2025_12", "source": "x"},
        {**ad, "snapshot_id": "R_2026_2", "idcity": "c", "salaryvalue": 9.0},  # January was not delivered
    ]), spark.createDataFrame([(s,) for s in ["R_2025_9", "R_2025_10", "R_2025_11", "R_2025_12", "R_2026_2",
                                              "R_2026_2", "Q_2026_1"]], "snapshot_id string"))
    rows = [(r.version, r.first_snapshot_id, r.last_snapshot_id, r.n_snapshots, r.changed, r.source)
            for r in got.where("general_id = '1'").orderBy("version").collect()]
    assert rows == [(1, "R_2025_9", "R_2025_10", 2, None, "x"), (2, "R_2025_12", "R_2025_12", 1, [], "x"),
                    (3, "R_2026_2", "R_2026_2", 1, ["idcity", "salaryvalue", "source"], None)]


@pytest.mark.parametrize("tables", TABLES)
def test_vacancies_equal_brute_force(spark, tables):
    folder = data_dir(tables)
    rows = duck(folder, STAR_SQL + """
        SELECT general_id, snapshot_id, lower(companyname) AS employer, idcity, lower(title) AS title
        FROM fact_postings LEFT JOIN (
            SELECT snapshot_id, trim(general_id) AS general_id,
                   CASE WHEN trim(first) NOT IN ('', 'NA') THEN trim(first) END AS title
            FROM (SELECT snapshot_id, trim(general_id) AS general_id, arg_min_null(title, file_row) AS first
                  FROM posting_companies GROUP BY ALL)) USING (snapshot_id, general_id)""")
    vacancy = {ad: {ad} for ad in rows.general_id}
    for _, group in rows.dropna().groupby(["snapshot_id", "employer", "idcity", "title"]):
        together = set().union(*(vacancy[ad] for ad in group.general_id))
        vacancy.update(dict.fromkeys(together, together))
    got = {r.general_id: (r.vacancy_id, r.n_ads) for r in jobs.match_vacancies(spark, folder).collect()}
    assert got == {ad: (min(ads), len(ads)) for ad, ads in vacancy.items()}


def test_vacancies_join_over_snapshots(spark):
    def ad(snapshot, gid, employer="Acme", city="c"):
        return {"snapshot_id": snapshot, "general_id": gid, "companyname": employer, "idcity": city}

    posts = facts(spark, [ad("s", "3"), ad("s", "20", "ACME"), ad("t", "20", "Other"), ad("t", "100", "other"),
                          ad("s", "4", None), ad("t", "5", None), ad("s", "6", city=None), ad("t", "7"),
                          ad("s", "8"), ad("s", "9")])
    titles = spark.createDataFrame(
        [(s, g, t) for s, g, t in [("s", "3", "Cook"), ("s", "20", " cook "), ("t", "20", "Chef"), ("t", "100", "chef"),
                                   ("s", "4", "Cook"), ("t", "5", "Cook"), ("s", "6", "Cook"), ("t", "7", "Cook"),
                                   ("s", "8", "NA"), ("s", "9", "NA")]],
        "snapshot_id string, general_id string, title string")
    got = {r.general_id: (r.vacancy_id, r.n_ads) for r in vacancies.match_vacancies(posts, titles).collect()}
    assert got == {**{g: ("100", 3) for g in ["3", "20", "100"]}, **{g: (g, 1) for g in "456789"}}


def demand(spark, months):
    """Posting facts with the given number of postings per month of 2025."""
    return facts(spark, [{"snapshot_id": f"R_2025_{m}", "general_id": str(i), "region_code": "R", "idesco_level_5": o}
                         for o, numbers in months.items() for m, n in enumerate(numbers, 1) for i in range(n)])


def test_forecast_reads_earlier_months_only(spark):
    dimension = spark.createDataFrame([("a.1", "a"), ("b.1", "b"), ("c.1", "c")],
                                      "idesco_level_5 string, idesco_level_4 string")
    target = F.lit(2025 * 12 + 5)
    expected = lambda months: {r.idesco_level_4: r.forecast for r in occupations.forecast_demand(
        demand(spark, months), dimension, target).collect()}
    # Occupation c is new in the target month; later months change nothing.
    steady = expected({"a.1": [4, 4, 4, 4, 9, 7], "b.1": [2, 0, 2, 0, 2], "c.1": [0, 0, 0, 0, 3]})
    assert steady == expected({"a.1": [4, 4, 4, 4], "b.1": [2, 0, 2, 0]})
    assert steady.keys() == {"a", "b"} and steady["a"] == pytest.approx(4, abs=0.5) and steady["b"] > 0
    # One month tells no weights: it is repeated.
    assert expected({"a.1": [0, 0, 0, 5]}) == {"a": 5.0}
    assert expected({"c.1": [0, 0, 0, 0, 3]}) == {}


def test_forecast_beats_repeating_the_last_month(spark, sf001):
    true = duck(sf001, STAR_SQL + """
        SELECT region_code, idesco_level_4, count(*) FILTER (WHERE snapshot_id LIKE '%_2026_6') AS n,
               count(*) FILTER (WHERE snapshot_id LIKE '%_2026_5') AS last, count(*) AS ever
        FROM fact_postings JOIN dim_esco_occupation USING (idesco_level_5)
        WHERE idesco_level_4 IS NOT NULL GROUP BY ALL""")
    true = true[true.ever > true.n]
    got = jobs.forecast_demand(spark, sf001).toPandas().merge(true, on=["region_code", "idesco_level_4"])
    assert len(got) == len(true)
    assert ((got.forecast - got.n) ** 2).sum() <= 0.9 * ((got["last"] - got.n) ** 2).sum()
