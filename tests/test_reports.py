"""Reports on small facts built here: month boundaries, missing months,
changing occupations and the error bound of the sketched median.  All ids,
skills and salaries are made up for the tests."""

from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.plans import reports as R


def _skills(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id string, general_id string, "
                                       f"{S.SKILL_KEY} string")


def test_skill_demand_change_months_and_gaps(spark):
    fs = _skills(spark, [
        ("ITQ1_2026_1", "1", "s1"), ("ITQ1_2026_1", "2", "s1"), ("ITQ1_2026_1", "1", "s3"),
        ("ITQ1_2026_2", "3", "s1"), ("ITQ1_2026_2", "3", "s2"),
        ("ITQ1_2026_4", "4", "s1"),                        # March missing
        ("ITC4_2025_12", "9", "s1"), ("ITC4_2026_1", "9", "s1"), ("ITC4_2026_1", "8", "s1"),
    ])
    got = {(r.region_code, r.year, r.month, r[S.SKILL_KEY]): (r.n, r.n_prev, r.change)
           for r in R.skill_demand_change(fs).collect()}
    assert got == {
        ("ITQ1", 2026, 1, "s1"): (2, None, None),
        ("ITQ1", 2026, 1, "s3"): (1, None, None),
        ("ITQ1", 2026, 2, "s1"): (1, 2, -1),
        ("ITQ1", 2026, 2, "s2"): (1, 0, 1),
        ("ITQ1", 2026, 2, "s3"): (0, 1, -1),               # vanished skill stays visible
        ("ITQ1", 2026, 4, "s1"): (1, None, None),           # previous month not observed
        ("ITC4", 2025, 12, "s1"): (1, None, None),
        ("ITC4", 2026, 1, "s1"): (2, 1, 1),                 # across the year boundary
    }


def test_vacancy_duration_takes_the_latest_occupation(spark):
    fp = spark.createDataFrame([
        ("ITQ1_2026_1", "1", "ITQ1", "o1"), ("ITQ1_2026_2", "1", "ITQ1", "o1"),
        ("ITQ1_2026_10", "1", "ITQ1", "o2"),               # latest: month 10 after month 2
        ("ITQ1_2026_1", "2", "ITQ1", "o1"),
        ("ITC4_2026_1", "1", "ITC4", None),                # same id, other region: another ad
    ], "snapshot_id string, general_id string, region_code string, idesco_level_5 string")
    occ = spark.createDataFrame([("o1", "g1"), ("o2", "g2")],
                                "idesco_level_5 string, idesco_level_4 string")
    got = {r.idesco_level_4: (r.n_ads, r.avg_snapshots, r.max_snapshots)
           for r in R.vacancy_duration_by_occupation(fp, occ).collect()}
    assert got == {"g2": (1, 3.0, 3), "g1": (1, 1.0, 1), None: (1, 1.0, 1)}


def test_sketched_median_is_exact_on_small_groups_and_bounded_on_large(spark):
    # One region-month holds 60,000 salaries, as a dominant region would.
    n = 60_000
    big = (spark.range(n).select(
        F.lit("ITQ1_2026_1").alias("snapshot_id"),
        ((F.col("id") * 7919) % n).cast("double").alias("salaryvalue")))
    small = spark.createDataFrame([("ITC4_2026_1", v) for v in (30.0, 10.0, 20.0, 40.0)],
                                  "snapshot_id string, salaryvalue double")
    fp = big.unionByName(small)
    for accuracy in (100, 10_000):
        got = {r.region_code: r.median_salary
               for r in R.salary_by_region_month(fp, accuracy).collect()}
        assert got["ITC4"] == 20.0                          # lower median, a stated value
        # Salaries are 0..n-1, so a value's rank is the value itself.
        assert abs(got["ITQ1"] - (n // 2 - 1)) <= n / accuracy


def test_normalised_export_writes_three_tables(spark, tmp_path):
    from folders import data_dir
    from jobmart.plans.star import build_star
    from jobmart.plans.wide import normalised_export
    from jobmart.sources.deliveries import read_delivery_tables

    n = normalised_export(build_star(read_delivery_tables(spark, data_dir("sf0.001"))))
    n.write(str(tmp_path / "export"))
    expected = {r.table_name: r.n_rows for r in n.counts().collect()}
    got = {name: spark.read.parquet(str(tmp_path / "export" / name)).count()
           for name in expected}
    assert got == expected and got["postings"] > 0
    n.write("ignored", mode="overwrite", fmt="noop")


def test_posting_lifetime_counts_missing_and_reversed_dates(spark):
    import datetime as dt
    d = dt.date
    fp = spark.createDataFrame([
        ("b1", d(2026, 1, 1), d(2026, 1, 31)),
        ("b1", d(2026, 1, 10), d(2026, 1, 5)),             # expires before it was grabbed
        ("b1", d(2026, 1, 10), None),                      # no expiry date
        (None, d(2026, 1, 1), d(2026, 1, 2)),              # no source: the null group
    ], "source string, grab_date date, expire_date date")
    src = spark.createDataFrame([("b1", "job board")],
                                "source string, source_category_analysis string")
    got = {r.source: tuple(r)[1:] for r in R.posting_lifetime_by_source(fp, src).collect()}
    assert got == {"b1": ("job board", 3, 2, 12.5, -5, 30, 1),
                   None: (None, 1, 1, 1.0, 1, 1, 0)}
