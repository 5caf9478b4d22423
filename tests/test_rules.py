"""The loading rules on small rows built here, with the odd cases each rule
exists for."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from builders import company, deliveries, posting, skill
from jobmart import schema as S
from jobmart.functions.columns import assemble_date, parse_decimal
from jobmart.operators.dedup import dedup_latest, first_company
from jobmart.operators.dimensions import build_dimension, dim_esco_skill, key_first_snapshots
from jobmart.operators.facts import fact_skills
from jobmart.operators.validate import check_orphan_skills, snapshot_failures
from jobmart.plans import reports as R
from jobmart.plans.read import (filter_postings, filter_skills, list_snapshots, resolve_snapshots,
                                skills_with_postings)
from jobmart.plans.star import build_star
from jobmart.plans.wide import wide_postings
from jobmart.sources.deliveries import MissingColumnsError, read_postings

A = "ITQ1_2026_1"


def test_latest_grab_wins_then_earlier_row(spark):
    d = deliveries(spark, [
        posting(A, 1, "1", grab=("2026", "1", "10")),
        posting(A, 2, "1", grab=("2026", "1", "15")),   # newer: wins
        posting(A, 3, "1", grab=("2026", "1", "15")),   # same day, later row: loses
        posting(A, 4, "1", grab=("2026", "1", None)),   # null part ranks lowest
        posting(A, 5, "2", grab=("2026", "2", "30")),   # impossible date still compares
        posting(A, 6, "2", grab=("2026", "2", "28")),
        posting(A, 7, " 3 ", grab=("2026", "1", "x")),  # non-integer ranks lowest
        posting(A, 8, "3", grab=("2026", "1", "1")),
        posting(A, 9, None),                            # no id: not output
    ])
    got = {r.general_id: r._row for r in dedup_latest(d.postings).collect()}
    assert got == {"1": 2, "2": 5, "3": 8}


def test_same_ad_in_two_snapshots_gives_two_rows(spark):
    d = deliveries(spark, [posting(A, 1, "1"), posting("ITQ1_2026_2", 1, "1")])
    assert dedup_latest(d.postings).count() == 2


def test_impossible_dates_are_null_per_row(spark):
    df = spark.createDataFrame(
        [("2025", "2", "30"), ("2024", "2", "29"), ("2025", "4", "31"), ("2025", "13", "1"),
         ("2025", "1", None), ("2025", "1", "x"), ("2025", "12", "31")], "y string, m string, d string")
    got = [r.v for r in df.select(assemble_date("y", "m", "d").alias("v")).collect()]
    assert got == [None, dt.date(2024, 2, 29), None, None, None, None, dt.date(2025, 12, 31)]


def test_salary_text(spark):
    df = spark.createDataFrame([(" 24123.50 ",), ("n.d.",), ("2.500,00",), ("",), ("7",)], "s string")
    assert [r.v for r in df.select(parse_decimal("s").alias("v")).collect()] == \
        [24123.5, None, None, None, 7.0]


def test_text_is_trimmed_and_na_is_null(spark):
    d = deliveries(spark, [posting(A, 1, " 5 ", city="  Roma  ", idsector="NA", sector="",
                                   salaryvalue="n.d.")])
    r = d.postings.collect()[0]
    assert (r.general_id, r.city, r.idsector, r.sector, r.salaryvalue) == ("5", "Roma", None,
                                                                            None, "n.d.")


def test_code_text_is_kept(spark):
    d = deliveries(spark, [posting(A, 1, "1", idcity="000012", idesco_level_5="9333.1"),
                           posting(A, 2, "2", idcity="12", idesco_level_5="9333.10")])
    deduped = dedup_latest(d.postings)
    geo = build_dimension(deduped, S.DIMENSIONS_BY_NAME["dim_geography"])
    occ = build_dimension(deduped, S.DIMENSIONS_BY_NAME["dim_esco_occupation"])
    assert sorted(r.idcity for r in geo.collect()) == ["000012", "12"]
    assert sorted(r.idesco_level_5 for r in occ.collect()) == ["9333.1", "9333.10"]


def test_blank_first_company_wins_and_missing_company_keeps_posting(spark):
    d = deliveries(spark, [posting(A, 1, "1"), posting(A, 2, "2")],
                   [company(A, 1, "1", "  "), company(A, 2, "1", "ACME"),
                    company("ITQ1_2026_2", 1, "2", "Other snapshot")])
    assert {r.general_id: r.companyname for r in first_company(d.companies).collect()
            if r.snapshot_id == A} == {"1": None}
    fp = build_star(d).fact_postings
    assert {r.general_id: r.companyname for r in fp.collect()} == {"1": None, "2": None}


def test_month_2_label_beats_month_10(spark):
    d = deliveries(spark, [
        posting("ITQ1_2025_10", 1, "1", idsector="7", sector="Later label"),
        posting("ITQ1_2025_2", 1, "2", idsector="7", sector="First label"),
        posting("ITQ1_2025_2", 2, "3", idsector="7", sector="Same month, later row"),
    ])
    dim = build_dimension(dedup_latest(d.postings), S.DIMENSIONS_BY_NAME["dim_sector"])
    assert [r.sector for r in dim.collect()] == ["First label"]
    first = key_first_snapshots(dedup_latest(d.postings), d.skills.limit(0))
    assert {r.first_snapshot_id for r in first.where(F.col("dimension") == "dim_sector")
            .collect()} == {"ITQ1_2025_2"}


def test_skill_property_first_non_null_in_earliest_snapshot(spark):
    d = deliveries(spark, [posting(A, 1, "1")], skills=[
        skill("ITQ1_2026_2", "9", "S1", esco_v0101_green="N"),
        skill(A, "1", "S1", esco_v0101_green="", esco_v0101_uri="u1"),
        skill(A, None, "S1", esco_v0101_green="Y"),   # no ad id, still counts
    ])
    r = dim_esco_skill(d.skills).collect()[0]
    assert (r.esco_v0101_green, r.esco_v0101_uri) == ("Y", "u1")


def test_fact_skills_are_distinct_and_need_both_ids(spark):
    d = deliveries(spark, [posting(A, 1, "1")], skills=[
        skill(A, "1", "S1"), skill(A, "1", "S1"), skill(A, None, "S2"), skill(A, "1", ""),
        skill(A, "1", "s1")])
    assert sorted(tuple(r) for r in fact_skills(d.skills).collect()) == [
        (A, "1", "S1"), (A, "1", "s1")]


def test_orphans_only_match_within_their_snapshot(spark):
    b = "ITQ1_2026_2"
    d = deliveries(spark, [posting(A, 1, "1")], skills=[skill(A, "1", "S1"), skill(b, "1", "S1")])
    s = build_star(d)
    got = {r.snapshot_id: (r.n_orphan_skills, r.passes) for r in check_orphan_skills(
        s.fact_postings, s.fact_skills, d.skills.select("snapshot_id").union(
            d.postings.select("snapshot_id"))).collect()}
    assert got == {A: (0, True), b: (1, False)}
    failures = {r.snapshot_id: r.error for r in
                snapshot_failures(d.postings, s.fact_postings, s.fact_skills).collect()}
    assert failures[A] is None and "without their posting" in failures[b]


def test_null_posting_id_fails_snapshot(spark):
    d = deliveries(spark, [posting(A, 1, "1"), posting(A, 2, None)])
    s = build_star(d)
    failures = snapshot_failures(d.postings, s.fact_postings, s.fact_skills).collect()
    assert "without general_id" in failures[0].error


def test_filters(spark):
    d = deliveries(spark, [posting("ITQ1_2025_2", 1, "1"), posting("ITR1_2025_10", 1, "2"),
                           posting("ITQ1_2026_2", 1, "3")],
                   skills=[skill("ITQ1_2025_2", "1", "S1"), skill("ITR1_2025_10", "2", "S1")])
    s = build_star(d)
    fp, fs = s.fact_postings, s.fact_skills
    assert filter_postings(fp).count() == 3
    assert filter_postings(fp, years=[]).count() == 0
    assert filter_postings(fp, region_code=["ITQ1"], months=[2]).count() == 2
    assert filter_postings(fp, years=[2025], months=[10]).collect()[0].general_id == "2"
    assert filter_skills(fs, ["ITQ1_2025_2"]).columns == S.FACT_SKILLS_COLUMNS
    assert filter_skills(fs, []).count() == 0
    joined = skills_with_postings(fs, fp, region_code=["ITR1"])
    assert len(joined.columns) == 5 and joined.count() == 1


def test_top_k_ties_break_by_key_with_null_last(spark):
    d = deliveries(spark, [posting(A, i, str(i), idesco_level_5=code)
                           for i, code in enumerate(["b", "a", None, "c", "c"], start=1)])
    top = R.top_occupations_level5(build_star(d).fact_postings, k=3).collect()
    assert [(r.idesco_level_5, r.n) for r in top] == [("c", 2), ("a", 1), ("b", 1)]


def test_non_numeric_id_stops_wide_output(spark):
    d = deliveries(spark, [posting(A, 1, "AB12")])
    s = build_star(d)
    with pytest.raises(PySparkException):
        wide_postings(s.fact_postings, s.dimensions).collect()
    assert wide_postings(s.fact_postings, s.dimensions, numeric_ids=False).count() == 1


def test_missing_required_column_is_named(spark):
    raw = spark.createDataFrame([("1", A, 1)], "general_id string, snapshot_id string, file_row long")
    with pytest.raises(MissingColumnsError, match="day_grab_date"):
        read_postings(raw)


def test_missing_label_column_is_padded(spark):
    raw = spark.createDataFrame(
        [("1", "2026", "1", "2", "2026", "2", "2", A, 1)],
        "general_id string, year_grab_date string, month_grab_date string, day_grab_date string, "
        "year_expire_date string, month_expire_date string, day_expire_date string, "
        "snapshot_id string, file_row long")
    r = read_postings(raw).collect()[0]
    assert r.city is None and r.general_id == "1"


def test_malformed_snapshot_ids_come_last_in_load_order(spark):
    d = deliveries(spark, [posting(A, 1, "1")], skills=[
        skill("BAD", "9", "K1", escoskill_level_3="from a malformed id"),
        skill(A, "1", "K1", escoskill_level_3="from the valid snapshot"),
    ])
    got = {r[S.SKILL_KEY]: r.escoskill_level_3 for r in dim_esco_skill(d.skills).collect()}
    assert got == {"K1": "from the valid snapshot"}


def catalog(spark):
    rows = [("ITQ1_2026_2", "ITQ1", 2026, 2), ("ITC4_2026_1", "ITC4", 2026, 1),
            ("ITQ1_2025_12", "ITQ1", 2025, 12), ("ITQ1_2026_1", "ITQ1", 2026, 1)]
    frame = spark.createDataFrame(rows, "snapshot_id string, region_code string, year int, month int")
    return frame.selectExpr("*", "10L as n_postings", "20L as n_skills", "timestamp'2026-03-01' as ingested_at",
                            "'p.zip' as source_zip_postings", "'s.zip' as source_zip_skills", "'1' as engine_version")


def test_period_filters_apply_together(spark):
    ids = lambda **filters: {r.snapshot_id for r in resolve_snapshots(catalog(spark), **filters).collect()}
    assert ids() == {"ITQ1_2026_2", "ITC4_2026_1", "ITQ1_2025_12", "ITQ1_2026_1"}
    assert ids(years=[2026], months=[1, 12]) == {"ITC4_2026_1", "ITQ1_2026_1"}
    assert ids(snapshots=["ITQ1_2025_12", "unknown"], years=["2025"]) == {"ITQ1_2025_12"}
    assert ids(years=[]) == set()


def test_snapshots_are_listed_by_period_then_region(spark):
    listed = [r.snapshot_id for r in list_snapshots(catalog(spark)).collect()]
    assert listed == ["ITQ1_2025_12", "ITC4_2026_1", "ITQ1_2026_1", "ITQ1_2026_2"]
