"""Physical plans on a stored star: filters reach the partition listing,
dimensions are broadcast, reports run without Python, and skill reports
combine per posting before the fact-to-fact shuffle."""

import pytest

from folders import data_dir
from jobmart.plans import jobs
from jobmart.plans import reports as R
from jobmart.plans.ingest import ingest_directory
from jobmart.plans.read import filter_postings, skills_with_postings
from jobmart.plans.warehouse import Warehouse
from jobmart.plans.wide import wide_postings
from jobmart.sources.deliveries import read_delivery_tables

PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas"]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    store = Warehouse.create(spark, str(tmp_path_factory.mktemp("store")))
    ingest_directory(store, read_delivery_tables(spark, data_dir("sf0.001"))).collect()
    return store.star()


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_prunes_partitions(star):
    plan = executed(filter_postings(star.fact_postings, region_code=["ITQ1"], years=[2025]))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    part = scan[scan.index("PartitionFilters"):scan.index("PushedFilters")]
    assert "snapshot_id" in part and "load_id" in part


def test_filter_applies_to_both_facts(star):
    plan = executed(skills_with_postings(star.fact_skills, star.fact_postings, years=[2026]))
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    assert len(scans) >= 2
    assert all("snapshot_id" in s[s.index("PartitionFilters"):] for s in scans)


def test_wide_output_broadcasts_every_dimension(star):
    plan = executed(wide_postings(star.fact_postings, star.dimensions))
    assert plan.count("BroadcastHashJoin") >= 10
    assert "SortMergeJoin" not in plan


def test_reports_stay_in_the_jvm(star):
    fp, fs = star.fact_postings, star.fact_skills
    for df in [R.green_share_by_sector(fp, fs, star.dim("dim_sector"), star.dim("dim_esco_skill")),
               R.top_skills_all_occupations(fp, fs, star.dim("dim_esco_occupation")),
               R.postings_by_region_month(fp)]:
        plan = executed(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_skills_combine_per_posting_before_the_fact_join(star):
    fp, fs = star.fact_postings, star.fact_skills
    plan = executed(R.skills_per_occupation(fp, fs, star.dim("dim_esco_occupation")))
    assert "partial_count(1)" in plan
    scan_cols = [line for line in plan.split("\n") if "FileScan" in line and "fact_skills" in line]
    assert all("description" not in s for s in scan_cols)


def test_top_k_plans_without_a_global_sort(star):
    plan = executed(R.top_companies(star.fact_postings))
    assert "TakeOrderedAndProject" in plan


def test_added_reports_stay_in_the_jvm(star):
    fp, fs = star.fact_postings, star.fact_skills
    occ = star.dim("dim_esco_occupation")
    for df in [R.skill_demand_change(fs),
               R.occupation_contract_mix(fp, occ, star.dim("dim_contract")),
               R.salary_by_region_month(fp),
               R.vacancy_duration_by_occupation(fp, occ),
               R.company_skill_profile(fp, fs, star.dim("dim_esco_skill"))]:
        plan = executed(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_sketched_median_needs_no_sort_of_a_group(star):
    plan = executed(R.salary_by_region_month(star.fact_postings))
    assert "partial_percentile_approx" in plan
    assert "Window" not in plan and "SortAggregate" not in plan


def test_company_profile_broadcasts_only_the_top_names(star):
    fp, fs = star.fact_postings, star.fact_skills
    plan = executed(R.company_skill_profile(fp, fs, star.dim("dim_esco_skill")))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count(1)" in plan


@pytest.mark.parametrize("name", ["top_occupations", "postings_by_macro_sector", "green_share_by_sector",
                                  "skills_per_occupation"])
def test_reports_shuffle_no_fact_by_a_dimension_key(spark, name):
    # A low threshold stands in for large facts; the stored dimensions are below it.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60000")
    try:
        plan = executed(getattr(jobs, name)(spark, data_dir("sf0.001"))).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    keys = ["idsector", "idesco_level_5", "idescoskill_level_3"]
    assert not any(f"hashpartitioning({k}#" in plan for k in keys)
    assert "job_postings.parquet" not in plan  # deduplicated once, before
