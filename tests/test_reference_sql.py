"""Every job with a SQL statement of its result, checked against DuckDB over
the same tables: the odd tables (nulls, repeated rows and keys, padded and
impossible values) and the smallest regular scale."""

import pytest

from compare import assert_same, duck
from folders import data_dir
from jobmart.plans import jobs, reports
from jobmart.plans.star import STAR_SQL

REPORTS = [
    "green_share_by_sector", "green_share_trend", "digital_skill_share_by_occupation",
    "salary_by_occupation", "skills_per_occupation", "top_occupations", "top_occupations_level5",
    "top_skills_for_occupation", "top_skills_all_occupations", "postings_by_macro_sector",
    "distinct_postings", "top_companies", "skills_by_region", "postings_by_region_month",
    "ad_persistence", "skill_demand_change", "occupation_contract_mix", "salary_by_region_month",
    "vacancy_duration_by_occupation", "company_skill_profile", "posting_lifetime_by_source",
]
TRANSFORMS = [
    "read_postings", "read_companies", "read_skills", "assemble_dates", "dedup_latest",
    "first_company", "attach_company", "fact_postings", "fact_skills", "check_unique_postings",
    "check_orphan_skills", "check_keys", "id_parity", "snapshot_quality", "serial_dimension_load",
    "filter_postings", "filter_skills", "skills_with_postings", "skills_with_attributes",
    "wide_postings", "wide_skills", "companies", "sorted_by_id", "snapshot_drift",
]
DIMENSIONS = list(jobs.DIMENSION_SQL)
ORDERED = {"sorted_by_id", "list_snapshots"}


def reference_sql(name: str) -> str:
    if name in jobs.DIMENSION_SQL:
        return STAR_SQL + jobs.DIMENSION_SQL[name]
    module = reports if name in REPORTS else jobs
    return STAR_SQL + getattr(module, name.upper() + "_SQL")


@pytest.mark.parametrize("name", REPORTS + TRANSFORMS + DIMENSIONS)
def test_odd_tables(spark, name):
    folder = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, folder), duck(folder, reference_sql(name)),
                ordered=name in ORDERED)


@pytest.mark.parametrize("name", REPORTS)
def test_smallest_scale(spark, name):
    folder = data_dir("sf0.001")
    assert_same(getattr(jobs, name)(spark, folder), duck(folder, reference_sql(name)))


def test_ordered_reports_keep_their_order(spark):
    folder = data_dir("odd")
    for name in ["top_occupations", "top_occupations_level5", "top_companies",
                 "postings_by_macro_sector"]:
        assert_same(getattr(jobs, name)(spark, folder), duck(folder, reference_sql(name)),
                    ordered=True)
