"""Occupation reports against their reference SQL, and occupations assigned
to uncoded postings.  Ids and titles are made up for the tests."""

import pytest

from compare import assert_same, duck
from folders import data_dir
from jobmart.plans import jobs, occupations
from jobmart.plans.star import STAR_SQL


@pytest.mark.parametrize("name", ["employer_concentration", "regional_specialisation",
                                  "skill_cooccurrence", "related_occupations"])
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_equals_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    sql = STAR_SQL + getattr(occupations, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, folder), duck(folder, sql))


def test_uncoded_postings_take_the_nearest_evidence(spark):
    posts = spark.createDataFrame([
        ("s", "1", "a.1", "c1", "k1"), ("s", "2", "a.1", "c1", "k1"), ("s", "3", "b.1", "c2", "k2"),
        ("s", "4", None, "c1", "k1"),    # title of posting 3
        ("s", "5", None, "c1", "k2"),    # unknown title: national code
        ("s", "6", "x.9", None, "k2"),   # only the sector is known
        ("s", "7", None, None, None),    # nothing known: the most frequent
    ], "snapshot_id string, general_id string, idesco_level_5 string, cp2021_id_level_5 string, idsector string")
    dim = spark.createDataFrame([("a.1", "a"), ("b.1", "b"), ("x.9", None)],
                                "idesco_level_5 string, idesco_level_4 string")
    raw = spark.createDataFrame([
        ("s", "1", "Cook", 1), ("s", "3", " Nurse ", 2), ("s", " 4", "NURSE", 3), ("s", "4", "Cook", 4),
        ("s", "5", "Baker", 5), ("s", "6", None, 6), ("s", None, "Cook", 7),
    ], "snapshot_id string, general_id string, title string, file_row long")
    titles = occupations.posting_titles(raw)
    got = {r.general_id: r.idesco_level_4 for r in occupations.code_occupations(posts, dim, titles).collect()}
    assert got == {"4": "b", "5": "a", "6": "b", "7": "a"}
    none = occupations.code_occupations(posts.where("general_id = '4'"), dim, titles).collect()
    assert [r.idesco_level_4 for r in none] == [None]
