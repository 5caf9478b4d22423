"""Column layouts of the delivered files and of the star schema.

A delivery (one region-month *snapshot*) is three CSV files: the postings
file, the raw postings file (only the company name is used) and the skills
file.  The star schema holds two facts partitioned by ``snapshot_id``,
eleven insert-only dimensions and the snapshot catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ENGINE_VERSION = "0.1.0"

# Columns of the postings file, in delivered file order.
POSTINGS_SOURCE_COLUMNS = [
    "general_id",
    "year_grab_date", "month_grab_date", "day_grab_date",
    "year_expire_date", "month_expire_date", "day_expire_date",
    "idcity", "idprovince", "idregion", "idmacro_region", "idcountry",
    "city", "province", "region", "macro_region", "country",
    "idcontract", "contract",
    "ideducational_level", "educational_level",
    "idsector", "sector", "idmacro_sector", "macro_sector",
    "idcategory_sector", "category_sector",
    "idexperience", "experience",
    "idworking_hours", "working_hours",
    "idsalary", "salary",
    "salaryvalue",
    "cp2021_id_level_5", "cp2021_id_level_4", "cp2021_id_level_3",
    "cp2021_id_level_2", "cp2021_id_level_1",
    "cp2021_level_5", "cp2021_level_4", "cp2021_level_3",
    "cp2021_level_2", "cp2021_level_1",
    "source", "source_category_analysis", "source_relevance",
    "idesco_level_4", "idesco_level_5", "uri", "esco_level_5", "esco_level_4",
]

GRAB_PARTS = ["year_grab_date", "month_grab_date", "day_grab_date"]
EXPIRE_PARTS = ["year_expire_date", "month_expire_date", "day_expire_date"]

# A postings file without these columns is rejected.
POSTINGS_REQUIRED = ["general_id", *GRAB_PARTS, *EXPIRE_PARTS]

# Columns read from the raw postings file; both are required.
COMPANIES_REQUIRED = ["general_id", "companyname"]

# The 30 skill columns of the skills file, in source casing and file order.
# Every name is upper case except the description column.
SKILL_SOURCE_COLUMNS = [
    "IDESCOSKILL_LEVEL_3", "ESCOSKILL_LEVEL_3",
    "ESCO_V0101_OBSOLETE", "ESCO_v0101_DESCRIPTION",
    "ONET_HIER_LEVEL_1", "ONET_HIER_LEVEL_2", "ONET_HIER_LEVEL_3",
    "PILLAR_SOFTSKILLS", "PILLAR_DIGITALSKILLS", "PILLAR_BIGDATA",
    "ESCO_V0101_URI", "ESCO_V0101_SKILLSTYPE", "ESCO_V0101_REUSETYPE",
    "ESCO_V0101_DIGCOMP", "ESCO_V0101_GREEN", "ESCO_V0101_ICT",
    "ESCO_V0101_LANGUAGE", "ESCO_V0101_TRANSVERSAL",
    "ESCO_V0101_HIER_CODE_3", "ESCO_V0101_HIER_URI_3", "ESCO_V0101_HIER_LABEL_3",
    "ESCO_V0101_HIER_CODE_2", "ESCO_V0101_HIER_URI_2", "ESCO_V0101_HIER_LABEL_2",
    "ESCO_V0101_HIER_CODE_1", "ESCO_V0101_HIER_URI_1", "ESCO_V0101_HIER_LABEL_1",
    "ESCO_V0101_HIER_CODE_0", "ESCO_V0101_HIER_URI_0", "ESCO_V0101_HIER_LABEL_0",
]
SKILL_COLUMNS = [c.lower() for c in SKILL_SOURCE_COLUMNS]
SKILL_KEY = "idescoskill_level_3"
SKILL_PROPERTIES = SKILL_COLUMNS[1:]

# Columns of the skills file as read: the posting id, the grab period the
# file carries (never used downstream) and the 30 skill columns.
SKILLS_READ_COLUMNS = ["general_id", "year_grab_date", "month_grab_date", *SKILL_COLUMNS]
SKILLS_REQUIRED = ["general_id", SKILL_KEY]

KEYS = ["snapshot_id", "general_id"]

FACT_POSTINGS_COLUMNS = [
    "snapshot_id", "general_id", "region_code", "grab_date", "expire_date",
    "idcity", "idcontract", "ideducational_level", "idsector", "idexperience",
    "idworking_hours", "idsalary", "salaryvalue", "idesco_level_5",
    "cp2021_id_level_5", "source", "companyname",
]
FACT_SKILLS_COLUMNS = ["snapshot_id", "general_id", SKILL_KEY]


def _struct(columns: list[str], types: dict[str, T.DataType] | None = None) -> T.StructType:
    types = types or {}
    return T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in columns])


FACT_POSTINGS_SCHEMA = _struct(
    FACT_POSTINGS_COLUMNS,
    {"grab_date": T.DateType(), "expire_date": T.DateType(), "salaryvalue": T.DoubleType()},
)
FACT_SKILLS_SCHEMA = _struct(FACT_SKILLS_COLUMNS)


@dataclass(frozen=True)
class DimensionSpec:
    """One dimension built from the postings: its table name, key and labels."""

    name: str
    key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes]

    @property
    def schema(self) -> T.StructType:
        return _struct(self.columns)


# The ten dimensions derived from the postings file, in schema order.
POSTING_DIMENSIONS = [
    DimensionSpec("dim_geography", "idcity", (
        "city", "idprovince", "province", "idregion", "region",
        "idmacro_region", "macro_region", "idcountry", "country")),
    DimensionSpec("dim_contract", "idcontract", ("contract",)),
    DimensionSpec("dim_education", "ideducational_level", ("educational_level",)),
    DimensionSpec("dim_sector", "idsector", (
        "sector", "idmacro_sector", "macro_sector", "idcategory_sector", "category_sector")),
    DimensionSpec("dim_experience", "idexperience", ("experience",)),
    DimensionSpec("dim_working_hours", "idworking_hours", ("working_hours",)),
    DimensionSpec("dim_salary", "idsalary", ("salary",)),
    DimensionSpec("dim_cp2021", "cp2021_id_level_5", (
        "cp2021_level_5", "cp2021_id_level_4", "cp2021_level_4",
        "cp2021_id_level_3", "cp2021_level_3", "cp2021_id_level_2", "cp2021_level_2",
        "cp2021_id_level_1", "cp2021_level_1")),
    DimensionSpec("dim_esco_occupation", "idesco_level_5", (
        "esco_level_5", "idesco_level_4", "esco_level_4", "uri")),
    DimensionSpec("dim_source", "source", ("source_category_analysis", "source_relevance")),
]
DIMENSIONS_BY_NAME = {d.name: d for d in POSTING_DIMENSIONS}

SKILL_DIMENSION = DimensionSpec("dim_esco_skill", SKILL_KEY, tuple(SKILL_PROPERTIES))
ALL_DIMENSIONS = [*POSTING_DIMENSIONS, SKILL_DIMENSION]

CATALOG_COLUMNS = [
    "snapshot_id", "region_code", "year", "month", "ingested_at",
    "n_postings", "n_skills", "source_zip_postings", "source_zip_skills", "engine_version",
]
CATALOG_SCHEMA = _struct(CATALOG_COLUMNS, {
    "year": T.IntegerType(), "month": T.IntegerType(), "ingested_at": T.TimestampType(),
    "n_postings": T.LongType(), "n_skills": T.LongType(),
})

ARCHIVE_KINDS = ["postings", "postings_raw", "skills"]

MANIFEST_SCHEMA = _struct(
    ["name", "size_bytes", "snapshot_id", "kind"], {"size_bytes": T.LongType()})

INGEST_SUMMARY_SCHEMA = _struct(
    ["snapshot_id", "status", "error", "n_postings", "n_skills"],
    {"n_postings": T.LongType(), "n_skills": T.LongType()},
)
