"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
delivery tables (Parquet) and returns a lazy DataFrame.

They compose the library the way a scheduled job would: read the
deliveries, derive the star schema, run one operator or report.  Jobs that
write (ingest, sync) use a fresh folder under the shared work folder of the
cluster and return what they read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.operators import dedup as D
from jobmart.operators import dimensions as DIM
from jobmart.operators import facts as F_
from jobmart.operators import validate as V
from jobmart.plans import read as RD
from jobmart.plans import reports as R
from jobmart.plans import ingest as I
from jobmart.plans import manifest as M
from jobmart.plans import occupations as O
from jobmart.plans import sync as SY
from jobmart.plans import vacancies as VC
from jobmart.plans import wide as W
from jobmart.plans.warehouse import Warehouse
from jobmart.session import new_work_folder, shared_dir
from jobmart.plans.star import Star, build_star, date_sql, int_sql, register_views, stored_star
from jobmart.sources.deliveries import read_delivery_tables


def _deduped(spark: SparkSession, deliveries) -> DataFrame:
    """The deduplicated postings, computed once and checkpointed to the
    shared checkpoint folder for jobs that read them several times."""
    shared_dir(spark)
    return D.dedup_latest(deliveries.postings).checkpoint()


def _star(spark: SparkSession, folder: str, dimensions: Sequence[str] = (),
          columns: Sequence[str] = ()) -> Star:
    """The star over the delivery tables: lazy facts, so that a job reads only
    the columns and snapshots it uses, and the named dimensions stored for
    broadcast joins (see stored_star)."""
    d = read_delivery_tables(spark, folder)
    return stored_star(d, dimensions, columns) if dimensions else build_star(d)


def _whole_star(spark: SparkSession, folder: str) -> Star:
    """For jobs that need the fact and all dimensions together."""
    return _star(spark, folder, [spec.name for spec in S.ALL_DIMENSIONS], S.POSTINGS_SOURCE_COLUMNS)


# --- reports ---------------------------------------------------------------

def green_share_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_sector", "dim_esco_skill"])
    return R.green_share_by_sector(s.fact_postings, s.fact_skills, s.dim("dim_sector"),
                                   s.dim("dim_esco_skill"))


def green_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_skill"])
    return R.green_share_trend(s.fact_postings, s.fact_skills, s.dim("dim_esco_skill"))


def digital_skill_share_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_occupation", "dim_esco_skill"])
    return R.digital_skill_share_by_occupation(
        s.fact_postings, s.fact_skills, s.dim("dim_esco_occupation"), s.dim("dim_esco_skill"))


def salary_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_occupation"], ["salaryvalue"])
    return R.salary_by_occupation(s.fact_postings, s.dim("dim_esco_occupation"))


def skills_per_occupation(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_occupation"])
    return R.skills_per_occupation(s.fact_postings, s.fact_skills, s.dim("dim_esco_occupation"))


def top_occupations(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_occupation"])
    return R.top_occupations(s.fact_postings, s.dim("dim_esco_occupation"))


def top_occupations_level5(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_occupations_level5(_star(spark, folder).fact_postings)


def top_skills_for_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Top skills of the most frequent known level-4 occupation."""
    s = _star(spark, folder, ["dim_esco_occupation", "dim_esco_skill"])
    occ = s.dim("dim_esco_occupation")
    return R.top_skills_for_occupation(
        s.fact_postings, s.fact_skills, occ, s.dim("dim_esco_skill"),
        R.first_top_occupation(s.fact_postings, occ))


def top_skills_all_occupations(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_occupation"])
    return R.top_skills_all_occupations(s.fact_postings, s.fact_skills,
                                        s.dim("dim_esco_occupation"))


def postings_by_macro_sector(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_sector"])
    return R.postings_by_macro_sector(s.fact_postings, s.dim("dim_sector"))


def distinct_postings(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_postings(_star(spark, folder).fact_postings)


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_companies(_star(spark, folder).fact_postings)


def skills_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return R.skills_by_region(_star(spark, folder).fact_skills)


def postings_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.postings_by_region_month(_star(spark, folder).fact_postings)


def ad_persistence(spark: SparkSession, folder: str) -> DataFrame:
    return R.ad_persistence(_star(spark, folder).fact_postings)


def approx_distinct_postings(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_postings(_star(spark, folder).fact_postings)


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_sector"], ["salaryvalue"])
    return R.approx_salary_quantiles(s.fact_postings, s.dim("dim_sector"))


def skill_demand_change(spark: SparkSession, folder: str) -> DataFrame:
    return R.skill_demand_change(_star(spark, folder).fact_skills)


def occupation_contract_mix(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_occupation", "dim_contract"])
    return R.occupation_contract_mix(s.fact_postings, s.dim("dim_esco_occupation"),
                                     s.dim("dim_contract"))


def salary_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.salary_by_region_month(_star(spark, folder).fact_postings)


def vacancy_duration_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_occupation"])
    return R.vacancy_duration_by_occupation(s.fact_postings, s.dim("dim_esco_occupation"))


def company_skill_profile(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_skill"])
    return R.company_skill_profile(s.fact_postings, s.fact_skills, s.dim("dim_esco_skill"))


def posting_lifetime_by_source(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_source"], S.EXPIRE_PARTS)
    return R.posting_lifetime_by_source(s.fact_postings, s.dim("dim_source"))


def snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    d = read_delivery_tables(spark, folder)
    deduped = _deduped(spark, d)
    return V.label_drift(deduped, DIM.posting_dimensions(deduped))


def employer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_occupation", "dim_geography"])
    return O.employer_concentration(s.fact_postings, s.dim("dim_esco_occupation"), s.dim("dim_geography"))


def regional_specialisation(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_occupation"])
    return O.regional_specialisation(s.fact_postings, s.dim("dim_esco_occupation"))


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return O.skill_cooccurrence(F_.fact_skills(read_delivery_tables(spark, folder).skills))


def related_occupations(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_occupation"])
    return O.related_occupations(s.fact_postings, s.fact_skills, s.dim("dim_esco_occupation"))


def code_occupations(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    s = _star(spark, folder, ["dim_esco_occupation"], ["cp2021_id_level_5", "idsector"])
    raw = _table(spark, folder, "posting_companies")
    return O.code_occupations(s.fact_postings, s.dim("dim_esco_occupation"), O.posting_titles(raw))


def skill_salary_premium(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_occupation"], ["salaryvalue"])
    return O.skill_salary_premium(s.fact_postings, s.fact_skills, s.dim("dim_esco_occupation"))


def forecast_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts the latest delivered month from the months before it, so that
    the forecast can be held against what came."""
    shared_dir(spark)
    s = _star(spark, folder, ["dim_esco_occupation"])
    latest = _table(spark, folder, "job_postings").agg(F.max(O.month_number())).scalar()
    return O.forecast_demand(s.fact_postings, s.dim("dim_esco_occupation"), latest)


def match_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return VC.match_vacancies(_star(spark, folder).fact_postings,
                              O.first_titles(_table(spark, folder, "posting_companies")))


def ad_history(spark: SparkSession, folder: str) -> DataFrame:
    d = read_delivery_tables(spark, folder)
    return VC.ad_history(build_star(d).fact_postings, d.postings.where("general_id IS NOT NULL"))


# --- readers and transforms ------------------------------------------------

def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery_tables(spark, folder).postings


def read_companies(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery_tables(spark, folder).companies


def read_skills(spark: SparkSession, folder: str) -> DataFrame:
    return read_delivery_tables(spark, folder).skills


def assemble_dates(spark: SparkSession, folder: str) -> DataFrame:
    return F_.assemble_dates(read_delivery_tables(spark, folder).postings)


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    deduped = D.dedup_latest(read_delivery_tables(spark, folder).postings)
    return deduped.select("snapshot_id", "general_id", F.col("_row").alias("file_row"))


def first_company(spark: SparkSession, folder: str) -> DataFrame:
    return D.first_company(read_delivery_tables(spark, folder).companies)


def attach_company(spark: SparkSession, folder: str) -> DataFrame:
    d = read_delivery_tables(spark, folder)
    return (F_.attach_company(D.dedup_latest(d.postings), d.companies)
            .select("snapshot_id", "general_id", "companyname"))


def fact_postings(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact_postings


def fact_skills(spark: SparkSession, folder: str) -> DataFrame:
    return F_.fact_skills(read_delivery_tables(spark, folder).skills)


def _dimension(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        deduped = D.dedup_latest(read_delivery_tables(spark, folder).postings)
        return DIM.build_dimension(deduped, S.DIMENSIONS_BY_NAME[name])
    job.__name__ = name
    job.__doc__ = f"The {name} dimension over every delivered snapshot."
    return job


dim_geography = _dimension("dim_geography")
dim_contract = _dimension("dim_contract")
dim_education = _dimension("dim_education")
dim_sector = _dimension("dim_sector")
dim_experience = _dimension("dim_experience")
dim_working_hours = _dimension("dim_working_hours")
dim_salary = _dimension("dim_salary")
dim_cp2021 = _dimension("dim_cp2021")
dim_esco_occupation = _dimension("dim_esco_occupation")
dim_source = _dimension("dim_source")


def dim_esco_skill(spark: SparkSession, folder: str) -> DataFrame:
    return DIM.dim_esco_skill(read_delivery_tables(spark, folder).skills)


# --- checks ----------------------------------------------------------------

def check_unique_postings(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_unique_postings(_star(spark, folder).fact_postings)


def check_orphan_skills(spark: SparkSession, folder: str) -> DataFrame:
    d = read_delivery_tables(spark, folder)
    s = build_star(d)
    return V.check_orphan_skills(s.fact_postings, s.fact_skills,
                                 V.delivered_snapshots(d.postings, d.skills))


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_keys(_whole_star(spark, folder).tables(), V.star_keys())


def id_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Ads of the posting fact against the ads of the raw postings file."""
    d = read_delivery_tables(spark, folder)
    s = build_star(d)
    raw_ads = d.companies.where(F.col("general_id").isNotNull()).select(*S.KEYS)
    return V.id_parity(s.fact_postings.select(*S.KEYS), raw_ads)


def snapshot_quality(spark: SparkSession, folder: str) -> DataFrame:
    d = read_delivery_tables(spark, folder)
    s = build_star(d)
    return V.snapshot_quality(d.postings, s.fact_postings, s.fact_skills)


def serial_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """First snapshot of every dimension key, over the snapshots that pass
    validation, as a one-at-a-time load in period order leaves them."""
    d = read_delivery_tables(spark, folder)
    s = build_star(d)
    failures = V.snapshot_failures(d.postings, s.fact_postings, s.fact_skills)
    failed = failures.where(F.col("error").isNotNull()).select("snapshot_id")
    deduped = D.dedup_latest(d.postings).join(failed, "snapshot_id", "left_anti")
    skills = d.skills.join(failed, "snapshot_id", "left_anti")
    return DIM.key_first_snapshots(deduped, skills)


# --- reads and exports -----------------------------------------------------

def filter_postings(spark: SparkSession, folder: str) -> DataFrame:
    return RD.filter_postings(_star(spark, folder).fact_postings, region_code=["ITQ1"],
                              years=[2025], months=[2, 10])


def filter_skills(spark: SparkSession, folder: str) -> DataFrame:
    return RD.filter_skills(F_.fact_skills(read_delivery_tables(spark, folder).skills),
                            snapshots=["ITQ1_2025_2", "ITR1_2025_10"])


def skills_with_postings(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return RD.skills_with_postings(s.fact_skills, s.fact_postings, region_code=["ITR1"],
                                   years=[2026])


def skills_with_attributes(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_skill"])
    return RD.skills_with_attributes(s.fact_skills, s.dim("dim_esco_skill"))


def wide_postings(spark: SparkSession, folder: str) -> DataFrame:
    s = _whole_star(spark, folder)
    return W.wide_postings(s.fact_postings, s.dimensions)


def wide_skills(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder, ["dim_esco_skill"])
    return W.wide_skills(s.fact_skills, s.fact_postings, s.dim("dim_esco_skill"))


def companies(spark: SparkSession, folder: str) -> DataFrame:
    return W.companies(_star(spark, folder).fact_postings)


def sorted_by_id(spark: SparkSession, folder: str) -> DataFrame:
    s = _whole_star(spark, folder)
    return (W.sorted_by_id(W.wide_postings(s.fact_postings, s.dimensions))
            .select("general_id", "snapshot_id"))


def normalised_export(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the three export tables for region ITQ1 in 2025."""
    s = _whole_star(spark, folder)
    return W.normalised_export(s, region_code=["ITQ1"], years=[2025]).counts()


def star_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Registers every star table as a view and answers an analyst's SQL
    question over them: postings and skill rows per macro sector."""
    views = register_views(spark, _whole_star(spark, folder))
    return spark.sql(f"""
        SELECT ds.idmacro_sector, COUNT(DISTINCT fp.snapshot_id, fp.general_id) AS n_postings,
               COUNT(fs.idescoskill_level_3) AS n_skill_rows
        FROM {views['fact_postings']} fp
        LEFT JOIN {views['dim_sector']} ds ON fp.idsector = ds.idsector
        LEFT JOIN {views['fact_skills']} fs
          ON fs.snapshot_id = fp.snapshot_id AND fs.general_id = fp.general_id
        GROUP BY ds.idmacro_sector""")


# --- listings, catalog, ingest and sync --------------------------------------

def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _store(spark: SparkSession, folder: str) -> Warehouse:
    """A new store in the shared work folder whose catalog is the delivered
    catalog listing, i.e. the snapshots loaded so far."""
    return Warehouse.create(spark, new_work_folder(spark, "store"),
                            catalog=_table(spark, folder, "snapshot_catalog"))


def parse_snapshot_id(spark: SparkSession, folder: str) -> DataFrame:
    return M.parse_archive_names(_table(spark, folder, "landing_files"))


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return M.archive_manifest(_table(spark, folder, "landing_files"), "ITQ1")


def discover_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return M.discover_snapshots(_table(spark, folder, "landing_files"))


def complete_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return M.complete_snapshots(_table(spark, folder, "landing_files"))


def pending_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    complete = M.complete_snapshots(_table(spark, folder, "landing_files"), warn=False)
    return M.pending_snapshots(complete, _table(spark, folder, "snapshot_catalog"))


def changed_archives(spark: SparkSession, folder: str) -> DataFrame:
    return M.changed_archives(_table(spark, folder, "landing_files"),
                              _table(spark, folder, "staged_files"))


def list_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return RD.list_snapshots(_table(spark, folder, "snapshot_catalog"))


def resolve_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return RD.resolve_snapshots(_table(spark, folder, "snapshot_catalog"), years=[2025],
                                months=[2, 9])


def record_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the facts of every delivered postings snapshot in a new store,
    then its catalog rows, and reads those back."""
    d = read_delivery_tables(spark, folder)
    s = build_star(d)
    store = Warehouse.create(spark, new_work_folder(spark, "store"))
    return I.record_snapshots(store, s.fact_postings, s.fact_skills, d.postings.select("snapshot_id"))


def ingest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Loads ITR1_2025_10 into a store that holds the catalogued snapshots."""
    store = _store(spark, folder)
    return I.ingest_snapshot(store, read_delivery_tables(spark, folder), "ITR1_2025_10")


def ingest_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every delivered snapshot not catalogued yet, in one run."""
    store = _store(spark, folder)
    return I.ingest_directory(store, read_delivery_tables(spark, folder))


def _sync(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    return SY.sync(store, _table(spark, folder, "landing_files"),
                   read_delivery_tables(spark, folder),
                   staged=_table(spark, folder, "staged_files"))


def sync_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return _sync(spark, folder)


def sync_report(spark: SparkSession, folder: str) -> DataFrame:
    return SY.with_totals(_sync(spark, folder))


def reload_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Loads catalogued snapshots anew whose archives changed since they were staged."""
    return SY.reload_corrections(_store(spark, folder), _table(spark, folder, "landing_files"),
                                 read_delivery_tables(spark, folder), _table(spark, folder, "staged_files"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the jobs above, to be prefixed with
# jobmart.plans.star.STAR_SQL; tests compare the Spark jobs with it.

_PERIOD_SQL = ("split_part(snapshot_id, '_', 1) AS region_code, "
               "CAST(split_part(snapshot_id, '_', 2) AS INTEGER) AS year, "
               "CAST(split_part(snapshot_id, '_', 3) AS INTEGER) AS month")

READ_POSTINGS_SQL = "SELECT * FROM postings"
READ_COMPANIES_SQL = "SELECT * FROM companies"
READ_SKILLS_SQL = (
    "SELECT " + ", ".join(f"nullif(\"{c}\", '') AS {c.lower()}"
                          for c in ["general_id", "year_grab_date", "month_grab_date",
                                    *S.SKILL_SOURCE_COLUMNS])
    + ", snapshot_id FROM posting_skills")
ASSEMBLE_DATES_SQL = (
    "SELECT snapshot_id, _row AS file_row, "
    f"{date_sql(*S.GRAB_PARTS)} AS grab_date, {date_sql(*S.EXPIRE_PARTS)} AS expire_date "
    "FROM postings")
DEDUP_LATEST_SQL = "SELECT snapshot_id, general_id, _row AS file_row FROM deduped"
FIRST_COMPANY_SQL = "SELECT * FROM first_company"
ATTACH_COMPANY_SQL = "SELECT snapshot_id, general_id, companyname FROM fact_postings"
FACT_POSTINGS_SQL = "SELECT * FROM fact_postings"
FACT_SKILLS_SQL = "SELECT * FROM fact_skills"
DIMENSION_SQL = {spec.name: f"SELECT * FROM {spec.name}" for spec in S.ALL_DIMENSIONS}

CHECK_UNIQUE_POSTINGS_SQL = (
    "SELECT snapshot_id, count(*) AS n_post, count(DISTINCT general_id) AS n_post_unique, "
    "count(*) = count(DISTINCT general_id) AS passes FROM fact_postings GROUP BY ALL")

_ORPHANS_SQL = (
    ", orphans AS (SELECT snapshot_id, count(*) AS n FROM fact_skills fs WHERE NOT EXISTS ("
    "SELECT 1 FROM fact_postings fp WHERE fp.snapshot_id = fs.snapshot_id "
    "AND fp.general_id = fs.general_id) GROUP BY ALL) ")

CHECK_ORPHAN_SKILLS_SQL = (
    _ORPHANS_SQL + ", snaps AS (SELECT snapshot_id FROM job_postings UNION "
    "SELECT snapshot_id FROM posting_skills) "
    "SELECT snapshot_id, coalesce(n, 0) AS n_orphan_skills, coalesce(n, 0) = 0 AS passes "
    "FROM snaps LEFT JOIN orphans USING (snapshot_id)")


def _keys_sql(name: str, cols: list[str]) -> str:
    k = ", ".join(cols)
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"SELECT '{name}' AS table_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {nulls}) AS n_null_keys, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {name})) "
            f"AS n_duplicate_keys FROM {name}")


CHECK_KEYS_SQL = " UNION ALL ".join(
    _keys_sql(n, c) for n, c in V.star_keys().items() if n != "dim_snapshot")

ID_PARITY_SQL = (
    ", a AS (SELECT DISTINCT snapshot_id, general_id FROM fact_postings), "
    "b AS (SELECT DISTINCT snapshot_id, general_id FROM companies WHERE general_id IS NOT NULL) "
    "SELECT snapshot_id, count(a.general_id) AS n_a, count(b.general_id) AS n_b, "
    "count(*) FILTER (WHERE b.general_id IS NULL) AS n_only_a, "
    "count(*) FILTER (WHERE a.general_id IS NULL) AS n_only_b "
    "FROM a FULL OUTER JOIN b USING (snapshot_id, general_id) GROUP BY ALL")

SNAPSHOT_QUALITY_SQL = (
    _ORPHANS_SQL + f", dated AS (SELECT *, {date_sql(*S.GRAB_PARTS)} AS grab_date, "
    f"{date_sql(*S.EXPIRE_PARTS)} AS expire_date, {int_sql('year_grab_date')} AS gy, "
    f"{int_sql('month_grab_date')} AS gm FROM postings), q AS (SELECT snapshot_id, count(*) AS n_rows, "
    "count(*) FILTER (WHERE general_id IS NULL) AS n_null_id, "
    "count(general_id) - count(DISTINCT general_id) AS n_repeat_rows, "
    "count(*) FILTER (WHERE year_grab_date IS NOT NULL AND month_grab_date IS NOT NULL "
    "AND day_grab_date IS NOT NULL AND grab_date IS NULL) AS n_bad_grab_date, "
    "count(*) FILTER (WHERE year_expire_date IS NOT NULL AND month_expire_date IS NOT NULL "
    "AND day_expire_date IS NOT NULL AND expire_date IS NULL) AS n_bad_expire_date, "
    "count(*) FILTER (WHERE gy * 12 + gm < CAST(split_part(snapshot_id, '_', 2) AS INTEGER) * 12 "
    "+ CAST(split_part(snapshot_id, '_', 3) AS INTEGER)) AS n_late FROM dated GROUP BY ALL) "
    "SELECT q.*, coalesce(n, 0) AS n_orphan_skills FROM q LEFT JOIN orphans USING (snapshot_id)")

FILTER_POSTINGS_SQL = (
    "SELECT * FROM fact_postings WHERE region_code IN ('ITQ1') "
    "AND CAST(split_part(snapshot_id, '_', 2) AS INTEGER) IN (2025) "
    "AND CAST(split_part(snapshot_id, '_', 3) AS INTEGER) IN (2, 10)")

FILTER_SKILLS_SQL = (
    "SELECT * FROM fact_skills WHERE snapshot_id IN ('ITQ1_2025_2', 'ITR1_2025_10')")

SKILLS_WITH_POSTINGS_SQL = (
    "SELECT fs.snapshot_id, fs.general_id, fs.idescoskill_level_3, fp.region_code, fp.grab_date "
    "FROM fact_skills fs JOIN fact_postings fp USING (snapshot_id, general_id) "
    "WHERE fp.region_code IN ('ITR1') AND CAST(split_part(snapshot_id, '_', 2) AS INTEGER) IN (2026)")

SKILLS_WITH_ATTRIBUTES_SQL = (
    "SELECT fs.snapshot_id, fs.general_id, fs.idescoskill_level_3, "
    + ", ".join(f"sk.{p}" for p in S.SKILL_PROPERTIES)
    + " FROM fact_skills fs LEFT JOIN dim_esco_skill sk USING (idescoskill_level_3)")


def _wide_postings_select() -> str:
    dates = {"general_id": "CAST(fp.general_id AS BIGINT)",
             "year_grab_date": "year(fp.grab_date)", "month_grab_date": "month(fp.grab_date)",
             "day_grab_date": "day(fp.grab_date)", "year_expire_date": "year(fp.expire_date)",
             "month_expire_date": "month(fp.expire_date)",
             "day_expire_date": "day(fp.expire_date)"}
    owner = {}
    for spec in S.POSTING_DIMENSIONS:
        for a in spec.attributes:
            owner[a] = spec.name
    cols = []
    for c in S.POSTINGS_SOURCE_COLUMNS:
        if c in dates:
            cols.append(f"{dates[c]} AS {c}")
        elif c in owner:
            cols.append(f"{owner[c]}.{c} AS {c}")
        else:
            cols.append(f"fp.{c} AS {c}")
    joins = " ".join(f"LEFT JOIN {spec.name} ON fp.{spec.key} = {spec.name}.{spec.key}"
                     for spec in S.POSTING_DIMENSIONS)
    return ("SELECT " + ", ".join(cols)
            + ", fp.snapshot_id, fp.region_code, fp.companyname FROM fact_postings fp " + joins)


WIDE_POSTINGS_SQL = _wide_postings_select()

WIDE_SKILLS_SQL = (
    "SELECT CAST(fs.general_id AS BIGINT) AS general_id, year(fp.grab_date) AS year_grab_date, "
    "month(fp.grab_date) AS month_grab_date, "
    + ", ".join(f"sk.{c.lower()} AS \"{c}\"" for c in S.SKILL_SOURCE_COLUMNS)
    + ", fs.snapshot_id FROM fact_skills fs LEFT JOIN fact_postings fp USING (snapshot_id, general_id) "
    "LEFT JOIN dim_esco_skill sk ON fs.idescoskill_level_3 = sk.idescoskill_level_3")

COMPANIES_SQL = (
    "SELECT CAST(general_id AS BIGINT) AS general_id, companyname FROM fact_postings "
    "WHERE companyname IS NOT NULL")

SORTED_BY_ID_SQL = (
    "SELECT CAST(general_id AS BIGINT) AS general_id, snapshot_id FROM fact_postings "
    "ORDER BY 1, 2")

SERIAL_DIMENSION_LOAD_SQL = (
    _ORPHANS_SQL + ", failed AS (SELECT snapshot_id FROM orphans UNION "
    "SELECT snapshot_id FROM job_postings WHERE general_id IS NULL OR trim(general_id) IN ('', 'NA')), "
    "keys AS ("
    + " UNION ALL ".join(
        f"SELECT '{spec.name}' AS dimension, {spec.key} AS key_value, snapshot_id FROM deduped "
        f"WHERE {spec.key} IS NOT NULL" for spec in S.POSTING_DIMENSIONS)
    + " UNION ALL SELECT 'dim_esco_skill', idescoskill_level_3, snapshot_id FROM skills "
    "WHERE idescoskill_level_3 IS NOT NULL) "
    "SELECT dimension, key_value, arg_min(snapshot_id, (TRY_CAST(split_part(snapshot_id, '_', 2) AS INTEGER), "
    "TRY_CAST(split_part(snapshot_id, '_', 3) AS INTEGER), split_part(snapshot_id, '_', 1), snapshot_id)) "
    "AS first_snapshot_id FROM keys WHERE snapshot_id NOT IN (SELECT snapshot_id FROM failed) GROUP BY ALL")


def _drift_sql(spec: S.DimensionSpec) -> str:
    differs = " OR ".join(f"d.{a} IS DISTINCT FROM x.{a}" for a in spec.attributes)
    return (f"SELECT d.snapshot_id, '{spec.name}' AS dimension, count(DISTINCT d.{spec.key}) AS n_keys, "
            f"count(DISTINCT CASE WHEN {differs} THEN d.{spec.key} END) AS n_drifted "
            f"FROM deduped d JOIN {spec.name} x ON d.{spec.key} = x.{spec.key} GROUP BY d.snapshot_id")


SNAPSHOT_DRIFT_SQL = " UNION ALL ".join(_drift_sql(spec) for spec in S.POSTING_DIMENSIONS)
