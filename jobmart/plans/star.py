"""The star schema as lazy DataFrames.

:func:`build_star` derives it from deliveries without writing anything, so a
report can run straight off the delivered files; a stored star
(:class:`jobmart.plans.warehouse.Warehouse`) exposes the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from jobmart import schema as S
from jobmart.operators.dedup import dedup_latest
from jobmart.operators.dimensions import build_dimension, dim_esco_skill, posting_dimensions
from jobmart.operators.facts import attach_company, fact_skills, shape_fact_postings
from jobmart.session import new_work_folder, run_together
from jobmart.sources.deliveries import Deliveries


@dataclass(frozen=True)
class Star:
    """Two facts and eleven dimensions; ``catalog`` when read from a store."""

    fact_postings: DataFrame
    fact_skills: DataFrame
    dimensions: dict[str, DataFrame]
    catalog: DataFrame | None = field(default=None)

    def dim(self, name: str) -> DataFrame:
        return self.dimensions[name]

    def tables(self) -> dict[str, DataFrame]:
        out = {"fact_postings": self.fact_postings, "fact_skills": self.fact_skills,
               **self.dimensions}
        if self.catalog is not None:
            out["dim_snapshot"] = self.catalog
        return out


def build_star(deliveries: Deliveries, deduped: DataFrame | None = None) -> Star:
    """Facts and dimensions of every snapshot in ``deliveries``.

    ``deduped`` may pass the already deduplicated postings (for example a
    checkpointed copy) so the dedup shuffle runs once for all tables."""
    deduped = dedup_latest(deliveries.postings) if deduped is None else deduped
    fp = shape_fact_postings(attach_company(deduped, deliveries.companies))
    dims = posting_dimensions(deduped)
    dims[S.SKILL_DIMENSION.name] = dim_esco_skill(deliveries.skills)
    return Star(fp, fact_skills(deliveries.skills), dims)


def stored_star(deliveries: Deliveries, dimensions: Sequence[str], columns: Sequence[str] = ()) -> Star:
    """The star of a report that joins some dimensions, without shuffling a
    fact by their keys.

    The postings are deduplicated once, with the dimensions' columns and the
    further source ``columns`` that the report reads; the dimensions are derived
    from that and written to the shared work folder.  Spark then knows how small
    they are when it plans the report, and broadcasts them if they are."""
    spark = deliveries.postings.sparkSession
    folder = new_work_folder(spark, "star")
    specs = [S.DIMENSIONS_BY_NAME[d] for d in dimensions if d != S.SKILL_DIMENSION.name]
    deduped = deliveries.postings

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    needed = {*S.KEYS, *S.GRAB_PARTS, "_row", *columns, *(c for spec in specs for c in spec.columns)}
    deduped = dedup_latest(deduped.select(*[c for c in deduped.columns if c in needed]))
    if specs:
        deduped = stored(deduped, "postings")
    tables: dict[str, DataFrame] = {spec.name: build_dimension(deduped, spec) for spec in specs}
    if S.SKILL_DIMENSION.name in dimensions:
        tables[S.SKILL_DIMENSION.name] = dim_esco_skill(deliveries.skills)
    small: dict[str, DataFrame] = {}
    run_together([lambda n=n, t=t: small.update({n: stored(t, n)}) for n, t in tables.items()])
    fp = shape_fact_postings(attach_company(deduped, deliveries.companies))
    return Star(fp, fact_skills(deliveries.skills), small)


# ---------------------------------------------------------------------------
# The same star tables in DuckDB SQL, over views named after the delivery
# tables (job_postings, posting_companies, posting_skills).  Tests prefix a
# report's reference SQL with these CTEs and compare it with the Spark job.

def _clean_sql(c: str) -> str:
    return f"CASE WHEN trim({c}) IN ('', 'NA') THEN NULL ELSE trim({c}) END AS {c}"


def int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,18}}') THEN CAST(trim({c}) AS BIGINT) END"


def date_sql(y: str, m: str, d: str) -> str:
    yi, mi, di = int_sql(y), int_sql(m), int_sql(d)
    return (f"CASE WHEN ({yi}) BETWEEN 1 AND 9999 AND ({mi}) BETWEEN 1 AND 12 AND ({di}) BETWEEN 1 AND 31 "
            f"THEN TRY_CAST(printf('%04d-%02d-%02d', {yi}, {mi}, {di}) AS DATE) END")


def _snapshot_order_sql(alias: str = "") -> str:
    s = f"{alias}snapshot_id"
    return (f"TRY_CAST(split_part({s}, '_', 2) AS INTEGER), TRY_CAST(split_part({s}, '_', 3) AS INTEGER), "
            f"split_part({s}, '_', 1), {s}")


_GRAB_DESC_SQL = ", ".join(f"{int_sql(c)} DESC NULLS LAST" for c in S.GRAB_PARTS)


def _dimension_sql(spec: S.DimensionSpec) -> str:
    cols = ", ".join(spec.columns)
    return (f"{spec.name} AS (SELECT {cols} FROM (SELECT *, row_number() OVER ("
            f"PARTITION BY {spec.key} ORDER BY {_snapshot_order_sql()}, {_GRAB_DESC_SQL}, _row) AS rn "
            f"FROM deduped WHERE {spec.key} IS NOT NULL) WHERE rn = 1)")


_SKILL_PROPS_MAX = ", ".join(f"max({p}) AS {p}" for p in S.SKILL_PROPERTIES)

STAR_SQL = (
    "WITH postings AS (SELECT "
    + ", ".join(_clean_sql(c) for c in S.POSTINGS_SOURCE_COLUMNS)
    + ", snapshot_id, file_row AS _row FROM job_postings),\n"
    "deduped AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, general_id "
    f"ORDER BY {_GRAB_DESC_SQL}, _row) AS rn FROM postings WHERE general_id IS NOT NULL) WHERE rn = 1),\n"
    "companies AS (SELECT " + _clean_sql("general_id") + ", " + _clean_sql("companyname")
    + ", snapshot_id, file_row AS _row FROM posting_companies),\n"
    "first_company AS (SELECT snapshot_id, general_id, arg_min_null(companyname, _row) AS companyname "
    "FROM companies WHERE general_id IS NOT NULL GROUP BY ALL),\n"
    "fact_postings AS (SELECT d.snapshot_id, d.general_id, split_part(d.snapshot_id, '_', 1) AS region_code, "
    f"{date_sql(*S.GRAB_PARTS)} AS grab_date, {date_sql(*S.EXPIRE_PARTS)} AS expire_date, "
    "idcity, idcontract, ideducational_level, idsector, idexperience, idworking_hours, idsalary, "
    "CASE WHEN regexp_full_match(trim(salaryvalue), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN CAST(trim(salaryvalue) AS DOUBLE) END AS salaryvalue, "
    "idesco_level_5, cp2021_id_level_5, source, fc.companyname "
    "FROM deduped d LEFT JOIN first_company fc USING (snapshot_id, general_id)),\n"
    "skills AS (SELECT "
    + ", ".join(f"nullif(\"{c}\", '') AS {c.lower()}" for c in ["general_id", *S.SKILL_SOURCE_COLUMNS])
    + ", snapshot_id FROM posting_skills),\n"
    "fact_skills AS (SELECT DISTINCT snapshot_id, general_id, idescoskill_level_3 FROM skills "
    "WHERE general_id IS NOT NULL AND idescoskill_level_3 IS NOT NULL),\n"
    + ",\n".join(_dimension_sql(spec) for spec in S.POSTING_DIMENSIONS) + ",\n"
    f"skill_per_snapshot AS (SELECT idescoskill_level_3, snapshot_id, {_SKILL_PROPS_MAX} FROM skills "
    "WHERE idescoskill_level_3 IS NOT NULL GROUP BY ALL),\n"
    "dim_esco_skill AS (SELECT " + ", ".join(S.SKILL_COLUMNS) + " FROM (SELECT *, row_number() OVER ("
    f"PARTITION BY idescoskill_level_3 ORDER BY {_snapshot_order_sql()}) AS rn FROM skill_per_snapshot) "
    "WHERE rn = 1)\n"
)


def register_views(spark, star: Star, prefix: str = "") -> dict[str, str]:
    """Registers every star table as a temporary view for ad-hoc SQL and
    returns the view names by table name."""
    names = {}
    for name, df in star.tables().items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names[name] = view
    return names
