"""Denormalised exports for downstream consumers that expect the delivered
layout: wide postings, wide skills and a company table.

Labels come from the dimensions by the fact's keys, so they are the stored
first labels, not necessarily the row delivered.  All dimension joins are
bounded by taxonomies and run as broadcast joins in the scan stage; only
the skills-to-postings join shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.plans.read import snapshot_filter
from jobmart.plans.star import Star
from jobmart.session import run_together

KEYS = S.KEYS


def numeric_id(c: str = "general_id") -> Column:
    """The ad id as a 64-bit integer; a non-numeric id stops the job with an
    error naming it."""
    v = F.col(c)
    whole = F.when(v.rlike("^-?[0-9]+$"), v.try_cast("long"))
    return (F.when(v.isNull(), F.lit(None).cast("long"))
            .when(whole.isNotNull(), whole)
            .otherwise(F.raise_error(F.concat(F.lit("non-numeric general_id: "), v)))
            .cast("long"))


def wide_postings(fact_postings: DataFrame, dimensions: dict[str, DataFrame],
                  numeric_ids: bool = True) -> DataFrame:
    """The 52 delivered columns, then snapshot_id, region_code, companyname.

    ``numeric_ids=False`` keeps general_id as text instead of failing on a
    non-numeric id."""
    df = fact_postings
    for spec in S.POSTING_DIMENSIONS:
        df = df.join(dimensions[spec.name].select(*spec.columns), spec.key, "left")
    parts = {
        "general_id": numeric_id() if numeric_ids else F.col("general_id"),
        "year_grab_date": F.year("grab_date").cast("long"),
        "month_grab_date": F.month("grab_date").cast("long"),
        "day_grab_date": F.dayofmonth("grab_date").cast("long"),
        "year_expire_date": F.year("expire_date").cast("long"),
        "month_expire_date": F.month("expire_date").cast("long"),
        "day_expire_date": F.dayofmonth("expire_date").cast("long"),
    }
    cols = [parts[c].alias(c) if c in parts else F.col(c) for c in S.POSTINGS_SOURCE_COLUMNS]
    return df.select(*cols, "snapshot_id", "region_code", "companyname")


def wide_skills(fact_skills: DataFrame, fact_postings: DataFrame, dim_esco_skill: DataFrame,
                numeric_ids: bool = True) -> DataFrame:
    """The 34 delivered skill columns in source casing: id, the posting's grab
    year and month (the skills file's own are ignored), the 30 skill columns
    from the dimension, then snapshot_id."""
    posts = fact_postings.select(*KEYS, "grab_date")
    df = (fact_skills.select(*S.FACT_SKILLS_COLUMNS).join(posts, KEYS, "left")
          .join(dim_esco_skill, S.SKILL_KEY, "left"))
    return df.select(
        (numeric_id() if numeric_ids else F.col("general_id")).alias("general_id"),
        F.year("grab_date").cast("long").alias("year_grab_date"),
        F.month("grab_date").cast("long").alias("month_grab_date"),
        *[F.col(c.lower()).alias(c) for c in S.SKILL_SOURCE_COLUMNS],
        "snapshot_id")


def companies(fact_postings: DataFrame, numeric_ids: bool = True) -> DataFrame:
    """One row per posting with a company: general_id and companyname."""
    return (fact_postings.where(F.col("companyname").isNotNull())
            .select((numeric_id() if numeric_ids else F.col("general_id")).alias("general_id"),
                    "companyname"))


def sorted_by_id(wide: DataFrame) -> DataFrame:
    """Wide rows ordered by numeric ad id, then snapshot (a range-partitioned
    global sort; opt-in because it costs a shuffle)."""
    return wide.orderBy("general_id", "snapshot_id")


@dataclass(frozen=True)
class Normalised:
    """The three export tables under one filter."""

    postings: DataFrame
    skills: DataFrame
    companies: DataFrame

    def counts(self) -> DataFrame:
        """Row counts of the three tables as one small DataFrame."""
        parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit(name).alias("table_name"), "n_rows")
                 for name, df in [("postings", self.postings), ("skills", self.skills),
                                  ("companies", self.companies)]]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def tables(self) -> dict[str, DataFrame]:
        return {"postings": self.postings, "skills": self.skills, "companies": self.companies}

    def write(self, folder: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
        """Writes the three tables under ``folder`` (one sub-folder each).
        They are independent jobs, so they run together and share the
        executors instead of queueing behind each other."""
        run_together([lambda name=name, df=df: df.write.mode(mode).format(fmt)
                      .save(f"{folder.rstrip('/')}/{name}")
                      for name, df in self.tables().items()])


def normalised_export(star: Star, snapshots=None, region_code=None, years=None, months=None,
                      sort: bool = False, numeric_ids: bool = True) -> Normalised:
    """Wide postings, wide skills and companies of the postings passing one
    filter.  The region filter reaches skills through the snapshot id, so the
    skill scan prunes too.  Nothing runs until a table is used."""
    cond = snapshot_filter(snapshots, region_code, years, months)
    fp = star.fact_postings.where(cond)
    postings = wide_postings(fp, star.dimensions, numeric_ids)
    skills = wide_skills(star.fact_skills.where(cond), fp, star.dim("dim_esco_skill"),
                         numeric_ids)
    comp = companies(fp, numeric_ids)
    if sort:
        postings = postings.orderBy("general_id", "snapshot_id")
        skills = skills.orderBy("general_id", "snapshot_id", "IDESCOSKILL_LEVEL_3")
        comp = comp.orderBy("general_id")
    return Normalised(postings, skills, comp)
