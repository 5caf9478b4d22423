"""Lazy reads of the star schema: filtered facts and catalog lookups.

Filters are Column expressions over ``snapshot_id`` only.  On a stored star,
where ``snapshot_id`` is the partition column, they become partition
filters: a query on one region and month opens that month's folders only.
Region, year and month are parsed from the id, so no catalog round trip is
needed to prune.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.functions.snapshots import period_columns

KEYS = S.KEYS


def snapshot_filter(snapshots: Sequence[str] | None = None,
                    region_code: Sequence[str] | None = None,
                    years: Sequence[int] | None = None,
                    months: Sequence[int] | None = None,
                    column: str = "snapshot_id") -> Column:
    """All given lists ANDed.  ``None`` means no filter; an empty list selects
    nothing.  Years and months are independent lists matched against the
    snapshot period, not the grab date."""
    p = period_columns(column)
    cond = F.lit(True)
    if snapshots is not None:
        cond = cond & F.col(column).isin(list(snapshots))
    if region_code is not None:
        cond = cond & p["region_code"].isin(list(region_code))
    if years is not None:
        cond = cond & p["year"].isin([int(y) for y in years])
    if months is not None:
        cond = cond & p["month"].isin([int(m) for m in months])
    return cond


def filter_postings(fact_postings: DataFrame, snapshots=None, region_code=None, years=None,
                    months=None) -> DataFrame:
    """Posting facts whose snapshot passes every given filter."""
    return fact_postings.where(snapshot_filter(snapshots, region_code, years, months))


def filter_skills(fact_skills: DataFrame, snapshots: Sequence[str] | None = None) -> DataFrame:
    """Skill facts of some snapshots: three columns, no join with postings."""
    return fact_skills.where(snapshot_filter(snapshots)).select(*S.FACT_SKILLS_COLUMNS)


def skills_with_postings(fact_skills: DataFrame, fact_postings: DataFrame, snapshots=None,
                         region_code=None, years=None, months=None) -> DataFrame:
    """Skill facts whose posting passes the filters, with the posting's
    region and grab date; orphan skill rows drop out.  The filter is applied
    to both facts so both scans prune."""
    cond = snapshot_filter(snapshots, region_code, years, months)
    posts = fact_postings.where(cond).select(*KEYS, "region_code", "grab_date")
    return (fact_skills.where(cond).select(*S.FACT_SKILLS_COLUMNS)
            .join(posts, KEYS, "inner")
            .select(*S.FACT_SKILLS_COLUMNS, "region_code", "grab_date"))


def skills_with_attributes(fact_skills: DataFrame, dim_esco_skill: DataFrame) -> DataFrame:
    """Every skill fact with the 29 properties of its skill.  The skill
    dimension is bounded by the taxonomy, so it is broadcast by size."""
    return (fact_skills.select(*S.FACT_SKILLS_COLUMNS)
            .join(dim_esco_skill, S.SKILL_KEY, "left")
            .select(*S.FACT_SKILLS_COLUMNS, *S.SKILL_PROPERTIES))


def resolve_snapshots(catalog: DataFrame, snapshots=None, years=None, months=None) -> DataFrame:
    """Catalogued snapshot ids matching the period filters (catalog year and
    month; independent lists; ``None`` means no filter)."""
    cond = F.lit(True)
    if snapshots is not None:
        cond = cond & F.col("snapshot_id").isin(list(snapshots))
    if years is not None:
        cond = cond & F.col("year").isin([int(y) for y in years])
    if months is not None:
        cond = cond & F.col("month").isin([int(m) for m in months])
    return catalog.where(cond).select("snapshot_id")


def list_snapshots(catalog: DataFrame) -> DataFrame:
    """The catalog in period order, counts before the load time."""
    return (catalog.select("snapshot_id", "region_code", "year", "month", "n_postings",
                           "n_skills", "ingested_at", "source_zip_postings",
                           "source_zip_skills", "engine_version")
            .orderBy("year", "month", "region_code", "snapshot_id"))
