"""The two facts: one typed row per posting, and the posting-to-skill bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.functions.columns import assemble_date, parse_decimal
from jobmart.functions.snapshots import region_of
from jobmart.operators.dedup import dedup_latest, first_company


def attach_company(deduped: DataFrame, companies: DataFrame) -> DataFrame:
    """Every deduplicated posting with the name of its first company row in
    the same snapshot, or null.  Both sides are keyed by (snapshot_id,
    general_id), so they meet in one co-partitioned sort-merge join."""
    return deduped.join(first_company(companies), on=S.KEYS, how="left")


def assemble_dates(postings: DataFrame) -> DataFrame:
    """grab_date and expire_date of every delivered postings row, an
    impossible date nulling only its own row and column."""
    return postings.select(
        "snapshot_id", F.col("_row").alias("file_row"),
        assemble_date(*S.GRAB_PARTS).alias("grab_date"),
        assemble_date(*S.EXPIRE_PARTS).alias("expire_date"),
    )


def shape_fact_postings(with_company: DataFrame) -> DataFrame:
    """Projects a deduplicated posting with its company to the 17 fact columns.

    Those whose source columns a report did not read are left out."""
    made = {"region_code": (region_of("snapshot_id"), ["snapshot_id"]),
            "grab_date": (assemble_date(*S.GRAB_PARTS), S.GRAB_PARTS),
            "expire_date": (assemble_date(*S.EXPIRE_PARTS), S.EXPIRE_PARTS),
            "salaryvalue": (parse_decimal("salaryvalue"), ["salaryvalue"])}
    columns = [(c, *made.get(c, (F.col(c), [c]))) for c in S.FACT_POSTINGS_COLUMNS]
    return with_company.select(*[value.alias(c) for c, value, sources in columns
                                 if set(sources) <= set(with_company.columns)])


def fact_postings(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """The posting fact from read postings and read company rows."""
    return shape_fact_postings(attach_company(dedup_latest(postings), companies))


def fact_skills(skills: DataFrame) -> DataFrame:
    """Distinct (snapshot_id, general_id, skill id) with both ids present.

    Projected to three columns before the distinct, so only the key bytes
    are shuffled; the skills file's own grab period plays no part."""
    return (skills.where(F.col("general_id").isNotNull() & F.col(S.SKILL_KEY).isNotNull())
            .select(*S.FACT_SKILLS_COLUMNS)
            .distinct())
