"""Deduplication of the delivered postings and company rows.

An ad can be grabbed several times in one month; the postings file then
holds several rows for one ``general_id``.  The load keeps, per snapshot and
ad, the latest grab, and on equal grabs the earlier row of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.functions.columns import parse_int


def grab_rank_columns() -> list[Column]:
    """Sort order of re-grabs: greatest (year, month, day) compared as
    integers, a null or non-integer part ranking lowest, then the smallest
    file row.  Comparing the parts rather than a date lets an impossible
    31 February outrank 28 February."""
    return [
        parse_int("year_grab_date").desc_nulls_last(),
        parse_int("month_grab_date").desc_nulls_last(),
        parse_int("day_grab_date").desc_nulls_last(),
        F.col("_row").asc(),
    ]


def dedup_latest(postings: DataFrame) -> DataFrame:
    """One whole row per (snapshot_id, general_id), the latest grab winning.

    ``postings`` is the output of :func:`jobmart.sources.read_postings`; rows
    without an id are dropped.  ``row_number() == 1`` over the key lets Spark
    plan a partial group limit before the shuffle, so even an ad re-grabbed
    millions of times leaves one row per map task.
    """
    w = Window.partitionBy(*S.KEYS).orderBy(*grab_rank_columns())
    return (postings.where(F.col("general_id").isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def first_company(companies: DataFrame) -> DataFrame:
    """Company name of the first raw row per (snapshot_id, general_id), even
    when that name is blank (then null).  A plain aggregate over
    ``min(struct(_row, name))`` combines partially on the map side."""
    first = F.min(F.struct(F.col("_row"), F.col("companyname"))).alias("_first")
    return (companies.where(F.col("general_id").isNotNull())
            .groupBy(*S.KEYS).agg(first)
            .select(*S.KEYS, F.col("_first.companyname").alias("companyname")))
