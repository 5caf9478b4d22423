"""Readers for delivered snapshots.

Each reader takes the rows of one kind of delivery file for any number of
snapshots (a DataFrame with a ``snapshot_id`` column and the 1-based row
position in its file) and returns them bound by column name, all text.
The rows can come from the zipped CSV archives (:mod:`jobmart.sources.zipcsv`)
or from a Parquet landing of the same files (:func:`read_delivery_tables`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart import schema as S
from jobmart.functions.columns import blank_to_null, clean_text


class MissingColumnsError(ValueError):
    """A delivery file lacks columns the load needs."""

    def __init__(self, kind: str, missing: list[str]):
        self.kind = kind
        self.missing = missing
        super().__init__(f"{kind} file lacks required column(s): {', '.join(missing)}")


@dataclass(frozen=True)
class Deliveries:
    """The three delivered files of any number of snapshots, as read."""

    postings: DataFrame
    companies: DataFrame
    skills: DataFrame
    # What is wrong with files (snapshot_id, error); such snapshots fail.
    errors: DataFrame | None = None
    # The listing of files that every read decodes again (zipped CSV): a load
    # picks its snapshots there and stages the decoded rows once.
    archives: DataFrame | None = None

    def only(self, snapshot_ids: list[str]) -> "Deliveries":
        """The same deliveries restricted to some snapshots (pruned at the scan)."""
        keep = F.col("snapshot_id").isin(list(snapshot_ids))
        if self.archives is not None:
            from jobmart.sources.zipcsv import scan_deliveries
            return scan_deliveries(self.archives.where(keep))
        errors = None if self.errors is None else self.errors.where(keep)
        return Deliveries(self.postings.where(keep), self.companies.where(keep),
                          self.skills.where(keep), errors)

    def staged(self, folder: str) -> "Deliveries":
        """Decodes every listed file once, writes the rows under ``folder`` as
        Parquet and returns deliveries reading them back (columnar, prunable)."""
        from jobmart.sources.zipcsv import decode_kinds, decoded_deliveries

        spark, stored = self.postings.sparkSession, {}
        for kind, rows in decode_kinds(self.archives).items():
            rows.write.parquet(f"{folder}/{kind}")
            stored[kind] = spark.read.parquet(f"{folder}/{kind}")
        return decoded_deliveries(self.archives, stored)


def _by_name(df: DataFrame) -> dict[str, str]:
    """Lower-cased name -> actual column name."""
    return {c.lower(): c for c in df.columns}


def missing_columns(columns: list[str], required: list[str]) -> list[str]:
    present = {c.lower() for c in columns}
    return [c for c in required if c.lower() not in present]


def _pick(names: dict[str, str], column: str, clean) -> Column:
    actual = names.get(column.lower())
    if actual is None:
        return F.lit(None).cast("string").alias(column)
    return clean(F.col(actual).cast("string")).alias(column)


def _row_column(df: DataFrame, row_col: str | None) -> Column:
    names = _by_name(df)
    for candidate in [row_col, "_row", "file_row"]:
        if candidate and candidate.lower() in names:
            return F.col(names[candidate.lower()]).cast("long").alias("_row")
    raise MissingColumnsError("delivery", ["_row"])


def read_postings(raw: DataFrame, row_col: str | None = None) -> DataFrame:
    """The 52 postings columns by name, trimmed, empty or 'NA' as null.

    Columns absent from the file are null, except the id and the six date
    parts, whose absence is an error naming them.
    """
    missing = missing_columns(raw.columns, S.POSTINGS_REQUIRED)
    if missing:
        raise MissingColumnsError("postings", missing)
    names = _by_name(raw)
    return raw.select(
        *[_pick(names, c, clean_text) for c in S.POSTINGS_SOURCE_COLUMNS],
        F.col(names["snapshot_id"]).alias("snapshot_id"),
        _row_column(raw, row_col),
    )


def read_companies(raw: DataFrame, row_col: str | None = None) -> DataFrame:
    """Ad id and company name from the raw postings file; other columns are
    never read, so a columnar source prunes them at the scan."""
    missing = missing_columns(raw.columns, S.COMPANIES_REQUIRED)
    if missing:
        raise MissingColumnsError("postings_raw", missing)
    names = _by_name(raw)
    return raw.select(
        _pick(names, "general_id", clean_text),
        _pick(names, "companyname", clean_text),
        F.col(names["snapshot_id"]).alias("snapshot_id"),
        _row_column(raw, row_col),
    )


def read_skills(raw: DataFrame) -> DataFrame:
    """Skills file with its headers lower-cased; values untrimmed, empty as null."""
    missing = missing_columns(raw.columns, S.SKILLS_REQUIRED)
    if missing:
        raise MissingColumnsError(
            "skills", ["IDESCOSKILL_LEVEL_3" if m == S.SKILL_KEY else m for m in missing])
    names = _by_name(raw)
    return raw.select(
        *[_pick(names, c, blank_to_null) for c in S.SKILLS_READ_COLUMNS],
        F.col(names["snapshot_id"]).alias("snapshot_id"),
    )


def read_deliveries(postings: DataFrame, companies: DataFrame, skills: DataFrame,
                    row_col: str | None = None) -> Deliveries:
    return Deliveries(read_postings(postings, row_col), read_companies(companies, row_col),
                      read_skills(skills))


# Parquet landing of the three delivery files, one table per kind.
DELIVERY_TABLES = {"postings": "job_postings", "companies": "posting_companies",
                   "skills": "posting_skills"}


def read_delivery_tables(spark: SparkSession, folder: str) -> Deliveries:
    """Deliveries landed as Parquet: ``job_postings``, ``posting_companies`` and
    ``posting_skills`` under ``folder``, each with ``snapshot_id`` and, for the
    first two, the file position ``file_row``."""
    def load(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    return read_deliveries(load("job_postings"), load("posting_companies"),
                           load("posting_skills"), row_col="file_row")
