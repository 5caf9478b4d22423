"""Small delivered rows built by the tests.  All values are made up for the
tests; ids, names and dates only need the shapes the loader expects."""

from __future__ import annotations

from pyspark.sql import SparkSession

from jobmart import schema as S
from jobmart.sources.deliveries import Deliveries, read_deliveries


def posting(sid: str, row: int, gid, grab=("2026", "1", "10"), expire=("2026", "2", "10"),
            **fields) -> dict:
    rec = {c: None for c in S.POSTINGS_SOURCE_COLUMNS}
    rec.update(general_id=gid, year_grab_date=grab[0], month_grab_date=grab[1],
               day_grab_date=grab[2], year_expire_date=expire[0],
               month_expire_date=expire[1], day_expire_date=expire[2])
    rec.update(fields)
    rec["snapshot_id"] = sid
    rec["file_row"] = row
    return rec


def company(sid: str, row: int, gid, name) -> dict:
    return {"general_id": gid, "companyname": name, "title": "t", "description": "d",
            "snapshot_id": sid, "file_row": row}


def skill(sid: str, gid, skill_id, **props) -> dict:
    rec = {c: None for c in ["general_id", "year_grab_date", "month_grab_date",
                             *S.SKILL_SOURCE_COLUMNS]}
    rec.update(general_id=gid, IDESCOSKILL_LEVEL_3=skill_id)
    for k, v in props.items():
        rec[k.upper() if k != "esco_v0101_description" else "ESCO_v0101_DESCRIPTION"] = v
    rec["snapshot_id"] = sid
    return rec


POSTINGS_DDL = ", ".join(f"`{c}` string" for c in S.POSTINGS_SOURCE_COLUMNS) \
    + ", snapshot_id string, file_row bigint"
COMPANIES_DDL = ("general_id string, companyname string, title string, description string, "
                 "snapshot_id string, file_row bigint")
SKILLS_DDL = ", ".join(f"`{c}` string" for c in ["general_id", "year_grab_date",
                                                  "month_grab_date", *S.SKILL_SOURCE_COLUMNS]) \
    + ", snapshot_id string"


def deliveries(spark: SparkSession, postings: list[dict], companies: list[dict] = (),
               skills: list[dict] = ()) -> Deliveries:
    def frame(rows, ddl):
        cols = [c.split(" ")[0].strip("`") for c in ddl.split(", ")]
        return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl)

    return read_deliveries(frame(postings, POSTINGS_DDL), frame(list(companies), COMPANIES_DDL),
                           frame(list(skills), SKILLS_DDL), row_col="file_row")
