"""Snapshot ids and archive names.

A snapshot id is ``<REGION>_<YYYY>_<M>``; the month is written as delivered,
so ``_06`` and ``_6`` are different snapshots.  An archive is named
``<snapshot>_<kind>.zip`` with kind ``postings``, ``postings_raw`` or ``skills``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.functions.columns import as_col

SNAPSHOT_ID_PATTERN = r"^([A-Z0-9]+)_([0-9]{4})_([0-9]{1,2})$"
# Year and month given to an id outside the grammar, so it sorts last.
UNPARSED_ORDER = 10**9
ARCHIVE_NAME_PATTERN = r"^(([A-Z0-9]+)_([0-9]{4})_([0-9]{1,2}))_(postings|postings_raw|skills)\.zip$"
# The same names for zipped or plain CSV delivery files.
DELIVERY_FILE_PATTERN = r"^(([A-Z0-9]+)_([0-9]{4})_([0-9]{1,2}))_(postings|postings_raw|skills)\.(zip|csv)$"


def archive_pattern(region_code: str | None = None) -> str:
    """Archive name grammar, optionally for one region only."""
    if region_code is None:
        return ARCHIVE_NAME_PATTERN
    import re
    region = re.escape(region_code)
    return rf"^(({region})_([0-9]{{4}})_([0-9]{{1,2}}))_(postings|postings_raw|skills)\.zip$"


def is_valid_snapshot_id(snapshot_id: str) -> bool:
    import re
    return re.fullmatch(SNAPSHOT_ID_PATTERN, snapshot_id or "") is not None


def check_snapshot_id(snapshot_id: str) -> str:
    if not isinstance(snapshot_id, str) or not is_valid_snapshot_id(snapshot_id):
        raise ValueError(
            f"snapshot_id {snapshot_id!r} does not match <REGION>_<YYYY>_<M> "
            f"({SNAPSHOT_ID_PATTERN})")
    return snapshot_id


def region_of(snapshot_id: str | Column) -> Column:
    """Text of the snapshot id before its first '_'."""
    return F.substring_index(as_col(snapshot_id), "_", 1)


def period_columns(snapshot_id: str | Column = "snapshot_id") -> dict[str, Column]:
    """region_code, year and month parsed from a snapshot id; null when it
    does not follow the grammar."""
    s = as_col(snapshot_id)
    ok = s.rlike(SNAPSHOT_ID_PATTERN)
    return {
        "region_code": F.when(ok, F.regexp_extract(s, SNAPSHOT_ID_PATTERN, 1)),
        "year": F.when(ok, F.regexp_extract(s, SNAPSHOT_ID_PATTERN, 2).cast("int")),
        "month": F.when(ok, F.regexp_extract(s, SNAPSHOT_ID_PATTERN, 3).cast("int")),
    }


def load_order(snapshot_id: str | Column = "snapshot_id") -> Column:
    """Sort key giving the load order of snapshots: year, month, region code,
    then the id itself; ids outside the grammar come after all others.
    Comparable with min/max, so it aggregates partially."""
    p = period_columns(snapshot_id)
    s = as_col(snapshot_id)
    last = F.lit(UNPARSED_ORDER)
    return F.struct(
        F.coalesce(p["year"], last).alias("y"), F.coalesce(p["month"], last).alias("m"),
        F.coalesce(p["region_code"], s).alias("r"), s.alias("s"))


def base_name(path: str | Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(as_col(path), "/", -1)


def archive_columns(name: str | Column, region_code: str | None = None) -> dict[str, Column]:
    """snapshot_id and kind of an archive name, null when the name is outside
    the grammar (case-sensitive, whole name)."""
    n = as_col(name)
    pattern = archive_pattern(region_code)
    ok = n.rlike(pattern)
    return {
        "snapshot_id": F.when(ok, F.regexp_extract(n, pattern, 1)),
        "kind": F.when(ok, F.regexp_extract(n, pattern, 5)),
    }


def delivery_file_columns(name: str | Column) -> dict[str, Column]:
    """snapshot_id and kind of a delivery file name, zipped or plain CSV;
    null outside the grammar."""
    n = as_col(name)
    ok = n.rlike(DELIVERY_FILE_PATTERN)
    return {
        "snapshot_id": F.when(ok, F.regexp_extract(n, DELIVERY_FILE_PATTERN, 1)),
        "kind": F.when(ok, F.regexp_extract(n, DELIVERY_FILE_PATTERN, 5)),
    }
