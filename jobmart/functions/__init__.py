"""Column expressions: text cleaning, integer and date parsing, snapshot ids."""

from jobmart.functions.columns import (
    assemble_date,
    blank_to_null,
    clean_text,
    desc_rank,
    parse_decimal,
    parse_int,
)
from jobmart.functions.snapshots import (
    archive_columns,
    base_name,
    check_snapshot_id,
    load_order,
    period_columns,
    region_of,
)

__all__ = [
    "archive_columns", "assemble_date", "base_name", "blank_to_null", "check_snapshot_id",
    "clean_text", "desc_rank", "load_order", "parse_decimal", "parse_int", "period_columns",
    "region_of",
]
