"""Column-level rules shared by batch and streaming jobs."""

from snapclean.functions.parsing import (
    parse_decimal,
    parse_number_grouped,
    parse_number_plain,
    trim_ws,
)
from snapclean.functions.rules import (
    category_code_exact,
    category_code_folded,
    era_year_optional,
    era_year_required,
    row_null_count,
    sentinel_cell,
    unit_convert,
)
from snapclean.functions.paths import snapshot_id_of, source_of, stamp_day, stamp_of, stamp_timestamp

__all__ = [
    "category_code_exact",
    "category_code_folded",
    "era_year_optional",
    "era_year_required",
    "parse_decimal",
    "parse_number_grouped",
    "parse_number_plain",
    "row_null_count",
    "sentinel_cell",
    "snapshot_id_of",
    "source_of",
    "stamp_day",
    "stamp_of",
    "stamp_timestamp",
    "trim_ws",
    "unit_convert",
]
