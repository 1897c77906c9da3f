"""Derivation rules: era years, unit conversion, category codes and missing-value counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapclean.functions.parsing import parse_decimal

# Pounds per kilogram, as used for the derived mass_lb column.
KG_TO_LB = 2.20462
# Birth years are counted back from this year with the era marker below.
ERA_EPOCH = 2000
ERA_MARKER = "BBY"
# Placeholder values that stand for a missing cell (exact, case-sensitive, untrimmed).
SENTINELS = ("unknown", "n/a")
# Gender text to one-letter code; anything else is coded N.
GENDER_CODES = {"male": "M", "female": "F"}
GENDER_DEFAULT = "N"


def sentinel_cell(c: Column, tokens: Iterable[str] = SENTINELS) -> Column:
    """Null a cell that equals one of ``tokens`` exactly; keep every other value."""
    return F.when(~c.isin(list(tokens)), c)


def era_year_optional(
    c: Column, marker: str = ERA_MARKER, epoch: int = ERA_EPOCH, dtype: str = "float"
) -> Column:
    """``epoch - number`` after removing every ``marker``; text without the marker is accepted."""
    return F.lit(epoch).cast(dtype) - parse_decimal(F.replace(c, F.lit(marker), F.lit("")), dtype)


def era_year_required(
    c: Column, marker: str = ERA_MARKER, epoch: int = ERA_EPOCH, dtype: str = "double"
) -> Column:
    """As :func:`era_year_optional`, but text without the marker gives null."""
    return F.when(c.contains(marker), era_year_optional(c, marker, epoch, dtype))


def unit_convert(c: Column, factor: float = KG_TO_LB) -> Column:
    """Multiply in double precision (a FLOAT input is widened first); null stays null."""
    return c.cast("double") * F.lit(factor)


def category_code_exact(
    c: Column, mapping: Mapping[str, str] = GENDER_CODES, default: str = GENDER_DEFAULT
) -> Column:
    """Code a value by exact, case-sensitive match; anything else (null included) gets ``default``."""
    out = None
    for key, code in mapping.items():
        out = F.when(c == key, code) if out is None else out.when(c == key, code)
    return F.lit(default) if out is None else out.otherwise(default)


def category_code_folded(
    c: Column, mapping: Mapping[str, str] = GENDER_CODES, default: str = GENDER_DEFAULT
) -> Column:
    """As :func:`category_code_exact` on the lower-cased value; the input keeps its case."""
    return category_code_exact(F.lower(c), mapping, default)


def row_null_count(cols: Iterable[str | Column]) -> Column:
    """Number of null cells among ``cols`` in one row. An empty string is not null."""
    terms = [(F.col(c) if isinstance(c, str) else c).isNull().cast("int") for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
