"""Cleaning profiles and the table operators that apply them.

Two rule profiles are supported, and callers pick one per job:

* ``deployed`` (the default): 32-bit parsing, commas make a mass unparsable, years without the
  era marker are accepted, gender is coded case-sensitively, and rows with three or more missing
  values among the eight input fields are dropped. ``mass`` is written back as received.
* ``prototype``: 64-bit parsing, commas are removed from the mass, a year needs the era marker,
  gender is lower-cased before coding, and a row needs at least nine present values among the
  eleven output columns (derived ones included). ``mass`` is written as the parsed number.

Every rule is a plain column expression, so a cleaning plan is one narrow stage: no shuffle, no
Python UDF, and the same functions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapclean.functions.parsing import parse_decimal
from snapclean.functions.rules import (
    ERA_EPOCH,
    ERA_MARKER,
    GENDER_CODES,
    GENDER_DEFAULT,
    KG_TO_LB,
    SENTINELS,
    category_code_exact,
    category_code_folded,
    era_year_optional,
    era_year_required,
    row_null_count,
    sentinel_cell,
    unit_convert,
)

# The eight record fields every snapshot record must carry, in output order.
RECORD_FIELDS = (
    "name",
    "height",
    "mass",
    "hair_color",
    "skin_color",
    "eye_color",
    "birth_year",
    "gender",
)
DERIVED_FIELDS = ("normalized_birth_year", "mass_lb", "gender_id")
OUTPUT_FIELDS = RECORD_FIELDS + DERIVED_FIELDS


@dataclass(frozen=True)
class Profile:
    """One set of cleaning rules.

    ``precision`` is the SQL type of parsed numbers; ``strip_commas`` removes every comma from
    the mass before parsing; ``require_marker`` nulls years without the era marker;
    ``fold_case`` lower-cases gender before coding. The null rule either rejects rows with
    ``reject_at`` or more nulls among the input fields (``null_scope='inputs'``) or keeps rows with
    at most ``max_missing`` nulls among the output columns (``null_scope='outputs'``).
    """

    name: str
    precision: str
    strip_commas: bool
    require_marker: bool
    fold_case: bool
    null_scope: str
    reject_at: int = 3
    max_missing: int = 2
    parsed_mass_output: bool = False
    mass_limit: float = 1000.0
    sentinels: tuple[str, ...] = SENTINELS
    fields: tuple[str, ...] = RECORD_FIELDS
    marker: str = ERA_MARKER
    epoch: int = ERA_EPOCH
    factor: float = KG_TO_LB


DEPLOYED = Profile(
    name="deployed",
    precision="float",
    strip_commas=False,
    require_marker=False,
    fold_case=False,
    null_scope="inputs",
)
PROTOTYPE = Profile(
    name="prototype",
    precision="double",
    strip_commas=True,
    require_marker=True,
    fold_case=True,
    null_scope="outputs",
    parsed_mass_output=True,
)
PROFILES = {p.name: p for p in (DEPLOYED, PROTOTYPE)}


def get_profile(profile: str | Profile | None) -> Profile:
    """Look a profile up by name; ``None`` means ``deployed``."""
    if isinstance(profile, Profile):
        return profile
    key = (profile or DEPLOYED.name).strip().lower()
    if key not in PROFILES:
        raise ValueError(f"unknown rule profile {profile!r}; expected one of {sorted(PROFILES)}")
    return PROFILES[key]


# --- table operators -----------------------------------------------------------------------


def project_required(df: DataFrame, cols: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Keep the named columns in order; a column missing from the input is an analysis error."""
    return df.select(*cols)


def sentinel_to_null(
    df: DataFrame, tokens: Sequence[str] = SENTINELS, cols: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Null cells equal to one of ``tokens`` in ``cols``; every other column is unchanged."""
    wanted = set(cols)
    return df.select(
        *[sentinel_cell(F.col(c), tokens).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def filter_max(df: DataFrame, col: str | Column, limit: float = 1000.0) -> DataFrame:
    """Keep rows with ``col <= limit``; a null or unparsable value is dropped too."""
    c = F.col(col) if isinstance(col, str) else col
    return df.filter(c <= F.lit(limit))


def filter_null_count(
    df: DataFrame, cols: Sequence[str] = RECORD_FIELDS, reject_at: int = 3
) -> DataFrame:
    """Drop rows with ``reject_at`` or more nulls among ``cols``."""
    return df.filter(row_null_count(cols) < reject_at)


def filter_min_non_null(
    df: DataFrame, cols: Sequence[str] = OUTPUT_FIELDS, max_missing: int = 2
) -> DataFrame:
    """Keep rows with at most ``max_missing`` nulls among ``cols``."""
    return df.filter(row_null_count(cols) <= max_missing)


def project_output(df: DataFrame, cols: Sequence[str] = OUTPUT_FIELDS, keep=()) -> DataFrame:
    """Emit lineage columns in ``keep``, then the eight inputs and three derived columns."""
    return df.select(*keep, *cols)


# --- derivations -------------------------------------------------------------------------------


def parsed_mass(mass: Column, profile: Profile) -> Column:
    """Mass in kilograms as the profile parses it."""
    text = F.replace(mass, F.lit(","), F.lit("")) if profile.strip_commas else mass
    return parse_decimal(text, profile.precision)


def birth_year(c: Column, profile: Profile) -> Column:
    """Normalized birth year as the profile derives it."""
    fn = era_year_required if profile.require_marker else era_year_optional
    return fn(c, profile.marker, profile.epoch, profile.precision)


def gender_code(c: Column, profile: Profile) -> Column:
    """Gender code as the profile assigns it."""
    fn = category_code_folded if profile.fold_case else category_code_exact
    return fn(c, GENDER_CODES, GENDER_DEFAULT)


def with_rules(df: DataFrame, profile: str | Profile = DEPLOYED, prefix: str = "_") -> DataFrame:
    """Add a profile's derived values and rule outcomes over placeholder-nulled fields.

    Adds ``<prefix>kg`` (parsed mass), ``<prefix>year``, ``<prefix>gid``, ``<prefix>lb``,
    ``<prefix>mass_ok`` and ``<prefix>nulls_ok`` (never null). The values are computed in
    stages, each from the columns of the previous one, so every parse runs once per row however
    many rules read its result; several profiles can be added side by side with different
    prefixes and evaluated in one scan.
    """
    p = get_profile(profile)

    def n(key: str) -> str:
        return f"{prefix}{key}"

    df = df.withColumns(
        {
            n("kg"): parsed_mass(F.col("mass"), p),
            n("year"): birth_year(F.col("birth_year"), p),
            n("gid"): gender_code(F.col("gender"), p),
        }
    )
    df = df.withColumn(n("lb"), unit_convert(F.col(n("kg")), p.factor))
    mass_ok = F.coalesce(F.col(n("kg")) <= F.lit(p.mass_limit), F.lit(False))
    if p.null_scope == "inputs":
        nulls_ok = row_null_count(p.fields) < p.reject_at
    else:
        outs = [n("kg") if c == "mass" else c for c in p.fields] + [n("year"), n("lb"), n("gid")]
        nulls_ok = row_null_count(outs) <= p.max_missing
    return df.withColumns({n("mass_ok"): mass_ok, n("nulls_ok"): nulls_ok})


def fence(df: DataFrame) -> DataFrame:
    """Evaluate ``df``'s columns here, once per row, before anything filters on them.

    The optimizer pushes a filter below the projections that compute the columns it reads and
    substitutes their expressions into it, so a filter on rule outcomes would parse every value
    again (and grow generated code past what the JIT compiles). A one-row ``inline`` is a
    generator, which filters on its output cannot pass; it costs one struct per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def annotate(df: DataFrame, profile: str | Profile = DEPLOYED) -> DataFrame:
    """Null placeholders and derive everything a profile needs, without dropping any row.

    Adds ``normalized_birth_year``, ``mass_lb``, ``gender_id``, the parsed mass ``_mass_kg`` and
    the two rule outcomes ``_mass_ok`` and ``_nulls_ok`` (never null). Other columns pass
    through, so lineage such as ``snapshot_id`` survives. Counting and filtering both read these
    flags, which lets one pass over the data produce kept rows and drop counts together.
    """
    p = get_profile(profile)
    derived = fence(with_rules(sentinel_to_null(df, p.sentinels, p.fields), p, "_r_"))
    return derived.withColumnsRenamed(
        {
            "_r_kg": "_mass_kg",
            "_r_year": "normalized_birth_year",
            "_r_gid": "gender_id",
            "_r_lb": "mass_lb",
            "_r_mass_ok": "_mass_ok",
            "_r_nulls_ok": "_nulls_ok",
        }
    )


def output_columns(profile: Profile, keep: Sequence[str] = ()) -> list[Column]:
    """The cleaned record's columns after :func:`annotate`, lineage columns first."""
    cols: list[Column] = [F.col(k) for k in keep]
    for c in RECORD_FIELDS:
        if c == "mass" and profile.parsed_mass_output:
            cols.append(F.col("_mass_kg").alias("mass"))
        else:
            cols.append(F.col(c))
    cols += [F.col(c) for c in DERIVED_FIELDS]
    return cols


def clean(
    df: DataFrame, profile: str | Profile = DEPLOYED, keep: Sequence[str] = ("snapshot_id",)
) -> DataFrame:
    """Clean raw records with a profile: the eleven output columns of kept rows only.

    ``keep`` names lineage columns to carry in front (those absent from ``df`` are skipped).
    """
    p = get_profile(profile)
    keep = [k for k in keep if k in df.columns]
    required = project_required(df, [*keep, *RECORD_FIELDS])
    annotated = annotate(required, p)
    kept = annotated.filter(F.col("_mass_ok") & F.col("_nulls_ok"))
    return kept.select(*output_columns(p, keep))
