"""Side-by-side views of what each rule profile derives from the same raw text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapclean.functions.rules import sentinel_cell
from snapclean.operators.cleaning import (
    DEPLOYED,
    PROTOTYPE,
    RECORD_FIELDS,
    birth_year,
    gender_code,
    parsed_mass,
    fence,
    with_rules,
)
from snapclean.functions.rules import unit_convert


def _value_counts(records: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` (null is one value) with their row counts.

    Derivations run after this aggregation, so each distinct text is parsed once.
    """
    return records.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def birth_year_rules(records: DataFrame) -> DataFrame:
    counts = _value_counts(records, "birth_year")
    nulled = sentinel_cell(F.col("birth_year"))
    return counts.select(
        "birth_year",
        "n_rows",
        birth_year(nulled, DEPLOYED).alias("deployed_year"),
        birth_year(nulled, PROTOTYPE).alias("prototype_year"),
    )


def mass_rules(records: DataFrame) -> DataFrame:
    counts = _value_counts(records, "mass")
    nulled = sentinel_cell(F.col("mass"))
    dkg = parsed_mass(nulled, DEPLOYED)
    pkg = parsed_mass(nulled, PROTOTYPE)
    return counts.select(
        "mass",
        "n_rows",
        dkg.alias("deployed_kg"),
        unit_convert(dkg).alias("deployed_lb"),
        pkg.alias("prototype_kg"),
        unit_convert(pkg).alias("prototype_lb"),
    )


def gender_rules(records: DataFrame) -> DataFrame:
    counts = _value_counts(records, "gender")
    nulled = sentinel_cell(F.col("gender"))
    return counts.select(
        "gender",
        "n_rows",
        gender_code(nulled, DEPLOYED).alias("deployed_id"),
        gender_code(nulled, PROTOTYPE).alias("prototype_id"),
    )


def _differs(a: Column, b: Column, rel_tol: float = 1e-6) -> Column:
    """Null against a value, or a relative difference above ``rel_tol``."""
    a = a.cast("double")
    b = b.cast("double")
    scale = F.greatest(F.abs(a), F.abs(b))
    return F.when(a.isNull() & b.isNull(), F.lit(False)).when(
        a.isNull() | b.isNull(), F.lit(True)
    ).otherwise(F.abs(a - b) > F.lit(rel_tol) * scale)


def profile_disagreements(records: DataFrame) -> DataFrame:
    """Records whose fate or derived values differ between the two profiles.

    ``differing`` lists, in order, which of ``normalized_birth_year``, ``mass_lb`` and
    ``gender_id`` differ when both profiles keep the record (32-bit rounding alone does not
    count); it is null otherwise. Both profiles are evaluated side by side in one narrow pass.
    """
    staged = records.select(
        "source",
        "file_path",
        *[F.col(c).alias(f"_raw_{c}") for c in RECORD_FIELDS],
        *[sentinel_cell(F.col(c)).alias(c) for c in RECORD_FIELDS],
    )
    both = with_rules(with_rules(staged, DEPLOYED, "_d_"), PROTOTYPE, "_p_")
    flagged = fence(both).select(
        "source",
        "file_path",
        *[F.col(f"_raw_{c}").alias(c) for c in RECORD_FIELDS],
        (F.col("_d_mass_ok") & F.col("_d_nulls_ok")).alias("deployed_kept"),
        (F.col("_p_mass_ok") & F.col("_p_nulls_ok")).alias("prototype_kept"),
        _differs(F.col("_d_year"), F.col("_p_year")).alias("_x_year"),
        _differs(F.col("_d_lb"), F.col("_p_lb")).alias("_x_lb"),
        (F.col("_d_gid") != F.col("_p_gid")).alias("_x_gender"),
    )
    both_kept = F.col("deployed_kept") & F.col("prototype_kept")
    listed = F.concat_ws(
        ",",
        F.when(F.col("_x_year"), F.lit("normalized_birth_year")),
        F.when(F.col("_x_lb"), F.lit("mass_lb")),
        F.when(F.col("_x_gender"), F.lit("gender_id")),
    )
    out = flagged.withColumn("differing", F.when(both_kept & (listed != ""), listed))
    return out.filter(
        (F.col("deployed_kept") != F.col("prototype_kept")) | F.col("differing").isNotNull()
    ).select(
        "source", "file_path", *RECORD_FIELDS, "deployed_kept", "prototype_kept", "differing"
    )
