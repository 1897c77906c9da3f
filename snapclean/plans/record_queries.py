"""Named queries over ``person_records``: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the stored tables (see :mod:`snapclean.sources.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapclean.operators import filters, metrics, quality, rules_report
from snapclean.plans.sql_rules import (
    D_GENDER,
    D_KEPT,
    D_KG,
    D_LB,
    D_MASS_OK,
    D_NULLS_OK,
    D_YEAR,
    FIELDS,
    P_GENDER,
    P_KEPT,
    P_KG,
    P_LB,
    P_MASS_OK,
    P_NULLS_OK,
    P_YEAR,
    RECORDS_CTE,
    null_count,
    nulled,
    trim_ws,
)
from snapclean.sources.tables import PERSON_RECORDS, read_table, records


def null_sentinels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placeholder cells 'unknown' and 'n/a' of the eight fields turned into nulls."""
    return filters.null_sentinels(read_table(spark, base_dir, PERSON_RECORDS))


def row_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per record across the eight fields, after placeholder nulling."""
    return filters.row_null_counts(read_table(spark, base_dir, PERSON_RECORDS))


def mass_limit_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose mass parses to at most 1000 kg."""
    return filters.mass_limit_filter(read_table(spark, base_dir, PERSON_RECORDS))


def null_count_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with fewer than three missing values among the eight fields."""
    return filters.null_count_filter(read_table(spark, base_dir, PERSON_RECORDS))


def min_non_null_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with at least nine present values among the eleven prototype columns."""
    return filters.min_non_null_filter(read_table(spark, base_dir, PERSON_RECORDS))


def birth_year_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw birth-year text with the year each profile derives and its frequency."""
    return rules_report.birth_year_rules(read_table(spark, base_dir, PERSON_RECORDS))


def mass_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw mass text with the kilograms and pounds each profile derives."""
    return rules_report.mass_rules(read_table(spark, base_dir, PERSON_RECORDS))


def gender_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw gender text with the code each profile assigns."""
    return rules_report.gender_rules(read_table(spark, base_dir, PERSON_RECORDS))


def profile_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records on which the two rule profiles disagree."""
    return rules_report.profile_disagreements(read_table(spark, base_dir, PERSON_RECORDS))


def stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot: records read and kept by each profile."""
    return metrics.stage_counts(records(spark, base_dir))


def rule_drop_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot and profile: rows removed by each rule."""
    return metrics.rule_drop_counts(records(spark, base_dir))


def gender_mix_per_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept records per gender code and snapshot, deployed rules."""
    return metrics.gender_mix_per_snapshot(records(spark, base_dir))


def mass_stats_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned mass summary per source, deployed rules."""
    return metrics.mass_stats_per_source(read_table(spark, base_dir, PERSON_RECORDS))


def kept_trend_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily records read and kept per source, deployed rules."""
    return metrics.kept_trend_daily(records(spark, base_dir))


def keep_ratio_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source days whose share of kept records drops well below the source's previous week."""
    return metrics.keep_ratio_drops(records(spark, base_dir))


def approx_distinct_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct persons (urls) per source."""
    return metrics.approx_distinct_persons(read_table(spark, base_dir, PERSON_RECORDS))


def approx_mass_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of cleaned mass per source."""
    return metrics.approx_mass_quantiles(read_table(spark, base_dir, PERSON_RECORDS))


def field_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot and field: missing, placeholder and near-placeholder counts."""
    return quality.field_quality(records(spark, base_dir))


def field_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, field and day: share of missing or placeholder cells against the week before."""
    return quality.field_drift(records(spark, base_dir))


def sentinel_variant_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placeholder-like values the exact rule misses."""
    return quality.sentinel_variant_census(read_table(spark, base_dir, PERSON_RECORDS))


def frequent_raw_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw field values making up more than 1% of all records."""
    return quality.frequent_raw_values(read_table(spark, base_dir, PERSON_RECORDS))


def duplicate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records repeated within one snapshot, with copy counts."""
    return quality.duplicate_records(records(spark, base_dir))


def name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names shared by several persons within a source."""
    return quality.name_collisions(read_table(spark, base_dir, PERSON_RECORDS))


# --- the same results stated in SQL (DuckDB dialect) ------------------------------------------

_RAW = ", ".join(FIELDS)
_NULLED = ", ".join(f"n_{c} AS {c}" for c in FIELDS)

NULL_SENTINELS_SQL = f"""WITH {RECORDS_CTE}
SELECT source, file_path, {_NULLED}, url, edited, notes, tags, origin FROM rec"""

ROW_NULL_COUNTS_SQL = f"""WITH {RECORDS_CTE}
SELECT source, file_path, {_NULLED}, {null_count(['n_' + c for c in FIELDS])} AS null_count FROM rec"""

MASS_LIMIT_FILTER_SQL = f"""WITH {RECORDS_CTE}
SELECT source, file_path, {_RAW}, {D_KG} AS mass_kg FROM rec WHERE {D_KG} <= 1000"""

NULL_COUNT_FILTER_SQL = f"""WITH {RECORDS_CTE}
SELECT source, file_path, {_NULLED} FROM rec WHERE {D_NULLS_OK}"""

MIN_NON_NULL_FILTER_SQL = f"""WITH {RECORDS_CTE}
SELECT source, file_path, n_name AS name, n_height AS height, {P_KG} AS mass, n_hair_color AS hair_color,
  n_skin_color AS skin_color, n_eye_color AS eye_color, n_birth_year AS birth_year, n_gender AS gender,
  {P_YEAR} AS normalized_birth_year, {P_LB} AS mass_lb, {P_GENDER} AS gender_id
FROM rec WHERE {P_NULLS_OK}"""

BIRTH_YEAR_RULES_SQL = f"""SELECT birth_year, n_rows, {D_YEAR} AS deployed_year, {P_YEAR} AS prototype_year
FROM (SELECT birth_year, {nulled('birth_year')} AS n_birth_year, count(*) AS n_rows
      FROM person_records GROUP BY birth_year)"""

MASS_RULES_SQL = f"""SELECT mass, n_rows, {D_KG} AS deployed_kg, {D_LB} AS deployed_lb,
  {P_KG} AS prototype_kg, {P_LB} AS prototype_lb
FROM (SELECT mass, {nulled('mass')} AS n_mass, count(*) AS n_rows FROM person_records GROUP BY mass)"""

GENDER_RULES_SQL = f"""SELECT gender, n_rows, {D_GENDER} AS deployed_id, {P_GENDER} AS prototype_id
FROM (SELECT gender, {nulled('gender')} AS n_gender, count(*) AS n_rows FROM person_records GROUP BY gender)"""

STAGE_COUNTS_SQL = f"""WITH {RECORDS_CTE}
SELECT snapshot_id, count(*) AS n_read, CAST(count_if({D_KEPT}) AS BIGINT) AS n_kept_deployed,
  CAST(count_if({P_KEPT}) AS BIGINT) AS n_kept_prototype
FROM rec WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id"""

RULE_DROP_COUNTS_SQL = f"""WITH {RECORDS_CTE},
c AS (SELECT snapshot_id, count(*) AS n_in,
  CAST(count_if(NOT {D_MASS_OK}) AS BIGINT) AS dm, CAST(count_if({D_MASS_OK} AND NOT {D_NULLS_OK}) AS BIGINT) AS dn,
  CAST(count_if(NOT {P_MASS_OK}) AS BIGINT) AS pm, CAST(count_if({P_MASS_OK} AND NOT {P_NULLS_OK}) AS BIGINT) AS pn
  FROM rec WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id)
SELECT snapshot_id, 'deployed' AS profile, n_in, dm AS dropped_mass, dn AS dropped_nulls, n_in - dm - dn AS n_out FROM c
UNION ALL
SELECT snapshot_id, 'prototype', n_in, pm, pn, n_in - pm - pn FROM c"""

_NEAR = "({v} IS NOT NULL AND {v} NOT IN ('unknown', 'n/a') AND lower(" + trim_ws("{v}") + ") IN ('unknown', 'n/a', 'none', ''))"

FIELD_QUALITY_SQL = f"WITH {RECORDS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT snapshot_id, '{c}' AS field, count(*) AS n_rows, CAST(count_if({c} IS NULL) AS BIGINT) AS n_null, "
    f"CAST(count_if({c} IN ('unknown', 'n/a')) AS BIGINT) AS n_sentinel, CAST(count_if({_NEAR.format(v=c)}) AS BIGINT) AS n_near "
    f"FROM rec WHERE snapshot_id IS NOT NULL GROUP BY snapshot_id"
    for c in FIELDS
)

FIELD_DRIFT_SQL = f"""WITH {RECORDS_CTE},
d AS (SELECT source, CAST(strptime(substr(stamp, 1, 8), '%Y%m%d') AS DATE) AS day, count(*) AS n_rows, """ + ", ".join(
    f"CAST(count_if({c} IS NULL OR {c} IN ('unknown', 'n/a') OR {_NEAR.format(v=c)}) AS BIGINT) AS m_{c}" for c in FIELDS
) + """ FROM rec WHERE snapshot_id IS NOT NULL GROUP BY ALL),
u AS (""" + " UNION ALL ".join(f"SELECT source, day, n_rows, '{c}' AS field, m_{c} AS n_missing FROM d" for c in FIELDS) + """),
s AS (SELECT *, n_missing / n_rows AS missing_share FROM u),
t AS (SELECT *, avg(missing_share) OVER w AS tr, count(*) OVER w AS history FROM s
  WINDOW w AS (PARTITION BY source, field ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT source, day, field, n_rows, n_missing, missing_share,
  CASE WHEN history >= 3 THEN tr END AS trailing_share, missing_share - CASE WHEN history >= 3 THEN tr END AS rise
FROM t"""

_MELTED = " UNION ALL ".join(f"SELECT '{c}' AS field, {c} AS value FROM person_records" for c in FIELDS)

SENTINEL_VARIANT_CENSUS_SQL = f"""SELECT field, value, count(*) AS n_rows FROM ({_MELTED})
WHERE {_NEAR.format(v='value')} GROUP BY field, value"""

FREQUENT_RAW_VALUES_SQL = f"""SELECT field, value, count(*) AS approx_count FROM ({_MELTED})
GROUP BY field, value HAVING count(*) > 0.01 * (SELECT count(*) FROM person_records)"""

DUPLICATE_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT snapshot_id, url, name, edited, count(*) AS n_copies FROM rec WHERE snapshot_id IS NOT NULL
GROUP BY snapshot_id, source, {_RAW}, url, edited, notes, tags, origin HAVING count(*) >= 2"""

NAME_COLLISIONS_SQL = f"""SELECT source, name_key, CAST(count(DISTINCT url) AS INTEGER) AS n_urls,
  CAST(count(DISTINCT name) AS INTEGER) AS n_spellings
FROM (SELECT source, url, name, lower({trim_ws('name')}) AS name_key FROM person_records
      WHERE url IS NOT NULL AND name IS NOT NULL)
WHERE name_key NOT IN ('', 'unknown', 'n/a')
GROUP BY source, name_key HAVING count(DISTINCT url) >= 2"""

GENDER_MIX_PER_SNAPSHOT_SQL = f"""WITH {RECORDS_CTE}
SELECT snapshot_id, {D_GENDER} AS gender_id, count(*) AS n_rows FROM rec
WHERE snapshot_id IS NOT NULL AND {D_KEPT} GROUP BY ALL"""

MASS_STATS_PER_SOURCE_SQL = f"""WITH {RECORDS_CTE}
SELECT source, count(*) AS n_kept, min({D_KG}) AS min_kg, max({D_KG}) AS max_kg,
  avg(CAST({D_KG} AS DOUBLE)) AS avg_kg, avg({D_LB}) AS avg_lb
FROM rec WHERE {D_KEPT} GROUP BY source"""

KEPT_TREND_DAILY_SQL = f"""WITH {RECORDS_CTE}
SELECT source, CAST(strptime(substr(stamp, 1, 8), '%Y%m%d') AS DATE) AS day, count(*) AS n_read,
  CAST(count_if({D_KEPT}) AS BIGINT) AS n_kept, count_if({D_KEPT}) / count(*) AS keep_ratio
FROM rec WHERE snapshot_id IS NOT NULL GROUP BY ALL"""

PROFILE_DISAGREEMENTS_SQL = f"""WITH {RECORDS_CTE},
f AS (SELECT source, file_path, {_RAW}, {D_KEPT} AS deployed_kept, {P_KEPT} AS prototype_kept,
  CAST({D_YEAR} AS DOUBLE) AS dy, {P_YEAR} AS py, {D_LB} AS dl, {P_LB} AS pl, {D_GENDER} AS dg, {P_GENDER} AS pg FROM rec),
g AS (SELECT *, concat_ws(',',
    CASE WHEN (dy IS NULL) <> (py IS NULL) OR abs(dy - py) > 1e-6 * greatest(abs(dy), abs(py)) THEN 'normalized_birth_year' END,
    CASE WHEN (dl IS NULL) <> (pl IS NULL) OR abs(dl - pl) > 1e-6 * greatest(abs(dl), abs(pl)) THEN 'mass_lb' END,
    CASE WHEN dg <> pg THEN 'gender_id' END) AS lst FROM f)
SELECT source, file_path, {_RAW}, deployed_kept, prototype_kept,
  CASE WHEN deployed_kept AND prototype_kept AND lst <> '' THEN lst END AS differing
FROM g WHERE deployed_kept <> prototype_kept OR (deployed_kept AND prototype_kept AND lst <> '')"""

KEEP_RATIO_DROPS_SQL = f"""WITH d AS ({KEPT_TREND_DAILY_SQL}),
s AS (SELECT *, avg(keep_ratio) OVER w AS trailing_ratio, count(*) OVER w AS history FROM d
  WINDOW w AS (PARTITION BY source ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT source, day, n_read, n_kept, keep_ratio, trailing_ratio, trailing_ratio - keep_ratio AS drop
FROM s WHERE history >= 3 AND keep_ratio < trailing_ratio - 0.15"""
