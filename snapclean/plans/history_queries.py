"""Named queries about persons across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapclean.operators import corrections, history, identity
from snapclean.plans.sql_rules import D_GENDER, D_KEPT, D_LB, D_MASS_OK, D_NULLS_OK, D_YEAR, FIELDS, RECORDS_CTE, stamp_ts
from snapclean.session import work_dir
from snapclean.sources.tables import records


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons added, removed or changed between consecutive snapshots."""
    return history.snapshot_diff(records(spark, base_dir))


def person_churn_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and day: persons added, removed and changed by that day's snapshots."""
    return history.person_churn_daily(records(spark, base_dir))


def person_retention_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the persons who joined in a week are still listed in each later week."""
    return history.person_retention_weekly(records(spark, base_dir))


def known_values_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned row per person, missing fields filled with their last known values."""
    return history.known_values_roster(records(spark, base_dir))


def person_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of every person's record."""
    return history.person_history(records(spark, base_dir))


def person_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per person and source, upserted into a fresh state table."""
    return history.merge_current_state(spark, records(spark, base_dir), work_dir(spark, "current-state"))


def unify_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person with the smallest source and link under which the same person is listed."""
    return identity.unify_persons(records(spark, base_dir))


def upstream_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current persons that the deployed rules drop, the fields to correct and since when, for their sources."""
    return corrections.upstream_corrections(records(spark, base_dir))


# --- the same results stated in SQL (DuckDB dialect) ------------------------------------------

_FIELDS = ", ".join(FIELDS)
_ORDER = "PARTITION BY source ORDER BY stamp"
_SNAPSHOTS = f"""snaps AS (SELECT DISTINCT source, snapshot_id, stamp FROM rec WHERE snapshot_id IS NOT NULL),
ord AS (SELECT *, row_number() OVER ({_ORDER}) AS ordinal, lag(snapshot_id) OVER ({_ORDER}) AS prev_id,
  lead(stamp) OVER ({_ORDER}) AS next_stamp FROM snaps)"""
_REPRESENTATIVE = f"""rep AS (SELECT * FROM (
  SELECT source, url, snapshot_id, stamp, {_FIELDS}, edited, row_number() OVER (
    PARTITION BY source, url, snapshot_id ORDER BY edited DESC NULLS LAST,
    {", ".join(f"{c} ASC NULLS FIRST" for c in FIELDS)}) AS rn
  FROM rec WHERE snapshot_id IS NOT NULL AND url IS NOT NULL) WHERE rn = 1)"""

SNAPSHOT_DIFF_SQL = f"""WITH {RECORDS_CTE}, {_SNAPSHOTS},
content AS (SELECT snapshot_id, url, list_sort(list(DISTINCT struct_pack({_FIELDS}, edited, notes, tags, origin))) AS c
  FROM rec WHERE snapshot_id IS NOT NULL AND url IS NOT NULL GROUP BY snapshot_id, url),
pairs AS (SELECT source, snapshot_id, prev_id FROM ord WHERE prev_id IS NOT NULL),
x AS (SELECT p.*, a.url, a.c FROM pairs p JOIN content a ON a.snapshot_id = p.snapshot_id),
y AS (SELECT p.*, b.url, b.c FROM pairs p JOIN content b ON b.snapshot_id = p.prev_id)
SELECT coalesce(x.snapshot_id, y.snapshot_id) AS snapshot_id, coalesce(x.url, y.url) AS url,
  coalesce(x.source, y.source) AS source, coalesce(x.prev_id, y.prev_id) AS previous_snapshot_id,
  CASE WHEN y.url IS NULL THEN 'added' WHEN x.url IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM x FULL OUTER JOIN y ON x.snapshot_id = y.snapshot_id AND x.url = y.url
WHERE x.url IS NULL OR y.url IS NULL OR x.c <> y.c"""

PERSON_CHURN_DAILY_SQL = f"""WITH {RECORDS_CTE}, {_SNAPSHOTS},
d AS ({SNAPSHOT_DIFF_SQL}),
c AS (SELECT snapshot_id, count_if(change = 'added') AS a, count_if(change = 'removed') AS r,
  count_if(change = 'changed') AS ch FROM d GROUP BY snapshot_id)
SELECT ord.source, CAST(strptime(substr(ord.stamp, 1, 8), '%Y%m%d') AS DATE) AS day, count(*) AS n_compared,
  CAST(coalesce(sum(c.a), 0) AS BIGINT) AS n_added, CAST(coalesce(sum(c.r), 0) AS BIGINT) AS n_removed,
  CAST(coalesce(sum(c.ch), 0) AS BIGINT) AS n_changed
FROM ord LEFT JOIN c USING (snapshot_id) WHERE ord.prev_id IS NOT NULL GROUP BY ALL"""

_SAME = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in FIELDS)

PERSON_HISTORY_SQL = f"""WITH {RECORDS_CTE}, {_SNAPSHOTS}, {_REPRESENTATIVE},
r2 AS (SELECT rep.*, ord.ordinal FROM rep JOIN ord USING (snapshot_id)),
r3 AS (SELECT *, CASE WHEN lag(ordinal) OVER w IS NULL OR lag(ordinal) OVER w <> ordinal - 1 OR NOT ({_SAME})
  THEN 1 ELSE 0 END AS st FROM r2 WINDOW w AS (PARTITION BY source, url ORDER BY ordinal)),
r4 AS (SELECT *, sum(st) OVER (PARTITION BY source, url ORDER BY ordinal ROWS UNBOUNDED PRECEDING) AS vid FROM r3),
v AS (SELECT source, url, vid, min(stamp) AS fs, max(ordinal) AS lo, {", ".join(f"max({c}) AS {c}" for c in FIELDS)}
  FROM r4 GROUP BY source, url, vid)
SELECT v.source, v.url, {stamp_ts('v.fs')} AS valid_from, {", ".join(f"v.{c}" for c in FIELDS)},
  {stamp_ts('ord.next_stamp')} AS valid_to
FROM v JOIN ord ON ord.source = v.source AND ord.ordinal = v.lo"""

PERSON_CURRENT_STATE_SQL = f"""WITH {RECORDS_CTE}, {_SNAPSHOTS}, {_REPRESENTATIVE},
agg AS (SELECT source, url, arg_min(snapshot_id, stamp) AS first_seen, arg_max(snapshot_id, stamp) AS last_seen,
  CAST(count(*) AS INTEGER) AS n_snapshots FROM rep GROUP BY source, url),
newest AS (SELECT source, arg_max(snapshot_id, stamp) AS newest FROM snaps GROUP BY source)
SELECT agg.source, agg.url, {", ".join(f"rep.{c}" for c in FIELDS)}, rep.edited, agg.first_seen, agg.last_seen,
  agg.n_snapshots, agg.last_seen = newest.newest AS present
FROM agg JOIN rep ON rep.source = agg.source AND rep.url = agg.url AND rep.snapshot_id = agg.last_seen
JOIN newest ON newest.source = agg.source"""

PERSON_RETENTION_WEEKLY_SQL = f"""WITH {RECORDS_CTE},
seen AS (SELECT DISTINCT source, url, CAST(date_trunc('week', strptime(substr(stamp, 1, 8), '%Y%m%d')) AS DATE) AS week
  FROM rec WHERE stamp IS NOT NULL AND url IS NOT NULL),
joined AS (SELECT source, url, min(week) AS joined_week FROM seen GROUP BY source, url),
sizes AS (SELECT source, joined_week, count(*) AS n_joined FROM joined GROUP BY source, joined_week),
present AS (SELECT source, joined_week, week, count(*) AS n FROM joined JOIN seen USING (source, url) GROUP BY ALL)
SELECT s.source, s.joined_week, w.week, n_joined, coalesce(p.n, 0) AS n_present, coalesce(p.n, 0) / n_joined AS retention
FROM sizes s JOIN (SELECT DISTINCT source, week FROM seen) w ON w.source = s.source AND w.week >= s.joined_week
LEFT JOIN present p ON p.source = s.source AND p.joined_week = s.joined_week AND p.week = w.week"""

_LAST_KNOWN = ", ".join(
    f"first(n_{c} ORDER BY stamp DESC, edited DESC NULLS LAST, n_{c}) FILTER (n_{c} IS NOT NULL) AS n_{c}" for c in FIELDS
)
KNOWN_VALUES_ROSTER_SQL = f"""WITH {RECORDS_CTE},
merged AS (SELECT source, url, {_LAST_KNOWN} FROM rec WHERE stamp IS NOT NULL AND url IS NOT NULL GROUP BY source, url)
SELECT source, url, {", ".join(f"n_{c} AS {c}" for c in FIELDS)}, {D_YEAR} AS normalized_birth_year, {D_LB} AS mass_lb,
  {D_GENDER} AS gender_id FROM merged WHERE {D_KEPT}"""

_FAULTS = ", ".join(
    f"CASE WHEN (NOT {D_NULLS_OK} AND n_{c} IS NULL){f' OR NOT {D_MASS_OK}' if c == 'mass' else ''} THEN '{c}' END" for c in FIELDS
)
UPSTREAM_CORRECTIONS_SQL = f"""WITH {RECORDS_CTE},
judged AS (SELECT source, url, snapshot_id, {D_KEPT} AS kept, unnest([{_FAULTS}]) AS fault FROM rec WHERE snapshot_id IS NOT NULL),
held AS (SELECT source, url, snapshot_id, bool_or(kept) AS kept, list_sort(list(DISTINCT fault) FILTER (fault IS NOT NULL)) AS fields
  FROM judged WHERE url IS NOT NULL GROUP BY source, url, snapshot_id),
past AS (SELECT source, url, max(snapshot_id) FILTER (kept) AS last_kept FROM held GROUP BY source, url),
since AS (SELECT source, url, last_kept, min(snapshot_id) AS dropped_since FROM held JOIN past USING (source, url)
  WHERE last_kept IS NULL OR snapshot_id > last_kept GROUP BY source, url, last_kept)
SELECT source, url, fields, last_kept, dropped_since FROM held JOIN since USING (source, url)
WHERE NOT kept AND snapshot_id IN (SELECT max(snapshot_id) FROM judged GROUP BY source)"""
