"""Raw-zone path rules.

A snapshot lands either as one file ``raw/<source>/<entity>_<stamp>.json`` (older layout) or as
part files ``raw/<source>/<entity>_<stamp>.jsonl/<part>`` (newer layout). Part names starting
with ``_`` are markers. The stamp is ``yyyyMMdd_HHmmss``, the poll's start time in UTC, and the
snapshot id is ``<source>/<entity>_<stamp>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTITY = "people"


def snapshot_pattern(entity: str = ENTITY) -> str:
    """Regex whose group 1 is the snapshot id ``<source>/<entity>_<stamp>`` of a data file."""
    return r"^raw/([^/]+/" + entity + r"_[0-9]{8}_[0-9]{6})(\.json|\.jsonl/[^/_][^/]*)$"


def snapshot_id_of(path: Column, entity: str = ENTITY) -> Column:
    """The snapshot id of a data file path, or null for any other object (one regex per row)."""
    sid = F.regexp_extract(path, snapshot_pattern(entity), 1)
    return F.when(sid != "", sid)


def source_of(snapshot_id: Column) -> Column:
    """The source of a snapshot id."""
    return F.substring_index(snapshot_id, "/", 1)


def stamp_of(snapshot_id: Column) -> Column:
    """The ``yyyyMMdd_HHmmss`` stamp of a snapshot id."""
    return F.substring(snapshot_id, -15, 15)


def stamp_timestamp(stamp: Column) -> Column:
    """A ``yyyyMMdd_HHmmss`` stamp read as a UTC instant, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX"))


def stamp_day(stamp: Column) -> Column:
    """The calendar day of a stamp."""
    return F.try_to_date(F.substring(stamp, 1, 8), "yyyyMMdd")
