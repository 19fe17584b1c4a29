"""DuckDB SQL equivalents of the history queries."""

from __future__ import annotations

from rooftree.plans.warehouse.duckdb_sql import (
    END_OF_TIME,
    LISTING_COLUMNS_SQL,
    snapshots_sql,
    versions_sql,
)

_VERSION_WINDOW = "PARTITION BY id_listing_tm ORDER BY valid_from, id_rental_listing"

ACTIVE_LISTINGS_SQL = """
FROM rental_listings WHERE is_current = 1
QUALIFY row_number() OVER (PARTITION BY id_listing_tm ORDER BY id_rental_listing DESC) = 1
"""

FIRST_VERSIONS_SQL = (
    f"FROM rental_listings QUALIFY row_number() OVER ({_VERSION_WINDOW}) = 1"
)


def _rebuild_history_sql(staging_sql: str) -> str:
    return f"""
    WITH {snapshots_sql(staging_sql)}
    SELECT {LISTING_COLUMNS_SQL}, row_number() OVER (PARTITION BY id_listing_tm ORDER BY opened_by)::INT AS version_no,
           is_current, valid_from, valid_to
    FROM ({versions_sql("sightings")})
    """


REBUILT_HISTORY_SQL = _rebuild_history_sql("FROM rental_staging")

_ON_TIME_ROWS_SQL = """
FROM rental_staging AS own WHERE NOT EXISTS (
    FROM (SELECT DISTINCT job_run_datetime AS later FROM rental_staging)
    WHERE later > own.job_run_datetime AND own.landed_at > later)
"""
_COMPARED_COLUMNS = (
    "id_listing_tm, title, rent_per_week, is_current, valid_from, valid_to"
)

LATE_CORRECTIONS_SQL = f"""
WITH provisional AS (SELECT {_COMPARED_COLUMNS} FROM ({_rebuild_history_sql(_ON_TIME_ROWS_SQL)})),
corrected AS (SELECT {_COMPARED_COLUMNS} FROM ({REBUILT_HISTORY_SQL}))
SELECT 'retract' AS correction, * FROM (FROM provisional EXCEPT ALL FROM corrected)
UNION ALL SELECT 'add', * FROM (FROM corrected EXCEPT ALL FROM provisional)
"""

HISTORY_DEFECTS_SQL = f"""
WITH compared AS (
    SELECT *, coalesce(is_current = 1, false) AS is_open,
           EXISTS (FROM rental_listings AS other WHERE other.id_listing_tm = own.id_listing_tm
                   AND other.is_current = 1 AND other.id_rental_listing > own.id_rental_listing) AS has_newer,
           EXISTS (FROM rental_listings AS other WHERE other.id_listing_tm = own.id_listing_tm
                   AND other.id_rental_listing != own.id_rental_listing
                   AND greatest(own.valid_from, other.valid_from) < least(own.valid_to, other.valid_to)) AS is_shared
    FROM rental_listings AS own)
FROM (SELECT id_rental_listing,
             unnest([if(is_open AND has_newer, 'extra_current', NULL),
                     if(NOT is_open AND valid_to = {END_OF_TIME}, 'unclosed', NULL),
                     if(is_open AND valid_to != {END_OF_TIME}, 'ended_current', NULL),
                     if(is_current IN (0, 1), NULL, 'bad_flag'),
                     if(valid_to = valid_from, 'zero_length', NULL),
                     if(valid_to < valid_from, 'inverted', NULL),
                     if(is_shared, 'overlap', NULL)]) AS defect,
             id_listing_tm
      FROM compared)
WHERE defect IS NOT NULL
"""

REPAIRED_HISTORY_SQL = f"""
SELECT id_rental_listing, id_listing_tm, flag AS is_current, valid_from, ends AS valid_to,
       (flag IS DISTINCT FROM old.is_current) OR ends != old.valid_to AS was_repaired,
       next_start IS NULL AND flag = 0 AND ends = {END_OF_TIME} AS end_unknown
FROM (SELECT *, lead(valid_from) OVER ({_VERSION_WINDOW}) AS next_start, least(valid_to, next_start) AS ends,
             if(next_start IS NULL AND is_current = 1, 1, 0)::SMALLINT AS flag
      FROM rental_listings) AS old
"""

COMPACTED_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER timeline AS place,
           lag(struct_pack(edge := valid_to, {LISTING_COLUMNS_SQL})) OVER timeline
           IS DISTINCT FROM struct_pack(edge := valid_from, {LISTING_COLUMNS_SQL}) AS starts
    FROM rental_listings WINDOW timeline AS ({_VERSION_WINDOW}))
SELECT arg_min(id_rental_listing, place) AS id_rental_listing, id_listing_tm, arg_min_null(title, place) AS title,
       arg_min_null(rent_per_week, place) AS rent_per_week, arg_max_null(is_current, place)::SMALLINT AS is_current,
       min(valid_from) AS valid_from, arg_max(valid_to, place) AS valid_to, count(*) AS merged_rows
FROM (SELECT *, sum(starts::INT) OVER ({_VERSION_WINDOW}) AS chain_no FROM marked)
GROUP BY id_listing_tm, chain_no
"""

CLOSED_STALE_VERSIONS_SQL = """
SELECT id_rental_listing, id_listing_tm, if(was_updated, 0, is_current)::SMALLINT AS is_current, valid_from,
       if(was_updated, present, valid_to) AS valid_to, was_updated
FROM (SELECT *, (is_current = 1 AND bool_or(is_current = 1 AND end_date < present)
                 OVER (PARTITION BY id_listing_tm)) IS TRUE AS was_updated
      FROM (SELECT *, max(valid_from) OVER () AS present FROM rental_listings))
"""

NUMBERED_VERSIONS_SQL = f"""
SELECT id_rental_listing, id_listing_tm, row_number() OVER ({_VERSION_WINDOW})::INT AS version_no,
       count(*) OVER (PARTITION BY id_listing_tm)::INT AS version_count,
       lag(id_rental_listing) OVER ({_VERSION_WINDOW}) AS previous_id, valid_from, valid_to
FROM rental_listings
"""

VERSION_AT_PHOTO_TIME_SQL = """
SELECT id_rental_photo, photo.id_rental_listing AS id_listing_tm, photo.row_insert_date AS as_of_time,
       held.id_rental_listing AS version_id, valid_from, rent_per_week, title
FROM rental_photo AS photo LEFT JOIN rental_listings AS held
  ON held.id_listing_tm = photo.id_rental_listing
 AND valid_from <= photo.row_insert_date AND photo.row_insert_date < valid_to
QUALIFY row_number() OVER (PARTITION BY id_rental_photo ORDER BY version_id DESC) = 1
"""

MARKET_PERIODS_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER ({_VERSION_WINDOW}) AS place,
           (valid_from <= max(valid_to) OVER ({_VERSION_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           IS NOT TRUE AS starts
    FROM rental_listings WHERE valid_to > valid_from)
SELECT id_listing_tm, spell_no, min(valid_from) AS started_at,
       if(max(valid_to) < {END_OF_TIME}, max(valid_to), NULL) AS ended_at, count(*) AS versions,
       arg_min_null(rent_per_week, place) AS first_rent, arg_max_null(rent_per_week, place) AS last_rent,
       (epoch_us(min(valid_from)) - epoch_us(lag(max(valid_to)) OVER (PARTITION BY id_listing_tm ORDER BY spell_no)))
       // 3600000000 AS hours_away
FROM (SELECT *, sum(starts::INT) OVER ({_VERSION_WINDOW})::INT AS spell_no FROM marked)
GROUP BY id_listing_tm, spell_no
"""

RENT_CHANGES_SQL = f"""
SELECT id_listing_tm, row_number() OVER timeline::INT AS change_no, valid_from AS changed_at, old_rent,
       rent_per_week AS new_rent,
       (epoch_us(valid_from) - epoch_us(coalesce(lag(valid_from) OVER timeline, first_seen))) // 3600000000
       AS hours_at_old_rent,
       rent_per_week / first_rent AS ratio_to_first
FROM (SELECT *, lag(rent_per_week) OVER ({_VERSION_WINDOW}) AS old_rent,
             first(rent_per_week) OVER ({_VERSION_WINDOW}) AS first_rent, first(valid_from) OVER ({_VERSION_WINDOW}) AS first_seen
      FROM rental_listings WHERE rent_per_week > 0)
WHERE old_rent != rent_per_week WINDOW timeline AS ({_VERSION_WINDOW})
"""
