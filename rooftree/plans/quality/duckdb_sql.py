"""DuckDB SQL equivalents of the data quality checks."""

from __future__ import annotations

from rooftree.plans.rates.duckdb_sql import trim_sql
from rooftree.plans.warehouse.duckdb_sql import (
    AGENCIES_AFTER_FIRST_RUN_SQL,
    EARLIEST_RUN_SQL,
    LISTING_UNCHANGED_CONDITION,
    cast_field_sql,
    snapshots_sql,
)
from rooftree.schemas import (
    AGENCY_LEAVES,
    INT,
    LISTING_ATTRIBUTES,
    LISTING_FIELDS,
    PHOTO_LEAVES,
    RENTAL_LEAF_TYPES,
)

_VIOLATION_CONDITIONS = {
    "not_null": ("{} IS NULL", "listingid suburbid"),
    "non_negative": ("{} < 0", "bedrooms bathrooms"),
    "smallint_range": (
        "{} NOT BETWEEN -32768 AND 32767",
        "bedrooms bathrooms maxtenants petsokay smokersokay reservestate",
    ),
    "max_length": (
        "length({}) > 255",
        """title address whiteware category pricedisplay availablefrom bestcontacttime listinggroup
           listinglength propertyid propertytype agencyreference categorypath picturehref""",
    ),
    "unique_key": ("{} IS NOT NULL AND row_id > first_row", "listingid"),
}
_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT row_id, '{rule}' AS rule_name, '{column}' AS column_name, job_run_datetime
        FROM staged WHERE {condition.format(column)}"""
    for rule, (condition, columns) in _VIOLATION_CONDITIONS.items()
    for column in columns.split()
)

STAGING_VIOLATIONS_SQL = f"""
WITH staged AS (SELECT DISTINCT *, min(row_id) OVER (PARTITION BY job_run_datetime, listingid) AS first_row
                FROM rental_staging)
{_VIOLATIONS_SQL}
"""

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS child_table, '{column}' AS child_column, count({column}) AS checked_rows,
               count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys, min(orphan) AS lowest_orphan
        FROM (SELECT {column}, if({column} IN (SELECT {parent_keys_sql}), NULL, {column}) AS orphan FROM {table})"""
    for table, column, parent_keys_sql in [
        ("rental_listings", "id_agency_tm", "id_agency_tm FROM agency"),
        (
            "rental_listings",
            "id_suburb_tm",
            "id_tm FROM geo_dim WHERE geo_level = 'suburb'",
        ),
        ("rental_agent", "id_rental_listing", "id_listing_tm FROM rental_listings"),
        ("rental_photo", "id_rental_listing", "id_listing_tm FROM rental_listings"),
        (
            "location_bridge",
            "id_region",
            "id_place FROM geo_dim WHERE geo_level = 'region'",
        ),
        (
            "location_bridge",
            "id_district",
            "id_place FROM geo_dim WHERE geo_level = 'district'",
        ),
        (
            "location_bridge",
            "id_suburb",
            "id_place FROM geo_dim WHERE geo_level = 'suburb'",
        ),
        (
            "adjacent_suburbs",
            "id_suburb",
            "id_place FROM geo_dim WHERE geo_level = 'suburb'",
        ),
        (
            "adjacent_suburbs",
            "id_suburb_adjacent",
            "id_place FROM geo_dim WHERE geo_level = 'suburb'",
        ),
    ]
)

_LOSSES_SQL = " UNION ALL ".join(
    f"""SELECT '{field.leaf}' AS source_column, '{field.column}' AS dest_column,
               '{field.leaf_type.simpleString()}' AS source_type, '{field.column_type.simpleString()}' AS dest_type,
               count({field.leaf}) AS filled, count({field.leaf}) - count({cast_field_sql(field)}) AS lost,
               count(*) FILTER ({f"{field.leaf} != {cast_field_sql(field)}" if field.column_type == INT else "false"})
               AS rounded
        FROM staged""" for field in LISTING_FIELDS
)

CONVERSION_LOSSES_SQL = f"""
WITH staged AS (SELECT DISTINCT * FROM rental_staging)
SELECT losses.* FROM ({_LOSSES_SQL}) AS losses
JOIN control_map ON dest_table_name = 'rental_listings' AND dest_col_name = dest_column
"""


def _clean_text_sql(column: str) -> str:
    # Each match consumes the character after the quote, so a"b"c needs two passes.
    expr = trim_sql(column)
    for _ in range(2):
        expr = rf"""regexp_replace({expr}, '([\pL\pN_])"([\pL\pN_])', '\1''\2', 'g')"""
    return f"nullif({expr}, '-') AS {column}"


CLEAN_TEXT_SQL = rf"""
SELECT *, regexp_replace(title, '[^\x00-\x7f]', '', 'g') AS title_ascii
FROM (SELECT DISTINCT row_id, {", ".join(map(_clean_text_sql, ["title", "address", "idealtenant", "parking"]))}
      FROM rental_staging)
"""

_CONTENT_STRUCT = f"struct_pack({', '.join(RENTAL_LEAF_TYPES)})"

DELIVERIES_SQL = f"""
SELECT job_run_datetime, listingid, min(row_id) AS row_id, arg_min_null(title, row_id) AS title,
       arg_min_null(rentperweek, row_id) AS rentperweek, arg_min_null(parking, row_id) AS parking,
       count(*) AS deliveries, count(DISTINCT row_id) AS extractions, count(DISTINCT {_CONTENT_STRUCT}) AS variants
FROM rental_staging GROUP BY job_run_datetime, listingid
"""

RUN_CHANGES_SQL = f"""
WITH runs AS (SELECT job_run_datetime, row_number() OVER (ORDER BY job_run_datetime) AS run_no
              FROM (SELECT DISTINCT job_run_datetime FROM rental_staging)),
seen AS (
    SELECT run_no, listingid, {_CONTENT_STRUCT} AS content, min(run_no) OVER (PARTITION BY listingid) AS first_no
    FROM rental_staging JOIN runs USING (job_run_datetime) WHERE listingid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, listingid ORDER BY row_id) = 1),
kinds AS (
    SELECT coalesce(now.run_no, was.run_no + 1) AS run_no,
           CASE WHEN now.run_no IS NULL THEN 'missing' WHEN now.run_no = now.first_no THEN 'new'
                WHEN was.run_no IS NULL THEN 'returned'
                WHEN now.content IS DISTINCT FROM was.content THEN 'changed' ELSE 'unchanged' END AS kind
    FROM seen AS now FULL JOIN seen AS was ON now.listingid = was.listingid AND now.run_no = was.run_no + 1)
SELECT job_run_datetime, count(*) FILTER (kind = 'new') AS new_listings,
       count(*) FILTER (kind = 'returned') AS returned, count(*) FILTER (kind = 'changed') AS changed,
       count(*) FILTER (kind = 'unchanged') AS unchanged, count(*) FILTER (kind = 'missing') AS missing
FROM runs LEFT JOIN kinds USING (run_no) GROUP BY ALL
"""

_NEXT_LOAD_CTE = f"{snapshots_sql(EARLIEST_RUN_SQL)}, held AS (FROM rental_listings WHERE is_current = 1)"
_DIFFERING_COLUMNS = ", ".join(
    f"if(seen.{name} IS DISTINCT FROM held.{name}, '{name}', NULL)"
    for name in LISTING_ATTRIBUTES.names
)

CHANGE_PREVIEW_SQL = f"""
WITH {_NEXT_LOAD_CTE}
SELECT seen.id_listing_tm,
       CASE WHEN held.id_rental_listing IS NOT NULL THEN 'changed'
            WHEN seen.id_listing_tm IN (SELECT id_listing_tm FROM rental_listings) THEN 'returned'
            ELSE 'new' END AS change_kind,
       held.id_rental_listing,
       if(held.id_rental_listing IS NULL, [], list_sort(list_distinct([{_DIFFERING_COLUMNS}]))) AS changed_columns
FROM (FROM sightings AS seen ANTI JOIN held ON {LISTING_UNCHANGED_CONDITION}) AS seen
LEFT JOIN held ON seen.id_listing_tm = held.id_listing_tm
QUALIFY row_number() OVER (PARTITION BY seen.id_listing_tm ORDER BY held.id_rental_listing DESC) = 1
"""

COLUMN_MISMATCHES_SQL = f"WITH {_NEXT_LOAD_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS unmatched_rows, count(DISTINCT [{name}]) AS unmatched_values,
               (SELECT count(*) FROM (FROM sightings SEMI JOIN held USING (id_listing_tm)) AS seen
                ANTI JOIN held ON seen.id_listing_tm = held.id_listing_tm
                              AND seen.{name} IS NOT DISTINCT FROM held.{name}) AS differing_listings
        FROM sightings ANTI JOIN held ON sightings.{name} IS NOT DISTINCT FROM held.{name}"""
    for name in LISTING_ATTRIBUTES.names
)

LANDING_DELAYS_SQL = """
WITH runs AS (SELECT job_run_datetime, lead(job_run_datetime) OVER (ORDER BY job_run_datetime) AS next_run
              FROM (SELECT DISTINCT job_run_datetime FROM rental_staging))
SELECT job_run_datetime, count(*) AS staged_rows, count(*) FILTER (landed_at > next_run) AS late_rows,
       median(delay) AS median_seconds, max(delay) AS longest_seconds
FROM (SELECT DISTINCT row_id, job_run_datetime, landed_at, floor(epoch(landed_at - job_run_datetime))::BIGINT AS delay
      FROM rental_staging)
JOIN runs USING (job_run_datetime) GROUP BY ALL
"""

AGENCY_OVERWRITES_SQL = f"WITH loaded AS ({AGENCIES_AFTER_FIRST_RUN_SQL}) " + " UNION ALL ".join(
    f"""SELECT id_agency_tm, '{name}' AS column_name, agency.{name}::VARCHAR AS old_value,
               loaded.{name}::VARCHAR AS new_value
        FROM agency JOIN loaded USING (id_agency_tm) WHERE agency.{name} IS DISTINCT FROM loaded.{name}"""
    for name in AGENCY_LEAVES.values()
)

WITHDRAWN_PHOTOS_SQL = f"""
WITH {snapshots_sql("FROM rental_staging")}
SELECT rental_photo.* FROM rental_photo JOIN snapshots ON id_rental_listing = listingid
WHERE run = (SELECT max(job_run_datetime) FROM rental_staging)
  AND NOT list_contains([{", ".join(PHOTO_LEAVES)}], photo_url)
"""
