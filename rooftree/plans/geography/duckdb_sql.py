"""DuckDB SQL equivalents of the geography queries. Surrogate keys that a load would generate are null here."""

from __future__ import annotations

from rooftree.plans.rates.duckdb_sql import trim_sql

_ENTRIES_CTE = f"""
documents AS (SELECT DISTINCT doc_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body FROM locality_docs),
entries AS (
    FROM (SELECT doc_id, fetched_at,
                 (region.value ->> 'LocalityId')::BIGINT AS id_region_tm,
                 {trim_sql("region.value ->> 'Name'")} AS region_name,
                 (district.value ->> 'DistrictId')::BIGINT AS id_district_tm,
                 {trim_sql("district.value ->> 'Name'")} AS district_name,
                 (suburb.value ->> 'SuburbId')::BIGINT AS id_suburb_tm,
                 {trim_sql("suburb.value ->> 'Name'")} AS suburb_name,
                 json_extract(suburb.value, '$.AdjacentSuburbs')::BIGINT[] AS adjacent,
                 [epoch_us(fetched_at), doc_id, region.key::INT, district.key::INT, suburb.key::INT] AS seen
          FROM documents, json_each(body) AS region, json_each(region.value, '$.Districts') AS district,
               json_each(district.value, '$.Suburbs') AS suburb)
    WHERE COLUMNS('_tm$|_name$') IS NOT NULL)
"""

_REFRESH_CTE = f"""
{_ENTRIES_CTE},
named AS (
    SELECT geo_level, id_tm, arg_max(name, seen) AS place_name, max(fetched_at) AS row_insert_date
    FROM (SELECT seen, fetched_at, unnest(['region', 'district', 'suburb']) AS geo_level,
                 unnest([id_region_tm, id_district_tm, id_suburb_tm]) AS id_tm,
                 unnest([region_name, district_name, suburb_name]) AS name FROM entries)
    GROUP BY ALL),
places AS (
    SELECT geo_level, id_tm, id_place, coalesce(named.place_name, geo_dim.place_name) AS place_name,
           coalesce(named.row_insert_date, geo_dim.row_insert_date) AS row_insert_date,
           id_place IS NULL AS is_new, named.place_name IS NOT NULL AS is_named
    FROM geo_dim FULL JOIN named USING (geo_level, id_tm)),
new_triples AS (
    SELECT id_region_tm, id_district_tm, id_suburb_tm, min(fetched_at) AS row_insert_date, true AS is_new
    FROM entries
    JOIN places AS r ON r.geo_level = 'region' AND r.id_tm = id_region_tm
    JOIN places AS d ON d.geo_level = 'district' AND d.id_tm = id_district_tm
    JOIN places AS s ON s.geo_level = 'suburb' AND s.id_tm = id_suburb_tm
    ANTI JOIN location_bridge ON id_region = r.id_place AND id_district = d.id_place AND id_suburb = s.id_place
    GROUP BY ALL),
new_edges AS (
    SELECT id_suburb_tm, id_adjacent_tm, min(fetched_at) AS row_insert_date, true AS is_new
    FROM (SELECT fetched_at, id_suburb_tm, unnest(adjacent) AS id_adjacent_tm FROM entries)
    JOIN places AS a ON a.geo_level = 'suburb' AND a.id_tm = id_suburb_tm
    JOIN places AS b ON b.geo_level = 'suburb' AND b.id_tm = id_adjacent_tm
    ANTI JOIN adjacent_suburbs ON id_suburb = a.id_place AND id_suburb_adjacent = b.id_place
    WHERE id_suburb_tm != id_adjacent_tm GROUP BY ALL)
"""

LOCATION_HIERARCHY_SQL = f"""
WITH {_ENTRIES_CTE} SELECT * EXCLUDE (adjacent, seen), coalesce(len(adjacent), 0)::INT AS neighbours FROM entries
"""

REFRESHED_PLACES_SQL = f"WITH {_REFRESH_CTE} SELECT * EXCLUDE (is_named) FROM places"

REFRESHED_BRIDGE_SQL = f"""
WITH {_REFRESH_CTE}
SELECT id_location, r.id_tm AS id_region_tm, d.id_tm AS id_district_tm, s.id_tm AS id_suburb_tm,
       location_bridge.row_insert_date, false AS is_new
FROM location_bridge LEFT JOIN geo_dim AS r ON r.id_place = id_region
LEFT JOIN geo_dim AS d ON d.id_place = id_district LEFT JOIN geo_dim AS s ON s.id_place = id_suburb
UNION ALL BY NAME FROM new_triples
"""

REFRESHED_EDGES_SQL = f"""
WITH {_REFRESH_CTE}
SELECT id_edge, a.id_tm AS id_suburb_tm, b.id_tm AS id_adjacent_tm, adjacent_suburbs.row_insert_date,
       false AS is_new
FROM adjacent_suburbs LEFT JOIN geo_dim AS a ON a.id_place = id_suburb
LEFT JOIN geo_dim AS b ON b.id_place = id_suburb_adjacent
UNION ALL BY NAME FROM new_edges
"""

REFRESHED_ROWS_SQL = f"""
SELECT geo_level AS table_name, id_place AS row_key, if(geo_level = 'region', id_tm, NULL) AS id_region_tm,
       if(geo_level = 'district', id_tm, NULL) AS id_district_tm, if(geo_level = 'suburb', id_tm, NULL) AS id_suburb_tm,
       NULL::BIGINT AS id_adjacent_tm, place_name, row_insert_date, is_new
FROM ({REFRESHED_PLACES_SQL})
UNION ALL BY NAME
SELECT 'location_bridge' AS table_name, * RENAME (id_location AS row_key) FROM ({REFRESHED_BRIDGE_SQL})
UNION ALL BY NAME
SELECT 'adjacent_suburbs' AS table_name, * RENAME (id_edge AS row_key) FROM ({REFRESHED_EDGES_SQL})
"""

REFRESH_REPORT_SQL = f"""
WITH {_REFRESH_CTE},
figures(table_name, rows_before, inserted, refreshed) AS (
    SELECT geo_level, count(id_place), count(*) FILTER (is_new), count(id_place) FILTER (is_named)
    FROM (SELECT unnest(['region', 'district', 'suburb']) AS geo_level) LEFT JOIN places USING (geo_level)
    GROUP BY ALL
    UNION ALL SELECT 'location_bridge', count(*), (SELECT count(*) FROM new_triples), 0 FROM location_bridge
    UNION ALL SELECT 'adjacent_suburbs', count(*), (SELECT count(*) FROM new_edges), 0 FROM adjacent_suburbs)
SELECT *, rows_before + inserted AS rows_after FROM figures
"""

SUBURB_CHANGES_SQL = f"""
WITH {_ENTRIES_CTE},
states AS (FROM entries QUALIFY row_number() OVER (PARTITION BY fetched_at, id_suburb_tm ORDER BY seen DESC) = 1),
steps AS (SELECT fetched_at AS later, lag(fetched_at) OVER (ORDER BY fetched_at) AS earlier
          FROM (SELECT DISTINCT fetched_at FROM entries) QUALIFY earlier IS NOT NULL)
FROM (SELECT later AS fetched_at, id_suburb_tm,
             unnest([if(was.seen IS NULL, 'added', NULL), if(now.seen IS NULL, 'removed', NULL),
                     if(was.suburb_name != now.suburb_name, 'renamed', NULL),
                     if(was.id_district_tm != now.id_district_tm OR was.id_region_tm != now.id_region_tm,
                        'moved', NULL)]) AS change_kind,
             was.suburb_name AS old_name, now.suburb_name AS new_name,
             was.id_district_tm AS old_district_tm, now.id_district_tm AS new_district_tm
      FROM (FROM states JOIN steps ON fetched_at = earlier) AS was
      FULL JOIN (FROM states JOIN steps ON fetched_at = later) AS now USING (later, id_suburb_tm))
WHERE change_kind IS NOT NULL
"""

LATEST_LOCATIONS_SQL = """
SELECT * EXCLUDE (row_insert_date) FROM location_bridge
QUALIFY row_number() OVER (PARTITION BY id_suburb ORDER BY id_location DESC) = 1
"""

SUBURBS_SQL = "SELECT id_place AS id_suburb, id_tm AS id_suburb_tm FROM geo_dim WHERE geo_level = 'suburb'"

SUBURB_LOCATIONS_SQL = (
    f"FROM ({SUBURBS_SQL}) JOIN ({LATEST_LOCATIONS_SQL}) USING (id_suburb)"
)

SUBURB_LINKS_SQL = f"""
SELECT DISTINCT unnest([id_suburb, id_suburb_adjacent]) AS node, unnest([id_suburb_adjacent, id_suburb]) AS neighbour
FROM adjacent_suburbs
WHERE id_suburb != id_suburb_adjacent AND id_suburb IN (SELECT id_suburb FROM ({SUBURBS_SQL}))
  AND id_suburb_adjacent IN (SELECT id_suburb FROM ({SUBURBS_SQL}))
"""

EDGE_QUALITY_SQL = f"""
WITH edges AS (SELECT id_suburb, id_suburb_adjacent, count(*) AS copies FROM adjacent_suburbs GROUP BY ALL),
known AS (SELECT id_suburb FROM ({SUBURBS_SQL})),
newest AS ({LATEST_LOCATIONS_SQL})
SELECT edges.*,
       EXISTS (FROM edges AS back WHERE back.id_suburb = edges.id_suburb_adjacent
                                    AND back.id_suburb_adjacent = edges.id_suburb) AS has_reverse,
       edges.id_suburb NOT IN (FROM known) OR id_suburb_adjacent NOT IN (FROM known) AS is_dangling,
       a.id_region != b.id_region AS crosses_region
FROM edges LEFT JOIN newest AS a ON a.id_suburb = edges.id_suburb
LEFT JOIN newest AS b ON b.id_suburb = id_suburb_adjacent
"""

SUBURB_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS ({SUBURB_LINKS_SQL}),
reach AS (SELECT id_suburb, id_suburb AS node FROM ({SUBURBS_SQL})
          UNION SELECT id_suburb, neighbour FROM reach JOIN links USING (node))
SELECT id_suburb, min(node) AS component_id, count(*) AS component_size FROM reach GROUP BY ALL
"""
