"""DuckDB SQL equivalents of the feed queries."""

from __future__ import annotations

from rooftree.plans.warehouse.duckdb_sql import (
    END_OF_TIME,
    LISTING_COLUMNS_SQL,
    MAPPED_COLUMNS,
    parse_wrapped_date_sql,
)
from rooftree.schemas import LISTING_FIELDS

_JSON_TYPES = {
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "string": "'VARCHAR'",
    "boolean": "'BOOLEAN'",
}


def json_field_sql(path: str, sql_type: str, json_column: str = "listing") -> str:
    """Return SQL that extracts a field from a JSON column, yielding null unless it has the given type."""
    return f"""CASE WHEN json_type({json_column}, '$.{path}') IN ({_JSON_TYPES[sql_type]})
                    THEN try_cast(json_extract_string({json_column}, '$.{path}') AS {sql_type}) END"""


def _leaf_columns_sql(**leaves: str) -> str:
    return ", ".join(
        f"""max(try_cast(text AS {sql_type}))
            FILTER (lower(path) = '{name}' AND type IN ({_JSON_TYPES[sql_type]})) AS {name}"""
        for name, sql_type in leaves.items()
    )


PARSED_PAGES_SQL = f"""
SELECT *, (status_code = 200 AND page_size > 0 AND has_list AND total_count IS NOT NULL) IS TRUE AS is_good,
       CASE WHEN is_good THEN greatest(1, ceil(total_count / page_size))::BIGINT END AS announced
FROM (SELECT *, json_type(reply, '$.List') = 'ARRAY' AS has_list,
             {json_field_sql("TotalCount", "bigint", "reply")} AS total_count
      FROM (SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS reply
            FROM listing_pages))
"""

PAGE_LISTINGS_SQL = f"""
SELECT * EXCLUDE (items) FROM (
    SELECT *, generate_subscripts(items, 1)::INT - 1 AS list_pos, unnest(items) AS listing
    FROM (SELECT * EXCLUDE (reply), json_extract(reply, '$.List[*]') AS items
          FROM ({PARSED_PAGES_SQL}) WHERE has_list))
WHERE json_type(listing) = 'OBJECT'
"""

_CRAWL_CTES = f"""
pages AS ({PARSED_PAGES_SQL}),
listings AS ({PAGE_LISTINGS_SQL}),
leaves AS (
    SELECT page_id, list_pos, feed, run_ts, status_code, tree.type, tree.fullkey,
           json_extract_string(tree.atom, '$') AS text,
           replace(regexp_replace(tree.fullkey[3:], '[.\\[]', '_', 'g'), ']', '') AS path,
           CASE tree.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                          WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
    FROM listings, json_tree(listing) AS tree WHERE tree.type NOT IN ('OBJECT', 'ARRAY')),
standing AS (
    SELECT feed, search_id, run_ts, page_no, min(page_id) AS page_id,
           arg_min(total_count, page_id) AS total_count, arg_min(announced, page_id) AS announced
    FROM pages WHERE is_good GROUP BY ALL),
first_pages AS (
    SELECT feed, search_id, run_ts, total_count, announced AS expected_pages FROM standing WHERE page_no = 1),
counted AS (
    SELECT feed, search_id, run_ts, page_no, page_id, expected_pages
    FROM standing JOIN first_pages USING (feed, search_id, run_ts) WHERE page_no BETWEEN 1 AND expected_pages),
complete AS (
    SELECT feed, search_id, run_ts, row_number() OVER in_order AS run_no, lead(run_ts) OVER in_order AS next_ts
    FROM counted GROUP BY feed, search_id, run_ts HAVING count(*) = max(expected_pages)
    WINDOW in_order AS (PARTITION BY feed, search_id ORDER BY run_ts)),
loadable AS (
    SELECT complete.*, counted.page_no, page_id, list_pos, listing
    FROM complete JOIN counted USING (feed, search_id, run_ts) JOIN listings USING (page_id))
"""

PAGE_COMPLETENESS_SQL = f"""
WITH {_CRAWL_CTES},
landed AS (SELECT feed, search_id, run_ts, list(page_no) AS numbers FROM counted GROUP BY ALL),
ids AS (SELECT feed, search_id, run_ts, count(DISTINCT {json_field_sql("ListingId", "bigint")}) AS found
        FROM listings SEMI JOIN counted USING (page_id) GROUP BY ALL)
SELECT feed, search_id, run_ts, total_count, expected_pages,
       list_filter(generate_series(1, coalesce(expected_pages, 1)),
                   lambda page: NOT list_contains(coalesce(numbers, []), page))::INT[] AS missing_pages,
       len(missing_pages) = 0 AS is_complete, coalesce(found, 0) AS listings, bad_pages,
       list_filter(missing_pages, lambda page: NOT list_contains(missing_pages, page - 1))::BIGINT[] AS gap_starts,
       list_filter(missing_pages, lambda page: NOT list_contains(missing_pages, page + 1))::BIGINT[] AS gap_ends
FROM (SELECT feed, search_id, run_ts, count(*) FILTER (NOT is_good) AS bad_pages FROM pages GROUP BY ALL)
LEFT JOIN first_pages USING (feed, search_id, run_ts)
LEFT JOIN landed USING (feed, search_id, run_ts)
LEFT JOIN ids USING (feed, search_id, run_ts)
"""


def _latest_staging_sql(feed: str, **leaves: str) -> str:
    return f"""
    WITH {_CRAWL_CTES},
    flat AS (
        SELECT DISTINCT search_id, date_trunc('second', loadable.run_ts) AS job_run_datetime,
               count(text)::INT AS leaf_count, {_leaf_columns_sql(**leaves)},
               list([path, kind, text] ORDER BY path) FILTER (kind != 'null') AS content
        FROM loadable LEFT JOIN leaves USING (page_id, list_pos)
        WHERE loadable.feed = '{feed}' AND next_ts IS NULL
        GROUP BY search_id, loadable.run_ts, page_id, list_pos)
    SELECT * EXCLUDE (content) FROM flat
    """


ARCHIVE_COLUMN_STATS_SQL = rf"""
WITH {_CRAWL_CTES},
staged AS (
    SELECT loadable.feed, search_id, loadable.run_ts, page_no, page_id, list_pos,
           list([lower(path), kind, if(kind = 'number', text::DOUBLE::VARCHAR, text)] ORDER BY lower(path))
               FILTER (kind != 'null') AS content
    FROM loadable LEFT JOIN leaves USING (page_id, list_pos) GROUP BY ALL),
cells AS (
    SELECT leaves.feed, leaves.run_ts, lower(path) AS column_name, kind, type,
           if(kind = 'number', regexp_replace(text, '\.0$', ''), text) AS text
    FROM (FROM staged
          QUALIFY row_number() OVER (PARTITION BY feed, search_id, run_ts, content ORDER BY page_no, list_pos) = 1)
    JOIN leaves USING (page_id, list_pos) WHERE kind != 'null'),
typed AS (
    SELECT feed, column_name,
           CASE WHEN bool_and(kind = 'boolean') THEN 'boolean'
                WHEN bool_and(type IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(kind = 'number') THEN 'double' ELSE 'string' END AS column_type
    FROM cells GROUP BY ALL)
SELECT feed, run_ts, column_name, column_type, count(text) AS filled, count(DISTINCT text) AS distinct_values,
       sum(coalesce(try_cast(text AS DOUBLE), (text = 'true')::DOUBLE)) FILTER (column_type != 'string') AS total,
       min(text) FILTER (column_type = 'string') AS min_text, max(text) FILTER (column_type = 'string') AS max_text
FROM (SELECT DISTINCT feed, run_ts FROM staged) JOIN typed USING (feed)
LEFT JOIN cells USING (feed, run_ts, column_name) GROUP BY ALL
"""

RENTAL_STAGING_SQL = _latest_staging_sql(
    "rental",
    listingid="bigint",
    suburbid="bigint",
    title="string",
    rentperweek="double",
    bathrooms="bigint",
    startdate="string",
    geographiclocation_latitude="double",
    isbold="boolean",
    agency_id="bigint",
    agency_agents_1_fullname="string",
    photourls_0="string",
    photourls_21="string",
    tour_floors_1_0="bigint",
)

RESIDENTIAL_STAGING_SQL = _latest_staging_sql(
    "residential",
    listingid="bigint",
    suburbid="bigint",
    title="string",
    pricedisplay="string",
    area="bigint",
    geographiclocation_latitude="double",
    isbold="boolean",
    agency_id="bigint",
    agency_agents_0_fullname="string",
    openhomes_1_start="string",
    photourls_0="string",
)


def _search_versions_sql(columns_sql: str) -> str:
    """Return gaps-and-islands SQL over `sightings` that collapses consecutive runs with equal values into versions."""
    return f"""
    SELECT search_id, {columns_sql}, bool_or(next_ts IS NULL) AS is_open,
           row_number() OVER (PARTITION BY search_id, id_listing_tm ORDER BY min(run_no))::INT AS version_no,
           date_trunc('hour', min(run_ts)) AS valid_from,
           CASE WHEN is_open THEN {END_OF_TIME} ELSE date_trunc('hour', max(next_ts)) END AS valid_to
    FROM (SELECT *, run_no - row_number() OVER (PARTITION BY search_id, {columns_sql} ORDER BY run_no) AS stretch
          FROM (FROM sightings QUALIFY row_number() OVER (
                    PARTITION BY search_id, run_no, id_listing_tm ORDER BY page_no, list_pos) = 1))
    GROUP BY search_id, {columns_sql}, stretch
    """


RENTAL_SEARCH_HISTORY_SQL = f"""
WITH {_CRAWL_CTES},
flat AS (
    SELECT search_id, loadable.run_ts, run_no, next_ts, page_no, list_pos,
           {_leaf_columns_sql(**{field.leaf: field.leaf_type.simpleString() for field in LISTING_FIELDS})}
    FROM loadable JOIN leaves USING (page_id, list_pos) WHERE loadable.feed = 'rental' GROUP BY ALL),
sightings AS (
    SELECT search_id, run_ts, run_no, next_ts, page_no, list_pos, {MAPPED_COLUMNS}
    FROM flat WHERE listingid IS NOT NULL AND suburbid IS NOT NULL)
SELECT search_id, id_listing_tm, version_no, id_suburb_tm, id_agency_tm, title, rent_per_week, bedrooms,
       start_date, end_date, is_open::SMALLINT AS is_current, valid_from, valid_to
FROM ({_search_versions_sql(LISTING_COLUMNS_SQL)})
"""

_RESIDENTIAL_VALUE_COLUMNS = "id_suburb_tm, id_agency_tm, title, price_display, property_type, bedrooms, bathrooms, end_date"

RESIDENTIAL_SEARCH_HISTORY_SQL = f"""
WITH {_CRAWL_CTES},
sightings AS (
    SELECT search_id, run_ts, run_no, next_ts, page_no, list_pos,
           {json_field_sql("ListingId", "bigint")} AS id_listing_tm,
           {json_field_sql("SuburbId", "bigint")} AS id_suburb_tm,
           {json_field_sql("Agency.Id", "bigint")} AS id_agency_tm,
           {json_field_sql("Title", "string")} AS title,
           {json_field_sql("PriceDisplay", "string")} AS price_display,
           {json_field_sql("PropertyType", "string")} AS property_type,
           try_cast({json_field_sql("Bedrooms", "bigint")} AS INT) AS bedrooms,
           try_cast({json_field_sql("Bathrooms", "bigint")} AS INT) AS bathrooms,
           {parse_wrapped_date_sql(json_field_sql("EndDate", "string"))} AS end_date
    FROM loadable WHERE feed = 'residential' AND id_listing_tm IS NOT NULL)
SELECT search_id, id_listing_tm, version_no, 'residential' AS listing_type, {_RESIDENTIAL_VALUE_COLUMNS},
       is_open AS is_current, valid_from, valid_to
FROM ({_search_versions_sql("id_listing_tm, " + _RESIDENTIAL_VALUE_COLUMNS)})
"""

LEAF_VALUES_SQL = f"""
WITH {_CRAWL_CTES}
SELECT page_id, list_pos, path AS leaf_path, kind,
       CASE kind WHEN 'string' THEN text END AS text_value,
       CASE kind WHEN 'number' THEN try_cast(text AS DOUBLE) END AS number_value,
       CASE kind WHEN 'boolean' THEN text = 'true' END AS bool_value
FROM leaves
"""

FIELD_PROFILE_SQL = rf"""
WITH {_CRAWL_CTES}
SELECT *, count(*) FILTER (kind != 'null') OVER (PARTITION BY feed, field_path) > 1 AS mixed_types
FROM (SELECT feed, replace(regexp_replace(fullkey[3:], '\[\d+\]', '_*', 'g'), '.', '_') AS field_path, kind,
             count(*) AS leaves, min(run_ts) AS first_run, max(run_ts) AS last_run,
             max(try_cast(regexp_extract(fullkey, '.*\[(\d+)\]', 1) AS INT)) + 1 AS slots
      FROM leaves WHERE status_code = 200 GROUP BY ALL)
"""

LISTING_RECORDS_SQL = f"""
SELECT page_id, feed, run_ts, list_pos, {json_field_sql("ListingId", "bigint")} AS listingid,
       {json_field_sql("Title", "string")} AS title, {json_field_sql("PriceDisplay", "string")} AS pricedisplay,
       {json_field_sql("Agency.Id", "bigint")} AS agency_id,
       {parse_wrapped_date_sql(json_field_sql("StartDate", "string"))} AS start_date,
       coalesce(json_array_length(listing, '$.PhotoUrls'), 0)::INT AS photo_count
FROM ({PAGE_LISTINGS_SQL}) WHERE status_code = 200
"""

FIRST_LOAD_FROM_PAGES_SQL = f"""
WITH {_CRAWL_CTES},
latest AS (FROM loadable WHERE feed = 'rental' AND next_ts IS NULL),
snapshot AS (
    SELECT {json_field_sql("ListingId", "bigint")} AS listingid, {json_field_sql("Agency.Id", "bigint")} AS agency_id,
           [listing ->> '$.Agency.Agents[0].FullName', listing ->> '$.Agency.Agents[1].FullName'] AS agents,
           list_distinct(json_extract_string(listing, '$.PhotoUrls[*]')[:19]) AS photos
    FROM latest WHERE listingid IS NOT NULL AND {json_field_sql("SuburbId", "bigint")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listingid ORDER BY search_id, page_no, list_pos) = 1),
figures(table_name, inserted) AS (
    SELECT 'rental_listings', count(*) FROM snapshot
    UNION ALL SELECT 'agency', count(DISTINCT agency_id) FROM snapshot
    UNION ALL SELECT 'rental_agent', count(*) FROM (SELECT unnest(agents) AS name FROM snapshot) WHERE name != 'None'
    UNION ALL SELECT 'rental_photo', count(*) FROM (SELECT unnest(photos) FROM snapshot))
SELECT (SELECT date_trunc('second', max(run_ts)) FROM latest) AS job_run_datetime, table_name,
       0::BIGINT AS rows_before, inserted, 0::BIGINT AS updated, 0::BIGINT AS deleted, inserted AS rows_after
FROM figures
"""
