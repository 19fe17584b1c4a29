"""DuckDB SQL equivalents of the market reports."""

from __future__ import annotations

from rooftree.plans.feeds.duckdb_sql import PAGE_LISTINGS_SQL, json_field_sql
from rooftree.plans.geography.duckdb_sql import (
    SUBURB_LINKS_SQL,
    SUBURB_LOCATIONS_SQL,
    SUBURBS_SQL,
)
from rooftree.plans.history.duckdb_sql import FIRST_VERSIONS_SQL, ACTIVE_LISTINGS_SQL
from rooftree.plans.warehouse.duckdb_sql import END_OF_TIME, parse_wrapped_date_sql
from rooftree.schemas import PHOTO_LEAVES

_LOCATION_JOIN = f"LEFT JOIN ({SUBURB_LOCATIONS_SQL}) USING (id_suburb_tm)"
_ACTIVE_LISTINGS_CTE = f"live AS (SELECT *, if(rent_per_week > 0, rent_per_week, NULL) AS rent FROM ({ACTIVE_LISTINGS_SQL}))"
_SUBURB_GRAPH_CTE = f"suburbs AS ({SUBURBS_SQL}), links AS ({SUBURB_LINKS_SQL})"

REGION_OVERVIEW_SQL = f"""
SELECT id_region, place_name AS region_name, count(*) AS versions, count(*) FILTER (is_live) AS live_listings,
       avg(rent_per_week) FILTER (is_live) AS mean_rent
FROM (SELECT *, id_rental_listing IN (SELECT id_rental_listing FROM ({ACTIVE_LISTINGS_SQL})) AS is_live
      FROM rental_listings) {_LOCATION_JOIN}
LEFT JOIN geo_dim ON id_place = id_region GROUP BY ALL
"""

RENT_ROLLUP_SQL = f"""
WITH {_ACTIVE_LISTINGS_CTE}
SELECT CASE grouping(id_region, id_district, id_suburb)
            WHEN 0 THEN 'suburb' WHEN 1 THEN 'district' WHEN 3 THEN 'region' ELSE 'all' END AS geo_level,
       id_region, id_district, id_suburb, count(*) AS listings, count(rent) AS priced, avg(rent) AS mean_rent,
       median(rent) AS median_rent
FROM live {_LOCATION_JOIN} GROUP BY ROLLUP (id_region, id_district, id_suburb) HAVING count(*) > 0
"""

LARGEST_AGENCIES_SQL = f"""
WITH {_ACTIVE_LISTINGS_CTE},
sizes AS (SELECT id_region, id_agency_tm, count(*) AS listings,
                 count(*) / sum(count(*)) OVER (PARTITION BY id_region) AS market_share
          FROM live {_LOCATION_JOIN} GROUP BY id_region, id_agency_tm)
SELECT id_region, row_number() OVER (PARTITION BY id_region ORDER BY listings DESC, id_agency_tm)::INT AS rank_no,
       id_agency_tm, agency_name, listings, market_share
FROM sizes LEFT JOIN agency USING (id_agency_tm) WHERE id_agency_tm IS NOT NULL QUALIFY rank_no <= 3
"""

RENT_OUTLIERS_SQL = f"""
WITH {_ACTIVE_LISTINGS_CTE}
SELECT id_listing_tm, id_region, bedrooms, rent_per_week, median_rent,
       median(abs(rent_per_week - median_rent)) OVER peers AS median_deviation
FROM (SELECT *, median(rent_per_week) OVER (PARTITION BY id_region, bedrooms) AS median_rent
      FROM live {_LOCATION_JOIN} WHERE rent_per_week IS NOT NULL)
WINDOW peers AS (PARTITION BY id_region, bedrooms)
QUALIFY count(*) OVER peers >= 5 AND median_deviation > 0 AND abs(rent_per_week - median_rent) > 5 * median_deviation
"""

TYPICAL_HOMES_SQL = """
SELECT id_suburb_tm, property_type, count(*) AS current_rows, avg(rent_per_week) AS mean_rent,
       avg(bedrooms) AS mean_bedrooms, avg(bathrooms) AS mean_bathrooms, avg(max_tenants) AS mean_max_tenants,
       avg(bedrooms) >= 2 AS family_sized
FROM rental_listings WHERE is_current = 1 GROUP BY id_suburb_tm, property_type
"""

DAILY_INVENTORY_SQL = f"""
WITH midnights AS (
    SELECT unnest(generate_series(date_trunc('day', min(valid_from)), max(valid_from), INTERVAL 1 DAY)) AS midnight
    FROM rental_listings),
on_offer AS (
    FROM midnights JOIN rental_listings ON valid_from <= midnight AND midnight < valid_to
    QUALIFY row_number() OVER (PARTITION BY midnight, id_listing_tm ORDER BY id_rental_listing DESC) = 1)
SELECT midnight::DATE AS as_of_date, id_region, count(*) AS listings,
       avg(rent_per_week) FILTER (rent_per_week > 0) AS mean_rent
FROM on_offer {_LOCATION_JOIN} GROUP BY ALL
"""

WEEKLY_ASKING_RENT_SQL = f"""
WITH weeks AS (
    SELECT id_region, date_trunc('week', valid_from)::DATE AS week_start, count(*) AS new_listings,
           median(rent_per_week) AS median_rent
    FROM ({FIRST_VERSIONS_SQL}) {_LOCATION_JOIN} WHERE rent_per_week > 0 GROUP BY ALL)
SELECT this.*,
       this.median_rent / max(past.median_rent) FILTER (past.week_start = this.week_start - 7) AS week_ratio,
       avg(past.median_rent) AS four_week_mean
FROM weeks AS this JOIN weeks AS past
  ON this.id_region IS NOT DISTINCT FROM past.id_region AND this.week_start - past.week_start BETWEEN 0 AND 21
GROUP BY this.id_region, this.week_start, this.new_listings, this.median_rent
"""

SURVIVAL_SQL = f"""
WITH listings AS (
    SELECT bedrooms, valid_to < {END_OF_TIME} AS has_left,
           greatest(0, (epoch_us(if(has_left, valid_to, max(valid_from) OVER ()))
                        - epoch_us(min(valid_from) OVER (PARTITION BY id_listing_tm)))
                       // 86400000000)::INT AS days_listed
    FROM rental_listings
    QUALIFY row_number() OVER (PARTITION BY id_listing_tm ORDER BY valid_from DESC, id_rental_listing DESC) = 1)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY bedrooms ORDER BY days_listed) AS share_remaining
FROM (SELECT bedrooms, days_listed,
             (SELECT count(*) FROM listings WHERE listings.bedrooms IS NOT DISTINCT FROM gone.bedrooms
                                              AND listings.days_listed >= gone.days_listed) AS at_risk, exits
      FROM (SELECT bedrooms, days_listed, count(*) AS exits FROM listings WHERE has_left GROUP BY ALL) AS gone)
"""

NEIGHBOUR_GAP_SQL = f"""
WITH {_ACTIVE_LISTINGS_CTE},
priced AS (SELECT id_suburb, bedrooms, rent FROM live JOIN ({SUBURBS_SQL}) USING (id_suburb_tm)
           WHERE bedrooms IS NOT NULL AND rent IS NOT NULL),
around AS (
    SELECT edge.id_suburb, bedrooms, count(*) AS pooled, avg(rent) AS neighbour_mean_rent
    FROM (SELECT DISTINCT id_suburb, id_suburb_adjacent FROM adjacent_suburbs) AS edge
    JOIN priced ON priced.id_suburb = id_suburb_adjacent AND priced.id_suburb != edge.id_suburb GROUP BY ALL)
SELECT id_suburb, bedrooms, listings, mean_rent, coalesce(pooled, 0) AS neighbour_listings, neighbour_mean_rent,
       mean_rent / neighbour_mean_rent AS rent_ratio
FROM (SELECT id_suburb, bedrooms, count(*) AS listings, avg(rent) AS mean_rent FROM priced GROUP BY ALL)
LEFT JOIN around USING (id_suburb, bedrooms)
"""

COMPARABLES_SQL = f"""
WITH {_ACTIVE_LISTINGS_CTE},
kept AS (FROM live WHERE rent IS NOT NULL AND isfinite(easting) AND isfinite(northing)
                     AND (easting != 0 OR northing != 0)),
pairs AS (
    SELECT own.id_listing_tm, other.id_listing_tm AS comparable_id, other.rent AS comparable_rent,
           sqrt((own.easting - other.easting) ** 2 + (own.northing - other.northing) ** 2) AS distance_m
    FROM kept AS own JOIN kept AS other ON own.bedrooms = other.bedrooms AND own.id_listing_tm != other.id_listing_tm)
SELECT id_listing_tm, row_number() OVER (PARTITION BY id_listing_tm ORDER BY distance_m, comparable_id)::INT AS rank_no,
       comparable_id, comparable_rent, distance_m
FROM pairs WHERE distance_m <= 2000 QUALIFY rank_no <= 5
"""

HOPS_TO_SUPPLY_SQL = f"""
WITH RECURSIVE {_SUBURB_GRAPH_CTE},
routes(node, hops, nearest_suburb) USING KEY (node) AS (
    SELECT id_suburb, 0, id_suburb FROM suburbs
    SEMI JOIN (FROM rental_listings WHERE is_current = 1 AND bedrooms >= 4 AND pets_okay = 1) USING (id_suburb_tm)
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_suburb) FROM routes JOIN links USING (node)
    WHERE neighbour NOT IN (SELECT node FROM recurring.routes) GROUP BY neighbour)
SELECT id_suburb, hops, nearest_suburb FROM suburbs LEFT JOIN routes ON node = id_suburb
"""

CATCHMENTS_SQL = f"""
WITH RECURSIVE {_SUBURB_GRAPH_CTE}, {_ACTIVE_LISTINGS_CTE},
walks AS (SELECT id_suburb AS origin, id_suburb AS node, 0 AS steps FROM suburbs
          UNION SELECT origin, neighbour, steps + 1 FROM walks JOIN links USING (node) WHERE steps < 3),
reach AS (SELECT DISTINCT origin, node, unnest(range(steps, 4))::INT AS max_hops FROM walks)
SELECT origin AS id_suburb, max_hops, count(DISTINCT node) AS suburbs, count(id_listing_tm) AS listings,
       min(rent) AS lowest_rent
FROM reach JOIN suburbs ON node = suburbs.id_suburb LEFT JOIN live USING (id_suburb_tm) GROUP BY origin, max_hops
"""

SMOOTHED_RENTS_SQL = f"""
WITH RECURSIVE {_SUBURB_GRAPH_CTE}, {_ACTIVE_LISTINGS_CTE},
own AS (SELECT id_suburb, count(rent) AS listings, coalesce(median(rent), 0) AS middle
        FROM suburbs LEFT JOIN live USING (id_suburb_tm) GROUP BY ALL),
levels AS (
    SELECT *, 0 AS step, (SELECT median(rent) FROM live SEMI JOIN suburbs USING (id_suburb_tm)) AS smoothed_rent
    FROM own
    UNION ALL
    SELECT id_suburb, listings, middle, step + 1,
           CASE WHEN listings = 0 AND lenders IS NULL THEN smoothed_rent
                ELSE (listings * middle + coalesce(lent, 0)) / (listings + coalesce(lenders, 0)) END
    FROM levels LEFT JOIN (SELECT neighbour, sum(smoothed_rent) AS lent, count(*) AS lenders
                           FROM levels JOIN links ON node = id_suburb GROUP BY ALL) ON neighbour = id_suburb
    WHERE step < 10)
SELECT id_suburb, listings, smoothed_rent FROM levels WHERE step = 10
"""

PROPERTY_CLUSTERS_SQL = """
WITH RECURSIVE clues AS (
    SELECT id_listing_tm AS node, 'property' AS kind, property_id AS clue FROM rental_listings WHERE property_id != ''
    UNION
    SELECT id_rental_listing, 'photo', photo_url FROM rental_photo
    WHERE id_rental_listing IN (SELECT id_listing_tm FROM rental_listings)
    QUALIFY count(DISTINCT id_rental_listing) OVER (PARTITION BY photo_url) <= 10),
links AS (SELECT DISTINCT own.node, other.node AS neighbour FROM clues AS own JOIN clues AS other USING (kind, clue)),
reach AS (SELECT id_listing_tm, id_listing_tm AS node FROM rental_listings
          UNION SELECT id_listing_tm, neighbour FROM reach JOIN links USING (node))
SELECT id_listing_tm, min(node) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

GROSS_YIELDS_SQL = rf"""
WITH latest AS (
    SELECT feed, {json_field_sql("ListingId", "bigint")} AS listing_id,
           {json_field_sql("SuburbId", "bigint")} AS id_suburb_tm,
           if(feed = 'rental', {json_field_sql("RentPerWeek", "double")}, NULL) AS rent,
           if(feed = 'residential', try_cast(replace(regexp_extract(
               {json_field_sql("PriceDisplay", "string")}, '\$([0-9,]*)', 1), ',', '') AS DOUBLE), NULL) AS price
    FROM ({PAGE_LISTINGS_SQL}) WHERE status_code = 200 AND listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, listing_id ORDER BY run_ts DESC, page_id DESC, list_pos DESC) = 1)
SELECT id_suburb_tm, count(rent) AS rentals, count(price) AS for_sale, median(rent) AS median_rent,
       median(price) AS median_price, 52 * median_rent / median_price AS gross_yield
FROM latest WHERE id_suburb_tm IS NOT NULL AND coalesce(rent, price) > 0
GROUP BY id_suburb_tm HAVING rentals > 0 AND for_sale > 0
"""

OPEN_HOME_DAYS_SQL = f"""
WITH latest AS (
    SELECT listing, {json_field_sql("ListingId", "bigint")} AS listing_id,
           {json_field_sql("SuburbId", "bigint")} AS id_suburb_tm
    FROM ({PAGE_LISTINGS_SQL}) WHERE feed = 'residential' AND status_code = 200 AND listing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY run_ts DESC, page_id DESC, list_pos DESC) = 1),
viewings AS (
    SELECT DISTINCT listing_id, id_suburb_tm, {parse_wrapped_date_sql(json_field_sql("Start", "string", "viewing"))} AS opens
    FROM (SELECT *, unnest(json_extract(listing, '$.OpenHomes[*]')) AS viewing FROM latest))
SELECT id_suburb_tm, opens::DATE AS viewing_date, count(*) AS viewings, count(DISTINCT listing_id) AS homes,
       min(opens) AS first_start
FROM viewings WHERE opens IS NOT NULL GROUP BY ALL
"""

PHOTO_USES_SQL = f"""
FROM (SELECT job_run_datetime, unnest([{", ".join(PHOTO_LEAVES)}]) AS photo_url FROM rental_staging)
WHERE photo_url IS NOT NULL
"""

FREQUENT_PHOTOS_SQL = f"""
SELECT photo_url, count(*) AS estimated_uses, sum(count(*)) OVER ()::BIGINT AS total_uses
FROM ({PHOTO_USES_SQL}) GROUP BY photo_url QUALIFY 500 * estimated_uses >= total_uses
"""

SORTED_RENTS_SQL = """
SELECT bedrooms, list(rentperweek ORDER BY rentperweek) AS rents FROM rental_staging
WHERE isfinite(rentperweek) AND rentperweek > 0 GROUP BY bedrooms
"""

EXACT_DISTINCT_COUNTS_SQL = f"""
SELECT job_run_datetime, count(row_id) AS staging_rows, count(DISTINCT listingid) AS listings,
       count(DISTINCT agency_id) AS agencies, count(DISTINCT photo_url) AS photos
FROM (FROM rental_staging UNION ALL BY NAME {PHOTO_USES_SQL}) GROUP BY ROLLUP (job_run_datetime)
"""
