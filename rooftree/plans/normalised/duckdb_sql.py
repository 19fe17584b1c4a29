"""DuckDB SQL equivalents of the normalisation queries, excluding the surrogate keys they generate."""

from __future__ import annotations

from rooftree.plans.geography.duckdb_sql import SUBURB_LOCATIONS_SQL

REJOINED_DETAILS_SQL = f"""
SELECT id_rental_listing, id_listing_tm, id_agency, id_location, valid_from, title, rent_per_week, category_path,
       is_featured, address, latitude, logo1
FROM rental_listings LEFT JOIN agency USING (id_agency_tm) LEFT JOIN ({SUBURB_LOCATIONS_SQL}) USING (id_suburb_tm)
"""

LISTING_AGENTS_SQL = """
SELECT DISTINCT id_rental_listing, fullname, mobile, office_phone, photo, url_slug,
       count(DISTINCT id_rental_listing) OVER agent AS agent_listings, max(row_insert_date) OVER agent AS last_updated
FROM rental_agent WHERE id_rental_listing IS NOT NULL
WINDOW agent AS (PARTITION BY fullname, mobile, office_phone, photo, url_slug)
"""

PHOTO_KEYS_SQL = r"""
SELECT DISTINCT id_rental_listing, photo_url, nullif(parts.digits, '') AS photo_key,
       nullif(parts.size, '') AS url_name
FROM (SELECT *, regexp_extract(split_part(photo_url, '?', 1), '/photos/([A-Za-z]+)/([0-9]+)\.[A-Za-z]+$',
                               ['size', 'digits']) AS parts
      FROM rental_photo)
"""
