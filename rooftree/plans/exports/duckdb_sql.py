"""DuckDB reference queries for the expected export results."""

from __future__ import annotations

from rooftree.plans.history.duckdb_sql import ACTIVE_LISTINGS_SQL

RESTORED_ARCHIVE_SQL = """
SELECT strftime(job_run_datetime, '%Y-%m-%d %H_%M_%S') AS run_label, row_id, landed_at, listingid, title, address,
       amenities, parking, rentperweek, geographiclocation_latitude, isboosted
FROM rental_staging
"""

MIRRORED_HISTORY_SQL = """
SELECT id_rental_listing, id_listing_tm, title, rent_per_week, bedrooms, latitude, has_gallery, start_date, is_current
FROM rental_listings WHERE bedrooms >= 2
"""

LISTING_DOCUMENTS_SQL = f"""
SELECT id_listing_tm, title, rent_per_week, agency_name, place_name AS suburb_name,
       ARRAY(SELECT fullname FROM rental_agent AS child WHERE child.id_rental_listing = live.id_listing_tm
             ORDER BY id_agent_rental) AS agents,
       ARRAY(SELECT photo_url FROM rental_photo AS child WHERE child.id_rental_listing = live.id_listing_tm
             GROUP BY photo_url ORDER BY min(id_rental_photo)) AS photos
FROM ({ACTIVE_LISTINGS_SQL}) AS live LEFT JOIN agency USING (id_agency_tm)
LEFT JOIN geo_dim ON geo_level = 'suburb' AND id_tm = id_suburb_tm
"""
