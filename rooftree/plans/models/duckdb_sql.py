"""DuckDB SQL equivalents of the models' training and holdout datasets."""

from __future__ import annotations

from rooftree.plans.history.duckdb_sql import FIRST_VERSIONS_SQL

_MAX_VALID_FROM_SQL = "(SELECT max(valid_from) FROM rental_listings)"

RENT_EXAMPLES_SQL = f"""
SELECT id_listing_tm, valid_from > {_MAX_VALID_FROM_SQL} - INTERVAL 14 DAY AS is_held_out, rent_per_week
FROM ({FIRST_VERSIONS_SQL})
"""

QUICK_LET_OUTCOMES_SQL = f"""
SELECT id_listing_tm, valid_from > {_MAX_VALID_FROM_SQL} - INTERVAL 35 DAY AS is_held_out,
       ended <= valid_from + INTERVAL 21 DAY AS left_quickly
FROM ({FIRST_VERSIONS_SQL})
JOIN (SELECT id_listing_tm, max(valid_to) AS ended FROM rental_listings GROUP BY ALL) USING (id_listing_tm)
WHERE valid_from <= {_MAX_VALID_FROM_SQL} - INTERVAL 21 DAY
"""

SUBURB_PROFILES_SQL = f"""
SELECT id_suburb_tm, count(*) AS listings, median(rent_per_week) AS median_rent, avg(bedrooms) AS mean_bedrooms
FROM ({FIRST_VERSIONS_SQL}) WHERE rent_per_week > 0 AND bedrooms IS NOT NULL GROUP BY id_suburb_tm
"""
