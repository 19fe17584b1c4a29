"""DuckDB SQL equivalents of the mortgage rate queries. Assumes well-formed tables and only common HTML entities."""

from __future__ import annotations

from rooftree.plans.rates.extract import TERMS
from rooftree.plans.warehouse.duckdb_sql import END_OF_TIME

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from `expr`."""
    return rf"regexp_replace({expr}, '^[\s\v\pZ\x85\x1c-\x1f]+|[\s\v\pZ\x85\x1c-\x1f]+$', '', 'g')"


_HTML_ENTITIES = {
    "&nbsp;": 160,
    "&lt;": 60,
    "&gt;": 62,
    "&quot;": 34,
    "&#9660;": 9660,
    "&amp;": 38,
}


def _decode_entities_sql(expr: str) -> str:
    for entity, code_point in _HTML_ENTITIES.items():
        expr = f"replace({expr}, '{entity}', chr({code_point}))"
    return expr


_CELLS_CTE = rf"""
tables AS (
    SELECT DISTINCT page_id, board_id, run_ts, regexp_extract_all(regexp_extract(
               regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
               '(?s)<(?i:div)[^>]*["'' ]mortgageRatesTable["'' ].*?<(?i:table)(.*?)</(?i:table)>', 1),
           '(?is)<tr.*?</tr>') AS table_rows
    FROM rate_pages),
markup AS (
    SELECT * EXCLUDE (row_cells), generate_subscripts(row_cells, 1)::INT AS cell_no, unnest(row_cells) AS cell
    FROM (SELECT page_id, board_id, run_ts, len(table_rows) AS last_row,
                 generate_subscripts(table_rows, 1)::INT AS row_no,
                 regexp_extract_all(unnest(table_rows), '(?is)<td.*?</td>') AS row_cells
          FROM tables)),
headings AS (
    SELECT page_id, cell_no,
           nullif(regexp_extract(cell, '(?i)^<td[^>]*\sclass=["'']\s*([^\s"'']+)', 1), '') AS column_name
    FROM markup WHERE row_no = last_row),
cells AS (
    SELECT *, coalesce(text, link) AS cell_value, text IS NULL AND link IS NOT NULL AS from_link
    FROM (SELECT *, nullif({trim_sql(_decode_entities_sql("regexp_replace(cell, '<[^>]*>', '', 'g')"))}, '') AS text,
                 nullif(regexp_extract(cell, '(?i)<a[^>]*\shref=["'']([^"'']*)', 1), '') AS link
          FROM markup)
    LEFT JOIN headings USING (page_id, cell_no))
"""

OFFER_CELLS_SQL = rf"""
{_CELLS_CTE},
offer_cells AS (
    SELECT *, date_trunc('second', run_ts) AS job_run_datetime,
           nullif(regexp_replace(nullif(cell_value, '-'), '[^\x00-\x7f]', '', 'g'), '') AS value
    FROM cells WHERE row_no BETWEEN 2 AND last_row - 2
    QUALIFY count(cell_value) OVER (PARTITION BY page_id, row_no) >= 6)
"""

TABLE_CELLS_SQL = f"WITH {_CELLS_CTE} SELECT page_id, row_no, cell_no, column_name, cell_value, from_link FROM cells"

COLUMN_TYPES_SQL = rf"""
WITH {OFFER_CELLS_SQL}
SELECT board_id, column_name, count(value) AS filled,
       count(*) FILTER (NOT regexp_full_match(value, '{DECIMAL_PATTERN}')) AS non_numeric,
       CASE WHEN non_numeric > 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d{{1,18}}')) THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM offer_cells WHERE column_name IS NOT NULL GROUP BY board_id, column_name
"""

_TERM_COLUMNS = ", ".join(
    f"arg_min_null(number, cell_no) FILTER (column_name = '{term}') AS {term}"
    for term in TERMS
)

OFFER_ROWS_SQL = f"""
WITH {OFFER_CELLS_SQL}
SELECT page_id, row_no, board_id, job_run_datetime,
       arg_min_null(value, cell_no) FILTER (column_name = 'lender') AS lender,
       arg_min_null(value, cell_no) FILTER (column_name = 'product') AS product, {_TERM_COLUMNS}, 'NZ' AS country_iso
FROM (SELECT *, if(regexp_full_match(value, '{DECIMAL_PATTERN}'), try_cast(value AS DOUBLE), NULL) AS number
      FROM offer_cells)
GROUP BY page_id, row_no, board_id, job_run_datetime
"""

OFFERS_BY_LOAD_SQL = f"""
FROM ({OFFER_ROWS_SQL})
JOIN (SELECT DISTINCT page_id,
             if(landed_at <= run_ts + INTERVAL 1 HOUR AND run_ts < max(run_ts) OVER (), 1, 2) AS load_no
      FROM rate_pages) USING (page_id)
"""

RATE_HISTORY_SQL = f"""
WITH {OFFER_CELLS_SQL},
offers AS (
    SELECT page_id, row_no, board_id, job_run_datetime,
           arg_min_null(value, cell_no) FILTER (column_name = 'lender') AS lender,
           arg_min_null(value, cell_no) FILTER (column_name = 'product') AS product
    FROM offer_cells GROUP BY ALL)
SELECT page_id, row_no, cell_no, offers.board_id, offers.job_run_datetime, lender, product,
       headings.column_name AS term, value AS rate_text,
       CASE WHEN bool_and(regexp_full_match(value, '{DECIMAL_PATTERN}')) OVER (PARTITION BY page_id, cell_no)
            THEN try_cast(value AS DOUBLE) END AS rate,
       'NZ' AS country_iso
FROM offers JOIN headings USING (page_id) LEFT JOIN offer_cells USING (page_id, row_no, cell_no)
WHERE contains(headings.column_name, 'rate')
"""

_QUOTES_CTE = f"quotes AS (FROM ({RATE_HISTORY_SQL}) WHERE rate IS NOT NULL)"

RATE_PERIODS_SQL = f"""
WITH {_QUOTES_CTE},
kept AS (FROM quotes QUALIFY row_number() OVER (
             PARTITION BY board_id, lender, product, term, job_run_datetime ORDER BY page_id, row_no, cell_no) = 1),
periods AS (
    SELECT board_id, lender, product, term, min(job_run_datetime) AS valid_from, rate, count(*) AS quotes
    FROM (SELECT *, row_number() OVER (PARTITION BY board_id, lender, product, term ORDER BY job_run_datetime)
                    - row_number() OVER (PARTITION BY board_id, lender, product, term, rate
                                         ORDER BY job_run_datetime) AS stretch
          FROM kept)
    GROUP BY board_id, lender, product, term, rate, stretch)
SELECT board_id, lender, product, term, valid_from, lead(valid_from, 1, {END_OF_TIME}) OVER series AS valid_to,
       rate, lag(rate) OVER series AS previous_rate, quotes
FROM periods WINDOW series AS (PARTITION BY board_id, lender, product, term ORDER BY valid_from)
"""

CHEAPEST_LENDERS_SQL = f"""
WITH {_QUOTES_CTE},
closing AS (
    SELECT *, job_run_datetime::DATE AS rate_date FROM quotes
    QUALIFY rank() OVER (PARTITION BY board_id, rate_date ORDER BY job_run_datetime DESC, page_id DESC) = 1)
SELECT rate_date, term, row_number() OVER (PARTITION BY rate_date, term ORDER BY best_rate, lender)::INT AS rank_no,
       lender, best_rate, count(*) OVER (PARTITION BY rate_date, term) AS lenders
FROM (SELECT rate_date, term, lender, min(rate) AS best_rate FROM closing WHERE lender IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 3
"""

LISTING_MARKET_RATE_SQL = f"""
WITH {_QUOTES_CTE},
hours AS (SELECT date_trunc('hour', job_run_datetime) AS rate_hour, median(rate) AS market_rate
          FROM quotes WHERE term = 'rate_2y' GROUP BY ALL)
SELECT id_rental_listing, valid_from, rate_hour, market_rate,
       CASE WHEN rent_per_week > 0 AND market_rate > 0
            THEN rent_per_week::DOUBLE * 52 * 100 / market_rate END AS loan_carried
FROM rental_listings ASOF LEFT JOIN hours ON valid_from >= rate_hour + INTERVAL 1 HOUR
"""
