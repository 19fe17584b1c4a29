"""Warehouse queries in DuckDB SQL. Surrogate keys that a load would generate are null here."""

from __future__ import annotations

from rooftree.schemas import (
    AGENCY_LEAVES,
    AGENT_LEAVES,
    DOUBLE,
    INT,
    LISTING_FIELDS,
    PHOTO_LEAVES,
    TIMESTAMP,
    ListingField,
)

END_OF_TIME = "TIMESTAMPTZ '2099-12-31 00:00:00+00'"


def parse_wrapped_date_sql(date_expr: str) -> str:
    """Return SQL that parses a '/Date(ms)/' string into a timestamp."""
    return rf"epoch_ms(try_cast(regexp_extract({date_expr}, '^/Date\((-?\d+)([+-]\d+)?\)/$', 1) AS BIGINT))::TIMESTAMPTZ"


def cast_field_sql(field: ListingField) -> str:
    """Return SQL that casts a staging column to its warehouse type."""
    if field.column_type == TIMESTAMP:
        return parse_wrapped_date_sql(field.leaf)
    if field.column == "note_date":
        return rf"regexp_extract_all({field.leaf}, '\(([^)]*)\)', 1)[1]"
    if field.column_type == DOUBLE:
        return f"CASE WHEN NOT isnan({field.leaf}) THEN {field.leaf} END"
    value = f"round({field.leaf})" if field.column_type == INT else field.leaf
    return f"try_cast({value} AS {field.column_type.simpleString()})"


LISTING_COLUMNS_SQL = ", ".join(field.column for field in LISTING_FIELDS)
MAPPED_COLUMNS = ", ".join(
    f"{cast_field_sql(field)} AS {field.column}" for field in LISTING_FIELDS
)
LISTING_UNCHANGED_CONDITION = " AND ".join(
    f"seen.{field.column} IS NOT DISTINCT FROM held.{field.column}"
    for field in LISTING_FIELDS
)
EARLIEST_RUN_SQL = "FROM rental_staging WHERE job_run_datetime = (SELECT min(job_run_datetime) FROM rental_staging)"


def snapshots_sql(staging_sql: str) -> str:
    """Build the `snapshots` (deduplicated rows), `runs` and `sightings` (mapped rows) CTEs from a staging query."""
    return f"""
    snapshots AS (
        SELECT *, job_run_datetime AS run, date_trunc('hour', job_run_datetime) AS run_hour
        FROM ({staging_sql}) WHERE listingid IS NOT NULL AND suburbid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY job_run_datetime, listingid ORDER BY row_id) = 1),
    runs AS (
        SELECT run, row_number() OVER (ORDER BY run) AS run_no, lead(run) OVER (ORDER BY run) AS next_run
        FROM (SELECT DISTINCT run FROM snapshots)),
    sightings AS (SELECT run, run_no, next_run, {MAPPED_COLUMNS} FROM snapshots JOIN runs USING (run))
    """


def versions_sql(observations: str, value_columns: str = LISTING_COLUMNS_SQL) -> str:
    """Build SCD Type 2 versions by gaps and islands: run number minus rank among equal rows identifies an island."""
    return f"""
    SELECT {value_columns}, min(run) AS opened_by, arg_max_null(next_run, run) AS closed_by,
           (closed_by IS NULL)::SMALLINT AS is_current, date_trunc('hour', opened_by) AS valid_from,
           coalesce(date_trunc('hour', closed_by), {END_OF_TIME}) AS valid_to
    FROM (SELECT *, run_no - row_number() OVER (PARTITION BY {value_columns} ORDER BY run_no) AS stretch
          FROM {observations})
    GROUP BY {value_columns}, stretch
    """


def _merge_history_sql(
    staging_sql: str,
    visits: str = "FROM sightings",
    stored: str = "FROM rental_listings",
    calendar: str = "FROM runs, (SELECT DISTINCT id_listing_tm FROM held)",
    added: tuple[str, ...] = (),
) -> str:
    """Build CTEs that merge `visits` into `history`. `calendar` selects the runs that can close each stored listing."""
    added_unchanged_condition = "".join(
        f" AND seen.{name} IS NOT DISTINCT FROM held.{name}" for name in added
    )
    return f"""
    {snapshots_sql(staging_sql)},
    visits AS ({visits}),
    held AS (FROM ({stored}) WHERE is_current = 1),
    confirmed AS (
        SELECT id_listing_tm, run_no FROM visits AS seen SEMI JOIN held ON {LISTING_UNCHANGED_CONDITION}{added_unchanged_condition}
        QUALIFY run_no = row_number() OVER (PARTITION BY id_listing_tm ORDER BY run_no)),
    stood AS (SELECT id_listing_tm, max(run_no) AS through FROM confirmed GROUP BY ALL),
    later AS (SELECT visits.* FROM visits LEFT JOIN stood USING (id_listing_tm) WHERE run_no > coalesce(through, 0)),
    endings AS (SELECT id_listing_tm AS ended, run FROM ({calendar}) LEFT JOIN stood USING (id_listing_tm)
                WHERE run_no = coalesce(through, 0) + 1),
    history AS (
        SELECT old.* REPLACE (CASE WHEN run IS NULL THEN is_current ELSE 0 END AS is_current,
                              coalesce(date_trunc('hour', run), valid_to) AS valid_to), run AS closed_by
        FROM ({stored}) AS old LEFT JOIN endings ON ended = CASE WHEN is_current = 1 THEN id_listing_tm END
        UNION ALL BY NAME
        SELECT *, valid_from AS row_insert_date FROM ({versions_sql("later", ", ".join([LISTING_COLUMNS_SQL, *added]))}))
    """


_SELECT_HISTORY_SQL = "SELECT * EXCLUDE (opened_by, closed_by) FROM history"
HISTORY_AFTER_FIRST_RUN_SQL = (
    f"WITH {_merge_history_sql(EARLIEST_RUN_SQL)} {_SELECT_HISTORY_SQL}"
)
HISTORY_AFTER_ALL_RUNS_SQL = (
    f"WITH {_merge_history_sql('FROM rental_staging')} {_SELECT_HISTORY_SQL}"
)


def upsert_agencies_sql(staging_sql: str) -> str:
    """Return a query for the agency table after upserting each agency's first row from its latest run."""
    columns = ", ".join(
        f"{source} AS {column}" for source, column in AGENCY_LEAVES.items()
    )
    return f"""
    WITH winners AS (
        SELECT {columns}, date_trunc('hour', job_run_datetime) AS row_insert_date
        FROM ({staging_sql}) WHERE agency_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY agency_id ORDER BY job_run_datetime DESC, row_id) = 1)
    SELECT id_agency, winners.* FROM winners LEFT JOIN agency USING (id_agency_tm)
    UNION ALL BY NAME
    FROM agency ANTI JOIN winners USING (id_agency_tm)
    """


AGENCIES_AFTER_FIRST_RUN_SQL = upsert_agencies_sql(
    f"WITH {snapshots_sql(EARLIEST_RUN_SQL)} FROM snapshots"
)

_AGENT_SLOTS_SQL = " UNION ALL ".join(
    f"""SELECT run, listingid AS id_rental_listing, run_hour AS row_insert_date,
               {", ".join(f"agency_agents_{slot}_{source} AS {column}" for source, column in AGENT_LEAVES.items())}
        FROM snapshots WHERE fullname != 'None'""" for slot in range(2)
)
_CHILD_TABLES_CTE = f"""
agents AS ({_AGENT_SLOTS_SQL}),
new_photos AS (
    SELECT id_rental_listing, photo_url, min(run) AS run, min(run_hour) AS row_insert_date
    FROM (SELECT run, run_hour, listingid AS id_rental_listing,
                 unnest([{", ".join(PHOTO_LEAVES[:19])}]) AS photo_url FROM snapshots)
    ANTI JOIN rental_photo USING (id_rental_listing, photo_url)
    WHERE photo_url IS NOT NULL GROUP BY ALL)
"""

AGENTS_AFTER_FIRST_RUN_SQL = f"""
WITH {snapshots_sql(EARLIEST_RUN_SQL)}, {_CHILD_TABLES_CTE}
FROM rental_agent ANTI JOIN snapshots ON id_rental_listing = listingid
UNION ALL BY NAME SELECT * EXCLUDE (run) FROM agents
"""

PHOTOS_AFTER_FIRST_RUN_SQL = f"""
WITH {snapshots_sql(EARLIEST_RUN_SQL)}, {_CHILD_TABLES_CTE}
FROM rental_photo UNION ALL BY NAME SELECT * EXCLUDE (run) FROM new_photos
"""

LOAD_REPORT_SQL = f"""
WITH {_merge_history_sql(EARLIEST_RUN_SQL)}, {_CHILD_TABLES_CTE},
seen_agencies AS (SELECT DISTINCT agency_id AS id_agency_tm FROM snapshots WHERE agency_id IS NOT NULL),
figures(table_name, rows_before, inserted, updated, deleted) AS (
    SELECT 'rental_listings', count(id_rental_listing), count(opened_by), count(closed_by), 0 FROM history
    UNION ALL
    SELECT 'agency', (SELECT count(*) FROM agency), count(*) - count(id_agency), count(id_agency), 0
    FROM seen_agencies LEFT JOIN agency USING (id_agency_tm)
    UNION ALL
    SELECT 'rental_agent', count(*), (SELECT count(*) FROM agents), 0, count(listingid)
    FROM rental_agent LEFT JOIN snapshots ON id_rental_listing = listingid
    UNION ALL
    SELECT 'rental_photo', count(*), (SELECT count(*) FROM new_photos), 0, 0 FROM rental_photo)
SELECT *, rows_before + inserted - deleted AS rows_after FROM figures
"""

RUN_LEDGER_SQL = f"""
WITH {_merge_history_sql("FROM rental_staging")}, {_CHILD_TABLES_CTE}
SELECT this.run AS job_run_datetime,
       (SELECT count(*) FROM history WHERE opened_by = this.run) AS opened,
       (SELECT count(*) FROM history WHERE closed_by = this.run) AS closed,
       (SELECT count(*) FROM history WHERE opened_by IS NULL OR opened_by <= this.run) AS history_rows,
       (SELECT count(*) FROM history WHERE (opened_by IS NULL OR opened_by <= this.run)
                                       AND (is_current = 1 OR closed_by > this.run)) AS current_rows,
       (SELECT count(id_agency_tm) FROM (SELECT id_agency_tm FROM agency
                                         UNION SELECT agency_id FROM snapshots WHERE run <= this.run)) AS agency_rows,
       (SELECT count(*) FROM rental_agent
        ANTI JOIN (FROM snapshots WHERE run <= this.run) ON id_rental_listing = listingid)
       + (SELECT count(*) FROM agents
          JOIN (SELECT listingid, max(run) AS last_run FROM snapshots WHERE run <= this.run GROUP BY ALL)
          ON id_rental_listing = listingid AND agents.run = last_run) AS agent_rows,
       (SELECT count(*) FROM rental_photo) + (SELECT count(*) FROM new_photos WHERE run <= this.run) AS photo_rows
FROM runs AS this
"""

_VERSION_SUMMARY_COLUMNS = """
    id_rental_listing, id_listing_tm, id_agency_tm, id_suburb_tm, title, rent_per_week, bedrooms, end_date,
    is_current, valid_from, valid_to
"""


def _version_overview_sql(history_ctes: str, columns: str) -> str:
    return f"""
    WITH {history_ctes}, {_CHILD_TABLES_CTE},
    agencies AS (SELECT DISTINCT ON (id_agency_tm) id_agency_tm, phone AS agency_phone, row_insert_date AS agency_seen
                 FROM ({upsert_agencies_sql("FROM snapshots")}) ORDER BY id_agency),
    final_agents AS (
        SELECT id_rental_listing AS listing FROM rental_agent ANTI JOIN snapshots ON id_rental_listing = listingid
        UNION ALL
        SELECT id_rental_listing FROM agents
        WHERE run = (SELECT max(run) FROM snapshots WHERE listingid = id_rental_listing)),
    final_photos AS (SELECT id_rental_listing AS listing FROM (FROM rental_photo UNION ALL BY NAME FROM new_photos))
    SELECT {columns}, agency_phone, agency_seen,
           (SELECT count(*) FROM final_agents WHERE listing = id_listing_tm) AS agents,
           (SELECT count(*) FROM final_photos WHERE listing = id_listing_tm) AS photos
    FROM history LEFT JOIN agencies USING (id_agency_tm)
    """


_PARTIAL_RUN_OBSERVATIONS_SQL = """
    SELECT * REPLACE (row_number() OVER in_order AS run_no, lead(run) OVER in_order AS next_run)
    FROM sightings WINDOW in_order AS (PARTITION BY id_listing_tm ORDER BY run)
"""
VERSIONS_AFTER_PARTIAL_RUNS_SQL = _version_overview_sql(
    _merge_history_sql(
        "FROM rental_staging", _PARTIAL_RUN_OBSERVATIONS_SQL, calendar="FROM visits"
    ),
    _VERSION_SUMMARY_COLUMNS,
)

_FINITE_COLUMNS = ", ".join(
    f"if(isfinite({field.column}), {field.column}, NULL) AS {field.column}"
    for field in LISTING_FIELDS
    if field.column_type == DOUBLE
)
VERSIONS_IN_DATABASE_SQL = _version_overview_sql(
    _merge_history_sql(
        EARLIEST_RUN_SQL,
        visits=f"SELECT * REPLACE ({_FINITE_COLUMNS}) FROM sightings",
        stored=f"SELECT * REPLACE ({_FINITE_COLUMNS}) FROM rental_listings",
    ),
    "history.* EXCLUDE (opened_by, closed_by)",
)

_EVOLVED_HISTORY_CTE = _merge_history_sql(
    "FROM rental_staging",
    visits="""SELECT sightings.*, if(run_no > 1, agency_agents_0_fullname, NULL) AS lead_agent
              FROM sightings JOIN snapshots ON sightings.run = snapshots.run AND id_listing_tm = listingid""",
    stored="SELECT *, NULL::VARCHAR AS lead_agent FROM rental_listings",
    added=("lead_agent",),
)
VERSIONS_AFTER_SCHEMA_EVOLUTION_SQL = f"""
WITH {_EVOLVED_HISTORY_CTE}, {_CHILD_TABLES_CTE},
widened_runs AS (FROM snapshots WHERE run > (SELECT min(run) FROM runs)),
colours AS (SELECT DISTINCT ON (agency_id) agency_id, agency_branding_backgroundcolor AS brand_background_color
            FROM widened_runs ORDER BY run DESC, row_id),
final_photos AS (
    SELECT id_rental_listing AS listing, photo_url FROM rental_photo
    UNION ALL (SELECT id_rental_listing, photo_url FROM new_photos
               UNION SELECT listingid, photourls_19 FROM widened_runs WHERE photourls_19 IS NOT NULL
               EXCEPT SELECT id_rental_listing, photo_url FROM rental_photo))
SELECT {_VERSION_SUMMARY_COLUMNS}, lead_agent, brand_background_color,
       (SELECT count(*) FROM final_photos WHERE listing = id_listing_tm) AS photos
FROM history LEFT JOIN colours ON agency_id = id_agency_tm
"""

MAPPED_STAGING_SQL = f"""
SELECT DISTINCT row_id, {MAPPED_COLUMNS}, 1::SMALLINT AS is_current,
       date_trunc('hour', job_run_datetime) AS valid_from, {END_OF_TIME} AS valid_to,
       valid_from AS row_insert_date
FROM rental_staging
"""

CURRENT_LISTING_LOOKUP_SQL = f"""
SELECT coalesce(listingid, held.id_listing_tm) AS id_listing_tm,
       coalesce(agency_id, held.id_agency_tm) AS id_agency_tm,
       coalesce(suburbid, held.id_suburb_tm) AS id_suburb_tm,
       row_id, seen.title, id_rental_listing, held.title AS title_lookup,
       CASE WHEN row_id IS NULL THEN 'right_only' WHEN id_rental_listing IS NULL THEN 'left_only'
            ELSE 'both' END AS match_state
FROM ({EARLIEST_RUN_SQL}) AS seen
FULL JOIN (FROM rental_listings WHERE is_current = 1) AS held
  ON listingid = held.id_listing_tm AND suburbid = held.id_suburb_tm
 AND agency_id IS NOT DISTINCT FROM held.id_agency_tm
"""

_MISSING_LISTINGS_SQL = (
    f"FROM rental_listings ANTI JOIN ({EARLIEST_RUN_SQL}) ON id_listing_tm = listingid"
)

MISSING_VERSIONS_SQL = (
    f"SELECT id_rental_listing, id_listing_tm, is_current {_MISSING_LISTINGS_SQL}"
)

EXPIRY_OUTCOMES_SQL = f"""
WITH missing AS ({_MISSING_LISTINGS_SQL}),
outcomes AS (
    SELECT *, 'keep' AS expiry_policy, is_current AS flag, valid_to AS ends FROM missing
    UNION ALL SELECT *, 'flag', 0, {END_OF_TIME} FROM missing
    UNION ALL SELECT *, 'close', if(is_current = 1, 0, is_current),
        if(is_current = 1, (SELECT date_trunc('hour', min(job_run_datetime)) FROM rental_staging), valid_to)
    FROM missing)
SELECT expiry_policy, id_rental_listing, id_listing_tm, flag::SMALLINT AS is_current, ends AS valid_to,
       (flag IS DISTINCT FROM outcomes.is_current) OR ends != outcomes.valid_to AS was_changed
FROM outcomes
"""

CONSECUTIVE_KEYS_SQL = """
SELECT *, (SELECT coalesce(max(id_rental_listing), 0) FROM rental_listings)
          + row_number() OVER (ORDER BY row_id) AS id_rental_listing
FROM (SELECT DISTINCT row_id, listingid FROM rental_staging WHERE listingid IS NOT NULL)
"""

APPENDED_LEAD_AGENTS_SQL = """
SELECT NULL::BIGINT AS id_agent_rental, batch.*
FROM (SELECT listingid AS id_rental_listing, agency_agents_0_fullname AS fullname,
             agency_agents_0_mobilephonenumber AS mobile, agency_agents_0_officephonenumber AS office_phone,
             date_trunc('hour', job_run_datetime) AS row_insert_date
      FROM rental_staging WHERE job_run_datetime = (SELECT max(job_run_datetime) FROM rental_staging)) AS batch
ANTI JOIN rental_agent AS held
  ON batch.id_rental_listing IS NOT DISTINCT FROM held.id_rental_listing
 AND batch.fullname = held.fullname AND batch.mobile IS NOT DISTINCT FROM held.mobile
WHERE batch.fullname IS NOT NULL
"""
