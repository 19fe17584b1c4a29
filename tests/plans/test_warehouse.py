from decimal import Decimal

import pytest
from rooftree.operators.evolve import add_column, rename_column
from rooftree.plans.warehouse import duckdb_sql as sql
from rooftree.plans.warehouse import loads, queries
from rooftree.plans.warehouse.migrations import Migration, migrate, get_schema_version
from rooftree.schemas import INT
from rooftree.sources.data_folder import read_table
from tests.builders import frame, staged, table
from tests.compare import assert_matches_sql, parametrize_queries


@parametrize_queries(
    {
        queries.control_project: sql.MAPPED_STAGING_SQL,
        queries.table_lookup: sql.CURRENT_LISTING_LOOKUP_SQL,
        queries.missing_records: sql.MISSING_VERSIONS_SQL,
        queries.expire_missing: sql.EXPIRY_OUTCOMES_SQL,
        queries.assign_surrogate_keys: sql.CONSECUTIVE_KEYS_SQL,
    }
)
def test_query_matches_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


def test_migrate_is_idempotent(spark, store):
    draft = store.draft()
    draft.replace("homes", spark.range(1))
    draft.publish()
    migrations = [
        Migration(3, [rename_column("rooms", "bedrooms")]),
        Migration(2, [add_column("rooms", INT, 1)]),
    ]
    migrate(store, "homes", migrations[1:])
    for _ in range(2):
        assert migrate(store, "homes", migrations).columns == ["id", "bedrooms"]
    assert get_schema_version(store.current(), "homes") == 3
    assert store.current().table_names == ["homes", "homes_v2", "homes_v3"]


def test_migrates_v1_listing_table_to_latest_schema(spark, store):
    schema = """
        id_listing_tm bigint, id_agency_tm bigint, rent_per_week decimal(11, 2), start_price decimal(11, 2),
        latitude string, longitude string, has_gallery smallint, data_source string
    """
    draft = store.draft()
    row = 7, None, Decimal("450.50"), Decimal("-0.50"), "-36.85", None, 1, "feed"
    draft.replace("old", frame(spark, schema, [row]))
    draft.publish()
    assert migrate(store, "old").first().asDict() == {
        "id_listing_tm": 7,
        "id_agency_tm": 0,
        "rent_per_week": 451,
        "start_price": -1,
        "latitude": -36.85,
        "longitude": None,
        "has_gallery": None,
        "is_classified": None,
    }
