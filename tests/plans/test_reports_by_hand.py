"""Test reports against hand-calculated results for a synthetic history of eight listing versions."""

from datetime import date

import pytest

from rooftree.functions.times import END_OF_TIME
from rooftree.plans.history import queries as history
from rooftree.plans.market import queries as market
from tests.builders import at
from tests.compare import assert_rows_equal
from tests.damaged import write_table

COLUMNS = (
    "id_listing_tm",
    "id_suburb_tm",
    "id_agency_tm",
    "rent_per_week",
    "is_current",
    "valid_from",
    "valid_to",
)
LISTING_VERSIONS = [
    # A redundant version, a rent decrease, a day off the market and a rent increase.
    (1, 10, 1, 400, 0, at(0), at(24)),
    (1, 10, 1, 400, 0, at(24), at(30)),
    (1, 10, 1, 380, 0, at(30), at(48)),
    (1, 10, 1, 420, 1, at(72), END_OF_TIME),
    # Two current rows; the later one has an invalid (zero) rent.
    (2, 10, 2, 500, 1, at(0), END_OF_TIME),
    (2, 10, 2, 0, 1, at(48), END_OF_TIME),
    # A quick let in an unknown suburb, and a listing that starts the following week.
    (3, 99, None, 300, 0, at(24), at(50)),
    (4, 10, None, 600, 1, at(168), END_OF_TIME),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Return a data directory with the listing history and a suburb reassigned from the South region to North."""
    path = str(tmp_path_factory.mktemp("by-hand"))
    places = [
        (1, "region", 10, "North"),
        (2, "region", 2, "South"),
        (5, "suburb", 10, "Alder"),
    ]
    tables = {
        "rental_listings": [
            dict(zip(COLUMNS, version), id_rental_listing=key, bedrooms=2)
            for key, version in enumerate(LISTING_VERSIONS, 1)
        ],
        "geo_dim": [
            dict(zip(("id_place", "geo_level", "id_tm", "place_name"), place))
            for place in places
        ],
        "location_bridge": [
            {"id_location": key, "id_region": 3 - key, "id_suburb": 5} for key in (1, 2)
        ],
        "agency": [{"id_agency": 7, "id_agency_tm": 1, "agency_name": "Acme"}],
    }
    for name, rows in tables.items():
        write_table(path, name, rows)
    return path


def july_date(day):
    return date(2024, 7, day)


def test_listing_spells(spark, folder):
    assert_rows_equal(
        history.listing_spells(spark, folder),
        [
            (1, 1, at(0), at(48), 3, 400, 380, None),
            (1, 2, at(72), None, 1, 420, 420, 24),
            (2, 1, at(0), None, 2, 500, 0, None),
            (3, 1, at(24), at(50), 1, 300, 300, None),
            (4, 1, at(168), None, 1, 600, 600, None),
        ],
    )


def test_rent_changes(spark, folder):
    expected = [(1, 1, at(30), 400, 380, 30, 0.95), (1, 2, at(72), 380, 420, 42, 1.05)]
    assert_rows_equal(history.rent_changes(spark, folder), expected)


def test_history_audit_and_repair(spark, folder):
    assert_rows_equal(
        history.history_audit(spark, folder),
        [(5, "extra_current", 2), (5, "overlap", 2), (6, "overlap", 2)],
    )
    assert_rows_equal(
        history.repair_history(spark, folder).where("was_repaired"),
        [(5, 2, 0, at(0), at(48), True, False)],
    )


def test_compaction(spark, folder):
    merged = history.compact_history(spark, folder).where("merged_rows > 1")
    assert_rows_equal(merged, [(1, 1, None, 400, 0, at(0), at(30), 2)])


def test_time_on_market(spark, folder):
    assert_rows_equal(market.time_on_market(spark, folder), [(2, 1, 3, 1, 2 / 3)])
