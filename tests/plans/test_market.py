import math
from bisect import bisect_left, bisect_right

import pytest

from rooftree.plans.market import duckdb_sql as sql
from rooftree.plans.market import queries
from rooftree.plans.market.sketches import (
    QUANTILES,
    estimate_distinct_counts,
    find_frequent_photos,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_queries,
    collect_sorted_rows,
    run_duckdb_sql,
)


@parametrize_queries(
    {
        queries.group_mean_threshold: sql.TYPICAL_HOMES_SQL,
        queries.time_on_market: sql.SURVIVAL_SQL,
        queries.neighbour_rent_gap: sql.NEIGHBOUR_GAP_SQL,
        queries.nearby_comparables: sql.COMPARABLES_SQL,
        queries.suburb_hops_to_supply: sql.HOPS_TO_SUPPLY_SQL,
        queries.suburb_catchments: sql.CATCHMENTS_SQL,
        queries.suburb_rent_smoothing: sql.SMOOTHED_RENTS_SQL,
        queries.relisted_property_groups: sql.PROPERTY_CLUSTERS_SQL,
        queries.gross_yield_by_suburb: sql.GROSS_YIELDS_SQL,
        queries.open_homes_by_day: sql.OPEN_HOME_DAYS_SQL,
        queries.approx_frequent_photos: sql.FREQUENT_PHOTOS_SQL,
    }
)
def test_query_matches_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


def test_approx_quantiles_are_observed_rents_within_one_percent_rank_error(
    spark, any_dir
):
    rents_by_bedrooms = dict(
        collect_sorted_rows(run_duckdb_sql(sql.SORTED_RENTS_SQL, any_dir))
    )
    estimates = collect_sorted_rows(queries.approx_rent_quantiles(spark, any_dir))
    assert len(estimates) == len(rents_by_bedrooms)
    for bedrooms, observation_count, *quantiles in estimates:
        rents = rents_by_bedrooms[bedrooms]
        assert observation_count == len(rents) and quantiles == sorted(quantiles)
        for probability, rent in zip(QUANTILES.values(), quantiles):
            assert rent in rents
            assert bisect_left(rents, rent) <= (probability + 0.01) * observation_count
            assert bisect_right(rents, rent) >= math.floor(
                (probability - 0.01) * observation_count
            )


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, any_dir):
    assert_matches_sql(
        queries.approx_distinct_counts(spark, any_dir),
        sql.EXACT_DISTINCT_COUNTS_SQL,
        any_dir,
    )


def _make_staging_run(spark, hour, first_id, row_count):
    return spark.range(first_id, first_id + row_count).selectExpr(
        f"timestamp_seconds({3600 * hour}) as job_run_datetime",
        "id as listingid",
        "bigint(null) as agency_id",
        "string(id) as photourls_0",
    )


def test_high_cardinality_estimates_use_stored_sketches_and_ignore_duplicates(
    spark, store
):
    def collect_estimates(staging):
        return collect_sorted_rows(
            estimate_distinct_counts(staging, store).select(
                "listings", "photos", "agencies"
            )
        )

    collect_estimates(_make_staging_run(spark, 0, 0, 100_000))
    second_run = _make_staging_run(spark, 1, 50_000, 100_000)
    actual = collect_estimates(second_run)
    assert sorted(actual) == [
        pytest.approx((count, count, 0), rel=0.05)
        for count in (100_000, 100_000, 150_000)
    ]
    assert collect_estimates(second_run.union(second_run).repartition(7)) == actual


def test_find_frequent_photos_includes_photo_at_frequency_threshold(spark):
    url_expr = "case when id % 500 = 0 then 'stock' when id % 1100 = 1 then 'common' else string(id) end"
    staging = spark.range(100_000, numPartitions=5).selectExpr(
        f"{url_expr} as photourls_0"
    )
    assert_rows_equal(find_frequent_photos(staging), [("stock", 200, 100_000)])
