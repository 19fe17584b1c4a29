import os
from datetime import date, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from rooftree.plans.history.duckdb_sql import FIRST_VERSIONS_SQL
from rooftree.plans.models import duckdb_sql as sql
from rooftree.plans.models import queries
from rooftree.plans.models.quick_let import train_and_score_quick_lets
from rooftree.plans.models.rent import RentModel, train_and_score_rents
from rooftree.plans.models.rent_index import fit_index
from rooftree.sources.data_folder import read_table
from tests.builders import at, frame, table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_duckdb_sql,
)


@pytest.fixture(scope="module")
def large_dir():
    """Return the large dataset's path; measuring accuracy requires over 1,000 holdout listings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_rent_model_beats_median_baseline_on_holdout(spark, large_dir):
    result = queries.rent_model(spark, large_dir)
    assert_matches_sql(result.drop("predicted_rent"), sql.RENT_EXAMPLES_SQL, large_dir)
    scored = result.toPandas()
    assert (
        np.isfinite(scored.predicted_rent).all() and (scored.predicted_rent > 0).all()
    )
    priced = scored[scored.rent_per_week > 0]
    holdout = priced[priced.is_held_out]
    baseline_error = (
        (holdout.rent_per_week - priced[~priced.is_held_out].rent_per_week.median())
        .abs()
        .median()
    )
    assert len(holdout) >= 1000
    assert (
        holdout.rent_per_week - holdout.predicted_rent
    ).abs().median() <= 0.6 * baseline_error


def test_quick_let_model_meets_auc_threshold_on_holdout(spark, large_dir):
    result = queries.quick_let_model(spark, large_dir)
    assert_matches_sql(
        result.drop("probability"), sql.QUICK_LET_OUTCOMES_SQL, large_dir
    )
    scored = result.toPandas()
    assert scored.probability.between(0, 1).all()
    holdout = scored[scored.is_held_out]
    num_positive = holdout.left_quickly.sum()
    num_negative = (~holdout.left_quickly).sum()
    auc = (
        holdout.probability.rank()[holdout.left_quickly].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert len(holdout) >= 1000
    assert auc >= 0.62


@pytest.mark.parametrize(
    ("train", "outcome", "falsified", "score"),
    [
        (train_and_score_rents, "rent_per_week", "7", "predicted_rent"),
        (train_and_score_quick_lets, "valid_to", "valid_from", "probability"),
    ],
    ids=["rent", "quick let"],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, small_dir, store, train, outcome, falsified, score
):
    history = read_table(spark, small_dir, "rental_listings")
    scored = train(history, store)
    holdout_ids = [
        listing_id
        for (listing_id,) in collect_sorted_rows(
            scored.where("is_held_out").select("id_listing_tm")
        )
    ]
    altered = history.withColumn(
        outcome,
        F.when(F.col("id_listing_tm").isin(holdout_ids), F.expr(falsified)).otherwise(
            F.col(outcome)
        ),
    )
    assert holdout_ids
    assert_rows_equal(
        train(altered, store).select("id_listing_tm", score),
        collect_sorted_rows(scored.select("id_listing_tm", score)),
    )


@pytest.mark.parametrize(
    "query", [queries.rent_model, queries.quick_let_model, queries.suburb_segments]
)
def test_scores_are_finite_on_dirty_data(spark, damaged_dir, query):
    assert np.isfinite(query(spark, damaged_dir).toPandas().iloc[:, -1]).all()


def test_rent_model_learns_rare_property_types_and_is_robust_to_annual_rent_outliers(
    spark,
):
    samples = [(f"type {i}", 400) for i in range(25) for _ in range(40)]
    samples += [(" Castle", 800)] * 30 + [("type 0", 400 * 52)] * 4
    rows = [
        {
            "property_type": property_type,
            "rent_per_week": rent,
            "bedrooms": 2,
            "valid_from": at(0),
        }
        for property_type, rent in samples
    ]
    listings = table(spark, "rental_listings", rows)
    predictions = dict(
        RentModel.fit(listings)
        .predict(listings)
        .select("kind", "predicted_rent")
        .collect()
    )
    assert (predictions["castle"], predictions["type 0"]) == pytest.approx(
        (800, 400), rel=0.03
    )


def test_suburb_segments_form_five_compact_clusters(spark, large_dir):
    result = queries.suburb_segments(spark, large_dir)
    assert_matches_sql(result.drop("segment"), sql.SUBURB_PROFILES_SQL, large_dir)
    suburbs = result.toPandas()
    features = np.column_stack(
        [np.log(suburbs.median_rent), suburbs.mean_bedrooms, np.log(suburbs.listings)]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(suburbs.segment) == set(range(5))
    centroids = np.array(
        [scaled[suburbs.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(scaled)), suburbs.segment].sum()
        <= 0.5 * (scaled**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == suburbs.segment).mean() >= 0.95


def test_repeat_rent_index_matches_least_squares_on_all_pairs(spark, data_dir):
    offers = run_duckdb_sql(
        f"""SELECT property_id, date_trunc('week', valid_from)::DATE AS week, rent_per_week AS rent
            FROM ({FIRST_VERSIONS_SQL}) WHERE rent > 0 AND property_id != ''
            ORDER BY property_id, valid_from, id_listing_tm""",
        data_dir,
    ).to_pylist()
    pairs = [
        (old["week"], new["week"], new["rent"] / old["rent"])
        for _, property_offers in groupby(offers, lambda offer: offer["property_id"])
        for old, new in pairwise(property_offers)
        if old["week"] != new["week"] and 0.5 <= new["rent"] / old["rent"] <= 2
    ]
    weeks = sorted({week for pair in pairs for week in pair[:2]})
    design_matrix = np.array(
        [
            [(week == later) - (week == earlier) for week in weeks]
            for earlier, later, _ in pairs
        ]
    )
    log_levels = [
        0,
        *np.linalg.lstsq(design_matrix[:, 1:], np.log([ratio for *_, ratio in pairs]))[
            0
        ],
    ]
    expected = zip(
        weeks,
        np.abs(design_matrix).sum(axis=0).tolist(),
        (100 * np.exp(log_levels)).tolist(),
    )
    assert_rows_equal(queries.repeat_rent_index(spark, data_dir), expected)


def test_index_is_null_for_weeks_disconnected_from_base_week(spark):
    weeks = [date(2024, 7, 1) + timedelta(weeks=offset) for offset in range(5)]
    pairs = [
        (weeks[0], weeks[4], np.log(1.5)),
        (weeks[1], weeks[4], np.log(1.25)),
        (weeks[2], weeks[3], 0.1),
    ]
    index = fit_index(frame(spark, "earlier date, later date, growth double", pairs))
    assert_rows_equal(
        index, zip(weeks, [1, 1, 1, 1, 2], [100.0, 120.0, None, None, 150.0])
    )
