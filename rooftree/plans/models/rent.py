"""Predict a new listing's weekly rent from its home features, suburb and listing date."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.times import DAY
from rooftree.operators.joins import join_lookup
from rooftree.plans.history.views import (
    LISTING_KEY,
    RENT_COLUMN,
    get_first_versions,
    max_valid_from,
)
from rooftree.plans.models.linear import LinearScore, clamp, indicator
from rooftree.runtime import materialise
from rooftree.sources.store import Draft, Release, TableStore

INPUT_COLUMNS = (
    LISTING_KEY,
    "valid_from",
    "id_suburb_tm",
    "bedrooms",
    "bathrooms",
    "property_type",
    RENT_COLUMN,
)
HOLD_OUT_DAYS = 14

MAX_BEDROOMS = 6
# A rent this many times above or below the median for its bedroom count gets half weight; beyond that, weight decays fast.
HALF_WEIGHT_RATIO = 3.0
# Shrinkage prior for suburb and property type premiums, equivalent to this many extra listings with zero residual.
PREMIUM_PRIOR = 1.0


def with_normalised_property_type(listings: DataFrame) -> DataFrame:
    """Add `kind`, the trimmed and lowercased property type."""
    return listings.withColumn("kind", F.lower(F.trim("property_type")))


def build_home_features() -> dict[str, Column]:
    """Build numeric features from the bedroom and bathroom counts."""
    bedrooms = F.col("bedrooms")
    return {
        **{
            f"{count} bedrooms": indicator(bedrooms == count)
            for count in range(MAX_BEDROOMS)
        },
        "more bedrooms": indicator(bedrooms >= MAX_BEDROOMS),
        "bathrooms": clamp(F.col("bathrooms"), 0, MAX_BEDROOMS),
        "unknown bathrooms": indicator(F.isnull("bathrooms")),
    }


def _build_features() -> dict[str, Column]:
    return {**build_home_features(), "day": F.unix_micros("valid_from") / DAY}


def _fit_premiums(residuals: DataFrame, group_col: str, output_col: str) -> DataFrame:
    premium = F.sum(F.col("weight") * F.col("residual")) / (
        F.sum("weight") + PREMIUM_PRIOR
    )
    return materialise(residuals.groupBy(group_col).agg(premium.alias(output_col)))


@dataclass(frozen=True)
class RentModel:
    """A linear regression of log rent on home features and date, plus property type and suburb premiums.

    The premiums are stored as lookup tables because their cardinality grows with the data.
    """

    log_rent: LinearScore
    kind_premiums: DataFrame
    suburb_premiums: DataFrame

    @classmethod
    def fit(cls, listings: DataFrame) -> RentModel:
        """Fit the model on all listings with a positive rent, down-weighting outliers."""
        priced_df = with_normalised_property_type(
            listings.where(F.col(RENT_COLUMN) > 0)
        )
        median_rents = priced_df.groupBy("bedrooms").agg(
            F.percentile_approx(RENT_COLUMN, 0.5).alias("usual_rent")
        )
        deviation = F.log(F.col(RENT_COLUMN) / F.col("usual_rent")) / math.log(
            HALF_WEIGHT_RATIO
        )
        training_df = materialise(
            join_lookup(priced_df, median_rents, ["bedrooms"]).withColumn(
                "weight", 1 / (1 + deviation**4)
            )
        )

        estimator = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
        log_rent = LinearScore.fit(
            estimator, training_df, _build_features(), F.log(RENT_COLUMN)
        )
        residuals = training_df.withColumn(
            "residual", F.log(RENT_COLUMN) - log_rent.of(_build_features())
        )
        kind_premiums = _fit_premiums(residuals, "kind", "kind_premium")
        residuals = join_lookup(residuals, kind_premiums, ["kind"]).withColumn(
            "residual", F.expr("residual - kind_premium")
        )
        return cls(
            log_rent,
            kind_premiums,
            _fit_premiums(residuals, "id_suburb_tm", "suburb_premium"),
        )

    @classmethod
    def load(cls, release: Release, name: str) -> RentModel:
        """Load the model saved under `name` from a release."""
        return cls(
            LinearScore(*release.notes[name]),
            release.read(f"{name}_kinds"),
            release.read(f"{name}_suburbs"),
        )

    def save(self, draft: Draft, name: str) -> None:
        """Save the model to a draft release under `name`."""
        draft.replace_all(
            {
                f"{name}_kinds": self.kind_premiums,
                f"{name}_suburbs": self.suburb_premiums,
            }
        )
        draft.notes[name] = self.log_rent

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `kind` and `predicted_rent`. The prediction is finite and at least 1, even for null or unseen inputs."""
        enriched_df = join_lookup(
            with_normalised_property_type(listings), self.kind_premiums, ["kind"]
        )
        enriched_df = join_lookup(enriched_df, self.suburb_premiums, ["id_suburb_tm"])
        log_rent = (
            self.log_rent.of(_build_features())
            + F.zeroifnull("kind_premium")
            + F.zeroifnull("suburb_premium")
        )
        return enriched_df.withColumn(
            "predicted_rent", F.exp(clamp(log_rent, 0, 30))
        ).drop("kind_premium", "suburb_premium")


def train_and_score_rents(history: DataFrame, store: TableStore) -> DataFrame:
    """Train on all but the last `HOLD_OUT_DAYS`, save and reload the model, then score every listing."""
    age = F.unix_micros(max_valid_from(history)) - F.unix_micros("valid_from")
    listings = materialise(
        get_first_versions(history).select(
            *INPUT_COLUMNS, (age < HOLD_OUT_DAYS * DAY).alias("is_held_out")
        )
    )
    draft = store.draft()
    RentModel.fit(listings.where("not is_held_out")).save(draft, "rent_model")
    saved_model = RentModel.load(store.release(draft.publish().number), "rent_model")
    return saved_model.predict(listings).select(
        LISTING_KEY, "is_held_out", RENT_COLUMN, "predicted_rent"
    )
