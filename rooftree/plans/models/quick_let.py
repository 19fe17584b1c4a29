"""Predict the probability that a new listing leaves the market within three weeks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.numbers import positive_or_null
from rooftree.functions.times import DAY
from rooftree.operators.joins import join_lookup
from rooftree.plans.history.views import (
    LISTING_KEY,
    RENT_COLUMN,
    get_first_versions,
    max_valid_from,
)
from rooftree.plans.models.linear import LinearScore, clamp, indicator
from rooftree.plans.models.rent import INPUT_COLUMNS, RentModel, build_home_features
from rooftree.runtime import materialise
from rooftree.sources.store import Draft, Release, TableStore

QUICK_LET_DAYS = 21
HOLD_OUT_DAYS = 35
# Shrinkage prior for property type effects, equivalent to about four times this many extra listings at even odds.
PROPERTY_TYPE_PRIOR = 5.0


def _build_features() -> dict[str, Column]:
    overpricing = F.log(positive_or_null(F.col(RENT_COLUMN)) / F.col("predicted_rent"))
    return {
        **build_home_features(),
        "pets welcome": indicator(F.col("pets_okay") == 1),
        "pets unstated": indicator(F.isnull("pets_okay")),
        "overpricing": clamp(overpricing, -0.5, 0.5),
    }


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class QuickLetModel:
    """A logistic regression on home features, pet policy and the ratio of asking rent to predicted rent.

    Each property type adds its own offset to the log-odds; the offsets are stored in a lookup table.
    """

    rents: RentModel
    log_odds: LinearScore
    kind_effects: DataFrame

    @classmethod
    def fit(cls, listings: DataFrame) -> QuickLetModel:
        """Fit the model on listings labelled with `left_quickly`."""
        rent_model = RentModel.fit(listings)
        training_df = materialise(rent_model.predict(listings))
        label = F.col("left_quickly")
        estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
        log_odds = LinearScore.fit(estimator, training_df, _build_features(), label)
        scored_df = training_df.select(
            "kind",
            indicator(label).alias("left"),
            _sigmoid(log_odds.of(_build_features())).alias("p"),
        )
        newton_step = F.expr(
            f"sum(left - p) / (sum(p * (1 - p)) + {PROPERTY_TYPE_PRIOR}) as kind_effect"
        )
        return cls(rent_model, log_odds, scored_df.groupBy("kind").agg(newton_step))

    @classmethod
    def load(cls, release: Release, name: str) -> QuickLetModel:
        """Load the model saved under `name` from a release."""
        rent_model = RentModel.load(release, f"{name}_rents")
        return cls(
            rent_model, LinearScore(*release.notes[name]), release.read(f"{name}_kinds")
        )

    def save(self, draft: Draft, name: str) -> None:
        """Save the model to a draft release under `name`."""
        self.rents.save(draft, f"{name}_rents")
        draft.replace(f"{name}_kinds", self.kind_effects)
        draft.notes[name] = self.log_odds

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add the predicted `probability` of a quick let."""
        probability = _sigmoid(
            self.log_odds.of(_build_features()) + F.zeroifnull("kind_effect")
        )
        enriched_df = join_lookup(
            self.rents.predict(listings), self.kind_effects, ["kind"]
        )
        return enriched_df.withColumn("probability", probability).drop("kind_effect")


def train_and_score_quick_lets(history: DataFrame, store: TableStore) -> DataFrame:
    """Train, save and reload the model, then score the listings old enough to have a known outcome.

    Features come from a listing's first version only. Listings younger than `HOLD_OUT_DAYS` are held out.
    """
    listed_at = F.unix_micros("valid_from")
    age = F.unix_micros(max_valid_from(history)) - listed_at
    end_times = history.groupBy(LISTING_KEY).agg(
        F.unix_micros(F.max("valid_to")).alias("ended")
    )
    mature_listings = (
        get_first_versions(history)
        .where(age >= QUICK_LET_DAYS * DAY)
        .join(end_times, LISTING_KEY)
    )
    listings = materialise(
        mature_listings.select(
            *INPUT_COLUMNS,
            "pets_okay",
            (age < HOLD_OUT_DAYS * DAY).alias("is_held_out"),
            (F.col("ended") - listed_at <= QUICK_LET_DAYS * DAY).alias("left_quickly"),
        )
    )
    draft = store.draft()
    QuickLetModel.fit(listings.where("not is_held_out")).save(draft, "quick_let_model")
    saved_model = QuickLetModel.load(
        store.release(draft.publish().number), "quick_let_model"
    )
    return saved_model.predict(listings).select(
        LISTING_KEY, "is_held_out", "left_quickly", "probability"
    )
