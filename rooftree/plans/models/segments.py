"""Cluster suburbs into market segments by rent level, home size and turnover."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.medians import summarise
from rooftree.plans.history.views import get_first_versions
from rooftree.runtime import materialise


def build_suburb_profiles(history: DataFrame) -> DataFrame:
    """Compute the count, median rent and mean number of bedrooms of each suburb's new listings."""
    new_listings = get_first_versions(history).where(
        "rent_per_week > 0 and bedrooms is not null"
    )
    bedroom_stats = new_listings.groupBy("id_suburb_tm").agg(
        F.avg("bedrooms").alias("mean_bedrooms")
    )
    rent_stats = summarise(new_listings, ["id_suburb_tm"], "rent_per_week")
    return rent_stats.selectExpr(
        "id_suburb_tm", "row_count as listings", "median as median_rent"
    ).join(bedroom_stats, "id_suburb_tm")


def segment_suburbs(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each suburb a `segment` by running k-means on the standardised profiles."""
    raw_features = array_to_vector(
        F.array(F.log("median_rent"), "mean_bedrooms", F.log("listings"))
    )
    suburbs = materialise(
        profiles.sortWithinPartitions("id_suburb_tm").withColumn("traits", raw_features)
    )
    if suburbs.isEmpty():
        return suburbs.drop("traits").withColumn("segment", F.lit(0))
    scaled_df = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(suburbs)
        .transform(suburbs)
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment"
    ).fit(scaled_df)
    return model.transform(scaled_df).drop("traits", "features")
