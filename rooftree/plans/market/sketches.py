"""Approximate statistics over the full snapshot archive, computed in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.numbers import positive_or_null
from rooftree.operators.columns import columns_matching
from rooftree.operators.joins import missing_records
from rooftree.operators.reshape import melt
from rooftree.runtime import materialise
from rooftree.schemas import RUN_COLUMN
from rooftree.sources.store import TableStore

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Each sketch retains 2 ** 14 hashes, giving a standard error of 0.8%.
SKETCH_BITS = 14
RUN_SUMMARIES = "run_summaries"
_SKETCH_COLUMNS = ("listings", "agencies", "photos")


def estimate_rent_quantiles(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the rent `QUANTILES` by bedroom count, with a relative rank error of at most 1 / `accuracy`."""
    rent = F.col("rentperweek")
    estimates = (
        staging.where(positive_or_null(rent).isNotNull())
        .groupBy("bedrooms")
        .agg(
            F.count("*").alias("observations"),
            F.percentile_approx(rent, list(QUANTILES.values()), accuracy).alias(
                "rents"
            ),
        )
    )
    return estimates.select(
        "bedrooms",
        "observations",
        *(F.col("rents")[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def summarise_runs(staging: DataFrame) -> DataFrame:
    """Compute each run's row count and theta sketches of its listings, agencies and photos.

    A theta sketch retains the smallest hashes of a set, so it is unaffected by row order and duplicates.
    """

    def build_sketch(column: str, alias: str) -> Column:
        return F.theta_sketch_agg(
            F.nvl2(column, F.xxhash64(column), F.lit(None)), SKETCH_BITS
        ).alias(alias)

    photos = F.array_compact(F.array(*_get_photo_columns(staging)))
    exploded = staging.select(
        RUN_COLUMN,
        "listingid",
        "agency_id",
        F.posexplode_outer(photos).alias("photo_no", "photo_url"),
    )
    return exploded.groupBy(RUN_COLUMN).agg(
        F.expr("count_if(coalesce(photo_no, 0) = 0) as staging_rows"),
        build_sketch("listingid", "listings"),
        build_sketch("agency_id", "agencies"),
        build_sketch("photo_url", "photos"),
    )


def estimate_distinct_counts(staging: DataFrame, store: TableStore) -> DataFrame:
    """Upsert the staged runs' summaries, then estimate distinct counts per run and overall from all stored ones.

    The overall row has a null run and also covers runs that are no longer in staging.
    """
    draft = store.draft()
    new_summaries = summarise_runs(staging)
    retained_summaries = missing_records(
        draft.read(RUN_SUMMARIES, new_summaries.schema), staging, [RUN_COLUMN]
    )
    draft.replace(RUN_SUMMARIES, retained_summaries.unionByName(new_summaries))
    summaries = draft.publish().read(RUN_SUMMARIES)

    overall = summaries.agg(
        F.sum("staging_rows").alias("staging_rows"),
        *(F.theta_union_agg(name, SKETCH_BITS).alias(name) for name in _SKETCH_COLUMNS),
    )
    sketches = summaries.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumns(
        {name: F.theta_sketch_estimate(name) for name in _SKETCH_COLUMNS}
    ).fillna(0)


def find_frequent_photos(staging: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the URLs that account for at least `min_share` of all photo occurrences, with exact counts.

    The first pass finds at most 2 / `min_share` candidates, with no false negatives. The second pass counts
    only the candidates, so the long tail of infrequent URLs is never shuffled.
    """
    photo_urls = melt(staging, [], _get_photo_columns(staging), "photo_url")
    frequent_items = photo_urls.freqItems(["photo_url"], support=min_share / 2)
    candidates = F.broadcast(
        frequent_items.select(F.explode("photo_url_freqItems").alias("candidate"))
    )
    counts = materialise(
        photo_urls.join(candidates, F.expr("photo_url = candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 0
    return (
        counts.dropna()
        .where(F.try_divide("count", F.lit(total)) >= min_share)
        .selectExpr(
            "candidate as photo_url",
            "count as estimated_uses",
            f"{total}L as total_uses",
        )
    )


def _get_photo_columns(staging: DataFrame) -> list[str]:
    return columns_matching(staging.columns, r"photourls_\d+")
