"""Build one nested document per active listing for the website to serve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import join_lookup, matched_records
from rooftree.operators.versions import is_current
from rooftree.plans.history.views import LISTING_KEY, live_listings
from rooftree.plans.warehouse.agencies import build_agency_lookup
from rooftree.sources.store import TableStore

DOCUMENTS_TABLE = "listing_documents"
SOURCE_TABLES = ("rental_listings", "agency", "geo_dim", "rental_agent", "rental_photo")


def listing_documents(
    history_df: DataFrame,
    agencies: DataFrame,
    geo_dim_df: DataFrame,
    agents_df: DataFrame,
    photos_df: DataFrame,
) -> DataFrame:
    """Return each active listing with its agency and suburb, plus its agents and distinct photos in insertion order."""
    suburb_groups = geo_dim_df.where("geo_level = 'suburb'").groupBy(
        F.col("id_tm").alias("id_suburb_tm")
    )
    enriched_df = join_lookup(
        live_listings(history_df),
        build_agency_lookup(agencies, "agency_name"),
        ["id_agency_tm"],
    )
    enriched_df = join_lookup(
        enriched_df,
        suburb_groups.agg(F.max_by("place_name", "id_place").alias("suburb_name")),
        ["id_suburb_tm"],
    )

    agent_lists_df = (
        _filter_to_active_listings(agents_df, history_df)
        .groupBy(LISTING_KEY)
        .agg(_collect_sorted("fullname", "id_agent_rental", "agents"))
    )
    photo_lists_df = (
        _filter_to_active_listings(photos_df, history_df)
        .groupBy(LISTING_KEY, "photo_url")
        .agg(F.min("id_rental_photo").alias("first_key"))
        .groupBy(LISTING_KEY)
        .agg(_collect_sorted("photo_url", "first_key", "photos"))
    )
    return (
        enriched_df.join(agent_lists_df, LISTING_KEY, "left")
        .join(photo_lists_df, LISTING_KEY, "left")
        .select(
            LISTING_KEY,
            "title",
            "rent_per_week",
            "agency_name",
            "suburb_name",
            *(F.coalesce(name, F.array()).alias(name) for name in ("agents", "photos")),
        )
    )


def publish_documents(store: TableStore) -> DataFrame:
    """Overwrite the store's `listing_documents` table as JSON Lines and read it back."""
    draft = store.draft()
    draft.replace(
        DOCUMENTS_TABLE,
        listing_documents(*map(draft.read, SOURCE_TABLES)),
        file_format="json",
    )
    return draft.publish().read(DOCUMENTS_TABLE)


def _filter_to_active_listings(
    children_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Keep only child rows of active listings. Most belong to ended listings and don't need to be aggregated."""
    return matched_records(
        children_df.withColumnRenamed("id_rental_listing", LISTING_KEY),
        history_df.where(is_current()),
        [LISTING_KEY],
    )


def _collect_sorted(value_col: str, order_col: str, output_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[
        value_col
    ].alias(output_col)
