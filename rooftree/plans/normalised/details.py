"""Split wide listing versions into narrow tables that share the version key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rooftree.operators.joins import join_lookup
from rooftree.plans.geography.places import locate
from rooftree.plans.warehouse.agencies import build_agency_lookup

# Column groups, in order: property details, text, dates and prices; site category and display options; location.
MAIN_DETAIL_COLUMNS = (
    "title",
    "property_id",
    "property_type",
    "listing_group",
    "bedrooms",
    "bathrooms",
    "parking",
    "amenities",
    "whiteware",
    "photo_main",
    "max_tenants",
    "ideal_tenant",
    "pets_okay",
    "smokers_okay",
    "best_contact_time",
    "available_from",
    "start_date",
    "end_date",
    "rent_per_week",
    "start_price",
    "price_display",
)
SITE_DETAIL_COLUMNS = (
    "category",
    "category_path",
    "agency_reference",
    "listing_length",
    "note_date",
    "reserve_state",
    "has_embedded_video",
    "has_gallery",
    "is_bold",
    "is_boosted",
    "is_classified",
    "is_featured",
    "is_highlighted",
    "is_super_featured",
)
POSITION_COLUMNS = ("address", "latitude", "longitude", "easting", "northing")
BRAND_COLUMNS = ("logo1", "logo2", "office_location")


def split_versions(
    versions: DataFrame,
    key: str,
    agencies: DataFrame,
    locations: DataFrame,
    keep: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Split versions into `core`, `main_detail`, `site_detail` and `location` tables, each with one row per version.

    `core` retains every column not moved to another table, so the split is lossless. All four include the `keep` columns.
    """
    core = versions.drop(*MAIN_DETAIL_COLUMNS, *SITE_DETAIL_COLUMNS, *POSITION_COLUMNS)
    return {
        "core": join_lookup(
            core, build_agency_lookup(agencies, "id_agency"), ["id_agency_tm"]
        ),
        "main_detail": versions.select(key, *MAIN_DETAIL_COLUMNS, *keep),
        "site_detail": versions.select(key, *SITE_DETAIL_COLUMNS, *keep),
        "location": locate(versions, locations).select(
            key, "id_location", *POSITION_COLUMNS, *keep
        ),
    }


def build_agency_brands(
    agencies: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select each agency's keys and branding columns."""
    return agencies.select("id_agency", "id_agency_tm", *BRAND_COLUMNS, *extra_columns)
