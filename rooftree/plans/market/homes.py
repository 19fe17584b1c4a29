"""Property-level reports: relisted properties, open homes and gross yields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.json_values import (
    integer_field,
    get_array_field,
    number_field,
    text_field,
)
from rooftree.functions.numbers import extract_dollar_amount
from rooftree.functions.times import WEEKS_PER_YEAR, decode_wrapped_date, utc_date
from rooftree.operators.dedup import first_per_key, repartition_documents
from rooftree.operators.graph import symmetrize_edges, connected_components
from rooftree.operators.joins import join_lookup
from rooftree.operators.medians import summarise
from rooftree.plans.feeds.pages import explode_listings, is_success, parse_pages
from rooftree.plans.history.views import LISTING_KEY

MAX_LISTINGS_PER_PHOTO = 10


def cluster_listings_by_property(history: DataFrame, photos: DataFrame) -> DataFrame:
    """Cluster listings that share a property id or a photo, directly or transitively.

    A photo used by more than `MAX_LISTINGS_PER_PHOTO` listings is treated as a stock image and ignored.
    """
    listings = history.select(F.col(LISTING_KEY).alias("node")).distinct()
    property_keys = (
        history.where("property_id != ''")
        .selectExpr(f"{LISTING_KEY} as node", "property_id as clue")
        .distinct()
    )
    photo_keys = photos.selectExpr(
        "id_rental_listing as node", "photo_url as clue"
    ).distinct()
    photo_edges = _build_star_edges(
        join_lookup(photo_keys, listings, ["node"], "left_semi")
    )
    edges = _build_star_edges(property_keys).union(
        photo_edges.where(F.col("holders") <= MAX_LISTINGS_PER_PHOTO)
    )
    components = connected_components(
        listings, symmetrize_edges(edges.select("node", "first_holder"))
    )
    return components.selectExpr(
        f"node as {LISTING_KEY}",
        "component as group_id",
        "component_size as group_size",
    )


def _build_star_edges(match_keys: DataFrame) -> DataFrame:
    """Link each node to the smallest node with the same match key (`clue`), which avoids generating all pairs."""
    key_stats = match_keys.groupBy("clue").agg(
        F.min("node").alias("first_holder"), F.count("*").alias("holders")
    )
    return join_lookup(match_keys, key_stats.where("holders > 1"), ["clue"], "inner")


def _get_latest_listing_fields(pages: DataFrame, **fields: Column) -> DataFrame:
    """Extract the suburb and `fields` per feed and listing, from the latest parseable page containing the listing."""
    parsed = parse_pages(repartition_documents(pages.where(is_success())))
    id_columns = {
        LISTING_KEY: integer_field("listing", "ListingId"),
        "id_suburb_tm": integer_field("listing", "SuburbId"),
    }
    listings = explode_listings(parsed, ["feed", "run_ts", "page_id"]).withColumns(
        id_columns | fields
    )
    newest_first = [F.desc(name) for name in ("run_ts", "page_id", "list_pos")]
    return first_per_key(
        listings.dropna(subset=LISTING_KEY), ["feed", LISTING_KEY], newest_first
    )


def count_open_homes_by_day(pages: DataFrame) -> DataFrame:
    """Count the advertised viewings of homes for sale, and the distinct homes, per suburb and day."""
    start_times = F.transform(
        get_array_field("listing", "OpenHomes"),
        lambda item: decode_wrapped_date(text_field(item, "Start")),
    )
    homes = _get_latest_listing_fields(
        pages.where("feed = 'residential'"),
        starts=F.array_distinct(F.array_compact(start_times)),
    )
    viewings = homes.withColumn("start", F.explode("starts"))
    return viewings.groupBy(
        "id_suburb_tm", utc_date("start").alias("viewing_date")
    ).agg(
        F.count("*").alias("viewings"),
        F.count_distinct(LISTING_KEY).alias("homes"),
        F.min("start").alias("first_start"),
    )


def compute_gross_yields(pages: DataFrame) -> DataFrame:
    """Divide annualised median rent by median asking price, for each suburb with both rental and sale listings."""
    rent = number_field("listing", "RentPerWeek")
    price = extract_dollar_amount(text_field("listing", "PriceDisplay"))
    feed = F.col("feed")
    latest = _get_latest_listing_fields(
        pages, amount=F.when(feed == "rental", rent).when(feed == "residential", price)
    )
    medians = summarise(
        latest.where("id_suburb_tm is not null and amount > 0"),
        ["id_suburb_tm", "feed"],
        "amount",
    )
    pivoted = medians.groupBy("id_suburb_tm").pivot("feed", ["rental", "residential"])
    return (
        pivoted.agg(F.max("row_count").alias("count"), F.max("median").alias("median"))
        .dropna()
        .selectExpr(
            "id_suburb_tm",
            "rental_count as rentals",
            "residential_count as for_sale",
            "rental_median as median_rent",
            "residential_median as median_price",
            f"{WEEKS_PER_YEAR} * rental_median / residential_median as gross_yield",
        )
    )
