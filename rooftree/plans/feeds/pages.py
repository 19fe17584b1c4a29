"""Parsing of paginated listing search responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.json_values import (
    integer_field,
    is_object,
    get_array_field,
    parse_document,
    text_field,
)
from rooftree.functions.times import decode_wrapped_date
from rooftree.operators.columns import compute_once
from rooftree.operators.dedup import (
    deduplicate_documents,
    deduplicate_by_id,
    repartition_documents,
)


def is_success() -> Column:
    """Return whether the response has status 200; never null."""
    return F.col("status_code").eqNullSafe(200)


def is_readable() -> Column:
    """Return whether a parsed page has status 200 and a listings array, even if its total count is missing."""
    return is_success() & F.col("listings").isNotNull()


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's body and add `listings`, `total_count` and the derived `expected_pages`.

    `problem` is null for a valid page and otherwise holds the reason it failed validation.
    """
    response = parse_document("body", pages.sparkSession)
    parsed = compute_once(
        pages, _reply=response, listings=get_array_field("_reply", "List")
    )
    total_count = F.col("total_count")
    page_size = F.col("page_size")
    page_count = F.expr("(greatest(total_count, 1) - 1) div page_size + 1")
    rejection_reason = (
        F.when(~is_success(), "bad_status")
        .when(F.col("_reply").isNull(), "malformed_body")
        .when(F.col("listings").isNull(), "no_list")
        .when(total_count.isNull(), "no_total_count")
        .when(page_size <= 0, "bad_page_size")
    )
    return (
        parsed.withColumn("total_count", integer_field("_reply", "TotalCount"))
        .withColumn("problem", rejection_reason)
        .withColumn("expected_pages", F.when(F.isnull("problem"), page_count))
        .drop("_reply")
    )


def explode_listings(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per JSON object in `listings`, with the variant `listing` and its 0-based `list_pos`."""
    exploded = parsed.select(
        *keep, F.posexplode("listings").alias("list_pos", "listing")
    )
    return exploded.where(is_object(F.col("listing")))


def read_listings(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Deduplicate and parse landed pages, returning one row per listing."""
    return explode_listings(parse_pages(deduplicate_documents(pages, "page_id")), keep)


def extract_summary_records(listings: Column) -> Column:
    """Extract the position and summary fields of each JSON object in a parsed page's listings array."""

    def build_record(listing: Column, position: Column) -> Column:
        fields = F.struct(
            position.alias("list_pos"),
            integer_field(listing, "ListingId").alias("listingid"),
            text_field(listing, "Title").alias("title"),
            text_field(listing, "PriceDisplay").alias("pricedisplay"),
            integer_field(listing, "Agency.Id").alias("agency_id"),
            decode_wrapped_date(text_field(listing, "StartDate")).alias("start_date"),
            F.coalesce(
                F.array_size(get_array_field(listing, "PhotoUrls")), F.lit(0)
            ).alias("photo_count"),
        )
        return F.when(is_object(listing), fields)

    return F.array_compact(F.transform(listings, build_record))


def listing_records(pages: DataFrame) -> DataFrame:
    """Return the summary records of every distinct readable page, whether or not its crawl is complete."""
    parsed = parse_pages(repartition_documents(pages.where(is_success())))
    records = parsed.select(
        "page_id",
        "feed",
        "run_ts",
        extract_summary_records(F.col("listings")).alias("records"),
    )
    return deduplicate_by_id(records, "page_id").select(
        "page_id", "feed", "run_ts", F.inline("records")
    )
