"""Feed query entry points that run against a data directory."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rooftree.operators.calendar import list_runs
from rooftree.operators.mapping import Control
from rooftree.operators.versions import is_current
from rooftree.plans.feeds.archive import (
    COLUMN_STATS_SCHEMA,
    archive_crawls,
    compute_column_stats,
)
from rooftree.plans.feeds.crawls import check_completeness
from rooftree.plans.feeds.cycle import (
    RESIDENTIAL_HISTORY,
    FeedHistoryConfig,
    read_feed_history,
    rental_history,
    run_feed_cycle,
)
from rooftree.plans.feeds.pages import listing_records
from rooftree.plans.feeds.profile import profile_fields, extract_leaf_values
from rooftree.plans.feeds.staging import ingest_feed, load_pages
from rooftree.runtime import collect_bounded, run_in_parallel, create_local_df
from rooftree.schemas import BIGINT, BOOLEAN, DOUBLE, RUN_COLUMN, STRING
from rooftree.sources.data_folder import read_table, read_tables, create_scratch_store

MAX_FEEDS = 100
# A backlog with more runs than this is archived with multiple runs per batch.
NUM_LANDING_BATCHES = 8


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's missing pages, so that a partial snapshot never expires active listings."""
    return check_completeness(
        read_table(spark, data_dir, "listing_pages"),
        create_scratch_store(spark, data_dir),
    )


def json_pages_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per listing on every parseable page of both feeds."""
    return listing_records(read_table(spark, data_dir, "listing_pages"))


def ingest_rental_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest complete rental crawl of each search and return a subset of its columns."""
    return _run_ingest_query(
        spark,
        data_dir,
        "rental",
        listingid=BIGINT,
        suburbid=BIGINT,
        title=STRING,
        rentperweek=DOUBLE,
        bathrooms=BIGINT,
        startdate=STRING,
        geographiclocation_latitude=DOUBLE,
        isbold=BOOLEAN,
        agency_id=BIGINT,
        agency_agents_1_fullname=STRING,
        photourls_0=STRING,
        photourls_21=STRING,
        tour_floors_1_0=BIGINT,
    )


def ingest_residential_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest complete for-sale crawl of each search and return a subset of its columns."""
    return _run_ingest_query(
        spark,
        data_dir,
        "residential",
        listingid=BIGINT,
        suburbid=BIGINT,
        title=STRING,
        pricedisplay=STRING,
        area=BIGINT,
        geographiclocation_latitude=DOUBLE,
        isbold=BOOLEAN,
        agency_id=BIGINT,
        agency_agents_0_fullname=STRING,
        openhomes_1_start=STRING,
        photourls_0=STRING,
    )


def union_drifting_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each feed's crawls incrementally and compute per-run column statistics from the archived data."""
    pages = read_table(spark, data_dir, "listing_pages")

    def archive_and_profile(feed: str) -> DataFrame:
        store = create_scratch_store(spark, data_dir)
        runs = list_runs(
            pages.where(F.col("feed") == feed).withColumnRenamed("run_ts", RUN_COLUMN)
        )
        for last_run in sorted(
            {
                runs[(len(runs) * batch - 1) // NUM_LANDING_BATCHES]
                for batch in range(1, NUM_LANDING_BATCHES + 1)
            }
        ):
            archive_crawls(pages.where(F.col("run_ts") <= last_run), store, feed)
        return compute_column_stats(store.current(), feed)

    feeds = collect_bounded(pages.select("feed").distinct(), MAX_FEEDS, "feeds")
    feed_stats = run_in_parallel(
        spark, *(partial(archive_and_profile, feed) for (feed,) in feeds)
    )
    return reduce(
        DataFrame.union, feed_stats, create_local_df(spark, [], COLUMN_STATS_SCHEMA)
    )


def hourly_rental_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rental history of each search from landed pages via staging."""
    config = rental_history(Control.read(read_table(spark, data_dir, "control_map")))
    return _run_cycle_query(spark, data_dir, config).select(
        "search_id",
        "id_listing_tm",
        "version_no",
        "id_suburb_tm",
        "id_agency_tm",
        "title",
        "rent_per_week",
        "bedrooms",
        "start_date",
        "end_date",
        "is_current",
        "valid_from",
        "valid_to",
    )


def residential_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the for-sale history of each search by running the same feed cycle with the residential mapping."""
    return _run_cycle_query(spark, data_dir, RESIDENTIAL_HISTORY).select(
        "search_id",
        "id_listing_tm",
        "version_no",
        F.lit(RESIDENTIAL_HISTORY.feed).alias("listing_type"),
        *(
            name
            for name in RESIDENTIAL_HISTORY.tracked.names
            if name != "id_listing_tm"
        ),
        is_current().alias("is_current"),
        "valid_from",
        "valid_to",
    )


def flatten_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten listing JSON into path/value rows."""
    return extract_leaf_values(read_table(spark, data_dir, "listing_pages"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of both feeds: its types, array lengths, and first and last run."""
    return profile_fields(read_table(spark, data_dir, "listing_pages"))


def _run_ingest_query(
    spark: SparkSession, data_dir: str, feed: str, **output_types: DataType
) -> DataFrame:
    pages = read_table(spark, data_dir, "listing_pages")
    staging = ingest_feed(
        pages, create_scratch_store(spark, data_dir), feed, leaf_types=output_types
    )
    return staging.select("search_id", RUN_COLUMN, "leaf_count", *output_types)


def _run_cycle_query(
    spark: SparkSession, data_dir: str, config: FeedHistoryConfig
) -> DataFrame:
    pages = read_table(spark, data_dir, "listing_pages")
    return read_feed_history(
        run_feed_cycle(pages, create_scratch_store(spark, data_dir), config), config
    )
