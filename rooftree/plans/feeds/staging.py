"""Flattened feed staging tables, with one column per JSON leaf field."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rooftree.functions.times import SECOND, floor_time
from rooftree.operators.dedup import first_per_key
from rooftree.operators.flatten import (
    align_leaves,
    discover_columns,
    collect_leaves,
    normalize_number_text,
    pivot_leaves,
    widen_leaves,
)
from rooftree.operators.joins import join_lookup, missing_records, new_records
from rooftree.operators.keys import assign_consecutive_keys, max_key
from rooftree.plans.feeds.crawls import (
    CRAWL_KEY,
    PAGE_KEY,
    CrawlAudit,
    find_landed_crawls,
    filter_pages_by_crawls,
)
from rooftree.plans.warehouse.job import Warehouse
from rooftree.plans.warehouse.snapshots import (
    get_latest_run,
    filter_by_runs,
    run_manifests,
)
from rooftree.runtime import materialise, run_in_parallel, scratch_space
from rooftree.schemas import (
    BIGINT,
    INGESTION_METADATA_COLUMNS,
    RENTAL_LEAF_TYPES,
    RUN_COLUMN,
    get_column_types,
)
from rooftree.sources.files import HadoopFolder
from rooftree.sources.landing import infer_landing_schema, read_landing_files_or_empty
from rooftree.sources.leaf_table import LeafTable
from rooftree.sources.store import Draft, Release, TableStore

# Staging table columns that are not leaf fields.
METADATA_COLUMNS = (
    *INGESTION_METADATA_COLUMNS,
    *PAGE_KEY,
    "page_id",
    "list_pos",
    "leaf_count",
    "run_label",
    "write_id",
    "reason",
    "extracted_rows",
)

# Uniquely identifies a row within a run and sorts rows in extraction order.
_LISTING_POSITION_KEY = ["search_id", "page_no", "list_pos"]

# Leaf fields specific to the rental feed.
_TENANCY_LEAVES = {
    "rentperweek",
    "maxtenants",
    "petsokay",
    "smokersokay",
    "availablefrom",
    "idealtenant",
    "whiteware",
}

# Declared leaf fields keep their column and type regardless of what a crawl contains.
FEED_LEAF_TYPES: Mapping[str, Mapping[str, DataType]] = {
    "rental": RENTAL_LEAF_TYPES,
    "residential": {
        **{
            leaf: data_type
            for leaf, data_type in RENTAL_LEAF_TYPES.items()
            if leaf not in _TENANCY_LEAVES
        },
        "area": BIGINT,
    },
}

log = logging.getLogger(__name__)


def _leaf_comparison_key(leaf: Column) -> Column:
    needs_normalization = (leaf["kind"] == "number") & ~leaf["is_integer"]
    value = F.when(needs_normalization, normalize_number_text(leaf["value"])).otherwise(
        leaf["value"]
    )
    return F.array(leaf["name"], leaf["kind"], value)


def deduplicate_listings(audit: CrawlAudit, crawls: DataFrame) -> DataFrame:
    """Return the distinct listings of the given complete crawls, with their `leaves` and a non-null `leaf_count`.

    Pagination can repeat listings. Within a crawl, those with the same non-null leaves, in any order, are duplicates.
    """
    non_null_leaves = F.filter("leaves", lambda leaf: leaf["kind"] != "null")
    digest = F.sha2(F.to_json(F.transform(non_null_leaves, _leaf_comparison_key)), 256)
    listings = collect_leaves(
        audit.listings_of(crawls), "listing", METADATA_COLUMNS
    ).withColumn("_digest", digest)
    deduplicated = first_per_key(
        listings, ["search_id", "run_ts", "_digest"], ["page_no", "list_pos"]
    )
    return deduplicated.withColumn("leaf_count", F.size(non_null_leaves)).drop(
        "_digest"
    )


def _latest_listings(audit: CrawlAudit) -> DataFrame:
    latest_crawls = (
        audit.complete_crawls()
        .groupBy("feed", "search_id")
        .agg(F.max("run_ts").alias("run_ts"))
    )
    listings = deduplicate_listings(audit, latest_crawls).withColumn(
        RUN_COLUMN, floor_time("run_ts", SECOND)
    )
    return materialise(
        listings.select(
            "search_id", RUN_COLUMN, "page_no", "list_pos", "leaf_count", "leaves"
        )
    )


def set_aside(draft: Draft, feed: str, audit: CrawlAudit) -> None:
    """Record rejected pages and held crawls with their reasons. Rows for crawls outside the audit are preserved."""

    def replace_audited_rows(table: str, rows: DataFrame) -> None:
        retained = (
            missing_records(draft.read(table), audit.crawls, CRAWL_KEY)
            if table in draft
            else rows.limit(0)
        )
        draft.replace(table, rows.unionByName(retained, allowMissingColumns=True))

    run_in_parallel(
        draft.store.spark,
        partial(replace_audited_rows, f"{feed}_rejected_pages", audit.rejected_pages()),
        partial(replace_audited_rows, f"{feed}_held_crawls", audit.held_crawls()),
    )


def _filter_candidate_pages(pages: DataFrame, release: Release, feed: str) -> DataFrame:
    """Filter out crawls that cannot be a search's latest complete one, based on previously staged and held crawls."""
    if f"{feed}_latest" not in release:
        return pages
    crawls = materialise(find_landed_crawls(pages, release.read(f"{feed}_held_crawls")))
    staged_runs = (
        release.read(f"{feed}_latest").select("search_id", RUN_COLUMN).distinct()
    )
    watermarks = staged_runs.intersect(
        crawls.select("search_id", floor_time("run_ts", SECOND))
    )
    return filter_pages_by_crawls(
        pages,
        join_lookup(crawls, watermarks, ["search_id"]).where(
            f"{RUN_COLUMN} is null or run_ts >= {RUN_COLUMN}"
        ),
    )


def ingest_feed(
    pages: DataFrame,
    store: TableStore,
    feed: str,
    *,
    leaf_types: Mapping[str, DataType] | None = None,
    leaves: str = "(?s).*",
    dry_run: bool = False,
) -> DataFrame:
    """Overwrite the `LeafTable` `<feed>_latest` with each search's latest complete crawl and return it.

    The result includes at least the leaves matching the `leaves` regex. Those in `FEED_LEAF_TYPES` or `leaf_types` keep
    their declared type; others are widened to fit all their values. A dry run returns the rows without changing the store.
    """
    draft = store.draft()
    table = LeafTable(f"{feed}_latest", _LISTING_POSITION_KEY)
    declared_types = {**FEED_LEAF_TYPES.get(feed, {}), **(leaf_types or {})}
    with scratch_space(store.spark):
        audit = CrawlAudit.with_listings(
            _filter_candidate_pages(pages.where(F.col("feed") == feed), draft, feed)
        )
        if dry_run:
            listings = _latest_listings(audit)
            return widen_leaves(
                pivot_leaves(listings, discover_columns(listings, declared_types)),
                declared_types,
            )
        run_in_parallel(
            store.spark,
            lambda: table.replace(draft, _latest_listings(audit), declared_types),
            partial(set_aside, draft, feed, audit),
        )
    return widen_leaves(table.read(draft.publish(), leaves), declared_types)


def add_staging_run_columns(
    listings: DataFrame, run: datetime | None, last_row_id: int = 0
) -> DataFrame:
    """Add the run timestamp, `landed_at` and `row_id` to the output of `ingest_feed` to form a single staging run.

    A search whose newest crawl is held back contributes its last complete one, so its listings are not expired.
    """
    timestamped = listings.withColumns(
        {
            RUN_COLUMN: F.lit(run).cast("timestamp"),
            "landed_at": F.lit(datetime.now(UTC)),
        }
    )
    return assign_consecutive_keys(
        timestamped, "row_id", _LISTING_POSITION_KEY, last_row_id
    )


def load_pages(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage the rental feed, load it into the warehouse as one run, and return that run's ledger entries.

    The feed omits empty fields, so a mapped leaf missing from every listing is loaded as null, with a warning.
    """
    mapped_leaves = {
        leaf for table in warehouse.tables for leaf in warehouse.control[table].leaves
    }
    listings = ingest_feed(
        pages, warehouse.store, "rental", leaves="|".join(map(re.escape, mapped_leaves))
    )
    if missing_leaves := sorted(mapped_leaves - set(listings.columns)):
        log.warning("No listing has the leaf %s", ", ".join(missing_leaves))
        listings = listings.withColumns(
            dict.fromkeys(missing_leaves, F.lit(None).cast("string"))
        )
    run = get_latest_run(listings)
    return warehouse.load_run(add_staging_run_columns(listings, run), run)


def write_staging_run(listings: DataFrame, landing_dir: str) -> datetime | None:
    """Write the output of `ingest_feed` for separately run loads and return the run timestamp.

    Rows are appended to `<landing_dir>/rental_staging` as one run, then its manifest to `<landing_dir>/run_manifests`.
    Both writes are idempotent, and a retry appends the remaining rows first, so a manifest never describes a partial
    run. A leaf whose type differs from earlier runs is written to a side column, which readers merge.
    """
    spark = listings.sparkSession
    run = get_latest_run(listings)
    staging_path = f"{landing_dir}/rental_staging"

    def read_landed(table: str) -> DataFrame:
        return read_landing_files_or_empty(spark, table, f"{landing_dir}/{table}")

    if run is None or not filter_by_runs(read_landed("run_manifests"), run).isEmpty():
        return run
    existing_rows = read_landed("rental_staging")
    existing_run_rows = filter_by_runs(existing_rows, run)
    pending_rows = (
        listings
        if existing_run_rows.isEmpty()
        else new_records(listings, existing_run_rows, _LISTING_POSITION_KEY)
    )
    if not pending_rows.isEmpty():
        rows = add_staging_run_columns(
            pending_rows, run, max_key(existing_rows, "row_id")
        )
        if HadoopFolder(spark, staging_path).names():
            rows = align_leaves(
                rows,
                get_column_types(
                    infer_landing_schema(spark, "rental_staging", staging_path)
                ),
            )
        rows.write.mode("append").parquet(staging_path)
    run_manifests(filter_by_runs(read_landed("rental_staging"), run)).write.mode(
        "append"
    ).parquet(f"{landing_dir}/run_manifests")
    return run
