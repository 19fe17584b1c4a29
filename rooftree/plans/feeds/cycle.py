"""End-to-end feed load: from landed pages, through per-run staging, to an SCD Type 2 history per search.

The history is partitioned by search group. Each group has one partition for its open versions and one for the versions
closed by each cycle. A cycle rewrites only the open partitions of the searches it loads. A late-arriving crawl also
rewrites the partitions containing versions of its search that were closed since the crawl's hour.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rooftree.functions.times import HOUR, end_of_time, floor_time, run_label
from rooftree.operators.calendar import RunCalendar
from rooftree.operators.columns import conform_to_schema
from rooftree.operators.dedup import first_per_key
from rooftree.operators.flatten import (
    collect_leaves,
    extract_leaves,
    resolve_name_collisions,
    widen_leaves,
)
from rooftree.operators.joins import join_lookup, matched_records
from rooftree.operators.keys import max_key
from rooftree.operators.mapping import ColumnRule, Control, ColumnRole, TableMapping
from rooftree.operators.merge import update_where
from rooftree.operators.ordered import OrderedGroups, position
from rooftree.operators.versions import HistoryLayout, build_history, merge_history
from rooftree.plans.feeds.crawls import (
    CRAWL_KEY,
    CRAWL_SCHEMA,
    CrawlAudit,
    find_unprocessed_pages,
)
from rooftree.plans.feeds.staging import METADATA_COLUMNS, FEED_LEAF_TYPES, set_aside
from rooftree.runtime import materialise, run_in_parallel, scratch_space, written
from rooftree.schemas import (
    BIGINT,
    INT,
    RENTAL_LISTINGS,
    RUN_COLUMN,
    SMALLINT,
    STRING,
    TIMESTAMP,
    build_schema,
    get_column_types,
)
from rooftree.sources.leaf_table import LeafTable
from rooftree.sources.parts import (
    CLOSED,
    OPEN,
    PARTITION_COLUMN,
    PartitionedTable,
    history_partition_name,
)
from rooftree.sources.store import Draft, Release, TableStore

POSITION_COLUMNS = ["page_no", "list_pos"]
SEARCH_GROUPS_SETTING = "spark.rooftree.searchGroups"
DEFAULT_SEARCH_GROUPS = 8


@dataclass(frozen=True)
class FeedHistoryConfig:
    """Configuration of a feed's history: `mapping` maps the feed's leaves to the `tracked` columns.

    Listings with a null in any `required` column are dropped. Staging keeps every leaf unless
    `staged_paths` restricts it to those the mapping needs. `prefix` is prepended to table names so
    that one store can hold several histories of a feed. Leaves matching `further_leaves` are read
    from staging in addition to the mapped ones.
    """

    feed: str
    mapping: TableMapping
    tracked: StructType
    required: Sequence[str]
    staged_paths: Mapping[str, DataType] | None = None
    prefix: str = ""
    further_leaves: Sequence[str] = ()

    @property
    def name(self) -> str:
        """The base name shared by this history's tables."""
        return self.prefix + self.feed

    @property
    def table(self) -> str:
        """The name of the history table."""
        return f"{self.name}_search_history"

    @property
    def staging(self) -> LeafTable:
        """The staging tables that hold the flattened listings of all loaded crawls."""
        return LeafTable(
            f"{self.name}_crawl_staging",
            ["run_label", "page_id", "list_pos"],
            ["run_label"],
        )

    @property
    def layout(self) -> HistoryLayout:
        """The history layout. The natural key includes `search_id` because a crawl covers only its own search area."""
        return HistoryLayout(
            self.mapping.surrogate_key,
            ["search_id", *self.mapping.natural_key],
            self.tracked.names,
        )

    @property
    def schema(self) -> StructType:
        """The history table's schema; `job_run_datetime` is the run time of the crawl that opened a version."""
        return build_schema(
            **{
                self.mapping.surrogate_key: BIGINT,
                "search_id": BIGINT,
                RUN_COLUMN: TIMESTAMP,
            },
            **get_column_types(self.tracked),
            is_current=SMALLINT,
            valid_from=TIMESTAMP,
            valid_to=TIMESTAMP,
            row_insert_date=TIMESTAMP,
        )


class MergedCrawls(NamedTuple):
    """Result of a merge: the flattened `staged` rows, and the `versions` that replaced the partitions in `parts`.

    Versions with a surrogate key above `last_key` are new. If a crawl arrived late, `rewound` holds the key of every
    existing version that was valid at or after the rollback hour, `rewound_to`. Its `is_dropped` column flags the
    versions that started at or after that hour and were therefore removed.
    """

    staged: DataFrame
    versions: DataFrame
    parts: set[str]
    last_key: int
    rewound: DataFrame | None


def rental_history(
    control_table: Control, listings: StructType = RENTAL_LISTINGS
) -> FeedHistoryConfig:
    """Build the rental history config from the control table's `rental_listings` mapping and the `listings` schema."""
    mapping = control_table["rental_listings"]
    tracked_schema = StructType(
        [listings[name] for name in mapping.loaded_columns(listings)]
    )
    return FeedHistoryConfig(
        "rental", mapping, tracked_schema, ["id_listing_tm", "id_suburb_tm"]
    )


RESIDENTIAL_HISTORY = FeedHistoryConfig(
    feed="residential",
    mapping=TableMapping(
        "residential_listings",
        [
            ColumnRule(None, "id_residential_listing", ColumnRole.SURROGATE_KEY),
            ColumnRule("listingid", "id_listing_tm", ColumnRole.NATURAL_KEY),
            ColumnRule("suburbid", "id_suburb_tm"),
            ColumnRule("agency_id", "id_agency_tm"),
            ColumnRule("title", "title"),
            ColumnRule("pricedisplay", "price_display"),
            ColumnRule("propertytype", "property_type"),
            ColumnRule("bedrooms", "bedrooms"),
            ColumnRule("bathrooms", "bathrooms"),
            ColumnRule("enddate", "end_date", ColumnRole.WRAPPED_DATE),
        ],
    ),
    tracked=build_schema(
        id_listing_tm=BIGINT,
        id_suburb_tm=BIGINT,
        id_agency_tm=BIGINT,
        title=STRING,
        price_display=STRING,
        property_type=STRING,
        bedrooms=INT,
        bathrooms=INT,
        end_date=TIMESTAMP,
    ),
    required=["id_listing_tm"],
    staged_paths={
        **dict.fromkeys(
            ["ListingId", "SuburbId", "Agency.Id", "Bedrooms", "Bathrooms"], BIGINT
        ),
        **dict.fromkeys(["Title", "PriceDisplay", "PropertyType", "EndDate"], STRING),
    },
)


def run_feed_cycle(
    pages: DataFrame, store: TableStore, history: FeedHistoryConfig
) -> Release:
    """Stage the complete crawls that are not yet loaded and merge them into the feed's history.

    Incomplete crawls are held back and close no versions. Reruns are idempotent and do not parse any page again.
    """
    draft = store.draft()
    with scratch_space(store.spark):
        merge_new_crawls(pages, draft, history)
    return draft.publish()


def merge_new_crawls(
    pages: DataFrame, draft: Draft, history: FeedHistoryConfig
) -> MergedCrawls | None:
    """Stage and merge new crawls into a draft without publishing it. Return None if no crawl became complete."""
    audit = CrawlAudit.with_listings(
        find_unprocessed_pages(pages, draft, history.feed, history.name)
    )
    if f"{history.name}_held_crawls" in draft and audit.replies.isEmpty():
        return None
    merge_result, _ = run_in_parallel(
        draft.store.spark,
        partial(_merge_complete_crawls, draft, audit, history),
        partial(set_aside, draft, history.name, audit),
    )
    return merge_result


def partition_by_search_group(df: DataFrame, partition_prefix: Column) -> DataFrame:
    """Derive `PARTITION_COLUMN` from `partition_prefix` and each row's search group, and rebalance on it."""
    num_groups = int(
        df.sparkSession.conf.get(SEARCH_GROUPS_SETTING, str(DEFAULT_SEARCH_GROUPS))
    )
    return df.withColumn(
        PARTITION_COLUMN,
        F.concat_ws("-", partition_prefix, F.pmod("search_id", F.lit(num_groups))),
    ).hint("rebalance", PARTITION_COLUMN)


def read_feed_history(release: Release, history: FeedHistoryConfig) -> DataFrame:
    """Read a feed's history, adding a 1-based `version_no` per search and listing."""
    versions = OrderedGroups.bounded(
        release.read(history.table, history.schema),
        history.layout.natural_key,
        [RUN_COLUMN],
    )
    return (
        versions.scan(version_no=position())
        .frame()
        .withColumn("version_no", F.col("version_no").cast("int"))
    )


def _merge_complete_crawls(
    draft: Draft, audit: CrawlAudit, history: FeedHistoryConfig
) -> MergedCrawls | None:
    loaded_table = f"{history.name}_loaded_crawls"
    loaded_crawls = draft.read(loaded_table, CRAWL_SCHEMA)
    new_crawls = materialise(audit.complete_crawls())
    if new_crawls.isEmpty():
        return None
    staged, _ = run_in_parallel(
        draft.store.spark,
        partial(_stage_listings, draft, audit.listings_of(new_crawls), history),
        partial(draft.append, loaded_table, new_crawls),
    )
    surrogate_key = history.layout.surrogate_key
    last_key_note = f"last key of {history.table}"
    last_key = draft.notes.get(last_key_note) or draft.last_key(
        history.table, surrogate_key
    )
    table = PartitionedTable(draft, history.table)
    rolled_back = None
    partitions = table.holding(
        lambda versions: matched_records(versions, new_crawls, ["search_id"]), OPEN
    )
    if history.table in draft:
        crawls_to_merge = new_crawls
        existing = table.read(partitions)
        rollback_hours = written(_find_rollback_hours(new_crawls, loaded_crawls))
        if not rollback_hours.isEmpty():
            crawls_to_replay = (
                join_lookup(loaded_crawls, rollback_hours, ["search_id"])
                .where("run_ts >= rewound_to")
                .select(new_crawls.columns)
            )
            partitions |= table.holding(
                partial(_filter_affected_versions, rollback_hours), CLOSED
            )
            crawls_to_merge = new_crawls.union(crawls_to_replay)
            existing = _roll_back_versions(table.read(partitions), rollback_hours)
            rolled_back = written(
                _filter_affected_versions(
                    rollback_hours, table.read(partitions)
                ).select(surrogate_key, "rewound_to", "is_dropped")
            )
        recent_staged = staged.where(
            F.col("run_label")
            >= crawls_to_merge.agg(F.min(run_label("run_ts"))).first()[0]
        )
        staged = join_lookup(recent_staged, crawls_to_merge, CRAWL_KEY, "left_semi")
        observations = written(_build_observations(staged, history))
        history_df = merge_history(
            conform_to_schema(existing, history.schema),
            observations,
            _build_run_calendar(crawls_to_merge),
            history.layout,
            last_key,
        ).rows
    else:
        history_df = conform_to_schema(
            build_history(
                _build_observations(staged, history),
                _build_run_calendar(new_crawls),
                history.layout,
            ),
            history.schema,
        )
    versions = table.replace(
        partitions, partition_by_search_group(history_df, history_partition_name(draft))
    )
    draft.notes[last_key_note] = max(last_key, max_key(versions, surrogate_key))
    return MergedCrawls(
        staged.withColumnRenamed("run_ts", RUN_COLUMN),
        versions,
        partitions,
        last_key,
        rolled_back,
    )


def _stage_listings(
    draft: Draft, listings: DataFrame, history: FeedHistoryConfig
) -> DataFrame:
    """Append listings to the feed's staging table and return all staged rows. Unexpected leaves never fail the job."""
    table = history.staging
    declared_types = FEED_LEAF_TYPES.get(history.feed, {})
    labelled = listings.withColumn("run_label", run_label("run_ts"))
    if history.staged_paths:
        draft.append(
            table.name,
            extract_leaves(labelled, "listing", history.staged_paths),
            table.partition_by,
        )
    else:
        table.append(
            draft,
            materialise(
                resolve_name_collisions(
                    collect_leaves(labelled, "listing", METADATA_COLUMNS)
                )
            ),
            declared_types,
        )
    leaf_pattern = "|".join(
        [*map(re.escape, history.mapping.leaves), *history.further_leaves]
    )
    return widen_leaves(table.read(draft, leaf_pattern), declared_types)


def _build_observations(staged: DataFrame, history: FeedHistoryConfig) -> DataFrame:
    """Map staged rows to the tracked columns and keep the first valid row per listing and crawl."""
    passthrough_columns = ["search_id", RUN_COLUMN, *POSITION_COLUMNS]
    mapped = history.mapping.project(
        staged.withColumnRenamed("run_ts", RUN_COLUMN),
        history.tracked,
        passthrough_columns,
    )
    return first_per_key(
        mapped.dropna(subset=list(history.required)),
        [*history.layout.natural_key, RUN_COLUMN],
        POSITION_COLUMNS,
    )


def _build_run_calendar(crawls: DataFrame) -> RunCalendar:
    return RunCalendar.per(
        crawls.withColumnRenamed("run_ts", RUN_COLUMN), ["search_id"]
    )


def _find_rollback_hours(new_crawls: DataFrame, loaded_crawls: DataFrame) -> DataFrame:
    """Return the searches with a late-arriving crawl, and the hour of the earliest such crawl as `rewound_to`.

    A crawl is late if it completed after a newer one was loaded. Versions have hourly granularity, so the history can
    only be rolled back to the start of an hour.
    """
    oldest_new_runs = new_crawls.groupBy("search_id").agg(
        F.min("run_ts").alias("oldest_new")
    )
    newer_loaded_crawls = join_lookup(
        loaded_crawls, oldest_new_runs, ["search_id"]
    ).where("run_ts > oldest_new")
    return newer_loaded_crawls.select(
        "search_id", floor_time("oldest_new", HOUR).alias("rewound_to")
    ).distinct()


def _filter_affected_versions(hours: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the versions affected by a rollback, pushing the earliest hour down to the scan to skip older files."""
    earliest_hour = F.timestamp_micros(
        F.lit(hours.agg(F.min(F.unix_micros("rewound_to"))).first()[0])
    )
    recent_versions = join_lookup(
        versions.where(F.col("valid_to") >= earliest_hour),
        hours,
        ["search_id"],
        "inner",
    )
    return recent_versions.where("valid_to >= rewound_to").withColumn(
        "is_dropped", F.expr("valid_from >= rewound_to")
    )


def _roll_back_versions(versions: DataFrame, hours: DataFrame) -> DataFrame:
    """Restore versions to their state before each search's rollback hour."""
    retained_versions = join_lookup(versions, hours, ["search_id"]).where(
        "rewound_to is null or valid_from < rewound_to"
    )
    return update_where(
        retained_versions,
        F.expr("valid_to >= rewound_to"),
        {"is_current": F.lit(1), "valid_to": end_of_time()},
    )
