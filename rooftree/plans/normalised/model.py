"""Incrementally load the normalised model of both feeds from landed pages.

Each feed's load cycle stages the new crawls and merges them into a history table. Only the resulting changes are
applied to the model, so the cost of a run scales with its new crawls and surrogate keys stay stable.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.times import HOUR, floor_time
from rooftree.operators.columns import columns_matching
from rooftree.operators.dedup import first_per_key
from rooftree.operators.flatten import leaves_matching
from rooftree.operators.joins import join_lookup, filter_by_parent_keys, new_records
from rooftree.operators.keys import reuse_or_assign_keys
from rooftree.operators.mapping import ColumnRule, ColumnRole, TableMapping
from rooftree.plans.feeds.cycle import (
    POSITION_COLUMNS,
    FeedHistoryConfig,
    MergedCrawls,
    partition_by_search_group,
    merge_new_crawls,
)
from rooftree.plans.feeds.staging import FEED_LEAF_TYPES
from rooftree.plans.geography.load import BRIDGE, DIMENSION, apply_documents
from rooftree.plans.geography.places import suburb_locations
from rooftree.plans.normalised.children import (
    build_agent_dimension,
    build_agent_bridge,
    build_photo_bridge,
    build_photo_type_dimension,
    with_photo_keys,
)
from rooftree.plans.normalised.details import (
    BRAND_COLUMNS,
    build_agency_brands,
    split_versions,
)
from rooftree.plans.warehouse.loads import NO_AGENT_PLACEHOLDER
from rooftree.runtime import run_in_parallel, scratch_space, written
from rooftree.schemas import (
    AGENCY,
    AGENCY_LEAVES,
    AGENT_LEAVES,
    LISTING_ATTRIBUTES,
    LISTING_FIELDS,
    RUN_COLUMN,
)
from rooftree.sources.parts import PARTITION_COLUMN, PartitionedTable
from rooftree.sources.store import Draft, Release, TableStore

DATA_SOURCE = "feed"
# Name prefix of the intermediate tables that the model is built from.
WORKING_PREFIX = "normalising_"

_VERSION_KEY = "id_listing"
_LISTING_KEY_COLUMNS = ["search_id", "id_listing_tm"]
_AGENT_LEAVES = r"agency_agents_\d+_\w+"
_PHOTO_LEAVES = r"photourls_\d+"
_BRAND_LEAVES = r"agency_branding_\w+"
# Columns that agent and photo bridge rows inherit from their source observation.
_OBSERVATION_COLUMNS = [_VERSION_KEY, "search_id", "first_seen"]
_WRAPPED_DATE_COLUMNS = {"start_date", "end_date", "note_date"}
_COLUMN_ROLES = {
    "id_listing_tm": ColumnRole.NATURAL_KEY,
    **dict.fromkeys(_WRAPPED_DATE_COLUMNS, ColumnRole.WRAPPED_DATE),
}
_LISTING_MAPPING = TableMapping(
    "listings",
    [
        ColumnRule(None, _VERSION_KEY, ColumnRole.SURROGATE_KEY),
        *(
            ColumnRule(
                field.leaf,
                field.column,
                _COLUMN_ROLES.get(field.column, ColumnRole.ATTRIBUTE),
            )
            for field in LISTING_FIELDS
        ),
    ],
)


class _FeedIncrement(NamedTuple):
    """The data from one feed's new crawls, before it is split into normalised tables."""

    feed: str
    merged: MergedCrawls
    versions: DataFrame
    agents: DataFrame
    photos: DataFrame


def build_normalised_model(
    pages: DataFrame, documents: DataFrame, store: TableStore
) -> Release:
    """Merge the complete crawls that are not yet loaded, refresh geography, and publish all tables in one release.

    Each feed that has a crawl gets its own `core`, `history`, `main_detail`, `site_detail`, `location`, `agent_bridge`,
    `photo_key` and `irregular_photo` tables, whose rows reference a version by `id_listing`. The feeds share
    `agency_core`, `agency_brand`, `agent`, `photo_type` and the geography tables. Surrogate keys are stable, except
    that a late-arriving crawl reassigns the keys of its search's versions from that hour onwards. Only the partitions
    containing those versions are rewritten.
    """
    spark, draft = store.spark, store.draft()
    with scratch_space(spark):
        feed_tasks = (
            partial(_read_feed_increment, pages, draft, feed)
            for feed in FEED_LEAF_TYPES
        )
        _, *increments = run_in_parallel(
            spark, partial(apply_documents, draft, documents), *feed_tasks
        )
        if increments := [increment for increment in increments if increment]:
            _update_shared_tables(draft, increments)
            run_in_parallel(
                spark,
                *(
                    partial(_update_feed_tables, draft, increment)
                    for increment in increments
                ),
            )
    return draft.publish()


def _read_feed_increment(
    pages: DataFrame, draft: Draft, feed: str
) -> _FeedIncrement | None:
    extra_leaves = (_AGENT_LEAVES, _PHOTO_LEAVES, _BRAND_LEAVES)
    history_config = FeedHistoryConfig(
        feed,
        _LISTING_MAPPING,
        LISTING_ATTRIBUTES,
        ["id_listing_tm"],
        prefix=WORKING_PREFIX,
        further_leaves=extra_leaves,
    )
    merged = merge_new_crawls(pages, draft, history_config)
    if merged is None:
        return None

    # A listing has at most one row per crawl, so the window partitions are small.
    listing_window = Window.partitionBy(*_LISTING_KEY_COLUMNS).orderBy(RUN_COLUMN)
    version_starts = draft.read(history_config.table).select(
        *_LISTING_KEY_COLUMNS, RUN_COLUMN, _VERSION_KEY
    )
    affected_versions = filter_by_parent_keys(
        version_starts, merged.versions.select(*_LISTING_KEY_COLUMNS)
    )
    version_numbers = written(
        affected_versions.withColumn("version_no", F.row_number().over(listing_window))
    )

    children = merged.staged.withColumn("id_listing_tm", F.col("listingid")).select(
        *_LISTING_KEY_COLUMNS,
        RUN_COLUMN,
        *POSITION_COLUMNS,
        leaves_matching(merged.staged, _AGENT_LEAVES).alias("agents"),
        F.map_values(leaves_matching(merged.staged, _PHOTO_LEAVES)).alias("photos"),
    )
    observations = first_per_key(
        children.dropna(subset="id_listing_tm"),
        [*_LISTING_KEY_COLUMNS, RUN_COLUMN],
        POSITION_COLUMNS,
    )
    latest_version_key = F.last(_VERSION_KEY, ignorenulls=True).over(listing_window)
    timeline = observations.unionByName(
        version_numbers.drop("version_no"), allowMissingColumns=True
    )
    forward_filled = timeline.withColumns(
        {_VERSION_KEY: latest_version_key, "first_seen": floor_time(RUN_COLUMN, HOUR)}
    )
    observations = written(forward_filled.dropna(subset="photos"))

    photos = with_photo_keys(
        observations.select(
            *_OBSERVATION_COLUMNS, F.explode("photos").alias("photo_url")
        )
    )
    versions = merged.versions.join(
        version_numbers.select(_VERSION_KEY, "version_no"), _VERSION_KEY
    )
    return _FeedIncrement(feed, merged, versions, _extract_agents(observations), photos)


def _extract_agents(observations: DataFrame) -> DataFrame:
    def get_agent_field(name: str) -> Column:
        return F.try_element_at(
            "agents", F.replace(F.col("name_leaf"), F.lit("fullname"), F.lit(name))
        )

    name_leaves = F.filter(
        F.map_keys("agents"), lambda name: name.rlike(r"\Aagency_agents_\d+_fullname\z")
    )
    detail_columns = (
        get_agent_field(name).alias(column) for name, column in AGENT_LEAVES.items()
    )
    exploded_df = observations.withColumn("name_leaf", F.explode(name_leaves))
    agents = exploded_df.select(
        *_OBSERVATION_COLUMNS,
        *detail_columns,
        F.col("first_seen").alias("row_insert_date"),
    )
    return agents.where(F.col("fullname") != NO_AGENT_PLACEHOLDER)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _stored(release: Release, table: str) -> DataFrame | None:
    return release.read(table) if table in release else None


def _get_branding_columns(df: DataFrame) -> list[str]:
    return columns_matching(df.columns, _BRAND_LEAVES)


def _upsert_agencies(draft: Draft, found: list[_FeedIncrement]) -> None:
    """Upsert each agency from its latest observation, so a late-arriving crawl never overwrites newer data."""

    def extract_agencies(staged: DataFrame) -> DataFrame:
        branding_columns = (
            F.col(name).cast("string") for name in _get_branding_columns(staged)
        )
        last_updated = floor_time(RUN_COLUMN, HOUR).alias("last_updated")
        df = staged.dropna(subset="agency_id").select(
            *AGENCY_LEAVES,
            *branding_columns,
            last_updated,
            RUN_COLUMN,
            "page_id",
            "list_pos",
        )
        return df.withColumnsRenamed(AGENCY_LEAVES)

    existing = draft.read("agency_core", AGENCY)
    candidates = [extract_agencies(increment.merged.staged) for increment in found]
    if "agency_brand" in draft:
        candidates.append(
            existing.join(
                draft.read("agency_brand"), ["id_agency", "id_agency_tm"]
            ).drop("id_agency")
        )
    order_by = [F.desc("last_updated"), F.desc(RUN_COLUMN), "page_id", "list_pos"]
    latest_df = first_per_key(_union_all(candidates), ["id_agency_tm"], order_by).drop(
        RUN_COLUMN, "page_id", "list_pos"
    )
    agencies = written(
        reuse_or_assign_keys(latest_df, existing, "id_agency", ["id_agency_tm"])
    )
    branding_columns = _get_branding_columns(agencies)
    core = agencies.drop(*BRAND_COLUMNS, *branding_columns)
    brands = build_agency_brands(agencies, branding_columns)
    draft.replace_all({"agency_core": core, "agency_brand": brands})


def _update_shared_tables(draft: Draft, found: list[_FeedIncrement]) -> None:
    dimensions = {
        "agent": build_agent_dimension(
            _union_all(increment.agents for increment in found), _stored(draft, "agent")
        ),
        "photo_type": build_photo_type_dimension(
            _union_all(increment.photos for increment in found),
            _stored(draft, "photo_type"),
        ),
    }
    run_in_parallel(
        draft.store.spark,
        partial(_upsert_agencies, draft, found),
        partial(draft.replace_all, dimensions),
    )


def _update_feed_tables(draft: Draft, increment: _FeedIncrement) -> None:
    merged = increment.merged
    partition_label = F.lit(f"added{draft.number}")
    locations = suburb_locations(draft.read(DIMENSION), draft.read(BRIDGE))
    split = partial(
        split_versions,
        key=_VERSION_KEY,
        agencies=draft.read("agency_core"),
        locations=locations,
        keep=[PARTITION_COLUMN],
    )

    def get_table(name: str) -> PartitionedTable:
        return PartitionedTable(draft, f"{increment.feed}_{name}")

    def append_details(name: str, df: DataFrame) -> None:
        _delete_rolled_back_rows(get_table(name), merged.rewound, F.col("is_dropped"))
        get_table(name).replace([], df)

    def append_bridge_rows(name: str, observed_df: DataFrame) -> None:
        _delete_rolled_back_rows(
            get_table(name),
            merged.rewound,
            F.col("is_dropped") | (F.col("first_seen") >= F.col("rewound_to")),
        )
        bridge_key = observed_df.drop("search_id", "first_seen").columns
        df = observed_df.groupBy(*bridge_key, "search_id").agg(
            F.min("first_seen").alias("first_seen")
        )
        if get_table(name).name in draft:
            df = new_records(
                df,
                filter_by_parent_keys(
                    draft.read(get_table(name).name),
                    merged.versions.select(_VERSION_KEY),
                ),
                bridge_key,
            )
        get_table(name).replace(
            [], partition_by_search_group(df, partition_label).drop("search_id")
        )

    source_columns = {
        "listing_type": F.lit(increment.feed),
        "data_source": F.lit(DATA_SOURCE),
    }
    # These two tables hold each version's validity interval, so they use the same partitioning as the versions.
    validity_tables = {
        "core": split(increment.versions.withColumns(source_columns))["core"],
        "history": increment.versions.select(
            _VERSION_KEY,
            *_LISTING_KEY_COLUMNS,
            "version_no",
            "valid_from",
            "valid_to",
            PARTITION_COLUMN,
        ),
    }
    detail_tables = split(
        partition_by_search_group(
            merged.versions.where(F.col(_VERSION_KEY) > merged.last_key),
            partition_label,
        )
    )
    bridge_tables = {
        "agent_bridge": build_agent_bridge(
            increment.agents, draft.read("agent"), _OBSERVATION_COLUMNS
        ),
        "photo_key": build_photo_bridge(
            increment.photos, draft.read("photo_type"), _OBSERVATION_COLUMNS
        ),
        "irregular_photo": increment.photos.where("photo_key is null").select(
            *_OBSERVATION_COLUMNS, "photo_url"
        ),
    }
    run_in_parallel(
        draft.store.spark,
        *(
            partial(get_table(name).replace, merged.parts, df)
            for name, df in validity_tables.items()
        ),
        *(
            partial(append_details, name, df)
            for name, df in detail_tables.items()
            if name != "core"
        ),
        *(partial(append_bridge_rows, name, df) for name, df in bridge_tables.items()),
    )


def _delete_rolled_back_rows(
    table: PartitionedTable, rolled_back: DataFrame | None, condition: Column
) -> None:
    """Delete the rows of `rolled_back` versions that match `condition`, rewriting only the affected partitions."""
    if rolled_back is None:
        return

    def find_rows_to_delete(df: DataFrame) -> DataFrame:
        return join_lookup(
            filter_by_parent_keys(df, rolled_back.select(_VERSION_KEY)),
            rolled_back,
            [_VERSION_KEY],
        ).where(condition)

    if partitions := table.holding(find_rows_to_delete):
        df = table.read(partitions)
        table.replace(
            partitions,
            join_lookup(df, rolled_back, [_VERSION_KEY])
            .where(~condition.eqNullSafe(True))
            .select(df.columns),
        )
