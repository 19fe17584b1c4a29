"""Load snapshots into the four listing tables.

Each loader applies any number of runs in a single pass over its table, with the same result as applying
them sequentially. It writes to a draft and returns a lazy DataFrame of the rows each run `inserted`,
`updated` and `deleted`, as counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.functions.text import quoted
from rooftree.functions.times import HOUR, floor_time
from rooftree.operators.calendar import RunCalendar
from rooftree.operators.columns import conform_to_schema
from rooftree.operators.dedup import first_per_key
from rooftree.operators.joins import (
    join_lookup,
    filter_by_parent_keys,
    prefilter_by_parent_keys,
)
from rooftree.operators.keys import assign_keys
from rooftree.operators.mapping import Control, TableMapping
from rooftree.operators.merge import replace_children, upsert
from rooftree.operators.ordered import OrderedGroups, lag_value
from rooftree.operators.reshape import melt, unpivot_slots
from rooftree.operators.versions import HistoryLayout, is_current, merge_history
from rooftree.plans.warehouse.snapshots import LISTING_ID
from rooftree.runtime import written
from rooftree.schemas import (
    AGENCY,
    RENTAL_AGENT,
    RENTAL_LISTINGS,
    RENTAL_PHOTO,
    RUN_COLUMN,
)
from rooftree.sources.parts import (
    OPEN,
    PARTITION_COLUMN,
    PartitionedTable,
    closed_partition_name,
    cluster_by_key,
    assign_range_partitions,
    history_partition_name,
)
from rooftree.sources.store import Draft, Release, TableStore

DEFAULT_AGENT_SLOTS = 2
# The feed's placeholder name for a missing agent, and the source column of a listing's main picture.
NO_AGENT_PLACEHOLDER = "None"
MAIN_PICTURE_COLUMN = "picturehref"
PHOTO_URL_COLUMN = "photo_url"


@dataclass(frozen=True)
class Batch:
    """Loader input: the ordered `runs` and their snapshot `rows`, with one row per run and listing.

    In a partial batch, a listing's absence from a run does not mean it was removed. Steps that need only keys read
    `roster`, the output of `build_listing_key_index` for these rows, when it is set.
    """

    rows: DataFrame
    runs: Sequence[datetime]
    control: Control
    agent_slots: int = DEFAULT_AGENT_SLOTS
    is_partial: bool = False
    roster: DataFrame | None = None

    def keys(self) -> DataFrame:
        """Return at least the key source columns of every listing, possibly with duplicates."""
        return self.rows if self.roster is None else self.roster

    def keys_by_run(self) -> DataFrame:
        """Return at least the run and key source columns of each row in `rows`."""
        return (
            self.rows
            if self.roster is None
            else self.roster.withColumn(RUN_COLUMN, F.explode("_runs"))
        )


def build_listing_key_index(
    df: DataFrame, mappings: Iterable[TableMapping]
) -> DataFrame:
    """Materialise each listing's distinct natural key source values, with the runs in which they appear."""
    sources = {
        mapping.source(name) for mapping in mappings for name in mapping.natural_key
    }
    key_columns = map(quoted, sorted({LISTING_ID, *sources} - {None}))
    return written(
        _repartition_by_listing(df, [LISTING_ID])
        .groupBy(*key_columns)
        .agg(F.collect_list(RUN_COLUMN).alias("_runs"))
    )


def build_history_layout(
    mapping: TableMapping, schema: StructType = RENTAL_LISTINGS
) -> HistoryLayout:
    """Derive the listing history's keys and tracked columns from their roles in the control table."""
    return HistoryLayout(
        mapping.surrogate_key, mapping.natural_key, mapping.managed_columns(schema)
    )


def load_history(draft: Draft, batch: Batch, last_key: int) -> DataFrame:
    """Run an SCD Type 2 merge: open versions for new and changed listings, and close them for changed and removed ones.

    Closed versions are never read again. Partial runs also range-partition the current versions by listing, and read
    only the partitions that contain a listing from the batch.
    """
    mapping = batch.control["rental_listings"]
    table = PartitionedTable(draft, mapping.table)
    schema = draft.schema(mapping.table, RENTAL_LISTINGS)
    observations_df = mapping.project(batch.rows, schema, keep=[RUN_COLUMN])
    key = mapping.natural_key
    if batch.is_partial:
        # The control table may define a natural key that is not unique within a snapshot.
        calendar = RunCalendar.per(
            observations_df, key, is_key=LISTING_ID in map(mapping.source, key)
        )
        listing_keys_df = mapping.project(batch.keys(), schema).select(*key)
        affected_partitions = table.holding(
            lambda versions_df: filter_by_parent_keys(versions_df, listing_keys_df),
            OPEN,
        )
    else:
        calendar = RunCalendar.of(draft.store.spark, batch.runs)
        affected_partitions = table.parts(OPEN)
    existing_df = table.read(affected_partitions, schema).drop(PARTITION_COLUMN)
    if affected_partitions and not table.is_parted:
        existing_df = _archive_closed_versions(table, existing_df)
        affected_partitions = set()
    merged = merge_history(
        existing_df,
        observations_df,
        calendar,
        build_history_layout(mapping, schema),
        last_key,
    )
    if batch.is_partial:
        table.replace(
            affected_partitions,
            _partition_by_listing_range(
                merged.rows,
                existing_df,
                batch.keys_by_run(),
                mapping,
                history_partition_name(draft),
            ),
        )
    else:
        table.replace(
            affected_partitions,
            merged.rows.withColumn(PARTITION_COLUMN, history_partition_name(draft)),
        )
    return merged.changes.selectExpr(
        RUN_COLUMN, "opened as inserted", "closed as updated"
    )


def _archive_closed_versions(
    table: PartitionedTable, versions_df: DataFrame
) -> DataFrame:
    """Rewrite an unpartitioned history with only its closed versions, without a shuffle; return the current ones."""
    table.replace(
        table.parts(),
        versions_df.where(~is_current()).withColumn(
            PARTITION_COLUMN, closed_partition_name(table.draft)
        ),
    )
    return written(versions_df.where(is_current())) if table.parts() else versions_df


def _extract_agency_rows(
    df: DataFrame, mapping: TableMapping, schema: StructType, *keep: str
) -> DataFrame:
    return mapping.project(df, schema, keep=[RUN_COLUMN, *keep]).dropna(
        subset=mapping.natural_key
    )


def agency_rows(df: DataFrame, mapping: TableMapping, schema: StructType) -> DataFrame:
    """Deduplicate agencies, keeping the first row from the latest run in which each appears."""
    agencies_df = _extract_agency_rows(df, mapping, schema, "row_id")
    latest_df = first_per_key(
        agencies_df, mapping.natural_key, [F.desc(RUN_COLUMN), "row_id"]
    )
    return _with_insert_date(latest_df).drop(RUN_COLUMN, "row_id")


def load_agencies(draft: Draft, batch: Batch, last_key: int) -> DataFrame:
    """Upsert the agencies in the batch."""
    mapping = batch.control["agency"]
    key = mapping.natural_key
    existing_df = draft.read(mapping.table, AGENCY)
    latest_df = agency_rows(batch.rows, mapping, existing_df.schema)
    update_columns = [
        name
        for name in (*mapping.managed_columns(existing_df.schema), "row_insert_date")
        if name not in key
    ]
    draft.replace(
        mapping.table,
        upsert(
            existing_df, latest_df, key, mapping.surrogate_key, last_key, update_columns
        ),
    )

    agency_runs_df = (
        _extract_agency_rows(batch.keys_by_run(), mapping, existing_df.schema)
        .select(*key, RUN_COLUMN)
        .distinct()
    )
    ordered_runs = OrderedGroups.bounded(agency_runs_df, key, [RUN_COLUMN]).scan(
        last_seen=lag_value(RUN_COLUMN)
    )
    flagged_df = join_lookup(
        ordered_runs.frame(),
        existing_df.select(*key).distinct().withColumn("is_stored", F.lit(True)),
        key,
    )
    is_new = "last_seen is null and is_stored is null"
    return flagged_df.selectExpr(
        RUN_COLUMN,
        f"if({is_new}, 1L, 0L) as inserted",
        f"if({is_new}, 0L, 1L) as updated",
    )


def get_agent_slot_column(column: str, slot: int) -> str:
    """Convert a source column name for agent slot 0 to its equivalent for `slot`."""
    return column.replace("_0_", f"_{slot}_")


def agent_rows(
    df: DataFrame,
    first_slot_columns: Mapping[str, str],
    num_slots: int,
    keep: Sequence[str],
) -> DataFrame:
    """Unpivot a listing's first `num_slots` agent slots into one row per named agent, with its `slot` number.

    `first_slot_columns` maps output columns to the source columns of slot 0; those of other slots are derived from it.
    """
    slot_columns = [
        {
            name: get_agent_slot_column(source, slot)
            for name, source in first_slot_columns.items()
        }
        for slot in range(num_slots)
    ]
    return unpivot_slots(df, keep, slot_columns).where(
        F.col("fullname") != NO_AGENT_PLACEHOLDER
    )


def _aggregate_listing_agents(
    df: DataFrame,
    parent_key: Sequence[str],
    first_slot_columns: Mapping[str, str],
    num_slots: int,
) -> DataFrame:
    """Return one row per listing with the run and agent columns of its latest snapshot, plus a sorted `visits` array.

    `visits` has one element per run that contains the listing, with the number of named `agents` in that run.
    """
    available_columns = {name.lower() for name in df.columns}
    agent_columns = sorted(
        {
            get_agent_slot_column(source, slot)
            for source in first_slot_columns.values()
            for slot in range(num_slots)
        }
        & available_columns
    )
    name_columns = [
        get_agent_slot_column(first_slot_columns["fullname"], slot)
        for slot in range(num_slots)
    ]
    has_name_flags = [
        F.when(F.col(quoted(name)) != NO_AGENT_PLACEHOLDER, 1).otherwise(0)
        for name in name_columns
        if name in available_columns
    ]
    observation = F.struct(
        RUN_COLUMN, sum(has_name_flags, F.lit(0)).cast("bigint").alias("agents")
    )
    latest = F.max_by(
        F.struct(
            RUN_COLUMN,
            *(
                quoted(column)
                for column in agent_columns
                if column not in (*parent_key, RUN_COLUMN)
            ),
        ),
        RUN_COLUMN,
    )
    observations = F.sort_array(F.collect_list(observation))
    listings_df = (
        _repartition_by_listing(df, parent_key)
        .groupBy(*parent_key)
        .agg(latest.alias("latest"), observations.alias("visits"))
    )
    return listings_df.select(*parent_key, "latest.*", "visits")


def load_agents(draft: Draft, batch: Batch, last_key: int) -> DataFrame:
    """Replace each listing's agents with those in its latest snapshot, which may have none.

    The table is range-partitioned by listing, and only partitions with agents of the batch's listings are rewritten.
    New agents are partitioned separately from retained rows, so rows of ended listings are not repeatedly rewritten.
    """
    mapping = batch.control["rental_agent"]
    parent_key = mapping.natural_key
    table = PartitionedTable(draft, mapping.table)
    schema = draft.schema(mapping.table, RENTAL_AGENT)
    mapping.check_fits(schema.names)
    first_slot_columns = {
        name: source
        for name in schema.names
        if name not in parent_key and (source := mapping.source(name))
    }
    listings_df = written(
        _aggregate_listing_agents(
            _with_parent_key(batch.rows, mapping),
            parent_key,
            first_slot_columns,
            batch.agent_slots,
        )
    )

    latest_df = _with_insert_date(
        agent_rows(
            listings_df,
            first_slot_columns,
            batch.agent_slots,
            keep=[*parent_key, RUN_COLUMN],
        )
    )
    new_agents_df = assign_keys(
        latest_df, mapping.surrogate_key, [*parent_key, "slot"], last_key
    )
    parent_keys_df = listings_df.select(*parent_key)
    affected_partitions = table.holding(
        lambda df: filter_by_parent_keys(df, parent_keys_df)
    )
    existing_df = table.read(affected_partitions, schema).drop(PARTITION_COLUMN)
    partition_prefix = F.concat(
        F.when(F.col(mapping.surrogate_key) > last_key, "live").otherwise("ended"),
        F.lit(draft.number),
    )
    table.replace(
        affected_partitions,
        _partition_by_listing_range(
            replace_children(existing_df, new_agents_df, parent_keys_df),
            existing_df,
            listings_df,
            mapping,
            partition_prefix,
        ),
    )

    change_counts_expr = f"transform(visits, (own, i) -> struct(own.{RUN_COLUMN}, own.agents, nvl(get(visits, i - 1).agents, 0L)))"
    batch_changes_df = listings_df.selectExpr(
        f"inline({change_counts_expr}) as ({RUN_COLUMN}, inserted, deleted)"
    )
    first_runs_df = listings_df.select(
        *parent_key, F.col("visits")[0][RUN_COLUMN].alias(RUN_COLUMN)
    )
    replaced_df = join_lookup(
        existing_df.select(*parent_key), first_runs_df, parent_key, "inner"
    ).selectExpr(RUN_COLUMN, "0L", "1L")
    return batch_changes_df.union(replaced_df)


def photo_rows(df: DataFrame, mapping: TableMapping, keep: Sequence[str]) -> DataFrame:
    """Unpivot the photo columns listed in the control table into one row per URL, excluding the main picture."""
    return melt(
        _with_parent_key(df, mapping),
        [*mapping.natural_key, *keep],
        _get_photo_columns(df, mapping),
        PHOTO_URL_COLUMN,
    )


def _get_photo_columns(df: DataFrame, mapping: TableMapping) -> list[str]:
    available_columns = {name.lower() for name in df.columns}
    return [
        source
        for source in mapping.sources(PHOTO_URL_COLUMN)
        if source != MAIN_PICTURE_COLUMN and source in available_columns
    ]


def _get_distinct_galleries(batch: Batch, mapping: TableMapping) -> DataFrame:
    """Deduplicate on listing and photo columns, keeping the earliest run for each combination."""
    if len(batch.runs) == 1:
        return batch.rows
    listing_key = [mapping.source(name) for name in mapping.natural_key]
    group_columns = map(
        quoted, dict.fromkeys([*listing_key, *_get_photo_columns(batch.rows, mapping)])
    )
    return (
        _repartition_by_listing(batch.rows, listing_key)
        .groupBy(*group_columns)
        .agg(F.min(RUN_COLUMN).alias(RUN_COLUMN))
    )


def load_photos(draft: Draft, batch: Batch, last_key: int) -> DataFrame:
    """Append each new (listing, URL) pair once, dated by the first run it appears in. Existing files are not rewritten.

    New files are sorted by listing, so later loads can skip the data outside their own listing ranges.
    """
    mapping = batch.control["rental_photo"]
    photo_key = [*mapping.natural_key, PHOTO_URL_COLUMN]
    existing_df = draft.read(mapping.table, RENTAL_PHOTO)
    mapping.check_fits(existing_df.columns)
    listing_keys_df = _with_parent_key(batch.keys(), mapping).select(
        *mapping.natural_key
    )
    incoming_df = photo_rows(
        _get_distinct_galleries(batch, mapping), mapping, keep=[RUN_COLUMN]
    )
    combined_df = incoming_df.unionByName(
        prefilter_by_parent_keys(existing_df, listing_keys_df).select(*photo_key),
        allowMissingColumns=True,
    )
    first_seen_df = combined_df.groupBy(*photo_key).agg(
        F.min(RUN_COLUMN).alias(RUN_COLUMN),
        F.bool_or(F.isnull(RUN_COLUMN)).alias("is_stored"),
    )
    new_photos_df = written(first_seen_df.where("not is_stored").drop("is_stored"))
    keyed_df = assign_keys(
        _with_insert_date(new_photos_df), mapping.surrogate_key, photo_key, last_key
    )
    if set(mapping.managed_columns(existing_df.schema)) - set(photo_key):
        extra_columns_df = (
            mapping.without(PHOTO_URL_COLUMN)
            .project(batch.rows, existing_df.schema, keep=[RUN_COLUMN])
            .drop(PHOTO_URL_COLUMN)
        )
        keyed_df = join_lookup(
            keyed_df, extra_columns_df, [*mapping.natural_key, RUN_COLUMN]
        )
    draft.append(
        mapping.table,
        cluster_by_key(conform_to_schema(keyed_df, existing_df.schema), photo_key),
    )
    return new_photos_df.selectExpr(RUN_COLUMN, "1L as inserted")


def sort_photos(store: TableStore) -> Release:
    """Rewrite the photo table clustered by listing. Useful for an externally written table or one with many files."""
    draft = store.draft()
    draft.replace(
        "rental_photo",
        cluster_by_key(
            draft.read("rental_photo"), ["id_rental_listing", "id_rental_photo"]
        ),
    )
    return draft.publish()


TABLE_LOADERS = {
    "rental_listings": load_history,
    "agency": load_agencies,
    "rental_agent": load_agents,
    "rental_photo": load_photos,
}
PARTITIONED_TABLES = ("rental_listings", "rental_agent")


def _with_parent_key(df: DataFrame, mapping: TableMapping) -> DataFrame:
    return df.withColumns(
        {name: F.col(mapping.source(name)) for name in mapping.natural_key}
    )


def _repartition_by_listing(df: DataFrame, listing_key: Sequence[str]) -> DataFrame:
    """Co-locate each listing's rows, one per run. They rarely share a file, so map-side aggregation saves little."""
    return df.repartition(*listing_key)


def _with_insert_date(df: DataFrame) -> DataFrame:
    return df.withColumn("row_insert_date", floor_time(RUN_COLUMN, HOUR))


def _partition_by_listing_range(
    merged_df: DataFrame,
    existing_df: DataFrame,
    batch_df: DataFrame,
    mapping: TableMapping,
    partition_prefix: Column,
) -> DataFrame:
    """Range-partition the merged rows by listing. Including the surrogate key lets a skewed listing span partitions."""
    row_count = existing_df.select().union(batch_df.select()).count()
    return assign_range_partitions(
        merged_df,
        [*mapping.natural_key, mapping.surrogate_key],
        row_count,
        partition_prefix,
    )
