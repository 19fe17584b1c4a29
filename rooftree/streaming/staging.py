"""Streaming jobs over staging rows: agencies, new photos, rent alerts and hourly supply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rooftree.functions.numbers import positive_or_null
from rooftree.functions.times import HOUR, floor_time, run_label
from rooftree.operators.dedup import first_per_key
from rooftree.operators.joins import filter_by_parent_keys, new_records
from rooftree.operators.mapping import TableMapping
from rooftree.operators.merge import upsert
from rooftree.operators.ordered import OrderedGroups, lag_value
from rooftree.operators.reshape import melt
from rooftree.plans.warehouse.snapshots import LISTING_ID
from rooftree.schemas import AGENCY, PHOTO_LEAVES, RENTAL_PHOTO, RUN_COLUMN
from rooftree.sources.parts import cluster_by_key
from rooftree.sources.store import Draft, TableStore
from rooftree.streaming.sink import (
    RUN_LABEL_COLUMN,
    merge_into_state,
    read_run_partitions,
    start_merge_stream,
)

NEW_PHOTOS_TABLE = "new_photos"
ALERTS_TABLE = "rent_alerts"
SUPPLY_TABLE = "hourly_supply"
LOADED_PHOTO_SLOTS = 19
_OBSERVATIONS_TABLE = "rent_observations"
_LAST_RENTS_TABLE = "last_rents"
_LAST_RENTS_CUTOFF_NOTE = "last rents are those before"


def upsert_agencies(
    staging: DataFrame,
    store: TableStore,
    mapping: TableMapping,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert streamed agencies into the agency dimension.

    The streaming state holds the first row of each agency's latest run, so a late row never
    overwrites newer values.
    """
    natural_key = mapping.natural_key
    agency_schema = store.read(mapping.table, AGENCY).schema
    attributes = [
        name
        for name in mapping.loaded_columns(agency_schema)
        if name not in natural_key
    ]
    agencies = mapping.project(
        staging, agency_schema, keep=[RUN_COLUMN, "row_id"]
    ).dropna(subset=natural_key)
    attributes_struct = F.struct(
        *attributes, floor_time(RUN_COLUMN, HOUR).alias("row_insert_date")
    )
    latest_agencies = agencies.groupBy(*natural_key).agg(
        F.min_by(
            attributes_struct, F.struct(-F.unix_micros(RUN_COLUMN), "row_id")
        ).alias("winner")
    )

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        max_surrogate_key = draft.last_key(mapping.table, mapping.surrogate_key)
        existing_agencies = draft.read(mapping.table, AGENCY)
        draft.replace(
            mapping.table,
            upsert(
                existing_agencies,
                batch_df,
                natural_key,
                mapping.surrogate_key,
                max_surrogate_key,
            ),
        )

    return start_merge_stream(
        latest_agencies.select(*natural_key, "winner.*"),
        store,
        mapping.table,
        merge_batch,
        every,
    )


def append_new_photos(
    staging: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each (listing, URL) pair that is not in `rental_photo` to `new_photos`, without duplicates."""
    listings = staging.dropna(subset=LISTING_ID).withColumnRenamed(
        LISTING_ID, "id_rental_listing"
    )
    listing_photos = melt(
        listings, ["id_rental_listing"], PHOTO_LEAVES[:LOADED_PHOTO_SLOTS], "photo_url"
    )

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        existing_photos = (
            draft.read("rental_photo", RENTAL_PHOTO)
            .select(*batch_df.columns)
            .union(draft.read(NEW_PHOTOS_TABLE, batch_df.schema))
        )
        existing_for_batch = filter_by_parent_keys(
            existing_photos, batch_df.select("id_rental_listing")
        )
        draft.append(
            NEW_PHOTOS_TABLE,
            cluster_by_key(
                new_records(batch_df.distinct(), existing_for_batch, batch_df.columns),
                batch_df.columns,
            ),
        )

    return start_merge_stream(
        listing_photos, store, NEW_PHOTOS_TABLE, merge_batch, every
    )


def raise_rent_alerts(
    staging: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain `rent_alerts`, with one alert for each change in a listing's rent.

    A late row can invalidate alerts for its own run and later runs, so those are recomputed.
    """
    observations = staging.select(
        LISTING_ID,
        RUN_COLUMN,
        "row_id",
        positive_or_null(F.col("rentperweek")).alias("new_rent"),
        run_label(RUN_COLUMN).alias(RUN_LABEL_COLUMN),
    )

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        affected_runs = merge_into_state(
            draft,
            _OBSERVATIONS_TABLE,
            batch_df,
            lambda df: first_per_key(df, [LISTING_ID, RUN_COLUMN], ["row_id"]),
        )
        labels_to_recompute = [
            label
            for label in draft.partitions(_OBSERVATIONS_TABLE)
            if affected_runs.labels and label >= affected_runs.labels[0]
        ]
        recent_observations = read_run_partitions(
            draft, _OBSERVATIONS_TABLE, labels_to_recompute
        )
        alerts = rent_alerts(
            recent_observations.unionByName(
                _get_last_rents_before(
                    draft, labels_to_recompute[0], recent_observations
                )
            )
            if labels_to_recompute
            else recent_observations
        )
        draft.replace_partitions(
            ALERTS_TABLE, alerts, RUN_LABEL_COLUMN, labels_to_recompute
        )

    return start_merge_stream(
        observations.dropna(), store, ALERTS_TABLE, merge_batch, every
    )


def _get_last_rents_before(
    draft: Draft, label: str, recent_observations: DataFrame
) -> DataFrame:
    """Return the latest observation before run `label` for at least the listings in `recent_observations`.

    The `last_rents` table is updated incrementally, so older runs are only rescanned when late data arrives.
    """

    def get_latest_per_listing(observations: DataFrame) -> DataFrame:
        return first_per_key(observations, [LISTING_ID], [F.desc(RUN_COLUMN)])

    def read_observations(start_label: str, end_label: str) -> DataFrame:
        run_labels = [
            run
            for run in draft.partitions(_OBSERVATIONS_TABLE)
            if start_label <= run < end_label
        ]
        return read_run_partitions(draft, _OBSERVATIONS_TABLE, run_labels)

    cutoff_label = draft.notes.get(_LAST_RENTS_CUTOFF_NOTE, "")
    if label != cutoff_label:
        observations_to_merge = read_observations(
            min(label, cutoff_label), max(label, cutoff_label)
        )
        earlier_rents = draft.read(
            _LAST_RENTS_TABLE, observations_to_merge.schema
        ).where(F.col(RUN_LABEL_COLUMN) < min(label, cutoff_label))
        draft.replace(
            _LAST_RENTS_TABLE,
            get_latest_per_listing(earlier_rents.unionByName(observations_to_merge)),
        )
        draft.notes[_LAST_RENTS_CUTOFF_NOTE] = max(label, cutoff_label)
    if label < cutoff_label:
        return get_latest_per_listing(
            filter_by_parent_keys(
                read_observations("", label), recent_observations.select(LISTING_ID)
            )
        )
    return draft.read(_LAST_RENTS_TABLE)


def rent_alerts(observations: DataFrame) -> DataFrame:
    """Return the observations whose rent differs from the previous one. Expects one row per listing and run."""
    with_previous_rent = OrderedGroups.bounded(
        observations, [LISTING_ID], [RUN_COLUMN]
    ).scan(previous_run=lag_value(RUN_COLUMN), old_rent=lag_value("new_rent"))
    return (
        with_previous_rent.frame()
        .where("old_rent != new_rent")
        .select(
            LISTING_ID,
            RUN_COLUMN,
            "previous_run",
            "old_rent",
            "new_rent",
            RUN_LABEL_COLUMN,
        )
    )


def track_hourly_supply(
    staging: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_supply`, with exact counts and rent statistics per hour and agency."""
    run_hour = floor_time(RUN_COLUMN, HOUR)
    observations = staging.dropna(subset=LISTING_ID).select(
        run_hour.alias("run_hour"),
        "agency_id",
        "row_id",
        LISTING_ID,
        positive_or_null(F.col("rentperweek")).alias("rent"),
        run_label(run_hour).alias(RUN_LABEL_COLUMN),
    )

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        affected_runs = merge_into_state(
            draft, "hourly_sightings", batch_df, DataFrame.distinct
        )
        supply = affected_runs.rows.groupBy(
            "run_hour", "agency_id", RUN_LABEL_COLUMN
        ).agg(
            F.count("*").alias("sightings"),
            F.count_distinct(LISTING_ID).alias("listings"),
            F.avg("rent").alias("mean_rent"),
            F.min("rent").alias("lowest_rent"),
        )
        draft.replace_partitions(
            SUPPLY_TABLE, supply, RUN_LABEL_COLUMN, affected_runs.labels
        )

    return start_merge_stream(observations, store, SUPPLY_TABLE, merge_batch, every)
