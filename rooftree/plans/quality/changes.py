"""Change detection between runs, and between a snapshot and the warehouse.

Use these reports to diagnose a load that changes far more rows than expected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.text import quoted
from rooftree.functions.values import to_canonical_strings
from rooftree.operators.calendar import RunCalendar, list_runs
from rooftree.operators.columns import columns_matching
from rooftree.operators.dedup import first_per_key
from rooftree.operators.joins import join_lookup, matched_records, missing_records
from rooftree.operators.mapping import ColumnRule, TableMapping
from rooftree.operators.ordered import OrderedGroups, lead_value, lag_value
from rooftree.operators.versions import HistoryLayout, is_current
from rooftree.plans.quality.staging import with_content_hash
from rooftree.plans.warehouse.loads import agency_rows, photo_rows
from rooftree.plans.warehouse.snapshots import LISTING_ID
from rooftree.runtime import create_local_df
from rooftree.schemas import INT, RUN_COLUMN, STRING, build_schema

CHANGE_TYPES = ("new_listings", "returned", "changed", "unchanged", "missing")


def count_run_changes(staging: DataFrame) -> DataFrame:
    """Count each run's listings in each of the `CHANGE_TYPES`, relative to the previous run."""
    calendar = RunCalendar.of(staging.sparkSession, list_runs(staging))
    hashed_df = with_content_hash(staging.dropna(subset=LISTING_ID)).select(
        RUN_COLUMN, LISTING_ID, "row_id", "digest"
    )
    observations = calendar.with_next_run(
        first_per_key(hashed_df, [RUN_COLUMN, LISTING_ID], ["row_id"])
    )
    with_lag_lead = OrderedGroups.bounded(
        observations, [LISTING_ID], [RUN_COLUMN]
    ).scan(
        before=lag_value(F.struct("next_run", "digest")),
        seen_again=lead_value(RUN_COLUMN),
    )
    change_type = (
        F.when(F.isnull("before"), "new_listings")
        .when(F.col("before.next_run") != F.col(RUN_COLUMN), "returned")
        .when(F.col("before.digest") != F.col("digest"), "changed")
        .otherwise("unchanged")
    )
    next_change_type = F.when(
        ~F.col("seen_again").eqNullSafe(F.col("next_run")), "missing"
    )
    events = with_lag_lead.frame().select(
        F.stack(F.lit(2), RUN_COLUMN, change_type, "next_run", next_change_type).alias(
            RUN_COLUMN, "kind"
        )
    )
    counts = events.groupBy(RUN_COLUMN).agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in CHANGE_TYPES)
    )
    return calendar.runs.select(RUN_COLUMN).join(counts, RUN_COLUMN, "left").fillna(0)


def _compare_with_current(
    snapshot: DataFrame, history: DataFrame, layout: HistoryLayout
) -> DataFrame:
    """Compare current rows with their snapshot listing, returning the sorted names of changed columns in `differing`."""
    key = list(layout.natural_key)
    incoming = snapshot.selectExpr(
        *key, f"struct({', '.join(map(quoted, layout.tracked))}) as incoming"
    )
    diff_sql = ", ".join(
        f"if({quoted(name)} <=> incoming.{quoted(name)}, null, '{name}')"
        for name in sorted(layout.tracked)
    )
    return join_lookup(history.where(is_current()), incoming, key, "inner").selectExpr(
        *key, layout.surrogate_key, f"array_compact(array({diff_sql})) as differing"
    )


def preview_changes(
    snapshot: DataFrame, history: DataFrame, layout: HistoryLayout
) -> DataFrame:
    """Return the listings in a mapped snapshot that would get a new version, with the change type and changed columns."""
    key = list(layout.natural_key)
    version_key = layout.surrogate_key
    diffs = (
        _compare_with_current(snapshot, history, layout)
        .groupBy(*key)
        .agg(
            F.max(version_key).alias(version_key),
            F.max_by("differing", version_key).alias("changed_columns"),
            F.bool_or(F.array_size("differing") == 0).alias("is_unchanged"),
        )
    )
    existing_keys = history.select(*key).distinct().withColumn("is_known", F.lit(True))
    listings = (
        snapshot.select(*key).join(diffs, key, "left").join(existing_keys, key, "left")
    )
    change_type = (
        F.when(F.isnull("is_known"), "new")
        .when(F.isnull(version_key), "returned")
        .otherwise("changed")
    )
    return listings.where("is_unchanged is not true").select(
        *key,
        change_type.alias("change_kind"),
        version_key,
        F.coalesce("changed_columns", F.array()).alias("changed_columns"),
    )


def profile_mismatches(
    snapshot: DataFrame, history: DataFrame, layout: HistoryLayout
) -> DataFrame:
    """For each tracked column, count the snapshot values that match no current row, overall and for their own listing.

    A column that is corrupted during the load stands out because nearly all of its values are unmatched.
    """
    columns_df = create_local_df(
        snapshot.sparkSession,
        enumerate(layout.tracked),
        build_schema(position=INT, column_name=STRING),
    )
    unmatched_counts = _count_unmatched_values(
        snapshot, history.where(is_current()), layout.tracked
    )
    differing_counts = _count_differing_listings(
        _compare_with_current(snapshot, history, layout), layout.natural_key
    )
    return (
        columns_df.join(unmatched_counts, "position", "left")
        .join(differing_counts, "column_name", "left")
        .drop("position")
        .fillna(0)
    )


def _count_unmatched_values(
    snapshot: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    def unpivot(df: DataFrame, is_stored: bool) -> DataFrame:
        values = F.posexplode(to_canonical_strings(df.schema, columns)).alias(
            "position", "value"
        )
        return df.select(values, F.lit(is_stored).alias("is_stored"))

    grouped_values = (
        unpivot(snapshot, False)
        .union(unpivot(current, True))
        .groupBy("position", "value")
    )
    unmatched_df = grouped_values.agg(
        F.count("*").alias("rows"), F.bool_or("is_stored").alias("is_stored")
    ).where("not is_stored")
    return unmatched_df.groupBy("position").agg(
        F.sum("rows").alias("unmatched_rows"), F.count("*").alias("unmatched_values")
    )


def _count_differing_listings(diffs: DataFrame, key: Sequence[str]) -> DataFrame:
    # Append a null sentinel to every row, so its count equals the listing's number of current rows.
    exploded_df = diffs.select(
        *key,
        F.explode(F.array_append("differing", F.lit(None).cast("string"))).alias(
            "column_name"
        ),
    )
    counts = exploded_df.groupBy(*key, "column_name").count()
    differs_in_all_rows = F.col("count") == F.max("count").over(
        Window.partitionBy(*key)
    )
    differing_df = counts.withColumn("in_all", differs_in_all_rows).where("in_all")
    return differing_df.groupBy("column_name").agg(
        F.count("*").alias("differing_listings")
    )


def preview_overwrites(
    snapshot: DataFrame, agencies: DataFrame, mapping: TableMapping
) -> DataFrame:
    """Return the stored agency values that loading a snapshot would overwrite; the dimension keeps no history (SCD Type 1)."""
    key = mapping.natural_key
    attributes = [
        name for name in mapping.loaded_columns(agencies.schema) if name not in key
    ]
    values = to_canonical_strings(agencies.schema, attributes)
    incoming = agency_rows(snapshot, mapping, agencies.schema).select(
        *key, values.alias("new_value")
    )
    joined_df = agencies.select(
        *key, F.lit(attributes).alias("column_name"), values.alias("old_value")
    ).join(incoming, key)
    unpivoted_df = joined_df.select(
        *key, F.inline(F.arrays_zip("column_name", "old_value", "new_value"))
    )
    return unpivoted_df.where("old_value is distinct from new_value")


def find_withdrawn_photos(
    snapshot: DataFrame, photos: DataFrame, mapping: TableMapping
) -> DataFrame:
    """Return the stored photos of a snapshot's listings that are in none of their photo columns. Loads never delete them."""
    listing_keys = snapshot.select(
        *(F.col(mapping.source(name)).alias(name) for name in mapping.natural_key)
    )
    photo_columns = columns_matching(snapshot.columns, r"photourls_\d+")
    photo_rules = [ColumnRule(column.lower(), "photo_url") for column in photo_columns]
    snapshot_photos = photo_rows(
        snapshot, TableMapping(mapping.table, [*mapping.rules, *photo_rules]), keep=[]
    )
    return missing_records(
        matched_records(photos, listing_keys, listing_keys.columns),
        snapshot_photos,
        snapshot_photos.columns,
    )
