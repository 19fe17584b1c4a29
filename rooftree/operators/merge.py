"""DataFrame equivalents of INSERT, UPDATE and DELETE. Each returns a DataFrame for the caller to write."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.columns import conform_to_schema
from rooftree.operators.dedup import number_duplicates
from rooftree.operators.joins import join_lookup, missing_records, new_records
from rooftree.operators.keys import assign_keys


def insert_if_absent(
    target_df: DataFrame,
    batch_df: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    last_key: int,
    *,
    batch_is_distinct: bool = False,
) -> DataFrame:
    """Return the batch rows whose natural key is not in the target, with surrogate keys above `last_key`.

    Existing rows are never updated, and the batch is not deduplicated: a new key that occurs twice is
    appended twice. If the batch's keys are known to be unique, set `batch_is_distinct` to save two shuffles.
    """
    new_df = new_records(batch_df, target_df, natural_key)
    if batch_is_distinct:
        return conform_to_schema(
            assign_keys(new_df, surrogate_key, natural_key, last_key), target_df.schema
        )
    numbered_df = number_duplicates(new_df, "_copy_no")
    return conform_to_schema(
        assign_keys(numbered_df, surrogate_key, numbered_df.columns, last_key),
        target_df.schema,
    )


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    last_key: int,
    overwrite: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert a batch with one row per natural key into an SCD Type 1 dimension.

    New keys are inserted. For matched keys, the `overwrite` columns (by default, all non-key batch
    columns) take the batch's values, including nulls. Rows missing from the batch are left unchanged.
    """
    if overwrite is None:
        overwrite = [name for name in batch_df.columns if name not in natural_key]
    joined_df = join_lookup(
        target_df,
        batch_df.select(*natural_key, F.struct(*overwrite).alias("_new")),
        natural_key,
    )
    updated_df = update_where(
        joined_df,
        F.col("_new").isNotNull(),
        {name: F.col("_new")[name] for name in overwrite},
    )
    inserted_df = insert_if_absent(
        target_df,
        batch_df,
        natural_key,
        surrogate_key,
        last_key,
        batch_is_distinct=True,
    )
    return updated_df.drop("_new").unionByName(inserted_df)


def replace_children(
    target_df: DataFrame, children_df: DataFrame, parent_keys_df: DataFrame
) -> DataFrame:
    """Replace all child rows of the given parents with `children_df`.

    The columns of `parent_keys_df` form the parent key. A parent with no rows in `children_df` loses
    all its existing child rows.
    """
    return missing_records(
        target_df, parent_keys_df, parent_keys_df.columns
    ).unionByName(conform_to_schema(children_df, target_df.schema))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns on rows matching `condition`. All expressions are evaluated against the original row."""
    return df.withColumns(
        {
            name: F.when(
                condition, value.cast(df.schema[name].dataType.simpleString())
            ).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    assignments: Mapping[str, Column],
    condition: Column | None = None,
) -> DataFrame:
    """Update columns on rows whose key is in `keys_df` and that match `condition`, if given."""
    flagged_keys_df = keys_df.distinct().withColumn("_is_picked", F.lit(True))
    should_update = (
        F.col("_is_picked") if condition is None else F.col("_is_picked") & condition
    )
    return update_where(
        join_lookup(df, flagged_keys_df, keys_df.columns), should_update, assignments
    ).drop("_is_picked")
