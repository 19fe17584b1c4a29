"""Schema evolution: add columns and their control rows to a live warehouse between loads."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.operators.columns import conform_to_schema
from rooftree.operators.evolve import SchemaChangeError
from rooftree.operators.joins import new_records
from rooftree.operators.mapping import Control, MappingError, ColumnRole, TableMapping
from rooftree.plans.warehouse.job import CONTROL
from rooftree.plans.warehouse.loads import (
    TABLE_LOADERS,
    PARTITIONED_TABLES,
    PHOTO_URL_COLUMN,
)
from rooftree.runtime import create_local_df
from rooftree.schemas import CONTROL_MAP, TABLE_SCHEMAS, merge_schemas
from rooftree.sources.parts import PARTITION_COLUMN, PartitionedTable
from rooftree.sources.store import Draft, Release, TableStore


def widen(
    store: TableStore,
    columns_by_table: Mapping[str, StructType],
    control_df: DataFrame,
    staging_columns: Collection[str],
) -> Release:
    """Add the columns in `columns_by_table` and append `control_df` to the control table in a single release.

    No files are rewritten: existing rows keep their keys and values, and read as null in the new columns.
    The operation is idempotent, as columns and control rows that already exist are skipped.

    `staging_columns` lists the available source columns. An invalid control row raises `MappingError`, and
    a column that exists with a different type raises `SchemaChangeError`. Nothing is published in either case.
    """
    draft = store.draft()
    new_mappings = Control.read(control_df).mappings
    if unknown_tables := {*columns_by_table, *new_mappings} - TABLE_LOADERS.keys():
        raise MappingError(
            f"The warehouse loads no table {', '.join(sorted(unknown_tables))}"
        )
    for table, new_columns in columns_by_table.items():
        _add_columns(draft, table, new_columns)

    existing_control_df = draft.read(CONTROL, CONTROL_MAP)
    draft.append(
        CONTROL,
        new_records(
            conform_to_schema(control_df, CONTROL_MAP).distinct(),
            existing_control_df,
            CONTROL_MAP.names,
        ),
    )
    control_table = Control.read(draft.read(CONTROL))
    for table in new_mappings:
        _check_loadable(
            control_table[table],
            draft.schema(table, TABLE_SCHEMAS[table]),
            staging_columns,
        )
    return draft.publish()


def _add_columns(draft: Draft, table: str, new_columns: StructType) -> None:
    existing_schema = draft.schema(table, TABLE_SCHEMAS[table])
    existing_types = {field.name.lower(): field.dataType for field in existing_schema}
    for field in new_columns:
        if existing_types.get(field.name.lower(), field.dataType) != field.dataType:
            raise SchemaChangeError(
                f"{table} already has a column {field.name} of another type"
            )
    merged_schema = merge_schemas(existing_schema, new_columns)
    if merged_schema == existing_schema:
        return
    empty_df = create_local_df(draft.store.spark, [], merged_schema)
    partitioned_table = PartitionedTable(draft, table)
    if table in PARTITIONED_TABLES and partitioned_table.is_parted:
        partitioned_table.replace(
            [], empty_df.withColumn(PARTITION_COLUMN, F.lit("none"))
        )
    else:
        draft.append(table, empty_df)


def _check_loadable(
    mapping: TableMapping, target_schema: StructType, staging_columns: Collection[str]
) -> None:
    if unknown_roles := {rule.role for rule in mapping.rules} - set(ColumnRole):
        raise MappingError(
            f"The control table gives {mapping.table} unknown roles: {sorted(map(str, unknown_roles))}"
        )
    loaded_columns = mapping.loaded_columns(target_schema)
    mapping.check_fits(loaded_columns)
    mapping.check_sources(staging_columns)
    # Photo URL columns are unpivoted into rows; every other target column allows only one source column.
    for name in loaded_columns:
        if (mapping.table, name) != ("rental_photo", PHOTO_URL_COLUMN):
            mapping.source(name)
