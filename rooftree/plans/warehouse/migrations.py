"""Migrate a stored table to the latest schema version."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rooftree.operators.evolve import (
    SchemaChange,
    add_column,
    drop_column,
    evolve_schema,
    fill_nulls,
    rename_column,
    change_column_type,
)
from rooftree.schemas import BOOLEAN, DOUBLE, INT
from rooftree.sources.store import Release, TableStore

FIRST_VERSION = 1


class Migration(NamedTuple):
    """The schema changes that upgrade a table from the previous version to `version`."""

    version: int
    changes: Sequence[SchemaChange]


LISTING_MIGRATIONS = (
    # The display flags were numeric; they are dropped and re-added as boolean columns filled with nulls.
    Migration(2, [drop_column("has_gallery")]),
    Migration(
        3, [add_column("has_gallery1", BOOLEAN), add_column("is_classified1", BOOLEAN)]
    ),
    Migration(
        4,
        [
            rename_column("has_gallery1", "has_gallery"),
            rename_column("is_classified1", "is_classified"),
        ],
    ),
    Migration(5, [drop_column("data_source")]),
    Migration(6, [fill_nulls("id_agency_tm", 0)]),
    Migration(
        7,
        [
            change_column_type("latitude", DOUBLE),
            change_column_type("longitude", DOUBLE),
        ],
    ),
    Migration(
        8,
        [
            change_column_type("rent_per_week", INT),
            change_column_type("start_price", INT),
        ],
    ),
)


def get_schema_version(release: Release, table: str) -> int:
    """Return a table's current schema version."""
    return release.notes.get(_schema_version_key(table), FIRST_VERSION)


def migrate(
    store: TableStore, table: str, migrations: Sequence[Migration] = LISTING_MIGRATIONS
) -> DataFrame:
    """Apply all pending migrations in a single rewrite and return the migrated table.

    The result is written as `<table>_v<version>` and the original table name is repointed to it, so loads and reports
    use the new version. The old data remains readable in earlier releases.
    """
    draft = store.draft()
    current_version = get_schema_version(draft, table)
    existing_df = draft.read(table)
    pending = sorted(
        (migration for migration in migrations if migration.version > current_version),
        key=lambda migration: migration.version,
    )
    if not pending:
        return existing_df
    target_table = f"{table}_v{pending[-1].version}"
    draft.replace(
        target_table,
        evolve_schema(
            existing_df,
            [change for migration in pending for change in migration.changes],
        ),
    )
    draft.restore([table], store.release(0))
    draft.adopt(table, draft.read(target_table).schema, *draft.folders(target_table))
    draft.notes[_schema_version_key(table)] = pending[-1].version
    return draft.publish().read(target_table)


def _schema_version_key(table: str) -> str:
    return f"schema version of {table}"
