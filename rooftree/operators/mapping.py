"""Staging-to-warehouse column mappings defined by a control table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rooftree.functions.text import quoted
from rooftree.functions.times import extract_date_payload, decode_wrapped_date
from rooftree.functions.values import cast_for_storage, needs_conversion
from rooftree.runtime import collect_bounded
from rooftree.schemas import STRING, TIMESTAMP

MAX_CONTROL_ROWS = 100_000


class MappingError(ValueError):
    """Raised when the control table's mapping for a table is missing or invalid."""


class ColumnRole(StrEnum):
    """Role of a destination column. Values match the control table's `col_type`."""

    SURROGATE_KEY = "pk"
    NATURAL_KEY = "mapping"
    WRAPPED_DATE = "datetime"
    AUDIT = "metadata"
    ATTRIBUTE = "attribute"


class ColumnRule(NamedTuple):
    """One control table row. `source` is a lowercase, unquoted staging column name."""

    source: str | None
    destination: str
    role: str = ColumnRole.ATTRIBUTE

    def stored_form(
        self, value: Column, source_type: DataType, target_type: DataType
    ) -> Column:
        """Convert a source value to the destination type.

        A wrapped date is decoded to a timestamp. For a string destination, the text inside its
        parentheses is extracted instead.
        """
        if self.role != ColumnRole.WRAPPED_DATE:
            return cast_for_storage(value, source_type, target_type)
        if target_type == STRING:
            return extract_date_payload(value)
        return cast_for_storage(decode_wrapped_date(value), TIMESTAMP, target_type)


@dataclass(frozen=True)
class TableMapping:
    """Column mapping rules for one destination table."""

    table: str
    rules: Sequence[ColumnRule]

    def destinations(self, role: ColumnRole) -> list[str]:
        """Return the destination columns with the given role."""
        return sorted({rule.destination for rule in self.rules if rule.role == role})

    def sources(self, destination: str) -> list[str]:
        """Return the staging columns mapped to a destination column."""
        return sorted(
            {
                rule.source
                for rule in self.rules
                if rule.source and rule.destination == destination
            }
        )

    def source(self, destination: str) -> str | None:
        """Return the single staging column mapped to a destination column, or None if it is unmapped."""
        sources = self.sources(destination)
        if len(sources) > 1:
            raise MappingError(
                f"{self.table}.{destination} is fed by several columns: {', '.join(sources)}"
            )
        return sources[0] if sources else None

    @property
    def leaves(self) -> set[str]:
        """All staging columns mapped to the table."""
        return {rule.source for rule in self.rules if rule.source}

    def check_fits(self, columns: Iterable[str]) -> None:
        """Raise `MappingError` if a mapped destination is not in `columns`, since it would never be loaded."""
        if unknown_destinations := {
            rule.destination for rule in self.rules if rule.source
        } - set(columns):
            names = ", ".join(sorted(unknown_destinations))
            raise MappingError(
                f"The control table feeds columns that {self.table} cannot take: {names}"
            )

    def check_sources(self, columns: Iterable[str]) -> None:
        """Raise `MappingError` if a source column is not in `columns`, since it would load only nulls."""
        if missing_sources := self.leaves - {name.lower() for name in columns}:
            names = ", ".join(sorted(missing_sources))
            raise MappingError(
                f"The control table feeds {self.table} from columns that staging lacks: {names}"
            )

    @property
    def natural_key(self) -> list[str]:
        """The destination columns that identify a row in the source system."""
        columns = self.destinations(ColumnRole.NATURAL_KEY)
        if not columns:
            raise MappingError(
                f"No column of {self.table} has the role '{ColumnRole.NATURAL_KEY}'"
            )
        return columns

    @property
    def surrogate_key(self) -> str:
        """The destination column that holds the warehouse-generated key."""
        columns = self.destinations(ColumnRole.SURROGATE_KEY)
        if len(columns) != 1:
            raise MappingError(
                f"Exactly one column of {self.table} must have the role '{ColumnRole.SURROGATE_KEY}'"
            )
        return columns[0]

    def loaded_columns(self, target_schema: StructType) -> list[str]:
        """Return the target columns, excluding the surrogate key and audit columns."""
        generated_columns = {
            *self.destinations(ColumnRole.SURROGATE_KEY),
            *self.destinations(ColumnRole.AUDIT),
        }
        return [name for name in target_schema.names if name not in generated_columns]

    def managed_columns(self, target_schema: StructType) -> list[str]:
        """Return the `loaded_columns` that have a control row. Loads neither compare nor overwrite the others."""
        configured_columns = {rule.destination for rule in self.rules}
        return [
            name
            for name in self.loaded_columns(target_schema)
            if name in configured_columns
        ]

    def without(self, destination: str) -> TableMapping:
        """Return a copy of the mapping without the rules for `destination`."""
        return TableMapping(
            self.table, [rule for rule in self.rules if rule.destination != destination]
        )

    def project(
        self, staging_df: DataFrame, target_schema: StructType, keep: Iterable[str] = ()
    ) -> DataFrame:
        """Select the staging columns in `keep`, followed by the renamed, decoded and cast `loaded_columns`.

        A column is null if it is unmapped or its source is missing from staging. Raises `MappingError`
        if a source is mapped to a column that is not in the target schema.
        """
        self.check_fits(target_schema.names)
        target_types = {
            name: target_schema[name].dataType
            for name in self.loaded_columns(target_schema)
        }
        source_types = {
            field.name.lower(): field.dataType for field in staging_df.schema
        }
        rules = {
            rule.destination: rule
            for rule in self.rules
            if rule.source
            and rule.destination in target_types
            and self.source(rule.destination) in source_types
        }

        def build_source_expr(name: str) -> str:
            return (
                quoted(rules[name].source)
                if name in rules
                else f"cast(null as {target_types[name].simpleString()})"
            )

        renamed_df = staging_df.selectExpr(
            *map(quoted, keep),
            *(f"{build_source_expr(name)} as {quoted(name)}" for name in target_types),
        )
        return renamed_df.withColumns(
            {
                name: rule.stored_form(
                    F.col(quoted(name)), source_types[rule.source], target_types[name]
                )
                for name, rule in rules.items()
                if rule.role == ColumnRole.WRAPPED_DATE
                or needs_conversion(source_types[rule.source], target_types[name])
            }
        )


@dataclass(frozen=True)
class Control:
    """In-memory copy of a control table, keyed by destination table name."""

    mappings: Mapping[str, TableMapping]

    @classmethod
    def read(cls, control_df: DataFrame) -> Control:
        """Collect a control table to the driver. It has one row per column, so it doesn't grow with the data."""
        rules_by_table: dict[str, list[ColumnRule]] = {}
        for row in collect_bounded(control_df, MAX_CONTROL_ROWS, "control rows"):
            source = (
                row.source_col_name and row.source_col_name.replace('"', "").lower()
            )
            rules_by_table.setdefault(row.dest_table_name, []).append(
                ColumnRule(source, row.dest_col_name, row.col_type)
            )
        return cls(
            {
                table: TableMapping(table, table_rules)
                for table, table_rules in rules_by_table.items()
            }
        )

    def __getitem__(self, table: str) -> TableMapping:
        if table not in self.mappings:
            raise MappingError(f"The control table has no rows for {table}")
        return self.mappings[table]
