"""Atomic multi-table commits.

Parquet does not support updates, and overwriting a folder deletes it before the new rows are written. Jobs
therefore write to new folders, then commit a small numbered manifest, a *release*, that lists the folders of
each table. Readers use the latest release, so they never see output from a failed or in-progress job.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftree.functions.text import quoted
from rooftree.operators.keys import max_key
from rooftree.runtime import run_in_parallel, create_local_df
from rooftree.schemas import build_schema, get_column_types
from rooftree.sources.files import HadoopFolder

log = logging.getLogger(__name__)


class ConcurrentPublishError(RuntimeError):
    """Raised when another job published first, so this job's draft is based on a stale release."""


@dataclasses.dataclass(frozen=True)
class _TableMetadata:
    schema: dict[str, Any]
    folders: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"


class Release:
    """A snapshot of a store's tables as committed by one job, with small JSON metadata in `notes`."""

    def __init__(
        self,
        store: TableStore,
        number: int,
        tables: dict[str, _TableMetadata],
        notes: dict[str, Any],
    ):
        self.store = store
        self.number = number
        self.notes = notes
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        """The table names, in alphabetical order."""
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, for readers outside Spark."""
        return list(self._tables[name].folders)

    def partitions(self, name: str) -> list[str]:
        """Return the sorted partition values of a table written by `Draft.replace_partitions`."""
        return sorted(map(_parse_partition_value, self.folders(name)))

    def schema(self, name: str, default_schema: StructType | None = None) -> StructType:
        """Return a table's schema without listing files, or `default_schema` if the table does not exist."""
        return (
            default_schema
            if default_schema and name not in self
            else StructType.fromJson(self._tables[name].schema)
        )

    def read(self, name: str, default_schema: StructType | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame with `default_schema` if the table does not exist."""
        if name not in self:
            if default_schema is None:
                raise KeyError(f"No table {name!r} in {self.store.root}")
            return create_local_df(self.store.spark, [], default_schema)
        return self.read_folders(name, self.folders(name))

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """Read only the given `folders` of a table."""
        spark = self.store.spark
        metadata = self._tables[name]
        schema = self.schema(name)
        if not folders:
            return create_local_df(spark, [], schema)
        reader = spark.read.format(metadata.file_format).schema(schema)
        if not metadata.partition_by:
            return reader.load(folders)
        df = reader.option("basePath", f"{self.store.root}/{name}").load(folders)
        return df.selectExpr(*map(quoted, schema.names))

    def last_key(self, name: str, key: str) -> int:
        """Return a table's maximum surrogate key, or 0 if the table is empty or does not exist."""
        return max_key(self.read(name), key) if name in self else 0

    def draft(self) -> Draft:
        """Create a draft of the next release, inheriting this release's tables and notes."""
        return Draft(self.store, self.number + 1, dict(self._tables), dict(self.notes))


class Draft(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers until `publish`."""

    def adopt(self, name: str, schema: StructType, *paths: str) -> None:
        """Register external Parquet files as a new table without copying or modifying them."""
        if name in self:
            raise ValueError(f"{self.store.root} already has a table {name!r}")
        self._tables[name] = _TableMetadata(
            schema.jsonValue(),
            [HadoopFolder(self.store.spark, path).uri for path in paths],
        )

    def replace(self, name: str, rows: DataFrame, file_format: str = "parquet") -> None:
        """Overwrite a table with `rows`."""
        folder = self._write(name, rows, (), file_format)
        self._tables[name] = _TableMetadata(
            _serialize_schema(rows.schema), [folder], file_format=file_format
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in parallel."""
        run_in_parallel(
            self.store.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def replace_partitions(
        self, name: str, rows: DataFrame, column: str, values: Collection[str]
    ) -> None:
        """Overwrite the partitions in `values` with `rows`, for a table partitioned by a single column."""
        folder = self._write(name, rows, [column], "parquet")
        children = sorted(HadoopFolder(self.store.spark, folder).names())
        new_folders = [
            f"{folder}/{child}" for child in children if child.startswith(f"{column}=")
        ]
        retained_folders = (
            [
                path
                for path in self.folders(name)
                if _parse_partition_value(path) not in values
            ]
            if name in self
            else []
        )
        self._tables[name] = _TableMetadata(
            _serialize_schema(rows.schema),
            [*retained_folders, *new_folders],
            partition_by=[column],
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows and return them as stored. Schemas are merged by name; missing columns read as null."""
        metadata = self._tables.get(name) or _TableMetadata(
            _serialize_schema(rows.schema), partition_by=partition_by
        )
        existing_types = get_column_types(StructType.fromJson(metadata.schema))
        incoming_types = get_column_types(rows.schema)
        for column in existing_types.keys() & incoming_types.keys():
            if (
                existing_types[column].simpleString()
                != incoming_types[column].simpleString()
            ):
                raise TypeError(
                    f"{name}.{column} holds {existing_types[column]}, not {incoming_types[column]}"
                )
        folder = self._write(name, rows, metadata.partition_by, metadata.file_format)
        self._tables[name] = dataclasses.replace(
            metadata,
            schema=build_schema(**(existing_types | incoming_types)).jsonValue(),
            folders=[*metadata.folders, folder],
        )
        return self.read_folders(name, [folder])

    def narrow(self, name: str, columns: Sequence[str]) -> None:
        """Restrict a table's schema to `columns`, in the given order, without rewriting any files."""
        current_schema = self.schema(name)
        projected_schema = StructType([current_schema[column] for column in columns])
        self._tables[name] = dataclasses.replace(
            self._tables[name], schema=projected_schema.jsonValue()
        )

    def restore(self, names: Iterable[str], release: Release) -> None:
        """Roll back the given tables to an earlier release."""
        for name in names:
            if name in release:
                self._tables[name] = release._tables[name]
            else:
                self._tables.pop(name, None)

    def publish(self) -> Release:
        """Commit all changes atomically, making them visible to readers."""
        tables = {
            name: dataclasses.asdict(metadata)
            for name, metadata in self._tables.items()
        }
        try:
            self.store.releases.create(
                _release_file_name(self.number),
                json.dumps({"tables": tables, "notes": self.notes}),
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.store.root} already has release {self.number}"
            ) from error
        log.info("Published release %d of %s", self.number, self.store.root)
        return Release(self.store, self.number, dict(self._tables), dict(self.notes))

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str], file_format: str
    ) -> str:
        folder = f"{self.store.root}/{name}/write_id=r{self.number}-{uuid.uuid4().hex}"
        rows.write.format(file_format).partitionBy(*partition_by).save(folder)
        log.info("Wrote %s", folder)
        return folder


class TableStore:
    """A folder of tables and their releases. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopFolder(spark, root).uri
        self.releases = HadoopFolder(spark, f"{self.root}/releases")

    def current(self) -> Release:
        """Return the latest release. Release numbers are contiguous, so a binary search avoids listing them all."""

        def is_unused(number: int) -> bool:
            return _release_file_name(number) not in self.releases

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return self.release(bisect_left(range(1, upper_bound), True, key=is_unused))

    def release(self, number: int) -> Release:
        """Load a release by number. Release 0 is the empty store."""
        if number == 0:
            return Release(self, 0, {}, {})
        manifest = json.loads(self.releases.read(_release_file_name(number)))
        tables = {
            name: _TableMetadata(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        return Release(self, number, tables, manifest["notes"])

    def read(self, name: str, default_schema: StructType | None = None) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(name, default_schema)

    def draft(self) -> Draft:
        """Create a draft based on the latest release."""
        return self.current().draft()


def _release_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _serialize_schema(schema: StructType) -> dict[str, Any]:
    return build_schema(**get_column_types(schema)).jsonValue()
