"""Test helpers for checking which files a job reads and writes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from rooftree.sources.store import TableStore


def list_table_files(store: TableStore, table_name: str) -> set[Path]:
    """Return the table's Parquet files in the latest release."""
    folders = (
        Path(folder.removeprefix("file:"))
        for folder in store.current().folders(table_name)
    )
    return {path for folder in folders for path in folder.rglob("*.parquet")}


def total_file_size(files: Iterable[Path]) -> int:
    """Return the total size of the files in bytes."""
    return sum(path.stat().st_size for path in files)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any job reading them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
