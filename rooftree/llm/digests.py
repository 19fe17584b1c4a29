"""Streaming SHA-256 of texts that are stored in parts and may be too large to concatenate."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from rooftree.llm.tasks import iter_rows, rows_to_column_batches, map_batches


def sha256_concat_by_key(parts: DataFrame, key: str, separator: str) -> DataFrame:
    """Return the hex `sha256` of each `key`'s `part` values, ordered by `part_no` and joined with `separator`.

    SHA-256 is sequential, so a single task reads all parts of a key, holding only a few in memory at a time.
    """
    sorted_parts = (
        parts.select("part", key, "part_no")
        .repartition(key)
        .sortWithinPartitions(key, "part_no")
    )
    hash_batches = partial(_hash_groups, key, separator)
    schema = f"{key} {dict(parts.dtypes)[key]}, sha256 string"
    return map_batches(
        sorted_parts,
        lambda batches: rows_to_column_batches(hash_batches(batches)),
        schema,
    )


def _hash_groups(
    key: str, separator: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, Any]]:
    for key_value, rows in groupby(iter_rows(batches), itemgetter(key)):
        hasher = hashlib.sha256(next(rows)["part"].encode())
        for row in rows:
            hasher.update((separator + row["part"]).encode())
        yield {key: key_value, "sha256": hasher.hexdigest()}
