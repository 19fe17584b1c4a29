"""Lookups and comparisons between a batch and a table. Null keys match each other throughout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.text import quoted

MAX_KEY_RANGES = 32
# The most 64-bit words in the Bloom filter of `likely_matches`.
BLOOM_FILTER_WORDS = 1 << 19

_CELLS_PER_DOUBLING = 64
_PRESERVED_SIDES = {
    "inner": (),
    "left": ("left",),
    "right": ("right",),
    "full": ("left", "right"),
}


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup that has one row per key; the key columns of `rows` are kept.

    A null-safe condition also gives the lookup a shuffle of its own, even where it was just grouped
    by these keys. Only then can adaptive execution split the partition of a hot key in `rows`.
    """
    hidden = {key: f"_lookup_{key}" for key in keys}
    matches = " and ".join(
        f"{quoted(key)} <=> {quoted(other)}" for key, other in hidden.items()
    )
    return rows.join(lookup.withColumnsRenamed(hidden), F.expr(matches), how).drop(
        *hidden.values()
    )


def new_records(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The batch rows whose key the table lacks."""
    return join_lookup(batch, table.select(*keys).distinct(), keys, "left_anti")


def matched_records(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The batch rows whose key the table has, each once however often it is there."""
    return join_lookup(batch, table.select(*keys).distinct(), keys, "left_semi")


def bloom_prefilter(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """All rows whose key the lookup has, and a few others, found without shuffling any.

    Before an inner join, this keeps most wide rows without a match out of its shuffle. The keys are broadcast as a
    Bloom filter of bounded size, so more of the other rows pass once there are over ten keys for each of its `words`.
    """
    hashed = F.xxhash64(
        *(F.col(quoted(key)).try_cast(rows.schema[key].dataType) for key in keys)
    )
    word = F.pmod(hashed, F.lit(words))
    # A shift takes only the lowest six bits of its distance.
    distances = (F.shiftright(hashed, place).cast("int") for place in (46, 52, 58))
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), distance)
        for distance in distances
    )
    bits = first.bitwiseOR(second).bitwiseOR(third)
    bloom = lookup.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_set_bits"))
    is_likely = F.expr("_own_word = _word and (_set_bits & _own_bits) = _own_bits")
    probes = {"_own_word": word, "_own_bits": bits}
    return (
        rows.withColumns(probes)
        .join(F.broadcast(bloom), is_likely, "left_semi")
        .drop(*probes)
    )


def filter_by_parent_keys(table: DataFrame, parents: DataFrame) -> DataFrame:
    """The rows of a large table that belong to a few `parents`, whose columns are the key and are never null.

    Ranges that cover their keys are pushed into the scan. Of files that are sorted by the key, that skips all that lie
    between an old id and the recent ones.
    """
    return matched_records(
        _filter_by_key_ranges(table, parents), parents, parents.columns
    )


def prefilter_by_parent_keys(table: DataFrame, parents: DataFrame) -> DataFrame:
    """All `children_of` some parents and a few other rows. However many the parents are, the table is not shuffled."""
    return bloom_prefilter(
        _filter_by_key_ranges(table, parents), parents, parents.columns
    )


def _filter_by_key_ranges(table: DataFrame, parents: DataFrame) -> DataFrame:
    extent = parents.agg(
        *(bound(key) for key in parents.columns for bound in (F.min, F.max))
    ).first()
    for key, lowest, highest in zip(parents.columns, extent[::2], extent[1::2]):
        table = table.where(F.col(key).between(lowest, highest))
        if (
            isinstance(highest, int)
            and len(ranges := _key_ranges(parents, key, highest)) > 1
        ):
            name = quoted(key)
            table = table.where(
                " or ".join(
                    f"{name} >= {low} and {name} <= {high}" for low, high in ranges
                )
            )
    return table


def _key_ranges(parents: DataFrame, key: str, highest: int) -> list[tuple[int, int]]:
    """At most `MAX_KEY_RANGES` that cover an integer key and leave out its widest gaps.

    Keys are put in cells that widen with their distance from the highest, so at most 4,097 cells are collected.
    """
    distance = F.lit(float(highest)) - F.col(key).cast("double")
    cells = parents.groupBy(F.floor(F.log2(distance + 1) * _CELLS_PER_DOUBLING)).agg(
        F.min(key), F.max(key)
    )
    cells = sorted(cell[1:] for cell in cells.collect())
    gaps = [(high, low) for (_, high), (low, _) in pairwise(cells) if low > high + 1]
    widest = nlargest(MAX_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    edges = sorted(edge for gap in widest for edge in gap)
    return list(zip([cells[0][0], *edges[1::2]], [*edges[::2], highest]))


def missing_records(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The stored rows whose key the batch lacks."""
    return new_records(table, batch, keys)


def table_lookup(
    batch: DataFrame,
    table: DataFrame,
    keys: Mapping[str, str],
    returning: Sequence[str] = (),
    *,
    condition: Column | None = None,
    suffix: str = "_lookup",
    how: str = "left",
    indicator: str = "match_state",
) -> DataFrame:
    """Look up a batch in the rows of a table that meet `condition`.

    `keys` maps batch columns to table columns; the result has them once, under the table's names.
    A returned column that the batch has too takes `suffix`. A key stored several times gives a row
    for each. `how` says whose unmatched rows stay ('inner', 'left', 'right' or 'full'), and
    `indicator` holds 'both', 'left_only' or 'right_only'.
    """
    if how not in _PRESERVED_SIDES:
        raise ValueError(f"how must be one of {sorted(_PRESERVED_SIDES)}, not {how!r}")
    key_names = list(keys.values())
    left = batch.withColumnsRenamed(dict(keys))
    right = (table if condition is None else table.where(condition)).select(
        *key_names,
        *(
            F.col(name).alias(name + suffix if name in left.columns else name)
            for name in returning
        ),
    )
    # A full outer join could not be split on a hot key; a left join and an anti join both can.
    kept = _PRESERVED_SIDES[how]
    marked = right.withColumn(indicator, F.lit("both"))
    found = join_lookup(left, marked, key_names, "left" if "left" in kept else "inner")
    found = found.fillna({indicator: "left_only"})
    if "right" not in kept:
        return found
    unmatched = missing_records(right, left, key_names).withColumn(
        indicator, F.lit("right_only")
    )
    return found.unionByName(unmatched, allowMissingColumns=True)
