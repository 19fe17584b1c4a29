"""Referential integrity checks for the warehouse and type conversion checks for the control table mappings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from rooftree.functions.text import quoted
from rooftree.operators.constraints import count_orphans
from rooftree.operators.mapping import ColumnRule, TableMapping
from rooftree.runtime import create_local_df
from rooftree.schemas import INT, STRING, build_schema, get_column_types

# Conversion outcomes use one-letter codes so that deduplication only shuffles a short string per row.
_EMPTY = "E"
_LOST = "L"
_ROUNDED = "R"
_KEPT = "K"


class ParentKey(NamedTuple):
    """The column a foreign key references, with an optional filter on the parent table."""

    table: str
    column: str
    condition: str = "true"


class ForeignKey(NamedTuple):
    """A child column whose values must exist in the parent key column."""

    child_table: str
    child_column: str
    parent: ParentKey


def _geo_parent_key(level: str, column: str = "id_place") -> ParentKey:
    return ParentKey("geo_dim", column, f"geo_level = '{level}'")


FOREIGN_KEYS = (
    ForeignKey("rental_listings", "id_agency_tm", ParentKey("agency", "id_agency_tm")),
    ForeignKey("rental_listings", "id_suburb_tm", _geo_parent_key("suburb", "id_tm")),
    ForeignKey(
        "rental_agent",
        "id_rental_listing",
        ParentKey("rental_listings", "id_listing_tm"),
    ),
    ForeignKey(
        "rental_photo",
        "id_rental_listing",
        ParentKey("rental_listings", "id_listing_tm"),
    ),
    ForeignKey("location_bridge", "id_region", _geo_parent_key("region")),
    ForeignKey("location_bridge", "id_district", _geo_parent_key("district")),
    ForeignKey("location_bridge", "id_suburb", _geo_parent_key("suburb")),
    ForeignKey("adjacent_suburbs", "id_suburb", _geo_parent_key("suburb")),
    ForeignKey("adjacent_suburbs", "id_suburb_adjacent", _geo_parent_key("suburb")),
)


def find_orphan_keys(
    read_table: Callable[[str], DataFrame],
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Return one row of orphan counts per foreign key. `read_table` loads a table by name."""
    parents = list(dict.fromkeys(fk.parent for fk in foreign_keys))
    parent_key_dfs = (
        read_table(parent.table)
        .where(parent.condition)
        .selectExpr(f"{index} as parent", f"{parent.column} as key")
        for index, parent in enumerate(parents)
    )
    child_key_dfs = (
        read_table(fk.child_table).selectExpr(
            f"{index} as check_no",
            f"{parents.index(fk.parent)} as parent",
            f"{fk.child_column} as key",
        )
        for index, fk in enumerate(foreign_keys)
    )
    orphan_counts = count_orphans(
        reduce(DataFrame.union, child_key_dfs),
        reduce(DataFrame.union, parent_key_dfs),
        by=["check_no"],
    )
    checks = create_local_df(
        orphan_counts.sparkSession,
        [
            (index, fk.child_table, fk.child_column)
            for index, fk in enumerate(foreign_keys)
        ],
        build_schema(check_no=INT, child_table=STRING, child_column=STRING),
    )
    return (
        checks.join(orphan_counts, "check_no", "left")
        .drop("check_no")
        .fillna(0, ["checked_rows", "orphan_rows", "orphan_keys"])
    )


def count_conversion_losses(
    staging: DataFrame, mapping: TableMapping, target_schema: StructType
) -> DataFrame:
    """Return the source and target types and the `filled`, `lost` and `rounded` counts for each mapping rule.

    Rules without a source column are skipped. A column missing from staging or the target schema
    has a null type and null counts.
    """
    source_types = {field.name.lower(): field.dataType for field in staging.schema}
    target_types = get_column_types(target_schema)
    rule_rows, outcomes = [], []
    for rule in (rule for rule in mapping.rules if rule.source):
        types = source_types.get(rule.source), target_types.get(rule.destination)
        rule_no = None if None in types else len(outcomes)
        rule_rows.append(
            (
                rule_no,
                rule.source,
                rule.destination,
                *(dtype and dtype.simpleString() for dtype in types),
            )
        )
        if rule_no is not None:
            outcomes.append(_classify_conversion(rule, *types))

    schema = build_schema(
        rule_no=INT,
        source_column=STRING,
        dest_column=STRING,
        source_type=STRING,
        dest_type=STRING,
    )
    counts = _count_outcomes(staging, outcomes)
    report = create_local_df(staging.sparkSession, rule_rows, schema).join(
        counts, "rule_no", "left"
    )
    default_count = F.when(F.col("rule_no").isNotNull(), 0)
    return report.withColumns(
        {
            name: F.coalesce(name, default_count)
            for name in ("filled", "lost", "rounded")
        }
    ).drop("rule_no")


def _classify_conversion(
    rule: ColumnRule, source_type: DataType, target_type: DataType
) -> Column:
    """Return the outcome code for converting the rule's source value to the target type."""
    value = F.col(quoted(rule.source))
    converted = rule.stored_form(value, source_type, target_type)
    outcome = F.when(F.isnull(value), _EMPTY).when(F.isnull(converted), _LOST)
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        outcome = outcome.when(value != converted, _ROUNDED)
    return outcome.otherwise(_KEPT)


def _count_outcomes(staging: DataFrame, outcomes: Sequence[Column]) -> DataFrame:
    pattern_counts = (
        staging.select("row_id", F.concat(*outcomes).alias("letters"))
        .distinct()
        .groupBy("letters")
        .count()
    )
    outcome = F.col("letter")
    conditions = {
        "filled": outcome != _EMPTY,
        "lost": outcome == _LOST,
        "rounded": outcome == _ROUNDED,
    }
    return (
        pattern_counts.select(
            "count", F.posexplode(F.split("letters", "")).alias("rule_no", "letter")
        )
        .groupBy("rule_no")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
