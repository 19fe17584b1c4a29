"""Flatten JSON with an unknown schema to one row or one column per leaf, without shuffling documents.

The type of a leaf's primary column never changes. Values of another type go to an *alternate-type column*, such as
`leaf_string_bedrooms` for '3+' in a numeric field. Values are therefore never coerced on ingestion, and files from
different runs never have conflicting types. `widen_leaves` merges each leaf's columns into their narrowest common type.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rooftree.functions.json_leaves import extract_json_leaves
from rooftree.functions.json_values import (
    boolean_field,
    integer_field,
    json_kind,
    number_field,
    text_field,
)
from rooftree.functions.numbers import format_shortest_decimal
from rooftree.functions.text import quoted
from rooftree.operators.columns import columns_matching, compute_once, select_columns
from rooftree.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, get_column_types

LEAF_PREFIX = "leaf_"

_KIND_BY_TYPE = {STRING: "string", DOUBLE: "number", BOOLEAN: "boolean"}
# SQL predicate that selects the leaves for each column type. Integers match both BIGINT and DOUBLE; BIGINT is exact.
_TYPE_PREDICATES = {
    BIGINT: "leaf.is_integer",
    **{data_type: f"leaf.kind = '{kind}'" for data_type, kind in _KIND_BY_TYPE.items()},
}
# A double represents every integer with up to this many digits exactly.
_EXACT_DIGITS = 15


class LeafNameError(ValueError):
    """Raised when leaves cannot be mapped to unique column names."""


def explode_leaves(
    df: DataFrame, json_column: str, *, hide_indexes: bool = False
) -> DataFrame:
    """Return one row per leaf from `extract_json_leaves`, with its `kind`: 'string', 'number', 'boolean' or 'null'."""
    leaves_df = df.select(
        "*", F.inline(extract_json_leaves(json_column, hide_indexes=hide_indexes))
    )
    return leaves_df.withColumn("kind", json_kind(F.col("type"))).drop(
        json_column, "type"
    )


def collect_leaves(
    df: DataFrame, json_column: str, reserved: Collection[str] = ()
) -> DataFrame:
    """Replace `json_column` with a sorted `leaves` array, naming each leaf by its lowercase path.

    A name is prefixed with `leaf_` if it is `reserved`, collides with another column, or already starts with `leaf_`.
    """
    reserved_names = {
        "leaves",
        *reserved,
        *map(str.lower, df.drop(json_column).columns),
    }

    def escape_name(name: Column) -> Column:
        needs_prefix = name.isin(*reserved_names) | name.startswith(LEAF_PREFIX)
        return F.when(needs_prefix, F.concat(F.lit(LEAF_PREFIX), name)).otherwise(name)

    def to_leaf_struct(leaf: Column) -> Column:
        return F.struct(
            escape_name(F.lower(leaf["path"])).alias("name"),
            json_kind(leaf["type"]).alias("kind"),
            leaf["value"].alias("value"),
            (leaf["type"] == "BIGINT").alias("is_integer"),
        )

    return compute_once(
        df,
        leaves=F.sort_array(
            F.transform(extract_json_leaves(json_column), to_leaf_struct)
        ),
    ).drop(json_column)


def alternate_type_column(leaf: str, data_type: DataType) -> str:
    """Return the name of a leaf's alternate-type column for `data_type`. It never collides with a leaf name."""
    return f"{LEAF_PREFIX}{data_type.simpleString()}_{leaf}"


def leaf_of(column: str) -> str:
    """Return the name of the leaf stored in a primary or alternate-type column."""
    prefixes = (alternate_type_column("", data_type) for data_type in _TYPE_PREDICATES)
    return next(
        (
            column.removeprefix(prefix)
            for prefix in prefixes
            if column.startswith(prefix)
        ),
        column,
    )


def columns_by_leaf(columns: Mapping[str, DataType]) -> dict[str, dict[DataType, str]]:
    """Group column names by leaf, then by data type."""
    leaf_columns: dict[str, dict[DataType, str]] = {}
    for name, data_type in columns.items():
        leaf_columns.setdefault(leaf_of(name), {})[data_type] = name
    return leaf_columns


def resolve_name_collisions(leaves_df: DataFrame) -> DataFrame:
    """Rename duplicate leaf names within a document to `leaf_copy2_<name>`, `leaf_copy3_<name>` and so on."""

    def disambiguate(leaf: Column, index: Column) -> Column:
        occurrence = index + 2 - F.array_position("leaves.name", leaf["name"])
        renamed = leaf.withField(
            "name", F.format_string(f"{LEAF_PREFIX}copy%d_%s", occurrence, leaf["name"])
        )
        return F.when(
            F.get("leaves", index - 1)["name"] == leaf["name"], renamed
        ).otherwise(leaf)

    return compute_once(leaves_df, leaves=F.transform("leaves", disambiguate))


def discover_columns(
    leaves_df: DataFrame,
    declared_types: Mapping[str, DataType],
    *,
    keep_empty: bool = True,
) -> dict[str, DataType]:
    """Infer the schema: the declared columns, then all others that the leaves require, with no limit on their number.

    Only leaf names and type statistics are collected to the driver. A new leaf's primary column takes its most common
    type. An all-null leaf becomes a string column, or is skipped if `keep_empty` is false. Raises `LeafNameError` if
    two leaves of one document have the same name.
    """
    exploded_df = leaves_df.select(
        F.col("leaves.name").alias("names"),
        F.posexplode("leaves").alias("position", "leaf"),
    )
    stats_df = exploded_df.groupBy("leaf.name").agg(
        F.expr("bool_or(get(names, position + 1) <=> leaf.name) as clashes"),
        F.expr(
            f"bool_or(leaf.is_integer and length(leaf.value) > {_EXACT_DIGITS}) as has_long_integer"
        ),
        F.count_if("leaf.is_integer").alias("integer"),
        *(
            F.count_if(F.col("leaf.kind") == kind).alias(kind)
            for kind in _KIND_BY_TYPE.values()
        ),
    )
    leaf_stats = sorted(stats_df.collect())
    if collisions := [leaf.name for leaf in leaf_stats if leaf.clashes]:
        raise LeafNameError(
            f"Several values flatten to one column name: {', '.join(collisions)}"
        )

    columns = dict(declared_types)
    for leaf in leaf_stats:
        required_types = _required_types(leaf, declared_types.get(leaf.name))
        if required_types or keep_empty:
            primary_type = columns.setdefault(leaf.name, _most_common_type(leaf))
            columns |= {
                alternate_type_column(leaf.name, data_type): data_type
                for data_type in required_types
                if data_type != primary_type
            }
    return columns


def _required_types(stats: Row, declared_type: DataType | None) -> list[DataType]:
    has_fraction = stats.number > stats.integer
    fits_double = (
        has_fraction or declared_type == DOUBLE
    ) and not stats.has_long_integer
    required_by_type = {
        BIGINT: stats.integer and not fits_double,
        DOUBLE: has_fraction,
        STRING: stats.string,
        BOOLEAN: stats.boolean,
    }
    return [
        data_type for data_type, is_required in required_by_type.items() if is_required
    ]


def _most_common_type(stats: Row) -> DataType:
    most_common = max(
        _KIND_BY_TYPE, key=lambda data_type: stats[_KIND_BY_TYPE[data_type]]
    )
    return (
        BIGINT
        if most_common == DOUBLE and stats.integer == stats.number
        else most_common
    )


def filter_leaves(leaves_df: DataFrame, names: Collection[str]) -> DataFrame:
    """Keep only the leaves in `names`, dropping rows that have none of them."""
    selected_leaves = F.expr(
        f"filter(leaves, leaf -> leaf.name in ({', '.join(map(_sql_literal, names))}))"
    )
    return compute_once(leaves_df, leaves=selected_leaves).where("size(leaves) > 0")


def pivot_leaves(leaves_df: DataFrame, columns: Mapping[str, DataType]) -> DataFrame:
    """Pivot the `leaves` array into `columns`. A column is null where the value does not match its type."""

    def build_value_map(data_type: DataType) -> Column:
        matching_leaves = f"filter(leaves, leaf -> {_TYPE_PREDICATES[data_type]})"
        return F.expr(
            f"map_from_entries(transform({matching_leaves}, leaf -> (leaf.name, leaf.value)))"
        )

    value_maps = {
        f"_{data_type.simpleString()}": build_value_map(data_type)
        for data_type in set(columns.values())
    }
    sql_types = (
        (name, data_type.simpleString()) for name, data_type in columns.items()
    )
    return leaves_df.withColumns(value_maps).selectExpr(
        *map(quoted, leaves_df.drop("leaves").columns),
        *(
            f"cast(_{sql_type}[{_sql_literal(leaf_of(name))}] as {sql_type}) as {quoted(name)}"
            for name, sql_type in sql_types
        ),
    )


def align_leaves(flat_df: DataFrame, stored_types: Mapping[str, DataType]) -> DataFrame:
    """Rename columns so that each leaf's primary column matches its type in `stored_types`."""
    names = []
    for name, data_type in get_column_types(flat_df.schema).items():
        if (leaf := leaf_of(name)) in stored_types:
            name = (
                leaf
                if stored_types[leaf] == data_type
                else alternate_type_column(leaf, data_type)
            )
        names.append(name)
    return flat_df.toDF(*names)


def widen_leaves(flat_df: DataFrame, fixed: Collection[str] = ()) -> DataFrame:
    """Merge the columns of each leaf not in `fixed` into one: a double if all values are numeric, otherwise a string.

    In a string column, numbers use their shortest plain decimal form and booleans become 'true' or 'false'.
    """
    leaf_columns = columns_by_leaf(get_column_types(flat_df.schema))
    mixed_leaves = {
        leaf: columns
        for leaf, columns in leaf_columns.items()
        if leaf not in fixed and [*columns.values()] != [leaf]
    }
    if not mixed_leaves:
        return flat_df
    names = dict.fromkeys(
        leaf_of(name) if leaf_of(name) in mixed_leaves else name
        for name in flat_df.columns
    )
    return select_columns(
        flat_df.withColumns(
            {
                leaf: _coalesce_to_common_type(columns)
                for leaf, columns in mixed_leaves.items()
            }
        ),
        names,
    )


def _coalesce_to_common_type(columns: Mapping[DataType, str]) -> Column:
    values = {
        data_type: F.col(quoted(columns[data_type]))
        for data_type in sorted(columns, key=BIGINT.__ne__)
    }
    if len(values) == 1 or values.keys() == {BIGINT, DOUBLE}:
        return F.coalesce(*values.values())
    return F.coalesce(
        *(
            (
                format_shortest_decimal(value)
                if data_type == DOUBLE
                else value.cast(STRING)
            )
            for data_type, value in values.items()
        )
    )


def leaves_matching(flat_df: DataFrame, pattern: str) -> Column:
    """Return a map from name to string value for the non-null leaves, of any type, whose name matches `pattern`."""
    leaf_columns = columns_by_leaf(get_column_types(flat_df.schema))
    string_casts = {
        leaf: ", ".join(f"string({quoted(name)})" for name in columns.values())
        for leaf, columns in leaf_columns.items()
    }
    map_entries = ", ".join(
        f"{_sql_literal(leaf)}, coalesce({string_casts[leaf]})"
        for leaf in columns_matching(leaf_columns, pattern)
    )
    return F.map_filter(
        F.expr(f"map({map_entries})").cast("map<string, string>"),
        lambda _, value: value.isNotNull(),
    )


def normalize_number_text(value: Column) -> Column:
    """Normalize the text of a numeric leaf so that 450, 450.0 and 4.5e2 compare equal."""
    number = value.cast("double")
    integer_text = F.when(
        F.rint(number) == number, number.try_cast("bigint").cast("string")
    )
    return F.coalesce(
        F.when(value.rlike(r"\A-?\d++\z"), value), integer_text, number.cast("string")
    )


def extract_leaves(
    df: DataFrame, json_column: str, paths: Mapping[str, DataType]
) -> DataFrame:
    """Replace `json_column` with the leaves at the given dotted paths, named and typed as in `pivot_leaves`.

    When only a few known leaves are needed, this is much cheaper than flattening the whole document.
    """
    extractors = {
        STRING: text_field,
        BIGINT: integer_field,
        DOUBLE: number_field,
        BOOLEAN: boolean_field,
    }
    leaf_columns = {
        path.replace(".", "_").lower(): extractors[data_type](json_column, path)
        for path, data_type in paths.items()
    }
    return df.withColumns(leaf_columns).drop(json_column)


def _sql_literal(text: str) -> str:
    """Encode an arbitrary string as a SQL literal."""
    return f"'{text}'" if text.isidentifier() else f"string(x'{text.encode().hex()}')"
