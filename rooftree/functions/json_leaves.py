"""Flatten JSON with an unknown schema into its leaf values.

A leaf is a string, number, boolean or null. Its path joins the enclosing keys and 0-based array indexes
with '_', as in `Agency_Agents_0_FullName`. Empty arrays and objects produce no leaves.

The expressions are built as SQL strings because their lambdas are deeply nested.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.text import quoted

_UNROLLED_LEVELS = 4
# Deeper levels are expanded in batches of increasing size, up to the Spark parser's maximum nesting depth.
_DEEP_LEVEL_LIMITS = "array(4, 32, 1000)"


def extract_json_leaves(column_name: str, *, hide_indexes: bool = False) -> Column:
    """Return all leaves, at any depth, of a variant column that holds a JSON object or array.

    Each leaf is a struct of `path` (with indexes replaced by '*' if `hide_indexes` is set), `slot` (the innermost
    array index), `type` (its `schema_of_variant`) and `value` (cast to string).
    """
    index_sql = "'*'" if hide_indexes else "string(index)"
    root_sql = f"struct(string(null) as path, int(null) as slot, {quoted(column_name)} as node)"
    return F.expr(_descendant_leaves_sql(root_sql, index_sql, _UNROLLED_LEVELS))


def _child_nodes_sql(parent: str, index_sql: str) -> str:
    """Build SQL for the direct children of an object or array. It evaluates to null for a leaf."""
    return f"""coalesce(
        transform(map_entries(try_cast({parent}.node as map<string, variant>)), entry -> struct(
            concat_ws('_', {parent}.path, entry.key) as path, {parent}.slot as slot, entry.value as node)),
        transform(try_cast({parent}.node as array<variant>), (element, index) -> struct(
            concat_ws('_', {parent}.path, {index_sql}) as path, index as slot, element as node)))"""


def _leaf_struct_sql(item: str) -> str:
    return f"struct({item}.path, {item}.slot, schema_of_variant({item}.node) as type, string({item}.node) as value)"


def _descendant_leaves_sql(parent: str, index_sql: str, levels: int) -> str:
    """Build SQL for all leaves under a node. It evaluates to null if the node is itself a leaf.

    SQL has no recursive functions, so the top levels, which hold nearly all leaves, are unrolled.
    Only more deeply nested values incur the cost of the generic loop.
    """
    children_sql = _child_nodes_sql(parent, index_sql)
    if levels:
        item = f"item{levels}"
        leaves_sql = _descendant_leaves_sql(item, index_sql, levels - 1)
        return f"flatten(transform({children_sql}, {item} -> coalesce({leaves_sql}, array({_leaf_struct_sql(item)}))))"
    expand_sql = f"flatten(transform(level, item -> coalesce({_child_nodes_sql('item', index_sql)}, array(item))))"
    return f"""aggregate(
        if(schema_of_variant({parent}.node) rlike '^(OBJECT|ARRAY)', {_DEEP_LEVEL_LIMITS}, null),
        {children_sql},
        (items, levels) -> if(
            exists(items, item -> {_child_nodes_sql('item', index_sql)} is not null),
            aggregate(sequence(1, levels), items, (level, unused) -> {expand_sql}),
            items),
        items -> transform(items, item -> {_leaf_struct_sql('item')}))"""
