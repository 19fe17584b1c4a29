import json
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rooftree.functions.numbers import format_shortest_decimal
from rooftree.operators.flatten import (
    LeafNameError,
    align_leaves,
    discover_columns,
    explode_leaves,
    collect_leaves,
    extract_leaves,
    pivot_leaves,
    resolve_name_collisions,
    widen_leaves,
)
from rooftree.schemas import BIGINT, BOOLEAN, DOUBLE, STRING
from tests.builders import evaluate_expression, frame
from tests.compare import assert_rows_equal

_JSON_KEYS = st.text("aB_. `'é", max_size=3)
_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**63), 2**63 - 1) | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_JSON_KEYS, children, max_size=3),
)


def _make_variant_df(spark, *documents):
    json_df = frame(
        spark, "id int, doc string", list(enumerate(map(json.dumps, documents)))
    )
    return json_df.withColumn("doc", F.parse_json("doc"))


def _walk_leaves(value, path=()):
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from _walk_leaves(child, (*path, str(key)))
    else:
        json_type = {str: "string", int: "number", bool: "boolean", type(None): "null"}[
            type(value)
        ]
        yield "_".join(path), json_type, (
            json.dumps(value) if isinstance(value, int) else value
        )


@given(st.lists(st.dictionaries(_JSON_KEYS, _JSON_VALUES, max_size=4), min_size=10))
def test_explode_leaves_matches_recursive_traversal(spark, documents):
    leaves_df = explode_leaves(_make_variant_df(spark, *documents), "doc").select(
        "id", "path", "kind", "value"
    )
    assert_rows_equal(
        leaves_df,
        [
            (doc_id, *leaf)
            for doc_id, document in enumerate(documents)
            for leaf in _walk_leaves(document)
        ],
    )


def test_explodes_deeply_nested_documents(spark):
    document = {"end": 1, "void": []}
    for level in range(40):
        document = {"level": level, "down": [None, document]}
    assert_rows_equal(
        explode_leaves(_make_variant_df(spark, document), "doc").select(
            "path", "kind", "value"
        ),
        _walk_leaves(document),
    )


def test_hide_indexes_keeps_innermost_index_as_slot(spark):
    leaves_df = explode_leaves(
        _make_variant_df(spark, {"a": [[], [0, 0, {"b": 1}]], "7": 2}),
        "doc",
        hide_indexes=True,
    )
    assert_rows_equal(
        leaves_df.select("path", "slot"),
        [("a_*_*", 0), ("a_*_*", 1), ("a_*_*_b", 2), ("7", None)],
    )


def test_infers_most_common_type_and_adds_columns_for_other_types(spark):
    documents = [
        {"Beds": 2, "Rent": 1, "it's.`odd`": [True]},
        {"beds": 3, "Rent": 1.5, "Gap": None},
        {"Beds": "3+"},
        {},
    ]
    leaves_df = collect_leaves(_make_variant_df(spark, *documents), "doc")
    columns = discover_columns(leaves_df, {"title": STRING})
    primary_columns = {
        "title": STRING,
        "beds": BIGINT,
        "gap": STRING,
        "it's.`odd`_0": BOOLEAN,
        "rent": DOUBLE,
    }
    assert columns == primary_columns | {"leaf_string_beds": STRING}
    flat_df = pivot_leaves(leaves_df, columns)
    assert_rows_equal(
        flat_df,
        [
            (0, None, 2, None, None, True, 1.0),
            (1, None, 3, None, None, None, 1.5),
            (2, None, None, "3+", None, None, None),
            (3, None, None, None, None, None, None),
        ],
    )
    assert widen_leaves(flat_df).columns == ["id", *primary_columns]
    assert_rows_equal(
        widen_leaves(flat_df).select("beds"), [("2",), ("3",), ("3+",), (None,)]
    )
    assert align_leaves(flat_df, {"beds": STRING}).dtypes[2:4] == [
        ("leaf_bigint_beds", "bigint"),
        ("beds", "string"),
    ]


@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False, allow_subnormal=False),
        min_size=200,
    )
)
def test_formats_numbers_as_shortest_plain_decimals(spark, numbers):
    numbers = [*numbers, 12.0, 12.5, -0.5, 1e-5, 2e23, 1e300, 0.1 + 0.2, 5e-324]
    expected = [f"{Decimal(repr(number + 0)).normalize():f}" for number in numbers]
    assert (
        evaluate_expression(
            spark, "double", numbers, format_shortest_decimal(F.col("value"))
        )
        == expected
    )


@pytest.mark.parametrize(
    "document", [{"a_b": 1, "a": {"b": 2}}, {"A_b": 1, "a_B": None}]
)
def test_rejects_column_name_collisions(spark, document):
    with pytest.raises(LeafNameError, match="a_b"):
        discover_columns(collect_leaves(_make_variant_df(spark, document), "doc"), {})


def test_resolving_name_collisions_preserves_all_leaves(spark):
    document = {"Id": 1, "Leaf": {"Id": 2, "String": {"A": 5}}, "a_b": 3, "a": {"b": 4}}
    leaves_df = resolve_name_collisions(
        collect_leaves(_make_variant_df(spark, document), "doc")
    )
    [row] = widen_leaves(
        pivot_leaves(leaves_df, discover_columns(leaves_df, {}))
    ).collect()
    renamed = {
        "leaf_id": 1,
        "leaf_leaf_id": 2,
        "leaf_copy2_a_b": 4,
        "leaf_leaf_string_a": 5,
    }
    assert row.asDict() == {"id": 0, "a_b": 3, **renamed}


def test_extracted_leaves_use_flattened_column_names(spark):
    extracted_df = extract_leaves(
        _make_variant_df(spark, {"Agency": {"Id": 7}, "Title": 5}),
        "doc",
        {"Agency.Id": BIGINT, "Title": STRING},
    )
    assert extracted_df.columns == ["id", "agency_id", "title"]
    assert_rows_equal(extracted_df, [(0, 7, None)])
