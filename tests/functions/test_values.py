import math
from datetime import timedelta

from pyspark.sql import functions as F

from rooftree.functions import json_values
from rooftree.functions.numbers import (
    extract_dollar_amount,
    parse_plain_decimal,
    positive_or_null,
)
from rooftree.functions.values import cast_for_storage, row_digest
from rooftree.schemas import DOUBLE, INT
from tests.builders import at, evaluate_expression, frame


def test_parse_plain_decimal_rejects_other_formats(spark):
    cases = {
        "5": 5.0,
        "+5.": 5.0,
        "-.5": -0.5,
        **dict.fromkeys(["5d", "NaN", "6.1%", "1e3", " 5", "5\n", ".", ""]),
    }
    assert evaluate_expression(
        spark, "string", list(cases), parse_plain_decimal(F.col("value"))
    ) == list(cases.values())


def test_extract_dollar_amount_uses_first_dollar_sign(spark):
    cases = {
        "Asking $640,000": 640_000.0,
        "$1,000 - $2,000": 1000.0,
        "$ 5 or $6": None,
        "Auction": None,
    }
    assert evaluate_expression(
        spark, "string", list(cases), extract_dollar_amount(F.col("value"))
    ) == list(cases.values())


def test_positive_or_null_rejects_zero_nan_and_infinity(spark):
    assert evaluate_expression(
        spark,
        "double",
        [2.0, 0.0, math.nan, math.inf],
        positive_or_null(F.col("value")),
    ) == [2.0, None, None, None]


def test_cast_for_storage_rounds_half_away_from_zero_and_nulls_nan_and_overflow(spark):
    values = [450.5, -450.5, 450.49, math.nan, math.inf, 1e10]
    assert evaluate_expression(
        spark, "double", values, cast_for_storage(F.col("value"), DOUBLE, INT)
    ) == [451, -451, 450, None, None, None]


def test_row_digests_match_iff_rows_are_equal(spark):
    distinct_rows = [
        ("a", None, None, None),
        (None, "a", None, None),
        ("", None, None, None),
        ('a","1":"b', None, None, None),
        ("a", "b", None, None),
        (None, None, None, None),
        (None, None, math.nan, None),
        (None, None, 0.0, None),
        (None, None, None, at(0)),
        (None, None, None, at(0) + timedelta(microseconds=1)),
    ]
    duplicate_rows = [(None, None, math.nan, None), (None, None, -0.0, None)]
    df = frame(
        spark,
        "a string, b string, x double, t timestamp",
        distinct_rows + duplicate_rows,
    )
    assert df.select(row_digest(df.schema, df.columns)).distinct().count() == len(
        distinct_rows
    )


def test_json_fields_are_null_on_type_mismatch(spark):
    documents = [
        f'{{"a": {{"b": {value}}}}}'
        for value in ("3", "3.5", '"3"', "true", "null", "[3]")
    ]
    for reader, expected in [
        (json_values.integer_field, [3, None, None, None, None, None]),
        (json_values.number_field, [3.0, 3.5, None, None, None, None]),
        (json_values.text_field, [None, None, "3", None, None, None]),
        (json_values.boolean_field, [None, None, None, True, None, None]),
    ]:
        assert (
            evaluate_expression(
                spark,
                "string",
                documents,
                reader(json_values.parse_document("value"), "a.b"),
            )
            == expected
        )


def test_parse_document_rejects_truncated_json_and_trailing_content(spark):
    cases = {
        ' {"a": 1}\n': True,
        "[]": True,
        '{"a": 1': False,
        '{"a": 1} Error': False,
        "5": False,
        None: False,
    }
    assert evaluate_expression(
        spark, "string", list(cases), json_values.parse_document("value").isNotNull()
    ) == list(cases.values())
