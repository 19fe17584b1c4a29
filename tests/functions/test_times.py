from datetime import UTC, date, datetime

import pytest

from rooftree.functions import times
from tests.builders import evaluate_expression


def test_decode_wrapped_date_parses_valid_and_nulls_invalid_input(spark):
    cases = {
        "/Date(1497484800000)/": datetime(2017, 6, 15, tzinfo=UTC),
        "/Date(0+1200)/": datetime(1970, 1, 1, tzinfo=UTC),
        "/Date(-1)/": datetime(1969, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC),
        **dict.fromkeys(
            ["/Date()/", "soon (5)", f"/Date({2**62})/", f"/Date({10**30})/", None]
        ),
    }
    assert evaluate_expression(
        spark, "string", list(cases), times.decode_wrapped_date("value")
    ) == list(cases.values())


def test_extract_date_payload_returns_text_inside_parentheses(spark):
    cases = {"/Date(5+1200)/": "5+1200", "/Date()/": "", "soon": None, None: None}
    cases |= {") a( b(c\n) (d)": " b(c\n", "(soon)": "soon", ")5(": None}
    assert evaluate_expression(
        spark, "string", list(cases), times.extract_date_payload("value")
    ) == list(cases.values())


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Chatham"])
def test_time_functions_use_utc_regardless_of_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    sunday_night = [datetime(2024, 6, 30, 23, 5, 7, 900_000, tzinfo=UTC)]
    for expression, expected in [
        (times.floor_time("value", times.HOUR), datetime(2024, 6, 30, 23, tzinfo=UTC)),
        (
            times.floor_time("value", times.SECOND),
            datetime(2024, 6, 30, 23, 5, 7, tzinfo=UTC),
        ),
        (times.utc_date("value"), date(2024, 6, 30)),
        (times.week_start("value"), date(2024, 6, 24)),
        (times.run_label("value"), "2024-06-30 23_05_07"),
        (times.end_of_time(), datetime(2099, 12, 31, tzinfo=UTC)),
    ]:
        assert evaluate_expression(spark, "timestamp", sunday_night, expression) == [
            expected
        ]


def test_floor_time_rounds_down_pre_epoch_timestamps(spark):
    timestamp = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    assert evaluate_expression(
        spark, "timestamp", [timestamp], times.floor_time("value", times.HOUR)
    ) == [timestamp.replace(minute=0)]
