import pytest

from rooftree.operators.mapping import ColumnRule, Control, MappingError, TableMapping
from rooftree.schemas import BIGINT, CONTROL_MAP, INT, STRING, TIMESTAMP, build_schema
from tests.builders import at, frame
from tests.compare import assert_rows_equal

TARGET_SCHEMA = build_schema(
    key=BIGINT,
    code=BIGINT,
    price=INT,
    ends=TIMESTAMP,
    noted=STRING,
    unfed=INT,
    gone=INT,
    loaded=TIMESTAMP,
)
MAPPING_RULES = [
    ("homes", '"Price"', "price", "attribute"),
    ("homes", '"Price"', "price", "attribute"),
    ("homes", None, "loaded", "metadata"),
    ("homes", "EndDate", "ends", "datetime"),
    ("homes", '"EndDate"', "noted", "datetime"),
    ("homes", '"NoLongerSent"', "gone", "attribute"),
    ("homes", '"ID"', "code", "mapping"),
    ("homes", None, "key", "pk"),
    ("other", '"Price"', "code", "attribute"),
]


@pytest.fixture
def own_control(spark):
    return Control.read(frame(spark, CONTROL_MAP.toDDL(), MAPPING_RULES))


def test_classifies_columns_by_role(own_control):
    mapping = own_control["homes"]
    assert (mapping.surrogate_key, mapping.natural_key) == ("key", ["code"])
    assert mapping.loaded_columns(TARGET_SCHEMA) == [
        "code",
        "price",
        "ends",
        "noted",
        "unfed",
        "gone",
    ]


def test_projection_renames_decodes_and_leaves_columns_without_source_null(
    spark, own_control
):
    staging_df = frame(
        spark,
        "id bigint, price double, enddate string",
        [(7, 9.5, "/Date(1719792000000+1200)/")],
    )
    assert_rows_equal(
        own_control["homes"].project(staging_df, TARGET_SCHEMA),
        [(7, 10, at(0), "1719792000000+1200", None, None)],
    )


def test_rejects_unknown_table(own_control):
    with pytest.raises(MappingError, match="flats"):
        own_control["flats"]


@pytest.mark.parametrize("key", ["surrogate_key", "natural_key"])
def test_rejects_missing_key(own_control, key):
    with pytest.raises(MappingError, match="role"):
        getattr(own_control["other"], key)


def test_rejects_multiple_sources_for_one_column():
    with pytest.raises(MappingError, match="a, b"):
        TableMapping(
            "homes", [ColumnRule("a", "code"), ColumnRule("b", "code")]
        ).source("code")
