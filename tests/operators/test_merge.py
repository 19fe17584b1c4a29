from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rooftree.operators import evolve
from rooftree.operators.merge import (
    insert_if_absent,
    replace_children,
    update_by_keys,
    update_where,
    upsert,
)
from rooftree.schemas import BOOLEAN, INT
from tests.builders import frame
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def stored(spark):
    return frame(
        spark,
        "key bigint, code int, name string, note string",
        [(5, 1, "a", "x"), (9, None, "b", "y")],
    )


def test_insert_if_absent_inserts_new_keys_without_deduplicating(spark, stored):
    batch = frame(
        spark,
        "code int, name string",
        [(1, "changed"), (None, "changed"), (2, "new"), (2, "new")],
    )
    inserted = insert_if_absent(stored, batch, ["code"], "key", last_key=9)
    assert_rows_equal(inserted.drop("key"), [(2, "new", None)] * 2)
    assert len({key for key, *_ in collect_sorted_rows(inserted) if key > 9}) == 2
    assert insert_if_absent(
        stored.union(inserted), batch, ["code"], "key", last_key=10**9
    ).isEmpty()


def test_upsert_overwrites_with_null_and_preserves_keys_and_unmatched_rows(
    spark, stored
):
    result = upsert(
        stored,
        frame(spark, "code int, name string", [(1, None), (2, "c")]),
        ["code"],
        "key",
        last_key=9,
    )
    assert_rows_equal(
        result.where("key <= 9"), [(5, 1, None, "x"), (9, None, "b", "y")]
    )
    assert_rows_equal(result.where("key > 9").drop("key"), [(2, "c", None)])


def test_upsert_overwrites_only_specified_columns(spark, stored):
    batch = frame(spark, "code int, name string, note string", [(1, "new", "new")])
    assert_rows_equal(
        upsert(stored, batch, ["code"], "key", 9, overwrite=["note"]).where("key = 5"),
        [(5, 1, "a", "new")],
    )


def test_replace_children_deletes_old_children_only_for_parents_in_batch(spark, stored):
    children = frame(spark, "key bigint, code int", [(10, 2)])
    parents = frame(spark, "code int", [(1,), (2,)])
    assert_rows_equal(
        replace_children(stored, children, parents),
        [(9, None, "b", "y"), (10, 2, None, None)],
    )


def test_update_where_evaluates_assignments_against_original_row(stored):
    swapped = update_where(
        stored, F.col("code") == 1, {"name": F.col("note"), "note": F.col("name")}
    )
    assert_rows_equal(swapped, [(5, 1, "x", "a"), (9, None, "b", "y")])


def test_update_by_keys_does_not_fan_out_on_duplicate_keys(spark, stored):
    updated = update_by_keys(
        stored, frame(spark, "code int", [(1,), (1,)]), {"name": F.lit(None)}
    )
    assert_rows_equal(updated, [(5, 1, None, "x"), (9, None, "b", "y")])


def test_schema_changes_apply_in_order(spark):
    original = frame(
        spark,
        "price decimal(11, 2), flag int, agency int",
        [(Decimal("450.50"), 1, None)],
    )
    changes = [
        evolve.drop_column("flag"),
        evolve.add_column("flag1", BOOLEAN),
        evolve.rename_column("flag1", "flag"),
        evolve.fill_nulls("agency", 0),
        evolve.change_column_type("price", INT),
    ]
    evolved = evolve.evolve_schema(original, changes)
    assert evolved.dtypes == [("price", "int"), ("agency", "int"), ("flag", "boolean")]
    assert_rows_equal(evolved, [(451, 0, None)])


@pytest.mark.parametrize(
    "change", [evolve.drop_column("typo"), evolve.rename_column("name", "note")]
)
def test_invalid_schema_change_raises(stored, change):
    with pytest.raises(evolve.SchemaChangeError):
        change(stored)
