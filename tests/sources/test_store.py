from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rooftree.sources.data_folder import read_table, create_scratch_store
from rooftree.sources.parts import PARTITION_COLUMN, PartitionedTable
from rooftree.sources.store import ConcurrentPublishError, TableStore
from tests.builders import frame, table
from tests.compare import assert_rows_equal


def _publish_tables(store, **tables):
    draft = store.draft()
    draft.replace_all(tables)
    return draft.publish()


def test_draft_is_invisible_to_readers_until_published(spark, store):
    first_release = _publish_tables(store, a=spark.range(1))
    draft = store.draft()
    draft.replace_all(
        {"a": draft.read("a").selectExpr("id + 1 as id"), "b": spark.range(1)}
    )
    assert store.current().table_names == ["a"]
    assert_rows_equal(store.read("a"), [(0,)])
    draft.publish()
    assert_rows_equal(TableStore(spark, store.root).read("a"), [(1,)])
    assert_rows_equal(store.release(first_release.number).read("a"), [(0,)])


def test_failed_write_leaves_table_unchanged(spark, store):
    _publish_tables(store, a=spark.range(1))
    with pytest.raises(PySparkException):
        _publish_tables(
            store,
            a=spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) as id"),
        )
    assert_rows_equal(store.read("a"), [(0,)])


def test_publish_rejects_stale_draft(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.publish()
    with pytest.raises(ConcurrentPublishError):
        second_draft.publish()


def test_current_returns_latest_release(store):
    for release_number in range(10):
        assert store.current().number == release_number
        store.draft().publish()


def test_reading_missing_table_raises_unless_schema_is_provided(spark, store):
    assert_rows_equal(store.read("a", spark.range(1).schema), [])
    with pytest.raises(KeyError):
        store.read("a")


def test_append_matches_columns_by_name_and_rejects_type_mismatch(spark, store):
    draft = store.draft()
    draft.append("a", frame(spark, "day string, x int, y int", [("01", 1, 2)]), ["day"])
    draft.append("a", frame(spark, "z int, x int, day string", [(3, 4, "02")]))
    assert_rows_equal(
        draft.publish().read("a"), [("01", 1, 2, None), ("02", 4, None, 3)]
    )
    with pytest.raises(TypeError, match="a.x"):
        store.draft().append("a", frame(spark, "day string, x string", [("03", "5")]))


def test_unaffected_partitions_are_not_rewritten(spark, store):
    def assign_partition(df, cutoff):
        return df.withColumn(
            PARTITION_COLUMN,
            F.when(F.col("id") < cutoff, f"settled{cutoff}").otherwise("unsettled"),
        )

    draft = store.draft()
    partitioned = PartitionedTable(draft, "a")
    partitioned.replace([], assign_partition(spark.range(4), 2))
    unaffected_folder = draft.folders("a")[0]
    affected_partitions = partitioned.holding(lambda df: df.where("id = 3"))
    partitioned.replace(
        affected_partitions,
        assign_partition(
            partitioned.read(affected_partitions).selectExpr("id * 10 as id"), 25
        ),
    )
    release = draft.publish()
    assert release.folders("a")[0] == unaffected_folder
    assert_rows_equal(release.read("a"), [(0,), (1,), (20,), (30,)])
    assert_rows_equal(partitioned.read(partitioned.parts("un")), [(30, "unsettled")])


def test_replace_partitions_drops_emptied_partition_and_preserves_others(spark, store):
    draft = store.draft()
    days = ["day 1", "day 2", "day:3"]
    draft.replace_partitions(
        "a", frame(spark, "day string, x int", [(day, 0) for day in days]), "day", days
    )
    draft.replace_partitions(
        "a", frame(spark, "day string, x int", [("day 2", 5)]), "day", days[1:]
    )
    assert draft.partitions("a") == ["day 1", "day 2"]
    assert_rows_equal(draft.publish().read("a"), [("day 1", 0), ("day 2", 5)])


def test_store_is_readable_as_data_folder_and_isolated_from_scratch_writes(
    spark, store
):
    _publish_tables(store, agency=table(spark, "agency", [{"id_agency": 1}]))
    scratch_store = create_scratch_store(spark, store.root, "agency")
    _publish_tables(
        scratch_store,
        agency=scratch_store.read("agency").withColumn(
            "id_agency", F.col("id_agency") + 1
        ),
    )
    assert_rows_equal(scratch_store.read("agency").select("id_agency"), [(2,)])
    assert_rows_equal(
        read_table(spark, store.root, "agency").select("id_agency"), [(1,)]
    )


def test_exactly_one_concurrent_publish_succeeds(store):
    barrier = Barrier(2)

    def try_publish(draft, job):
        draft.notes["job"] = job
        barrier.wait()
        try:
            draft.publish()
        except ConcurrentPublishError:
            return None
        return job

    release = store.current()
    with ThreadPoolExecutor(2) as pool:
        for release_number in range(1, 201):
            successful_jobs = list(
                filter(
                    None,
                    pool.map(try_publish, [release.draft(), release.draft()], "ab"),
                )
            )
            release = store.release(release_number)
            assert successful_jobs == [release.notes["job"]]
    assert len(store.releases.names()) == 200
