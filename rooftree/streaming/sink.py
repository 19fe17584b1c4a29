"""Exactly-once streaming sink for a table store."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rooftree.operators.calendar import MAX_RUNS
from rooftree.runtime import collect_bounded, scratch_space, written
from rooftree.sources.store import Draft, Release, TableStore

RUN_LABEL_COLUMN = "run_label"


def start_publish_stream(
    rows: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[Draft, DataFrame], None],
    every: str | None,
    afterwards: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch with `write_batch` and publishes it as one release.

    `every` is the trigger interval, such as '1 minute'; if None, the query processes the available input and stops.
    Each release records the batch id, so a batch that is replayed after a crash is not written twice.
    The `afterwards` callback runs after a batch is published, and again if the batch is replayed.
    """
    last_batch_key = f"last batch of {name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        if batch_id > draft.notes.get(last_batch_key, -1):
            with scratch_space(store.spark):
                write_batch(draft, batch_df)
            draft.notes[last_batch_key] = batch_id
            draft.publish()
        else:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        if afterwards:
            afterwards()

    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    writer_with_trigger = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer_with_trigger.option(
        "checkpointLocation", f"{store.root}/streams/{name}"
    ).start()


def start_merge_stream(
    rows: DataFrame,
    store: TableStore,
    name: str,
    merge_batch: Callable[[Draft, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Like `start_publish_stream`, but materialise each batch so `merge_batch` can read it repeatedly or partially."""
    return start_publish_stream(
        rows,
        store,
        name,
        lambda draft, batch_df: merge_batch(draft, written(batch_df, store.spark)),
        every,
    )


def get_run_labels(batch_df: DataFrame) -> list[str]:
    """Return the sorted, distinct run labels in a batch."""
    return sorted(
        label
        for (label,) in collect_bounded(
            batch_df.select(RUN_LABEL_COLUMN).distinct(), MAX_RUNS, "runs"
        )
    )


def read_run_partitions(
    release: Release,
    table: str,
    run_labels: Collection[str],
    default_schema: StructType | None = None,
) -> DataFrame:
    """Read the given runs from a table partitioned by run. Unlike a filter, this avoids listing other partitions."""
    if table not in release:
        return release.read(table, default_schema)
    partition_names = {f"{RUN_LABEL_COLUMN}={label}" for label in run_labels}
    folders = [
        folder
        for folder in release.folders(table)
        if unquote(folder.rpartition("/")[2]) in partition_names
    ]
    return release.read_folders(table, folders)


def append_runs(draft: Draft, table: str, rows: DataFrame) -> None:
    """Append rows in the layout that `read_run_partitions` expects, leaving existing rows unchanged."""
    draft.replace_partitions(table, rows, RUN_LABEL_COLUMN, values=())


class AffectedRuns(NamedTuple):
    """The run `labels` present in a batch, and all `rows` accumulated for those runs."""

    labels: list[str]
    rows: DataFrame


def merge_into_state(
    draft: Draft,
    table: str,
    batch_df: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> AffectedRuns:
    """Merge a batch into a state table that is partitioned by run.

    Only the batch's run partitions are read, reduced and rewritten, so per-batch cost does not grow with the table,
    and state of any size can be retained for late data without being held in executor memory.
    """
    run_labels = get_run_labels(batch_df)
    existing_state = read_run_partitions(draft, table, run_labels, batch_df.schema)
    draft.replace_partitions(
        table,
        reduce_fn(existing_state.unionByName(batch_df)),
        RUN_LABEL_COLUMN,
        run_labels,
    )
    return AffectedRuns(run_labels, read_run_partitions(draft, table, run_labels))
