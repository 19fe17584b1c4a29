"""Load the warehouse from a stream of staging rows, one complete run at a time.

Listings missing from a snapshot are closed, so a partial run must never be loaded. A run's rows may
arrive over several hours and carry no completion marker. The extraction therefore also writes a
*manifest* with its row count, and rows are buffered in an inbox table until that count is reached.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rooftree.functions.times import run_label
from rooftree.operators.calendar import list_runs
from rooftree.plans.warehouse.job import Warehouse
from rooftree.plans.warehouse.snapshots import filter_by_runs
from rooftree.schemas import RUN_COLUMN
from rooftree.sources.store import Draft
from rooftree.streaming.sink import RUN_LABEL_COLUMN, start_publish_stream

INBOX_TABLE = "staging_inbox"
_COMPLETED_RUNS_NOTE = "runs made whole by the last batch"


def find_complete_runs(inbox: DataFrame) -> list[datetime]:
    """Return the runs that have a manifest and at least as many distinct rows as it declares."""
    run_completeness = inbox.groupBy(RUN_COLUMN).agg(
        (F.count_distinct("row_id") >= F.max("extracted_rows")).alias("is_whole")
    )
    return list_runs(run_completeness.where("is_whole"))


def load_complete_runs(
    staging: DataFrame,
    manifests: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Load each run once it is complete. Runs that complete late are backfilled in run-time order."""
    inbox_stream = staging.unionByName(manifests, allowMissingColumns=True).withColumn(
        RUN_LABEL_COLUMN, run_label(RUN_COLUMN)
    )

    def buffer_batch(draft: Draft, batch_df: DataFrame) -> None:
        appended_rows = draft.append(INBOX_TABLE, batch_df, [RUN_LABEL_COLUMN])
        complete_runs = find_complete_runs(
            filter_by_runs(draft.read(INBOX_TABLE), *list_runs(appended_rows))
        )
        draft.notes[_COMPLETED_RUNS_NOTE] = [run.isoformat() for run in complete_runs]

    def load_warehouse() -> None:
        release = warehouse.store.current()
        complete_runs = [
            datetime.fromisoformat(run) for run in release.notes[_COMPLETED_RUNS_NOTE]
        ]
        warehouse.catch_up(
            release.read(INBOX_TABLE).dropna(subset="row_id").drop("extracted_rows"),
            ready=complete_runs,
        )

    return start_publish_stream(
        inbox_stream,
        warehouse.store,
        INBOX_TABLE,
        buffer_batch,
        every,
        afterwards=load_warehouse,
    )
