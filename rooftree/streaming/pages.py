"""Streaming jobs over landed pages: rates, listing records and crawl progress."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rooftree.functions.times import run_label
from rooftree.operators.dedup import deduplicate_by_id, first_per_key
from rooftree.operators.html_tables import extract_table
from rooftree.plans.feeds.crawls import (
    CRAWL_KEY,
    PAGE_KEY,
    RESPONSE_COLUMNS,
    summarise_page_numbers,
    summarise_crawls,
)
from rooftree.plans.feeds.pages import extract_summary_records, is_readable, parse_pages
from rooftree.plans.rates.extract import CONTAINER_CLASS, rates_by_offer
from rooftree.runtime import run_in_parallel, written
from rooftree.schemas import RUN_COLUMN
from rooftree.sources.store import Draft, TableStore
from rooftree.streaming.sink import (
    RUN_LABEL_COLUMN,
    merge_into_state,
    append_runs,
    get_run_labels,
    read_run_partitions,
    start_merge_stream,
)

RATES_TABLE = "streamed_rates"
RECORDS_TABLE = "listing_records"
PAGE_QUARANTINE_TABLE = "page_quarantine"
PROGRESS_TABLE = "crawl_progress"
COMPLETED_CRAWLS_TABLE = "completed_crawls"
_PROCESSED_PAGES_TABLE = "listing_record_pages"


def append_rates(
    pages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append typed offers from incoming rate pages to `streamed_rates`, which is partitioned by run.

    The query is stateless. A duplicate page has the same run as the original, so deduplication only needs to check
    that run's partition, however late the duplicate arrives.
    """
    offers = rates_by_offer(extract_table(pages, "html", CONTAINER_CLASS)).withColumn(
        RUN_LABEL_COLUMN, run_label(RUN_COLUMN)
    )

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        deduplicated = first_per_key(batch_df, ["page_id", "row_no"], ["page_id"])
        append_runs(
            draft,
            RATES_TABLE,
            _filter_new_pages(
                draft, RATES_TABLE, deduplicated, get_run_labels(batch_df)
            ).hint("rebalance", RUN_LABEL_COLUMN),
        )

    return start_merge_stream(offers, store, RATES_TABLE, merge_batch, every)


def _filter_new_pages(
    draft: Draft, table: str, df: DataFrame, run_labels: list[str]
) -> DataFrame:
    """Return the rows whose `page_id` is not already in the table's partitions for the given runs."""
    existing_pages = read_run_partitions(
        draft, table, run_labels, df.select("page_id", RUN_LABEL_COLUMN).schema
    )
    return df.join(existing_pages.select("page_id"), "page_id", "left_anti")


def append_listing_records(
    pages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append one record per listing to `listing_records`, and unreadable pages to `page_quarantine`.

    Page bodies are large, so they are parsed before any shuffle. Pages are then deduplicated against the ids
    already processed for the runs in the batch.
    """
    parsed_pages = parse_pages(pages).select(
        "page_id",
        *PAGE_KEY,
        run_label("run_ts").alias(RUN_LABEL_COLUMN),
        F.when(is_readable(), extract_summary_records(F.col("listings"))).alias(
            "records"
        ),
        F.when(
            ~is_readable(),
            F.struct(F.col("problem").alias("reason"), "status_code", "body"),
        ).alias("fault"),
    )

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_pages = written(
            _filter_new_pages(
                draft,
                _PROCESSED_PAGES_TABLE,
                deduplicate_by_id(batch_df, "page_id"),
                get_run_labels(batch_df),
            )
        )
        records = new_pages.select(
            "page_id", "feed", "run_ts", RUN_LABEL_COLUMN, F.inline("records")
        )
        run_in_parallel(
            store.spark,
            partial(draft.append, RECORDS_TABLE, records, ["feed", RUN_LABEL_COLUMN]),
            partial(
                draft.append,
                PAGE_QUARANTINE_TABLE,
                new_pages.dropna(subset="fault").select(
                    "page_id", *PAGE_KEY, "fault.*"
                ),
            ),
            partial(
                append_runs,
                draft,
                _PROCESSED_PAGES_TABLE,
                new_pages.select("page_id", RUN_LABEL_COLUMN),
            ),
        )

    return start_merge_stream(parsed_pages, store, RECORDS_TABLE, merge_batch, every)


def track_crawls(
    pages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain `crawl_progress`, and record each crawl that is ready to load in `completed_crawls`."""
    run_label_col = run_label("run_ts").alias(RUN_LABEL_COLUMN)

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        affected_runs = merge_into_state(
            draft, "crawl_replies", batch_df, DataFrame.distinct
        )
        crawls = summarise_crawls(summarise_page_numbers(affected_runs.rows))
        progress = crawls.select(
            *CRAWL_KEY,
            "expected_pages",
            "landed_pages",
            "replies",
            "completed_at",
            run_label_col,
        )
        draft.replace_partitions(
            PROGRESS_TABLE, progress, RUN_LABEL_COLUMN, affected_runs.labels
        )
        completed_crawls = read_run_partitions(
            draft, PROGRESS_TABLE, affected_runs.labels
        ).dropna(subset="completed_at")
        draft.replace_partitions(
            COMPLETED_CRAWLS_TABLE,
            completed_crawls.select(*CRAWL_KEY, "completed_at", RUN_LABEL_COLUMN),
            RUN_LABEL_COLUMN,
            affected_runs.labels,
        )

    return start_merge_stream(
        parse_pages(pages).select(*RESPONSE_COLUMNS, run_label_col),
        store,
        PROGRESS_TABLE,
        merge_batch,
        every,
    )
