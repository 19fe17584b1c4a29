"""Incrementally load landed rate pages into the rate history and its CSV archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import matched_records, new_records
from rooftree.plans.rates.extract import rate_tables, rates_by_term
from rooftree.runtime import materialise, run_in_parallel
from rooftree.schemas import BIGINT, RUN_COLUMN, STRING, TIMESTAMP, build_schema
from rooftree.sources.csv_archive import write_archive
from rooftree.sources.store import TableStore

RATE_HISTORY_TABLE = "mortgage_rates"
PAGE_LOG_TABLE = "rate_page_log"
_PAGE_LOG_SCHEMA = build_schema(
    page_id=BIGINT, board_id=BIGINT, run_ts=TIMESTAMP, set_aside_because=STRING
)


def ingest_rates(
    pages: DataFrame, store: TableStore, archive_path: str, *, dry_run: bool = False
) -> DataFrame:
    """Extract rates from unprocessed pages, archive the affected runs and append the rates to the history.

    `rate_page_log` records every processed page and any reason it was skipped, so no page is appended twice.
    Returns the rows extracted from the new pages. A dry run writes the archive but does not modify the store.
    """
    draft = store.draft()
    new_pages = new_records(
        pages, draft.read(PAGE_LOG_TABLE, _PAGE_LOG_SCHEMA), ["page_id"]
    )
    parsed_pages = materialise(
        rate_tables(new_pages.withColumn("is_blank", F.col("html").isNull()))
    )
    # Rebalance by run to avoid small files and to split runs that are too large for one task.
    rates = materialise(rates_by_term(parsed_pages).hint("rebalance", RUN_COLUMN))

    # A run's archive is fully overwritten, so include its existing rows when a page arrives late.
    archive_df = rates.unionByName(
        matched_records(
            draft.read(RATE_HISTORY_TABLE, rates.schema), rates, [RUN_COLUMN]
        )
    )
    if dry_run:
        write_archive(archive_df, archive_path)
        return rates

    skip_reason = F.when(F.col("is_blank"), "no_content").when(
        F.col("table_rows").isNull(), "no_rate_table"
    )
    page_log = parsed_pages.withColumn("set_aside_because", skip_reason).select(
        *_PAGE_LOG_SCHEMA.names
    )
    run_in_parallel(
        store.spark,
        partial(write_archive, archive_df, archive_path),
        partial(draft.append, RATE_HISTORY_TABLE, rates),
        partial(draft.append, PAGE_LOG_TABLE, page_log),
    )
    draft.publish()
    return rates
