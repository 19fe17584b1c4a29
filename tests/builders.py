"""Builders for small synthetic test datasets."""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rooftree.runtime import create_local_df
from rooftree.schemas import TABLE_SCHEMAS

MIDNIGHT = datetime(2024, 7, 1, tzinfo=UTC)


def at(hours: float, minutes: float = 0) -> datetime:
    """Return the timestamp at the given offset from midnight on the test date."""
    return MIDNIGHT + timedelta(hours=hours, minutes=minutes)


def frame(
    spark: SparkSession, columns: str, rows: Sequence[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_local_df(spark, rows, StructType.fromDDL(columns))


def table(
    spark: SparkSession, name: str, rows: Sequence[dict[str, Any]] = ()
) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return create_local_df(
        spark,
        [[row.get(column) for column in TABLE_SCHEMAS[name].names] for row in rows],
        TABLE_SCHEMAS[name],
    )


def round_trip_parquet(df: DataFrame, path: Path) -> DataFrame:
    """Write a DataFrame to Parquet and read it back."""
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def incompressible_text(seed: int, length: int) -> str:
    """Generate seeded random text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(length // 2).hex()


def evaluate_expression(
    spark: SparkSession, sql_type: str, values: Sequence[Any], expression: Column
) -> list[Any]:
    """Evaluate an expression on the `value` column and return the results in input order."""
    df = frame(spark, f"position int, value {sql_type}", list(enumerate(values)))
    return df.orderBy("position").select(expression).toArrow().column(0).to_pylist()


def staged(
    row_id: int, hour: float, listing_id: int | None, **leaves: Any
) -> dict[str, Any]:
    """Build a staging row for the run at five minutes past `hour`."""
    run_ts = at(hour, 5)
    return {
        "row_id": row_id,
        "job_run_datetime": run_ts,
        "landed_at": run_ts,
        "listingid": listing_id,
        "suburbid": 1,
        **leaves,
    }


def listing(listing_id: Any, **fields: Any) -> dict[str, Any]:
    """Build a listing in the raw feed format."""
    return {"ListingId": listing_id, "SuburbId": 1, **fields}


def page(
    page_id: int,
    hour: float,
    listings: Sequence[Any],
    total: Any = None,
    **columns: Any,
) -> dict[str, Any]:
    """Build a landed page for the rental crawl at five minutes past `hour`. Defaults to a single-page crawl."""
    body = json.dumps(
        {"TotalCount": len(listings) if total is None else total, "List": listings}
    )
    run_ts = at(hour, 5)
    crawl_fields = {
        "feed": "rental",
        "search_id": 1,
        "run_ts": run_ts,
        "page_no": 1,
        "page_size": 5,
    }
    return {
        "page_id": page_id,
        **crawl_fields,
        "status_code": 200,
        "landed_at": run_ts,
        "body": body,
        **columns,
    }


def make_rate_page(
    page_id: int, offers: Sequence[Sequence[str]], hour: float = 0
) -> dict[str, Any]:
    """Build a landed rate page. Each offer has a lender, a product and four rates."""
    column_names = ["lender", "product", "rate_float", "rate_1y", "rate_2y", "rate_3y"]
    rows = [
        "<th>Lender</th>",
        *("".join(f"<td>{cell}</td>" for cell in offer) for offer in offers),
        "<td>Mean</td>" * 6,
        "".join(f'<td class="{name} foot">1</td>' for name in column_names),
    ]
    html = f'<div class="mortgageRatesTable"><table>{"".join(f"<tr>{row}</tr>" for row in rows)}</table></div>'
    return {
        "page_id": page_id,
        "board_id": 1,
        "run_ts": at(hour),
        "landed_at": at(hour),
        "html": html,
    }
