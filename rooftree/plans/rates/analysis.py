"""Reports on the mortgage rate history. A quote is a history row with a numeric rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.numbers import positive_or_null
from rooftree.functions.times import (
    HOUR,
    WEEKS_PER_YEAR,
    end_of_time,
    floor_time,
    utc_date,
)
from rooftree.operators.calendar import RunCalendar, list_runs
from rooftree.operators.dedup import first_per_key, top_n_per_key
from rooftree.operators.joins import join_lookup
from rooftree.operators.medians import summarise
from rooftree.operators.ordered import OrderedGroups, lead_value, lag_value
from rooftree.runtime import materialise
from rooftree.schemas import RUN_COLUMN

_SERIES_KEY = ["board_id", "lender", "product", "term"]


def get_rate_periods(rates: DataFrame) -> DataFrame:
    """Return the periods in which each offer's rate was unchanged. A run without a quote doesn't end a period."""
    quotes = first_per_key(
        rates.dropna(subset="rate"),
        [*_SERIES_KEY, RUN_COLUMN],
        ["page_id", "row_no", "cell_no"],
    )
    periods = (
        OrderedGroups.bounded(quotes, _SERIES_KEY, [RUN_COLUMN])
        .scan(previous_rate=lag_value("rate"), next_quote=lead_value(RUN_COLUMN))
        .stretches(F.col("rate") == F.col("previous_rate"), closing="next_quote")
    )
    return periods.frame().select(
        *_SERIES_KEY,
        F.col(RUN_COLUMN).alias("valid_from"),
        F.coalesce("stretch_end", end_of_time()).alias("valid_to"),
        "rate",
        "previous_rate",
        F.col("stretch_rows").alias("quotes"),
    )


def get_cheapest_lenders(rates: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` cheapest lenders per day and term, based on each board's last page of the day."""
    page_rates = (
        rates.dropna(subset="rate")
        .groupBy(
            "board_id",
            utc_date(RUN_COLUMN).alias("rate_date"),
            RUN_COLUMN,
            "page_id",
            "term",
            "lender",
        )
        .agg(F.min("rate").alias("rate"))
    )
    recency_rank = F.rank().over(
        Window.partitionBy("board_id", "rate_date").orderBy(
            F.desc(RUN_COLUMN), F.desc("page_id")
        )
    )
    closing_rates = page_rates.withColumn("recency", recency_rank).where(
        "recency = 1 and lender is not null"
    )

    group_keys = ["rate_date", "term"]
    best_rates = materialise(
        closing_rates.groupBy(*group_keys, "lender").agg(
            F.min("rate").alias("best_rate")
        )
    )
    lender_counts = best_rates.groupBy(*group_keys).agg(F.count("*").alias("lenders"))
    ranked = top_n_per_key(best_rates, group_keys, ["best_rate", "lender"], top_n)
    return ranked.join(lender_counts, group_keys).select(
        *group_keys, "rank_no", "lender", "best_rate", "lenders"
    )


def with_market_rate(
    history: DataFrame, rates: DataFrame, term: str = "rate_2y"
) -> DataFrame:
    """Add the market rate as of each listing version's `valid_from`, and the resulting `loan_carried`.

    `market_rate` is the median quote in `rate_hour`, the latest hour with quotes that had ended by `valid_from`.
    `loan_carried` is the loan principal whose interest the rent would cover.
    """
    quotes = (
        rates.where(F.col("term") == term)
        .dropna(subset="rate")
        .withColumn(RUN_COLUMN, floor_time(RUN_COLUMN, HOUR))
    )
    hourly_rates = materialise(
        summarise(quotes, [RUN_COLUMN], "rate").select(
            RUN_COLUMN, F.col("median").alias("market_rate")
        )
    )
    quoted_hours = list_runs(hourly_rates)

    # Forward-fill each rate until the next quoted hour so that the as-of join becomes an equi-join.
    one_hour = F.expr("interval 1 hour")
    effective_hours = F.sequence(
        RUN_COLUMN, F.coalesce(F.col("next_run") - one_hour, RUN_COLUMN), one_hour
    )
    rate_intervals = RunCalendar.of(history.sparkSession, quoted_hours).with_next_run(
        hourly_rates
    )
    rate_lookup = rate_intervals.select(
        F.explode(effective_hours).alias("_hour"),
        F.col(RUN_COLUMN).alias("rate_hour"),
        "market_rate",
    )

    lookup_hour = F.least(
        floor_time("valid_from", HOUR) - one_hour,
        F.lit(max(quoted_hours, default=None)),
    )
    yearly_rent = (
        positive_or_null(F.col("rent_per_week").cast("double")) * WEEKS_PER_YEAR
    )
    enriched_df = join_lookup(
        history.withColumn("_hour", lookup_hour), rate_lookup, ["_hour"]
    ).drop("_hour")
    return enriched_df.withColumn(
        "loan_carried", yearly_rent * 100 / positive_or_null(F.col("market_rate"))
    )
