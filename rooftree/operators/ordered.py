"""Skew-tolerant window calculations over each key's ordered rows.

A standard window sorts all rows of a key in a single task. This module range-partitions keys that
are too large for that by their sort order. Each range is scanned independently, and a one-row summary
per key and range carries state between ranges. The results are identical to a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rooftree.operators.joins import join_lookup
from rooftree.runtime import materialise, get_task_count, written

MAX_ROWS_SETTING = "spark.rooftree.maxRowsPerKey"
DEFAULT_MAX_ROWS = 20_000

_RANGE_COLUMN = "_range"
_UNSPLIT_RANGE = -1
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowScan:
    """A window calculation decomposed so that it can be evaluated per range partition.

    `within` computes the partial result inside one range. `summary` aggregates a range, given the sort key.
    `across` combines the summaries of a key's ranges, and `combine` merges that with the partial result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _wrap_in_struct(value: Column | str) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return F.named_struct(F.lit("value"), value)


def _offset_scan(
    value: Column | str,
    offset_fn: Callable[..., Column],
    boundary_fn: Callable[..., Column],
) -> WindowScan:
    wrapped_value = _wrap_in_struct(value)
    return WindowScan(
        within=lambda window: offset_fn(wrapped_value).over(window),
        summary=lambda sort_key: boundary_fn(wrapped_value, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda within, across: F.coalesce(within, across)["value"],
    )


def _group_boundary_scan(
    value: Column | str,
    window_fn: Callable[..., Column],
    boundary_fn: Callable[..., Column],
) -> WindowScan:
    wrapped_value = _wrap_in_struct(value)
    return WindowScan(
        within=lambda window: window_fn(wrapped_value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda sort_key: boundary_fn(wrapped_value, sort_key),
        across=lambda summary, window: window_fn(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda within, across: F.coalesce(across, within)["value"],
    )


def lag_value(value: Column | str) -> WindowScan:
    """Return a scan for the value in the previous row."""
    return _offset_scan(value, F.lag, F.max_by)


def lead_value(value: Column | str) -> WindowScan:
    """Return a scan for the value in the next row."""
    return _offset_scan(value, F.lead, F.min_by)


def group_first(value: Column | str) -> WindowScan:
    """Return a scan for the value in the group's first row."""
    return _group_boundary_scan(value, F.first, F.min_by)


def group_last(value: Column | str) -> WindowScan:
    """Return a scan for the value in the group's last row."""
    return _group_boundary_scan(value, F.last, F.max_by)


def group_aggregate(
    agg_fn: Callable[[Column | str], Column], value: Column | str
) -> WindowScan:
    """Return a scan that applies `F.sum`, `F.min` or `F.max` over the whole group."""
    return WindowScan(
        within=lambda window: agg_fn(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda sort_key: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda within, across: F.coalesce(across, within),
    )


def running_sum(value: Column | str) -> WindowScan:
    """Return a scan for the cumulative sum through the current row. `value` must not be null."""
    return WindowScan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_RUNNING_FRAME)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda within, across: within + F.coalesce(across, F.lit(0)),
    )


def preceding_max(value: Column | str) -> WindowScan:
    """Return a scan for the maximum value over all preceding rows."""
    return WindowScan(
        within=lambda window: F.max(value).over(window.rowsBetween(*_PRECEDING_FRAME)),
        summary=lambda sort_key: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=F.greatest,
    )


def position() -> WindowScan:
    """Return a scan for the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_size() -> WindowScan:
    """Return a scan for the group's row count."""
    return group_aggregate(F.sum, F.lit(1))


def find_skewed_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the keys that have more than `max_rows` rows."""
    return df.groupBy(*keys).count().where(F.col("count") > max_rows).drop("count")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, with no ties. Construct with `of` or `bounded`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_split: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Create groups of unknown size. Counts rows per key and splits keys that exceed `MAX_ROWS_SETTING`."""
        max_rows = int(
            df.sparkSession.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS))
        )
        skewed_keys_df = find_skewed_keys(df, keys, max_rows)
        if skewed_keys_df.isEmpty():
            return cls.bounded(df, keys, order_by)
        skewed_keys_df = written(skewed_keys_df)
        skewed_df = join_lookup(df, skewed_keys_df, keys, "left_semi")
        partitioned_df = skewed_df.repartitionByRange(
            get_task_count(df.sparkSession), *keys, *order_by
        )
        # Write the result to pin the range boundaries, which Spark would otherwise resample for each consumer.
        split_df = written(
            partitioned_df.withColumn(_RANGE_COLUMN, F.spark_partition_id())
        )
        unsplit_df = join_lookup(df, skewed_keys_df, keys, "left_anti").withColumn(
            _RANGE_COLUMN, F.lit(_UNSPLIT_RANGE)
        )
        return cls(unsplit_df.union(split_df), keys, order_by, is_split=True)

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Create groups that are known to be small, such as those with at most one row per run."""
        return cls(df, keys, order_by, is_split=False)

    def scan(self, **scans: WindowScan) -> OrderedGroups:
        """Add a column for each window calculation."""
        if not self.is_split:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            results = {
                name: scan.combine(scan.within(window), F.lit(None))
                for name, scan in scans.items()
            }
            return replace(self, rows=self.rows.withColumns(results))

        partition_cols = [*self.keys, _RANGE_COLUMN]
        carry_scans = {f"_carried_{name}": scan for name, scan in scans.items()}
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        results = {
            name: scan.combine(scan.within(window), F.col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        joined_df = join_lookup(
            self.rows, F.broadcast(self._carry(carry_scans)), partition_cols
        )
        return replace(self, rows=joined_df.withColumns(results).drop(*carry_scans))

    def _carry(self, scans: Mapping[str, WindowScan]) -> DataFrame:
        """Compute the state carried into each range from the other ranges of the same key.

        Only a range's first and last keys can span other ranges, so the result has at most two rows per range.
        """
        sort_key = F.struct(*self.order)
        summaries_df = (
            self.rows.where(F.col(_RANGE_COLUMN) != _UNSPLIT_RANGE)
            .groupBy(*self.keys, _RANGE_COLUMN)
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
        )
        key_window = Window.partitionBy(*self.keys)
        carry_df = summaries_df.withColumns(
            {
                name: scan.across(F.col(name), key_window.orderBy(_RANGE_COLUMN))
                for name, scan in scans.items()
            }
        )
        return materialise(
            carry_df.withColumn("_ranges", F.count("*").over(key_window))
            .where("_ranges > 1")
            .drop("_ranges")
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Subsequent scans see only the rows that match."""
        return replace(self, rows=self.rows.where(condition))

    def stretches(
        self, continues_island: Column, closing: Column | str
    ) -> OrderedGroups:
        """Collapse each island of consecutive rows to its first row (gaps and islands).

        A row extends the previous island when `continues_island` is true. `stretch_rows` is the island's
        row count, and `stretch_end` is the value of `closing` in its last row.
        """
        island_starts = self.scan(
            _position=position(),
            _size=group_size(),
            _before=lag_value(closing),
            _last=group_last(closing),
        ).where(~F.coalesce(continues_island, F.lit(False)))
        with_next_df = island_starts.scan(
            _next=lead_value(F.struct("_position", "_before"))
        ).rows
        islands_df = with_next_df.withColumns(
            {
                "stretch_rows": F.coalesce("_next._position", F.col("_size") + 1)
                - F.col("_position"),
                "stretch_end": F.nvl2("_next", "_next._before", "_last"),
            }
        )
        return replace(
            self,
            rows=islands_df.drop("_position", "_size", "_before", "_last", "_next"),
        )

    def frame(self) -> DataFrame:
        """Return the rows as a DataFrame, including the columns added by scans."""
        return self.rows.drop(_RANGE_COLUMN)
