"""Track the order of snapshot runs.

A row's absence from a snapshot is as significant as its presence, so building a history requires
both the rows and the list of runs in which each row could have appeared.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftree.functions.times import as_utc
from rooftree.operators.joins import join_lookup
from rooftree.runtime import collect_bounded, create_local_df
from rooftree.schemas import RUN_COLUMN, TIMESTAMP, build_schema

# More than a century of hourly runs.
MAX_RUNS = 1_000_000


def list_runs(df: DataFrame) -> list[datetime]:
    """Collect the distinct run timestamps in order. The result grows with time, not with the data volume per run."""
    return sorted(
        as_utc(run)
        for (run,) in collect_bounded(
            df.select(RUN_COLUMN).distinct(), MAX_RUNS, "runs"
        )
    )


@dataclass(frozen=True)
class RunCalendar:
    """Maps each run to its `next_run`. Create an instance with `of` or `per`."""

    runs: DataFrame
    scope: Sequence[str] = ()
    first_run: datetime | None = None
    is_key: bool = False

    @classmethod
    def of(cls, spark: SparkSession, runs: Iterable[datetime]) -> RunCalendar:
        """Build a global calendar from runs that each took a full snapshot."""
        sorted_runs = sorted(runs)
        schema = build_schema(job_run_datetime=TIMESTAMP, next_run=TIMESTAMP)
        runs_df = create_local_df(
            spark, zip_longest(sorted_runs, sorted_runs[1:]), schema
        )
        return cls(runs_df, first_run=min(sorted_runs, default=None))

    @classmethod
    def per(
        cls, df: DataFrame, scope: Sequence[str], *, is_key: bool = False
    ) -> RunCalendar:
        """Build a calendar per `scope`, such as a search area, for runs that each cover only their own scope.

        Set `is_key` if `df` has one row per scope and run, and all of those rows are passed to `with_next_run`. The
        next run is then computed with a window over those rows, which avoids a second scan and a join.
        """
        return cls(
            _add_next_run(df.select(*scope, RUN_COLUMN).distinct(), scope),
            scope,
            is_key=is_key,
        )

    def with_next_run(self, df: DataFrame) -> DataFrame:
        """Add a `next_run` column with the run that follows each row's run, or null for the latest run."""
        if self.is_key:
            return _add_next_run(df, self.scope)
        # Broadcast an unscoped calendar: it has at most `MAX_RUNS` rows, and each run is a hot key that would skew a shuffle.
        return join_lookup(
            df,
            self.runs if self.scope else F.broadcast(self.runs),
            [*self.scope, RUN_COLUMN],
        )

    def with_first_run(self, df: DataFrame) -> DataFrame:
        """Add `first_run`, the earliest run each row could be missing from; null if its scope has no runs or `is_key` is set."""
        if self.is_key or not self.scope:
            return df.withColumn("first_run", F.lit(self.first_run).cast("timestamp"))
        return join_lookup(
            df,
            self.runs.groupBy(*self.scope).agg(F.min(RUN_COLUMN).alias("first_run")),
            self.scope,
        )


def _add_next_run(runs_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    return runs_df.withColumn(
        "next_run",
        F.lead(RUN_COLUMN).over(Window.partitionBy(*scope).orderBy(RUN_COLUMN)),
    )
