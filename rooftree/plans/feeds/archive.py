"""Flattened archive of every complete crawl of a feed, with support for schema drift.

The schema is inferred and storage is append-only, so reads give the same result whatever order the runs arrive in.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.text import quoted
from rooftree.functions.times import run_label
from rooftree.operators.flatten import LEAF_PREFIX, widen_leaves
from rooftree.operators.joins import join_lookup
from rooftree.plans.feeds.crawls import CrawlAudit, find_unprocessed_pages
from rooftree.plans.feeds.staging import deduplicate_listings, set_aside
from rooftree.runtime import run_in_parallel, create_local_df, scratch_space, written
from rooftree.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from rooftree.sources.leaf_table import LeafTable
from rooftree.sources.store import Release, TableStore

COLUMN_STATS_SCHEMA = build_schema(
    feed=STRING,
    run_ts=TIMESTAMP,
    column_name=STRING,
    column_type=STRING,
    filled=BIGINT,
    distinct_values=BIGINT,
    total=DOUBLE,
    min_text=STRING,
    max_text=STRING,
)
_ROW_KEY = ["run_label", "run_ts", "search_id", "page_no", "list_pos"]


def feed_archive(feed: str) -> LeafTable:
    """Return the `LeafTable` that stores a feed's archive."""
    return LeafTable(f"{feed}_archive", _ROW_KEY, ["run_label"])


def archive_crawls(pages: DataFrame, store: TableStore, feed: str) -> Release:
    """Append complete crawls that are not yet archived, removing duplicate listings caused by pagination.

    Each crawl is archived only once, and incomplete crawls are held until their missing pages arrive. If two leaves of
    a listing flatten to the same name, `LeafNameError` is raised and the archive is left unchanged.
    """
    draft, archive = store.draft(), feed_archive(feed)

    def append_listings(crawls: DataFrame) -> None:
        listings = deduplicate_listings(audit, crawls).withColumn(
            "run_label", run_label("run_ts")
        )
        archive.append(draft, written(listings.select(*_ROW_KEY, "leaves")), {})

    with scratch_space(store.spark):
        audit = CrawlAudit.with_listings(
            find_unprocessed_pages(pages, draft, feed, archive.name)
        )
        complete_crawls = audit.complete_crawls()
        run_in_parallel(
            store.spark,
            partial(append_listings, complete_crawls),
            partial(draft.append, f"{archive.name}_loaded_crawls", complete_crawls),
            partial(set_aside, draft, archive.name, audit),
        )
    return draft.publish()


def read_archive(
    release: Release, feed: str, leaf_pattern: str = "(?s).*"
) -> DataFrame:
    """Read all archived runs as one table, including at least the leaves whose names match `leaf_pattern`.

    Columns missing from a run are null for that run. A leaf whose type has changed is widened to fit all its values.
    """
    return widen_leaves(feed_archive(feed).read(release, leaf_pattern))


def compute_column_stats(release: Release, feed: str) -> DataFrame:
    """Return the type and value statistics of each feed column per archived run, to show when the schema drifted.

    `total` is the sum of a non-string column, counting true as 1. String columns get a minimum and maximum instead.
    """
    spark = release.store.spark
    group_dfs = [
        widen_leaves(release.read(name)) for name in feed_archive(feed).groups(release)
    ]
    columns, unpivoted_dfs = [], []
    for group_df in group_dfs:
        group_dtypes = group_df.drop(*_ROW_KEY).dtypes
        casts_sql = ", ".join(
            f"string({quoted(name)}{' + 0' * (dtype == 'double')})"
            for name, dtype in group_dtypes
        )
        unpivoted = group_df.selectExpr(
            "run_ts",
            f"posexplode(array({casts_sql or 'string(null)'})) as (column_no, text)",
        )
        # Keep the first column's nulls so that runs with no values still appear in the statistics.
        unpivoted = unpivoted.where("text is not null or column_no = 0")
        unpivoted_dfs.append(
            unpivoted.withColumn("column_no", F.col("column_no") + len(columns))
        )
        columns += group_dtypes
    if not columns:
        return create_local_df(spark, [], COLUMN_STATS_SCHEMA)

    numeric_value = F.coalesce(
        F.col("text").try_cast("double"), (F.col("text") == "true").cast("double")
    )
    stats = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("run_ts", "column_no", "text")
        .count()
    )
    stats = stats.groupBy("run_ts", "column_no").agg(
        F.sum(F.when(F.isnotnull("text"), F.col("count"))).alias("filled"),
        F.count("text").alias("distinct_values"),
        F.sum(numeric_value * F.col("count")).alias("total"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    )
    stats = written(stats)
    column_info = [
        (index, name.removeprefix(LEAF_PREFIX), dtype)
        for index, (name, dtype) in enumerate(columns)
    ]
    column_info = create_local_df(
        spark,
        column_info,
        build_schema(column_no=INT, column_name=STRING, column_type=STRING),
    )
    column_index = F.explode(F.sequence(F.lit(0), F.lit(len(columns) - 1)))
    run_columns = (
        stats.select("run_ts")
        .distinct()
        .withColumn("column_no", column_index)
        .join(column_info, "column_no")
    )
    is_string = F.col("column_type") == "string"
    masked_stats = {
        name: F.when(is_string != (name == "total"), F.col(name))
        for name in ("total", "min_text", "max_text")
    }
    result = join_lookup(run_columns, stats, ["run_ts", "column_no"]).withColumns(
        {"feed": F.lit(feed), **masked_stats}
    )
    return result.fillna(0, ["filled", "distinct_values"]).select(
        COLUMN_STATS_SCHEMA.names
    )
