"""Crawl completeness checks.

A crawl is one snapshot of one search. Loading it with a page missing would close every listing on
that page, so a crawl is complete only once all the pages reported by its first page have landed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rooftree.functions.json_values import integer_field
from rooftree.operators.dedup import deduplicate_by_id, repartition_documents
from rooftree.operators.joins import join_lookup, new_records
from rooftree.operators.ordered import OrderedGroups, lead_value
from rooftree.plans.feeds.pages import explode_listings, parse_pages
from rooftree.runtime import written
from rooftree.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from rooftree.sources.store import Release, TableStore

CRAWL_KEY = ["feed", "search_id", "run_ts"]
PAGE_KEY = [*CRAWL_KEY, "page_no"]
_REPORTED_TOTAL_COLUMNS = ["total_count", "expected_pages"]
RESPONSE_COLUMNS = [
    "page_id",
    *PAGE_KEY,
    "landed_at",
    *_REPORTED_TOTAL_COLUMNS,
    "problem",
]
CRAWL_SCHEMA = build_schema(feed=STRING, search_id=BIGINT, run_ts=TIMESTAMP)

# The largest page number that fits in an int, and the most ints that fit within the 2 GiB row size limit.
_MAX_PAGE_NO = 2**31 - 1
_MAX_ARRAY_LENGTH = 500_000_000


def summarise_page_numbers(responses: DataFrame, *keep: str) -> DataFrame:
    """Aggregate deduplicated, parsed responses to one row per crawl and page number.

    `page_id` and the columns in `keep` come from the valid response with the lowest id, if any. `total_count` and
    `expected_pages` come from the crawl's first page, and `is_counted` flags valid pages within the expected range.
    """
    is_valid = F.isnull("problem")
    valid_page_id = F.when(is_valid, F.col("page_id"))
    page_summary = responses.groupBy(*PAGE_KEY).agg(
        F.min(valid_page_id).alias("page_id"),
        *(F.min_by(name, valid_page_id).alias(name) for name in keep),
        F.min(F.when(is_valid, F.col("landed_at"))).alias("good_since"),
        F.count("*").alias("replies"),
        F.count("problem").alias("bad_pages"),
    )
    first_pages = responses.where("page_no = 1").groupBy(*CRAWL_KEY)
    reported_totals = first_pages.agg(
        *(F.min_by(name, valid_page_id).alias(name) for name in _REPORTED_TOTAL_COLUMNS)
    )
    is_counted = F.expr(
        "(page_id is not null and page_no between 1 and expected_pages) is true"
    )
    return join_lookup(page_summary, reported_totals, CRAWL_KEY).withColumn(
        "is_counted", is_counted
    )


def summarise_crawls(page_summary: DataFrame) -> DataFrame:
    """Aggregate the page summary to one row per crawl; `completed_at` is when its last required page first landed."""
    is_complete = F.count_if("is_counted").eqNullSafe(F.col("expected_pages"))
    return page_summary.groupBy(*CRAWL_KEY, *_REPORTED_TOTAL_COLUMNS).agg(
        F.count("page_id").alias("landed_pages"),
        F.sum("replies").alias("replies"),
        F.sum("bad_pages").alias("bad_pages"),
        is_complete.alias("is_complete"),
        F.when(
            is_complete, F.max(F.when(F.col("is_counted"), F.col("good_since")))
        ).alias("completed_at"),
    )


def find_landed_crawls(
    pages: DataFrame, held_crawls: DataFrame | None = None
) -> DataFrame:
    """Return the crawls in `pages`, excluding `held_crawls` with no new responses. Response bodies are not read."""
    crawls = pages.groupBy(*CRAWL_KEY).agg(F.count_distinct("page_id").alias("replies"))
    return (
        crawls
        if held_crawls is None
        else new_records(crawls, held_crawls, crawls.columns)
    )


def filter_pages_by_crawls(pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """Return the pages of the given crawls, pushing their earliest run time down to the scan to skip older data."""
    observation = Observation()
    crawls = written(
        crawls.select(*CRAWL_KEY).observe(
            observation, F.min(F.unix_micros("run_ts")).alias("first")
        )
    )
    recent_pages = pages.where(
        F.col("run_ts")
        >= F.timestamp_micros(F.lit(observation.get["first"]).cast("bigint"))
    )
    return join_lookup(recent_pages, crawls, CRAWL_KEY, "left_semi")


def find_unprocessed_pages(
    pages: DataFrame, release: Release, feed: str, job_name: str
) -> DataFrame:
    """Return a feed's pages, excluding loaded crawls and held crawls with no new pages. Bodies are not read."""
    pages = pages.where(F.col("feed") == feed)
    held_table = f"{job_name}_held_crawls"
    if held_table not in release:
        return pages
    loaded_crawls = release.read(f"{job_name}_loaded_crawls", CRAWL_SCHEMA)
    return filter_pages_by_crawls(
        pages,
        new_records(
            find_landed_crawls(pages, release.read(held_table)),
            loaded_crawls,
            CRAWL_KEY,
        ),
    )


@dataclass(frozen=True)
class CrawlAudit:
    """Completeness audit of landed pages.

    `parsed` holds the parsed pages, `replies` the deduplicated responses without listings, `numbers` the summary per
    page number, and `crawls` the summary per crawl.

    Create one with `of` or `with_listings`. Both parse each page once and shuffle only a few metadata columns.
    """

    parsed: DataFrame
    replies: DataFrame
    numbers: DataFrame
    crawls: DataFrame

    @classmethod
    def of(cls, pages: DataFrame, *extra_columns: Column) -> CrawlAudit:
        """Audit pages, keeping `extra_columns` for each response."""
        return cls._of_parsed(
            parse_pages(repartition_documents(pages)).select(
                *RESPONSE_COLUMNS, *extra_columns
            )
        )

    @classmethod
    def with_listings(cls, pages: DataFrame) -> CrawlAudit:
        """Audit pages and materialise their listings for use by `listings_of`."""
        copy_id = F.monotonically_increasing_id().alias("copy_id")
        parsed = written(
            parse_pages(repartition_documents(pages)).select(
                *RESPONSE_COLUMNS, copy_id, "listings"
            )
        )
        audit = cls._of_parsed(parsed, "copy_id")
        # Materialise the crawl summary because a load reads it several times: for all, complete and held crawls.
        return replace(audit, crawls=written(audit.crawls))

    @classmethod
    def _of_parsed(cls, parsed: DataFrame, *keep: str) -> CrawlAudit:
        # Materialised tables have a known size, so the many joins against them can broadcast when they are small.
        responses = written(deduplicate_by_id(parsed.drop("listings"), "page_id"))
        page_summary = written(summarise_page_numbers(responses, *keep))
        return cls(parsed, responses, page_summary, summarise_crawls(page_summary))

    def counted_pages(self, *keep: str) -> DataFrame:
        """Return the response selected for each required page of a crawl."""
        return self.numbers.where("is_counted").select("page_id", *PAGE_KEY, *keep)

    def complete_crawls(self) -> DataFrame:
        """Return the complete crawls, which are safe to load."""
        return self.crawls.where("is_complete").select(*CRAWL_KEY)

    def held_crawls(self) -> DataFrame:
        """Return the incomplete crawls, each with a `reason`."""
        reason = F.when(F.isnull("expected_pages"), "no_good_first_page").otherwise(
            "missing_pages"
        )
        incomplete_crawls = self.crawls.where("not is_complete")
        return incomplete_crawls.select(
            *CRAWL_KEY,
            "expected_pages",
            "landed_pages",
            "replies",
            reason.alias("reason"),
        )

    def rejected_pages(self) -> DataFrame:
        """Return the invalid pages, each with a `reason`."""
        return self.replies.dropna(subset="problem").select(
            "page_id", *PAGE_KEY, F.col("problem").alias("reason")
        )

    def gaps(self) -> DataFrame:
        """Return each contiguous range of pages to refetch, from `first_page` to `last_page`.

        Each gap follows a landed page, so the output stays small however large the reported total is. If a crawl has no
        valid first page, only that page is reported as missing.
        """
        ordered_pages = OrderedGroups.of(
            self.numbers.where("is_counted"), CRAWL_KEY, ["page_no"]
        )
        page_ranges = (
            ordered_pages.scan(next_no=lead_value("page_no"))
            .frame()
            .selectExpr(
                *CRAWL_KEY,
                "page_no + 1L as first_page",
                "coalesce(next_no - 1L, expected_pages) as last_page",
            )
        )
        first_page_gaps = self.numbers.where("expected_pages is null").selectExpr(
            *CRAWL_KEY, "1L as first", "1L as last"
        )
        return page_ranges.where("first_page <= last_page").union(
            first_page_gaps.distinct()
        )

    def listings_of(self, crawls: DataFrame) -> DataFrame:
        """Return the listings on the counted pages of the given crawls."""
        selected_pages = join_lookup(
            self.counted_pages("copy_id"),
            crawls.select(*CRAWL_KEY),
            CRAWL_KEY,
            "left_semi",
        )
        copy_ids = written(selected_pages.select("copy_id"))
        return explode_listings(
            self.parsed.join(copy_ids, "copy_id", "left_semi"), ["page_id", *PAGE_KEY]
        )


def check_completeness(pages: DataFrame, store: TableStore) -> DataFrame:
    """Publish the `gaps` as `pages_to_refetch` and return each crawl's missing pages and listing count.

    `gap_starts` and `gap_ends` are exact for any total. `missing_pages` lazily expands the gaps into page numbers.
    It is null if a page number would overflow an int or the array would exceed the row size limit.
    """
    audit = CrawlAudit.of(
        pages,
        F.transform(
            "listings", lambda listing: integer_field(listing, "ListingId")
        ).alias("ids"),
    )
    draft = store.draft()
    draft.replace("pages_to_refetch", audit.gaps())
    gap_ranges = F.sort_array(
        F.collect_list(F.struct("first_page", "last_page"))
    ).alias("gaps")
    gaps = draft.publish().read("pages_to_refetch").groupBy(*CRAWL_KEY).agg(gap_ranges)
    listing_counts = (
        audit.replies.join(audit.counted_pages(), "page_id", "left_semi")
        .select(*CRAWL_KEY, F.explode("ids").alias("listing_id"))
        .groupBy(*CRAWL_KEY)
        .agg(F.count_distinct("listing_id").alias("listings"))
    )
    missing_count_sql = "aggregate(gaps, 0L, (pages, gap) -> pages + (gap.last_page - gap.first_page + 1))"
    within_limits_sql = f"coalesce(expected_pages, 1) <= {_MAX_PAGE_NO} and {missing_count_sql} <= {_MAX_ARRAY_LENGTH}"
    missing_pages_sql = "flatten(transform(gaps, gap -> sequence(int(gap.first_page), int(gap.last_page))))"
    return (
        audit.crawls.join(gaps, CRAWL_KEY, "left")
        .join(listing_counts, CRAWL_KEY, "left")
        .withColumn("gaps", F.coalesce("gaps", F.array()))
        .selectExpr(
            *CRAWL_KEY,
            *_REPORTED_TOTAL_COLUMNS,
            f"if({within_limits_sql}, {missing_pages_sql}, null) as missing_pages",
            "is_complete",
            "coalesce(listings, 0) as listings",
            "bad_pages",
            "gaps.first_page as gap_starts",
            "gaps.last_page as gap_ends",
        )
    )
