from rooftree.plans.rates import duckdb_sql as sql
from rooftree.plans.rates import queries
from rooftree.plans.rates.ingest import PAGE_LOG_TABLE, RATE_HISTORY_TABLE, ingest_rates
from rooftree.sources.csv_archive import read_archive
from tests.builders import make_rate_page, table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_queries,
    collect_sorted_rows,
)

ALPHA_OFFER = ["Alpha", "Standard", "5.80", "4.55▲", "5", "5.09"]
BETA_OFFER = [
    '<a href="/beta"><img src="b.png"></a>',
    "Low-fee",
    "-",
    "4.45",
    "-",
    "ask",
]


@parametrize_queries(
    {
        queries.ingest_mortgage_rates: sql.RATE_HISTORY_SQL,
    }
)
def test_query_matches_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


def test_ingest_is_idempotent_and_archives_late_page_with_its_run(
    spark, store, tmp_path
):
    archive_path = str(tmp_path / "archive")
    pages = [
        make_rate_page(1, [ALPHA_OFFER]),
        make_rate_page(2, [ALPHA_OFFER], hour=1),
        {**make_rate_page(3, []), "html": "<p>Back shortly.</p>"},
    ]
    ingest_rates(table(spark, "rate_pages", pages), store, archive_path)
    ingest_rates(
        table(spark, "rate_pages", [*pages, make_rate_page(4, [BETA_OFFER])]),
        store,
        archive_path,
    )

    history = store.read(RATE_HISTORY_TABLE)
    assert_rows_equal(history.groupBy("page_id").count(), [(1, 4), (2, 4), (4, 4)])
    assert_rows_equal(
        read_archive(spark, archive_path, history.schema).drop("run_label"),
        collect_sorted_rows(history),
    )
    assert_rows_equal(
        store.read(PAGE_LOG_TABLE).dropna().select("page_id", "set_aside_because"),
        [(3, "no_rate_table")],
    )


def test_dry_run_writes_archive_but_no_tables(spark, store, tmp_path):
    ingest_rates(
        table(spark, "rate_pages", [make_rate_page(1, [ALPHA_OFFER])]),
        store,
        str(tmp_path / "archive"),
        dry_run=True,
    )
    assert (tmp_path / "archive" / "run_label=2024-07-01 00_00_00").is_dir()
    assert store.current().table_names == []
