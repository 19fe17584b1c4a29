import json

import pytest

from rooftree.cli import main, discover_queries
from rooftree.schemas import CONTROL_MAP
from rooftree.sources.data_folder import read_table, get_table_path
from tests.builders import at, frame, listing, page, staged, table
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, small_dir, store):
    """Provide a CLI runner for the test store that resolves `input` and `control` to sample table paths."""

    def run_command(name, **options):
        for option in {"input", "control"} & options.keys():
            options[option] = get_table_path(small_dir, options[option])
        args = [
            arg
            for option, value in options.items()
            for arg in (f"--{option.replace('_', '-')}", str(value))
        ]
        main([name, *args, "--store", store.root], spark)

    return run_command


def test_catch_up_loads_output_of_separate_ingest_feed_job(
    spark, small_dir, store, tmp_path
):
    pages_path = str(tmp_path / "pages")
    landing_dir = tmp_path / "landing"
    ingest_args = [
        "ingest-feed",
        "--input",
        pages_path,
        "--store",
        str(tmp_path / "feeds"),
        "--feed",
        "rental",
    ]
    first = page(1, 0, [listing(7, Title="a", Size=1)])
    second = page(2, 1, [listing(7, Title="b", Size=1.5)])
    for new_pages in ([first], [second], []):
        table(spark, "listing_pages", new_pages).write.mode("append").parquet(
            pages_path
        )
        main([*ingest_args, "--land", str(landing_dir)], spark)
    assert_rows_equal(
        spark.read.parquet(str(landing_dir / "run_manifests")),
        [(at(0, 5), 1), (at(1, 5), 1)],
    )

    control_path = get_table_path(small_dir, "control_map")
    main(
        [
            "catch-up",
            "--input",
            str(landing_dir / "rental_staging"),
            "--control",
            control_path,
            "--store",
            store.root,
        ],
        spark,
    )
    assert_rows_equal(
        store.read("rental_listings").select("title", "is_current"),
        [("a", 0), ("b", 1)],
    )


def test_widened_schema_tracks_history_of_optional_field(spark, run, store, tmp_path):
    pages_path = str(tmp_path / "pages")
    staging_path = str(tmp_path / "staging")
    control_rows_path = tmp_path / "rows.json"
    table(spark, "rental_staging").selectExpr("*", "1L as area").write.parquet(
        staging_path
    )
    control_rows_path.write_text(
        json.dumps(
            dict(
                zip(CONTROL_MAP.names, ["rental_listings", "Area", "area", "attribute"])
            )
        )
    )
    run("adopt", input="control_map", table="control_map")
    widen_args = [
        "--columns",
        "rental_listings",
        "area int",
        "--control-rows",
        str(control_rows_path),
        "--control-format",
        "json",
    ]
    main(["widen", "--input", staging_path, "--store", store.root, *widen_args], spark)
    for crawl_page in (page(1, 0, [listing(7, Area=80)]), page(2, 1, [listing(7)])):
        table(spark, "listing_pages", [crawl_page]).write.mode("append").parquet(
            pages_path
        )
        main(["load-pages", "--input", pages_path, "--store", store.root], spark)
    assert_rows_equal(
        store.read("rental_listings").select("area", "is_current"), [(80, 0), (None, 1)]
    )


def test_show_prints_imported_table(run, capsys):
    run("adopt", input="agency", table="agency")
    run("show", table="agency")
    assert "id_agency_tm" in capsys.readouterr().out


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())
