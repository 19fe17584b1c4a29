import json

import pytest
from rooftree.plans.normalised import duckdb_sql as sql
from rooftree.plans.normalised import queries
from rooftree.plans.normalised.children import AGENT_DETAIL_COLUMNS
from rooftree.plans.normalised.model import build_normalised_model
from tests.builders import at, listing, page, table
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "statement", "key", "identity"),
    [
        (
            queries.agent_bridge,
            sql.LISTING_AGENTS_SQL,
            "id_agent",
            AGENT_DETAIL_COLUMNS,
        ),
        (queries.photo_keys, sql.PHOTO_KEYS_SQL, "id_photo_type", ["url_name"]),
    ],
    ids=["agents", "photos"],
)
def test_child_tables_match_sql_with_one_surrogate_key_per_natural_key(
    spark, any_dir, query, statement, key, identity
):
    result = query(spark, any_dir)
    assert_matches_sql(result.drop(key), statement, any_dir)
    key_pairs = set(collect_sorted_rows(result.select(key, *identity)))
    assert (
        len(key_pairs)
        == len({pair[0] for pair in key_pairs})
        == len({pair[1:] for pair in key_pairs})
    )
    assert all((pair[0] is None) == (pair[1] is None) for pair in key_pairs)


def test_model_tables_join_on_foreign_keys(spark, store):
    def make_agency(*agent_names):
        return {
            "Id": 3,
            "Logo": "logo",
            "Branding": {"TextColor": "#fff"},
            "Agents": [{"FullName": name} for name in agent_names],
        }

    photo_urls = [
        f"https://img.example/photos/{size}/11.jpg" for size in ("full", "thumb")
    ]
    pages = [
        page(
            1,
            0,
            [
                listing(
                    7, Title="a", Agency=make_agency("Ann"), PhotoUrls=photo_urls[:1]
                )
            ],
        ),
        page(
            2,
            1,
            [
                listing(
                    7,
                    Title="a",
                    Agency=make_agency("Ann", "None", "Bo", "Cy"),
                    PhotoUrls=[photo_urls[0], "odd"],
                )
            ],
        ),
        page(3, 2, [listing(7, Title="b", Agency=make_agency("Bo"))]),
        page(4, 3, [], total=9),
        page(
            5,
            0,
            [
                listing(
                    7,
                    Title="sale",
                    SuburbId=2,
                    Agency=make_agency("Ann"),
                    PhotoUrls=photo_urls[1:],
                )
            ],
            feed="residential",
        ),
    ]
    district = {
        "DistrictId": 1,
        "Name": "Harbour",
        "Suburbs": [{"SuburbId": 1, "Name": "Alder"}],
    }
    document = {
        "doc_id": 1,
        "fetched_at": at(0),
        "body": json.dumps(
            [{"LocalityId": 1, "Name": "North", "Districts": [district]}]
        ),
    }
    landing_tables = table(spark, "listing_pages", pages), table(
        spark, "locality_docs", [document]
    )
    read = build_normalised_model(*landing_tables, store).read

    def read_with_main_detail(feed, name):
        return read(f"{feed}_{name}").join(read(f"{feed}_main_detail"), "id_listing")

    def union_feeds(name):
        return read_with_main_detail("rental", name).union(
            read_with_main_detail("residential", name)
        )

    core = read_with_main_detail("rental", "core").join(
        read("agency_brand"), "id_agency"
    )
    assert_rows_equal(
        core.select("title", "version_no", "is_current", "agency_branding_textcolor"),
        [("a", 1, 0, "#fff"), ("b", 2, 1, "#fff")],
    )
    agents = union_feeds("agent_bridge").join(read("agent"), "id_agent")
    assert_rows_equal(
        agents.select("title", "fullname"),
        [("a", "Ann"), ("a", "Bo"), ("a", "Cy"), ("b", "Bo"), ("sale", "Ann")],
    )
    photos = union_feeds("photo_key").join(read("photo_type"), "id_photo_type")
    assert_rows_equal(
        photos.select("title", "photo_key", "url_name"),
        [("a", "11", "full"), ("sale", "11", "thumb")],
    )
    assert_rows_equal(read("rental_irregular_photo").select("photo_url"), [("odd",)])
    assert (
        read("rental_location").join(read("location_bridge"), "id_location").count()
        == 2
    )
    assert_rows_equal(read("residential_location").select("id_location"), [(None,)])


def test_merges_new_and_late_arriving_crawls_with_stable_keys(spark, store):
    def make_crawl_page(hour, title, agent_name, search_id=1):
        agency = {
            "Id": 3,
            "Name": f"as of {hour}",
            "Agents": [{"FullName": agent_name}],
        }
        return page(
            10 * search_id + hour,
            hour,
            [listing(7, Title=title, Agency=agency)],
            search_id=search_id,
        )

    def load_and_get_keys(*pages):
        read = build_normalised_model(
            table(spark, "listing_pages", pages), table(spark, "locality_docs"), store
        ).read
        versions = read("rental_core").join(
            read("rental_main_detail"), "id_listing", "full"
        )
        listing_agents = versions.join(
            read("rental_agent_bridge"), "id_listing", "full"
        ).join(read("agent"), "id_agent")
        rows = collect_sorted_rows(
            listing_agents.select(
                "title", "version_no", "fullname", "id_listing", "id_agent", "id_agency"
            )
        )
        return {row[:3]: row[3:] for row in rows}

    first = load_and_get_keys(
        make_crawl_page(0, "a", "Ann"), make_crawl_page(0, "far", "Ann", search_id=2)
    )
    second = load_and_get_keys(
        make_crawl_page(2, "a", "Bo"), make_crawl_page(3, "c", "Ann")
    )
    assert first.items() <= second.items() and second.keys() - first.keys() == {
        ("a", 1, "Bo"),
        ("c", 2, "Ann"),
    }
    third = load_and_get_keys(make_crawl_page(1, "b", "Cy"))
    assert third.keys() == {
        ("a", 1, "Ann"),
        ("b", 2, "Cy"),
        ("a", 3, "Bo"),
        ("c", 4, "Ann"),
        ("far", 1, "Ann"),
    }
    assert third["far", 1, "Ann"] == first["far", 1, "Ann"]
    assert_rows_equal(store.read("agency_core").select("agency_name"), [("as of 3",)])
    assert_rows_equal(
        store.read("rental_core").groupBy("is_current").count(), [(0, 3), (1, 2)]
    )


def test_detail_table_row_counts_match_core_table(spark, small_dir):
    counts = dict(queries.load_normalised_model(spark, small_dir).collect())
    assert len(counts) == 24
    for feed in ("rental", "residential"):
        suffixes = ("history", "main_detail", "site_detail", "location")
        assert (
            {counts[f"{feed}_{suffix}"] for suffix in suffixes}
            == {counts[f"{feed}_core"]}
            != {0}
        )
