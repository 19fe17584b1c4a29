"""Synthetic tables with a higher rate of data quality issues than any sample dataset.

Values are drawn from small pools, so ties, duplicates, reverted updates and identical current rows are common.
The data is skewed: one listing accounts for a third of the history and staging rows.
"""

from __future__ import annotations

import json
import math
import shutil
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rooftree.functions.times import END_OF_TIME
from rooftree.schemas import TABLE_SCHEMAS
from rooftree.sources.data_folder import get_table_path
from tests.builders import at, page, make_rate_page, staged

Rows = list[dict[str, Any]]

_TITLES = ["Sunny", "Sunny", "Sunny", ' it"s\u00a0', "", "-", None]
_URLS = [
    f"https://img.example/photos/{size}/{key}.jpg"
    for size in ("full", "thumb")
    for key in range(30)
]


def write_table(data_dir: str, table_name: str, rows: Rows) -> None:
    """Write rows as a Parquet table in the data directory."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])),
        get_table_path(data_dir, table_name),
    )


def write_dirty_tables(data_dir: str, control_source_dir: str, seed: int = 1) -> None:
    """Write the dirty tables to `data_dir`, copying the control table from `control_source_dir`."""
    rng = Random(seed)
    shutil.copyfile(
        get_table_path(control_source_dir, "control_map"),
        get_table_path(data_dir, "control_map"),
    )
    landing_tables = {
        "rental_staging": _generate_staging_rows(rng),
        "listing_pages": _generate_listing_pages(rng),
        "rate_pages": _generate_rate_pages(rng),
        "locality_docs": _generate_locality_docs(rng),
    }
    for table_name, rows in landing_tables.items():
        rows_with_duplicates = rows + rng.sample(rows, len(rows) // 5)
        write_table(
            data_dir,
            table_name,
            rng.sample(rows_with_duplicates, len(rows_with_duplicates)),
        )
    for table_name, rows in {
        "rental_listings": _generate_history_rows(rng),
        **_generate_child_tables(rng),
        **_generate_geography_tables(rng),
    }.items():
        key_column = TABLE_SCHEMAS[table_name].names[0]
        keys = rng.sample(range(1, 3 * len(rows)), len(rows))
        timestamps = [at(-rng.randrange(1500)) for _ in rows]
        write_table(
            data_dir,
            table_name,
            [
                {key_column: key, "row_insert_date": timestamp, **row}
                for key, timestamp, row in zip(keys, timestamps, rows)
            ],
        )


def _random_listing_id(rng: Random) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randrange(2, 60)


def _generate_staging_rows(rng: Random) -> Rows:
    choice = rng.choice
    rows = []
    for hour in (0, 1, 1.5, 3, 4):
        for _ in range(130):
            fields = {
                "landed_at": at(hour + choice([0.2, 0.2, 0.2, 2])),
                "suburbid": choice([1] * 15 + [None]),
                "agency_id": choice([None] * 6 + [1, 2, 9]),
                "agency_name": choice(["North", "South", None]),
                "title": choice(_TITLES[:4] * 5 + _TITLES),
                "rentperweek": choice(
                    [400.0] * 12 + [399.5, 400.49, 450.0, 0.0, math.nan, 1e12, None]
                ),
                "bedrooms": choice([2] * 20 + [-1, 99_999, None]),
                "enddate": choice(
                    [None] * 12 + ["/Date(0)/", "/Date(-5+1200)/", "soon"]
                ),
                **{
                    f"agency_agents_{index}_fullname": choice(
                        ["Ann", "Bo", "None", None]
                    )
                    for index in range(3)
                },
                **{
                    f"photourls_{index}": choice([*_URLS[:4], None])
                    for index in (0, 1, 18, 19)
                },
            }
            rows.append(
                staged(
                    len(rows) + 1,
                    hour,
                    choice([_random_listing_id(rng)] * 20 + [None]),
                    **fields,
                )
            )
    return [*rows, staged(len(rows) + 1, 2, None)]


def _generate_history_rows(rng: Random) -> Rows:
    choice = rng.choice
    rows = []
    for _ in range(240):
        start_hour = -12 * rng.randrange(1, 130) + choice([0, 0, 0, 0.5])
        rows.append(
            {
                "id_listing_tm": _random_listing_id(rng),
                "id_suburb_tm": choice([1] * 14 + list(range(2, 15))),
                "id_agency_tm": choice([None] * 6 + [1, 2, 3, 4, 9]),
                "title": choice(_TITLES[:4]),
                "rent_per_week": choice(
                    [400] * 8 + [0, -5, None, 20_800, *range(380, 460, 15)]
                ),
                "bedrooms": choice([2] * 8 + [4, None]),
                "pets_okay": choice([None] * 4 + [1]),
                "property_id": choice([None] * 12 + ["", "A", "B", "C"]),
                "end_date": choice([None] * 9 + [at(-900)]),
                **choice(
                    [
                        {},
                        {
                            axis: choice([0.0, 30.0, 1200.0, 1600.0, math.inf])
                            for axis in ("easting", "northing")
                        },
                    ]
                ),
                "is_current": choice([0, 0, 1, 1, 1, 2, None]),
                "valid_from": at(start_hour),
                "valid_to": choice(
                    [
                        END_OF_TIME,
                        *(
                            at(start_hour + hours)
                            for hours in (-12, 0, 12, 12, 24, 300)
                        ),
                    ]
                ),
            }
        )
        if rng.random() < 0.2 and rows[-1]["valid_to"] != END_OF_TIME:
            rows.append(
                {
                    **rows[-1],
                    "valid_from": rows[-1]["valid_to"],
                    "valid_to": at(start_hour + 400),
                }
            )
    return rows


def _generate_child_tables(rng: Random) -> dict[str, Rows]:
    choice = rng.choice
    urls = [
        *_URLS,
        *[_URLS[0]] * 20,
        _URLS[1] + "?v=2",
        "https://img.example/photos/full/7/view",
    ]
    return {
        "agency": [
            {"id_agency_tm": agency_id, "agency_name": "Old", "logo1": "logo"}
            for agency_id in (1, 2, 3)
        ],
        "rental_agent": [
            {
                "id_rental_listing": choice([_random_listing_id(rng), 999, None]),
                "fullname": choice(["Ann", "ann ", "Bo"]),
            }
            for _ in range(60)
        ],
        "rental_photo": [
            {
                "id_rental_listing": choice([_random_listing_id(rng)] * 5 + [999]),
                "photo_url": choice(urls),
            }
            for _ in range(110)
        ],
    }


def _generate_geography_tables(rng: Random) -> dict[str, Rows]:
    places = [
        ("region", 1),
        ("region", 2),
        ("district", 1),
        ("district", 2),
        *(("suburb", source_id) for source_id in range(1, 14)),
    ]
    # Keys 18 and 19 are orphaned foreign keys with no matching row in geo_dim.
    suburb_keys = range(5, 20)
    return {
        "geo_dim": [
            {
                "id_place": key,
                "geo_level": level,
                "id_tm": source_id,
                "place_name": f"Place {key}",
            }
            for key, (level, source_id) in enumerate(places, 1)
        ],
        "location_bridge": [
            {
                "id_region": rng.choice([1, 2, 19]),
                "id_district": rng.choice([3, 4]),
                "id_suburb": suburb_key,
            }
            for suburb_key in [5, *rng.choices(suburb_keys, k=20)]
        ],
        "adjacent_suburbs": [
            {
                "id_suburb": rng.choice(suburb_keys),
                "id_suburb_adjacent": rng.choice([1, *suburb_keys]),
            }
            for _ in range(22)
        ],
    }


def _generate_listing_pages(rng: Random) -> Rows:
    choice = rng.choice

    def make_listing() -> Any:
        fields = {
            "ListingId": choice([1, 2, 3, 4, 5, "6", None]),
            "SuburbId": choice([1] * 6 + [2, None, 1.5]),
            "Title": choice(["12_Main St"] * 8 + [7, None]),
            "RentPerWeek": choice([400] * 8 + [400.5, "400"]),
            "PriceDisplay": choice(
                ["$640,000 - $700,000"] * 6 + ["Auction", "$ 5 or $6"]
            ),
            "Bedrooms": choice([2] * 8 + ["3+"]),
            "StartDate": choice(["/Date(86400000)/"] * 8 + ["junk"]),
            "Agency": choice(
                [{"Id": 1, "Agents": [{"FullName": "Ann"}, {"FullName": "None"}]}] * 5
                + [{}, None]
            ),
            "OpenHomes": choice(
                [
                    None,
                    [
                        {"Start": "/Date(0)/"},
                        {"Start": "/Date(0)/"},
                        {"Start": "soon"},
                        5,
                    ],
                ]
            ),
            "PhotoUrls": choice([_URLS[:2], [], None]),
            "Tour": choice(
                [None] * 4 + [{"Floors": [[1], [2, {"Rooms": [[{"Lit": True}], []]}]]}]
            ),
        }
        return choice(
            [dict(rng.sample(list(fields.items()), len(fields)))] * 12 + [{}, 5, None]
        )

    error_overrides = [
        {"status_code": 500},
        {"status_code": None},
        {"body": None},
        {"body": '{"TotalCount": 3, "List": ['},
    ]
    rows = []
    for feed in ("rental", "residential"):
        for search_id in range(3):
            for hour in (0, 1, 1.5, 3):
                for page_no in (1, 2, choice([1, 2, 3])):
                    listings = [make_listing() for _ in range(choice([0, 4, 5]))]
                    total_count = choice([8] * 6 + [0, 11, "8"])
                    columns = {
                        "feed": feed,
                        "search_id": search_id,
                        "page_no": page_no,
                        **choice([{}] * 20 + error_overrides),
                    }
                    rows.append(
                        page(
                            len(rows),
                            hour,
                            listings,
                            total_count,
                            landed_at=at(hour + choice([1, 2, 5])),
                            **columns,
                        )
                    )
    return rows


def _generate_rate_pages(rng: Random) -> Rows:
    choice = rng.choice
    lenders = [
        "Alpha",
        "Beta &amp; Co",
        "Gamma",
        "Delta",
        "-",
        "<a href='/eta'><img src='e.png'></a>",
    ]
    rates = ["5.5", "5.5", "6", "<b>6.25</b>", "4.5▲"] * 6 + ["-", "", "–", "ask", "5d"]

    def make_offer() -> list[str]:
        return [
            choice(lenders),
            choice(["Standard", "Special"]),
            *(choice(rates) for _ in range(choice([4] * 6 + [0, 5]))),
        ]

    pages = [
        make_rate_page(
            page_id, [make_offer() for _ in range(6)], -choice([6, 30, 30.5, 700])
        )
        for page_id in range(12)
    ]
    return [
        {**row, "board_id": choice([1, 2]), **choice([{}] * 9 + [{"html": None}])}
        for row in pages
    ]


def _generate_locality_docs(rng: Random) -> Rows:
    choice = rng.choice

    def make_place(
        id_field: str, ids: list[int], **extra_fields: Any
    ) -> dict[str, Any]:
        return {
            id_field: choice(ids * 3 + [None]),
            "Name": choice(["Alder", " Alder\u00a0", "Birch"] * 3 + [None]),
            **extra_fields,
        }

    def make_district() -> dict[str, Any]:
        adjacency_lists = [None, [], [1, 2, 2, 99, None], [3, 20]]
        suburbs = [
            make_place(
                "SuburbId",
                [1, 2, 3, 4, 20, 21],
                AdjacentSuburbs=choice(adjacency_lists),
            )
            for _ in range(choice([0, 2]))
        ]
        return make_place("DistrictId", [1, 2, 3], Suburbs=suburbs)

    bodies = [
        json.dumps(
            [
                make_place(
                    "LocalityId",
                    [1, 2, 3],
                    Districts=[make_district(), make_district()],
                )
            ]
        )
        for _ in range(12)
    ]
    bodies += [bodies[0][:-9], None]
    return [
        {"doc_id": doc_id, "fetched_at": at(doc_id % 4), "body": body}
        for doc_id, body in enumerate(bodies)
    ]
