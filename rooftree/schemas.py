"""Declared schemas for the landing and warehouse tables.

Columns ending in `_tm` hold source system IDs. In `rental_agent` and `rental_photo`,
`id_rental_listing` is also a source system ID: it references
`rental_listings.id_listing_tm`, not that table's surrogate key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()

RUN_COLUMN = "job_run_datetime"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column name to data type."""
    return {field.name: field.dataType for field in schema}


def merge_schemas(base_schema: StructType, incoming_schema: StructType) -> StructType:
    """Return the base columns followed by any new incoming columns, matching names case-insensitively."""
    base_names = {name.lower() for name in base_schema.names}
    return StructType(
        [
            *base_schema,
            *(
                field
                for field in incoming_schema
                if field.name.lower() not in base_names
            ),
        ]
    )


class ListingField(NamedTuple):
    """A listing attribute's column name and data type in staging (`leaf`) and in the warehouse (`column`)."""

    leaf: str
    leaf_type: DataType
    column: str
    column_type: DataType


# The 43 attributes tracked for changes in the listing history.
LISTING_FIELDS = (
    ListingField("listingid", BIGINT, "id_listing_tm", BIGINT),
    ListingField("agency_id", BIGINT, "id_agency_tm", BIGINT),
    ListingField("suburbid", BIGINT, "id_suburb_tm", BIGINT),
    ListingField("title", STRING, "title", STRING),
    ListingField("address", STRING, "address", STRING),
    ListingField("rentperweek", DOUBLE, "rent_per_week", INT),
    ListingField("startprice", DOUBLE, "start_price", INT),
    ListingField("pricedisplay", STRING, "price_display", STRING),
    ListingField("bedrooms", BIGINT, "bedrooms", SMALLINT),
    ListingField("bathrooms", BIGINT, "bathrooms", SMALLINT),
    ListingField("maxtenants", BIGINT, "max_tenants", SMALLINT),
    ListingField("petsokay", BIGINT, "pets_okay", SMALLINT),
    ListingField("smokersokay", BIGINT, "smokers_okay", SMALLINT),
    ListingField("reservestate", BIGINT, "reserve_state", SMALLINT),
    ListingField("startdate", STRING, "start_date", TIMESTAMP),
    ListingField("enddate", STRING, "end_date", TIMESTAMP),
    ListingField("notedate", STRING, "note_date", STRING),
    ListingField("availablefrom", STRING, "available_from", STRING),
    ListingField("amenities", STRING, "amenities", STRING),
    ListingField("idealtenant", STRING, "ideal_tenant", STRING),
    ListingField("parking", STRING, "parking", STRING),
    ListingField("whiteware", STRING, "whiteware", STRING),
    ListingField("bestcontacttime", STRING, "best_contact_time", STRING),
    ListingField("listinggroup", STRING, "listing_group", STRING),
    ListingField("listinglength", STRING, "listing_length", STRING),
    ListingField("propertyid", STRING, "property_id", STRING),
    ListingField("propertytype", STRING, "property_type", STRING),
    ListingField("agencyreference", STRING, "agency_reference", STRING),
    ListingField("category", STRING, "category", STRING),
    ListingField("categorypath", STRING, "category_path", STRING),
    ListingField("picturehref", STRING, "photo_main", STRING),
    ListingField("geographiclocation_latitude", DOUBLE, "latitude", DOUBLE),
    ListingField("geographiclocation_longitude", DOUBLE, "longitude", DOUBLE),
    ListingField("geographiclocation_easting", DOUBLE, "easting", DOUBLE),
    ListingField("geographiclocation_northing", DOUBLE, "northing", DOUBLE),
    ListingField("hasembeddedvideo", BOOLEAN, "has_embedded_video", BOOLEAN),
    ListingField("hasgallery", BOOLEAN, "has_gallery", BOOLEAN),
    ListingField("isbold", BOOLEAN, "is_bold", BOOLEAN),
    ListingField("isboosted", BOOLEAN, "is_boosted", BOOLEAN),
    ListingField("isclassified", BOOLEAN, "is_classified", BOOLEAN),
    ListingField("isfeatured", BOOLEAN, "is_featured", BOOLEAN),
    ListingField("ishighlighted", BOOLEAN, "is_highlighted", BOOLEAN),
    ListingField("issuperfeatured", BOOLEAN, "is_super_featured", BOOLEAN),
)
LISTING_ATTRIBUTES = build_schema(
    **{field.column: field.column_type for field in LISTING_FIELDS}
)

# Flattened agency fields and per-agent fields, mapped to their warehouse column names.
AGENCY_LEAVES = {
    "agency_id": "id_agency_tm",
    "agency_name": "agency_name",
    "agency_faxnumber": "fax",
    "agency_phonenumber": "phone",
    "agency_website": "website",
    "agency_logo": "logo1",
    "agency_logo2": "logo2",
    "agency_officelocation": "office_location",
    "agency_islicensedpropertyagency": "is_licenced_property_agency",
    "agency_isrealestateagency": "is_real_estate_agency",
}
AGENT_LEAVES = {
    "fullname": "fullname",
    "mobilephonenumber": "mobile",
    "officephonenumber": "office_phone",
    "photo": "photo",
    "urlslug": "url_slug",
}
PHOTO_LEAVES = [f"photourls_{index}" for index in range(20)]

LISTING_PAGES = build_schema(
    page_id=BIGINT,
    feed=STRING,
    search_id=BIGINT,
    run_ts=TIMESTAMP,
    page_no=INT,
    page_size=INT,
    status_code=INT,
    landed_at=TIMESTAMP,
    body=STRING,
)
RATE_PAGES = build_schema(
    page_id=BIGINT, board_id=BIGINT, run_ts=TIMESTAMP, landed_at=TIMESTAMP, html=STRING
)
LOCALITY_DOCS = build_schema(doc_id=BIGINT, fetched_at=TIMESTAMP, body=STRING)
CONTROL_MAP = build_schema(
    dest_table_name=STRING,
    source_col_name=STRING,
    dest_col_name=STRING,
    col_type=STRING,
)

RENTAL_LISTINGS = build_schema(
    id_rental_listing=BIGINT,
    **get_column_types(LISTING_ATTRIBUTES),
    is_current=SMALLINT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    row_insert_date=TIMESTAMP,
)
AGENCY = build_schema(
    id_agency=BIGINT,
    id_agency_tm=BIGINT,
    agency_name=STRING,
    fax=STRING,
    phone=STRING,
    website=STRING,
    logo1=STRING,
    logo2=STRING,
    office_location=STRING,
    is_licenced_property_agency=BOOLEAN,
    is_real_estate_agency=BOOLEAN,
    row_insert_date=TIMESTAMP,
)
RENTAL_AGENT = build_schema(
    id_agent_rental=BIGINT,
    id_rental_listing=BIGINT,
    **dict.fromkeys(AGENT_LEAVES.values(), STRING),
    row_insert_date=TIMESTAMP,
)
RENTAL_PHOTO = build_schema(
    id_rental_photo=BIGINT,
    id_rental_listing=BIGINT,
    photo_url=STRING,
    row_insert_date=TIMESTAMP,
)
GEO_DIM = build_schema(
    id_place=BIGINT,
    geo_level=STRING,
    id_tm=BIGINT,
    place_name=STRING,
    row_insert_date=TIMESTAMP,
)
LOCATION_BRIDGE = build_schema(
    id_location=BIGINT,
    id_region=BIGINT,
    id_district=BIGINT,
    id_suburb=BIGINT,
    row_insert_date=TIMESTAMP,
)
ADJACENT_SUBURBS = build_schema(
    id_edge=BIGINT,
    id_suburb=BIGINT,
    id_suburb_adjacent=BIGINT,
    row_insert_date=TIMESTAMP,
)

RENTAL_LEAF_TYPES = {
    **{field.leaf: field.leaf_type for field in LISTING_FIELDS},
    **{leaf: AGENCY[column].dataType for leaf, column in AGENCY_LEAVES.items()},
    "agency_branding_backgroundcolor": STRING,
    **{
        f"agency_agents_{index}_{leaf}": STRING
        for index in range(3)
        for leaf in AGENT_LEAVES
    },
    **dict.fromkeys(PHOTO_LEAVES, STRING),
}
RENTAL_STAGING = build_schema(
    row_id=BIGINT, job_run_datetime=TIMESTAMP, landed_at=TIMESTAMP, **RENTAL_LEAF_TYPES
)
INGESTION_METADATA_COLUMNS = ["row_id", RUN_COLUMN, "landed_at"]
RUN_MANIFESTS = build_schema(job_run_datetime=TIMESTAMP, extracted_rows=BIGINT)

TABLE_SCHEMAS = {
    "listing_pages": LISTING_PAGES,
    "rate_pages": RATE_PAGES,
    "locality_docs": LOCALITY_DOCS,
    "rental_staging": RENTAL_STAGING,
    "run_manifests": RUN_MANIFESTS,
    "control_map": CONTROL_MAP,
    "rental_listings": RENTAL_LISTINGS,
    "agency": AGENCY,
    "rental_agent": RENTAL_AGENT,
    "rental_photo": RENTAL_PHOTO,
    "geo_dim": GEO_DIM,
    "location_bridge": LOCATION_BRIDGE,
    "adjacent_suburbs": ADJACENT_SUBURBS,
}
# Landing tables that allow columns beyond their declared schema.
OPEN_SCHEMA_TABLES = {"rental_staging"}
