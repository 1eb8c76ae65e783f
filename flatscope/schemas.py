"""Schemas and shared column groups for the raw inputs and warehouse tables."""


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string. Nested types are not supported."""
    return [column.split()[0] for column in schema.split(",")]


_SALE_DETAILS_DDL = (
    "town string, flat_type string, block string, street_name string, storey_range string, "
    "floor_area_sqm double, flat_model string, lease_commence_date string, remaining_lease string, "
    "resale_price double"
)
_SCHOOL_DETAILS_DDL = "type_code string, nature_code string, sap_ind string, autonomous_ind string, gifted_ind string"
_LOCATION_DDL = "latitude double, longitude double"
_LANDED_SALE_DDL = f"row_id bigint, dataset_id string, landed_at timestamp_ntz, month string, {_SALE_DETAILS_DDL}"
_ROW_ID_RANGE_DDL = "first_row_id bigint, last_row_id bigint"
_PAIR_DDL = "flat_id bigint, amenity_id bigint, distance_km double"

LOCATION_COLUMNS = ["latitude", "longitude"]
SALE_DETAIL_COLUMNS = column_names(_SALE_DETAILS_DDL)
SCHOOL_DETAIL_COLUMNS = column_names(_SCHOOL_DETAILS_DDL)
SALE_COLUMNS = ["transaction_month", *SALE_DETAIL_COLUMNS]

# The publisher revises the remaining lease between downloads, so it is excluded from the natural key.
SALE_KEY = [column for column in SALE_COLUMNS if column != "remaining_lease"]

# Earliest transaction month stored in the warehouse.
FIRST_SALE_MONTH = "2009-01"

# On upsert, immutable columns keep their first-seen values and mutable columns take the latest values.
SCHOOL_IMMUTABLE_COLUMNS = ["postal_code", "type_code"]
SCHOOL_MUTABLE_COLUMNS = ["nature_code", "sap_ind", "autonomous_ind", "gifted_ind"]

# Maps each amenity kind to the column that counts those amenities near a flat.
COUNT_COLUMNS = {
    "mrt": "num_mrt_within_radius",
    "school": "num_pri_sch_within_radius",
    "park": "num_park_within_radius",
    "supermarket": "num_supermarkets_within_radius",
}
DERIVED_COLUMNS = ["real_resale_price", "distance_from_cbd", *COUNT_COLUMNS.values()]

INPUT_SCHEMAS = {
    "resale_rows": _LANDED_SALE_DDL,
    "resale_files": "file_id bigint, landed_at timestamp_ntz, body string",
    "flats": f"flat_id bigint, transaction_month date, {_SALE_DETAILS_DDL}, postal string, {_LOCATION_DDL}",
    "amenities": (
        "amenity_id bigint, kind string, name string, premise_address string, postal_code string, "
        f"{_SCHOOL_DETAILS_DDL}, opening_date date, {_LOCATION_DDL}"
    ),
    "school_rows": (
        "row_id bigint, landed_at timestamp_ntz, school_name string, address string, postal_code string, "
        f"mainlevel_code string, {_SCHOOL_DETAILS_DDL}"
    ),
    "supermarket_rows": (
        "row_id bigint, landed_at timestamp_ntz, licence_no string, business_name string, premise_address string"
    ),
    "geocoder_responses": "response_id bigint, search_val string, page_num int, fetched_at timestamp_ntz, body string",
    "amenity_files": "file_id bigint, landed_at timestamp_ntz, kind string, body string",
    "valuation_requests": (
        "request_id bigint, requested_at timestamp_ntz, address string, town string, flat_model string, "
        "flat_type string, storey_range string, lease_commence_date int, floor_area_sqm int"
    ),
    "catalog_responses": "resource_id string, kind string, body string",
    "cpi_responses": "response_id bigint, fetched_at timestamp_ntz, body string",
    "town_regions": "town string, region string",
    "valuation_forest": (
        "node_id bigint, tree int, node int, feature string, threshold double, left_node int, right_node int, "
        "value double"
    ),
}

# Staging tables (stg_) hold deduplicated source data; integrated tables (int_) add coordinates.
CORE_SCHEMAS = {
    "stg_resale_prices": f"row_id bigint, sale_id bigint, transaction_month string, {_SALE_DETAILS_DDL}",
    "int_resale_prices": (
        f"flat_id bigint, row_id bigint, transaction_month date, {_SALE_DETAILS_DDL}, postal string, {_LOCATION_DDL}, "
        "cpi_response_id bigint, real_resale_price double, distance_from_cbd double, "
        + ", ".join(f"{column} bigint" for column in COUNT_COLUMNS.values())
    ),
    "stg_mrts": "amenity_id bigint, name string, opening_date date",
    "int_mrts": f"amenity_id bigint, name string, opening_date date, {_LOCATION_DDL}",
    "stg_parks": f"amenity_id bigint, name string, {_LOCATION_DDL}",
    "int_parks": f"amenity_id bigint, name string, {_LOCATION_DDL}",
    "stg_reservoirs": f"amenity_id bigint, name string, {_LOCATION_DDL}",
    "stg_pri_schools": f"amenity_id bigint, name string, postal_code string, {_SCHOOL_DETAILS_DDL}, {_ROW_ID_RANGE_DDL}",
    "int_pri_schools": f"amenity_id bigint, name string, postal_code string, {_SCHOOL_DETAILS_DDL}, {_LOCATION_DDL}",
    "stg_supermarkets": f"amenity_id bigint, premise_address string, name string, {_ROW_ID_RANGE_DDL}",
    "int_supermarkets": f"amenity_id bigint, premise_address string, name string, postal_code string, {_LOCATION_DDL}",
    "int_nearest_mrts": _PAIR_DDL,
    "int_nearest_pri_schools": _PAIR_DDL,
    "int_nearest_parks": _PAIR_DDL,
    "int_nearest_supermarkets": _PAIR_DDL,
}

# Auxiliary tables maintained by batch loads and streaming jobs. Each is created on first write.
AUXILIARY_SCHEMAS = {
    "quarantined_sales": f"{_LANDED_SALE_DDL}, reason string",
    "loaded_sale_files": "file_id bigint, landed_at timestamp_ntz",
    "unlocated_stations": "amenity_id bigint, name string, opening_date date",
    "park_file_problems": "file_id bigint, is_readable boolean, n_features bigint, n_skipped bigint",
    "monthly_town_prices": "transaction_month date, town string, n bigint, mean_price double, mean_real_price double",
    "landed_row_ids": "landing_day date, dataset_id string, timing string, id_block bigint, id_bits bigint",
    "landing_counts": (
        "landing_day date, dataset_id string, n_rows bigint, n_bad_month bigint, n_in_window bigint, "
        "n_late bigint, n_future bigint"
    ),
    "valuations": "request_id bigint, status string, mrt_dist double, predicted_price double",
}
