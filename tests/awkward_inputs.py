"""Small synthetic input tables in which nearly every row is an edge case."""

import json
import math
from datetime import date, datetime

from tests.support import DEFAULT_SALE

NAN = float("nan")
DEGREES_PER_KM = math.degrees(1 / 6371)
ERROR_PAGE = "<html><body>Busy</body></html>"

BASE_LOCATION = (1.3, 103.8)
ON_EQUATOR = (-0.001, 30.0)
AT_DATE_LINE = (-17.0, 179.999)
NEAR_POLE = (89.995, 10.0)
REMOTE = (45.0, 60.0)
GRID_ORIGIN = (28001.642, 38744.572)


def make_point(location: tuple, north_km: float = 0.0) -> dict:
    return {
        "latitude": location[0] + north_km * DEGREES_PER_KM,
        "longitude": location[1],
    }


def result(location: tuple, title: str = "SOMEWHERE", postal: str = "012345") -> dict:
    return {"SEARCHVAL": title, "ADDRESS": f"{title} {postal}", "POSTAL": postal} | {
        axis.upper(): str(value) for axis, value in make_point(location).items()
    }


def make_geocoder_response(
    search_val: str, *results: dict, page: int = 1, pages: int = 1
) -> dict:
    body = {
        "found": len(results),
        "totalNumPages": pages,
        "pageNum": page,
        "results": results,
    }
    return {"search_val": search_val, "page_num": page, "body": json.dumps(body)}


def make_cpi_response(*entries: tuple) -> dict:
    columns = [{"key": key, "value": value} for key, value in entries]
    sub_index = [{"key": "2024 Jan", "value": "1"}]
    return {
        "body": json.dumps(
            {"Data": {"row": [{"columns": columns}, {"columns": sub_index}]}}
        )
    }


def make_dataset_response(resource_id: str, name: str) -> dict:
    return {
        "resource_id": resource_id,
        "kind": "dataset",
        "body": json.dumps({"data": {"name": name}}),
    }


def make_flat(location: tuple = BASE_LOCATION, **overrides) -> dict:
    return (
        DEFAULT_SALE
        | {"transaction_month": date(2024, 1, 1), "postal": "012345"}
        | make_point(location)
        | overrides
    )


def make_sale(**overrides) -> dict:
    return DEFAULT_SALE | {"dataset_id": "live", "month": "2024-04"} | overrides


def make_school(name: str | None, **overrides) -> dict:
    codes = {
        "type_code": "STATE",
        "nature_code": "MIXED",
        "sap_ind": "No",
        "autonomous_ind": "No",
        "gifted_ind": "No",
    }
    return (
        {"school_name": name, "postal_code": "000001", "mainlevel_code": "PRIMARY"}
        | codes
        | overrides
    )


def make_park(
    description: str | None, coordinates: list | None, geometry_type: str = "Point"
) -> dict:
    geometry = (
        None
        if coordinates is None
        else {"type": geometry_type, "coordinates": coordinates}
    )
    return {"properties": {"Description": description}, "geometry": geometry}


def features(kind: str, *records: dict) -> dict:
    return {"kind": kind, "body": json.dumps({"features": records})}


def make_reservoir(name: str | None, x: float | None, y: float | None) -> dict:
    return {"attributes": {"HYDRO_NAME": name}, "centroid": {"x": x, "y": y}}


CATALOG_RESPONSES = [
    {
        "resource_id": "sales",
        "kind": "collection",
        "body": json.dumps(
            {
                "data": {
                    "collectionMetadata": {
                        "childDatasets": ["old", "live", "live", None, "lost"]
                    }
                }
            }
        ),
    },
    {
        "resource_id": "cut",
        "kind": "collection",
        "body": '{"data": {"collectionMetadata": {"childDatasets": ["draft"]',
    },
    make_dataset_response("old", "Sales, 2005 Onwards"),
    make_dataset_response("live", "Sales, 2017 onwards"),
    make_dataset_response("draft", "Draft, 2017 onwards"),
]

GEOCODER_RESPONSES = [
    make_geocoder_response(
        "CENTRAL+BOURSE+MRT+Station",
        result((1.28, 103.85), "CENTRAL BOURSE MRT STATION"),
    ),
    make_geocoder_response("1+ELM+ST", result(REMOTE)),
    make_geocoder_response(
        "1+ELM+ST", result(BASE_LOCATION), result(REMOTE, "1 elm st")
    ),
    make_geocoder_response("2+ELM+ST", result(BASE_LOCATION)),
    {"search_val": "2+ELM+ST", "page_num": 1, "body": ERROR_PAGE},
    make_geocoder_response(
        "3+ELM+ST", result(BASE_LOCATION) | {"LONGITUDE": "NIL"}, result(BASE_LOCATION)
    ),
    make_geocoder_response("4+ELM+ST"),
    make_geocoder_response("5+ELM+ST", result(AT_DATE_LINE, postal="NIL")),
    make_geocoder_response(
        "6+ELM+ST", result(BASE_LOCATION) | {"LATITUDE": "Infinity"}
    ),
    make_geocoder_response("7+ELM+ST", result(BASE_LOCATION))
    | {"body": make_geocoder_response("", result(BASE_LOCATION))["body"] + " trailing"},
    make_geocoder_response("REMOTE", result(REMOTE)),
    make_geocoder_response("POLE", result(NEAR_POLE)),
    make_geocoder_response("CAFÉ+ROW", result(BASE_LOCATION), pages=3),
    make_geocoder_response(
        "CAFÉ+ROW",
        result(BASE_LOCATION),
        result(ON_EQUATOR, "Café row"),
        page=3,
        pages=3,
    ),
    make_geocoder_response("BEYOND", result(BASE_LOCATION)),
    make_geocoder_response("BEYOND", result(BASE_LOCATION, "BEYOND"), page=2),
    make_geocoder_response(
        "NO+FIRST+PAGE", result(BASE_LOCATION, "NO FIRST PAGE"), page=2, pages=2
    ),
    make_geocoder_response("000001", result(BASE_LOCATION)),
    make_geocoder_response("000002", result(ON_EQUATOR)),
    make_geocoder_response("A+B", result(REMOTE)),
]

FLATS = [
    *(make_flat(resale_price=400_000.0 + 7_000 * step) for step in range(8)),
    make_flat(),
    make_flat(remaining_lease=None),
    make_flat(resale_price=9e6, flat_model="type s1s2", remaining_lease="4 months"),
    make_flat(
        resale_price=0.0,
        flat_model="RÉSIDENCE d'été-2b ",
        remaining_lease="61 years 04 months",
    ),
    make_flat(
        resale_price=NAN,
        flat_model="",
        remaining_lease="61.5 years",
        lease_commence_date="0990",
    ),
    make_flat(
        floor_area_sqm=0.0,
        flat_type="1 ROOM",
        storey_range="00 TO 00",
        lease_commence_date="1966",
    ),
    make_flat(
        floor_area_sqm=NAN,
        flat_type=None,
        storey_range=None,
        flat_model=None,
        lease_commence_date="1990\n",
    ),
    make_flat(
        ON_EQUATOR,
        town="Édenville",
        block="2",
        transaction_month=date(2024, 2, 1),
        flat_model="DBSS",
    ),
    make_flat(
        AT_DATE_LINE,
        town="ZED",
        block=None,
        transaction_month=date(2024, 3, 1),
        flat_type="STUDIO",
    ),
    make_flat(
        NEAR_POLE,
        town=None,
        transaction_month=date(2023, 12, 1),
        flat_model="3Gen",
        floor_area_sqm=150.0,
    ),
    make_flat(REMOTE, town="UNPRICED", resale_price=None, transaction_month=None),
    make_flat(latitude=None),
    make_flat(longitude=NAN, block="9", transaction_month=date(2023, 11, 1)),
    {},
]

AMENITIES = [
    {"kind": "mrt", "name": "Twin"} | make_point(BASE_LOCATION),
    {"kind": "mrt", "name": "Twin"} | make_point(BASE_LOCATION),
    {"kind": "mrt", "name": None} | make_point(BASE_LOCATION, 0.999999),
    {"kind": "mrt", "name": "Just over a walk"} | make_point(BASE_LOCATION, 1.000001),
    {"kind": "mrt", "name": "Just in"} | make_point(BASE_LOCATION, -1.999999),
    {"kind": "mrt", "name": "Just out"} | make_point(BASE_LOCATION, 2.000001),
    {"kind": "mrt", "name": "Northern"} | make_point(ON_EQUATOR, 0.5),
    {"kind": "mrt", "name": "Western", "latitude": -17.0, "longitude": -179.995},
    {"kind": "mrt", "name": "Over the pole", "latitude": 89.998, "longitude": -170.0},
    {"kind": "mrt", "name": "Nowhere", "latitude": NAN, "longitude": 103.8},
    {
        "kind": "school",
        "name": "Kept",
        "postal_code": "99",
        "type_code": "AIDED",
        "sap_ind": "Yes",
    }
    | make_point(BASE_LOCATION, 0.4),
    {
        "kind": "school",
        "name": "Changed",
        "postal_code": "000002",
        "nature_code": "GIRLS",
    }
    | make_point(BASE_LOCATION, 1.5),
    {
        "kind": "school",
        "name": "Changed",
        "postal_code": "000001",
        "autonomous_ind": "No",
    }
    | make_point(ON_EQUATOR, 0.2),
    {"kind": "school", "name": None, "gifted_ind": "No", "type_code": "AIDED"}
    | make_point(BASE_LOCATION, 0.4),
    {"kind": "park", "name": "Green"} | make_point(BASE_LOCATION, 0.3),
    {"kind": "park", "name": "Far green"} | make_point(REMOTE, 99.5),
    {"kind": "supermarket", "name": "Old name", "premise_address": "1 ELM ST S(000001)"}
    | make_point(BASE_LOCATION, 0.7),
    {"kind": "supermarket", "name": "No address"} | make_point(BASE_LOCATION, 0.7),
    {"kind": "hawker", "name": "Too far"} | make_point(REMOTE, 100.5),
    {"kind": "hawker", "name": None} | make_point(BASE_LOCATION, 20),
    {"kind": "library", "name": "Of no known kind"} | make_point(BASE_LOCATION, 0.1),
]

SALES = [
    make_sale(),
    make_sale(row_id=1),
    make_sale(remaining_lease="64 years"),
    make_sale(month="2024-01"),
    make_sale(month="2024-03", block="2"),
    make_sale(month="2024-03", block="3", landed_at=datetime(2024, 1, 31, 23, 59)),
    make_sale(month="2023-12", block="5", landed_at=datetime(2024, 1, 1)),
    make_sale(month="2024-02", block="8"),
    make_sale(month="2030-01", dataset_id="old"),
    make_sale(month="2008-12"),
    make_sale(month="2024-13"),
    make_sale(month="2024-04\n"),
    make_sale(month=None),
    make_sale(resale_price=NAN),
    make_sale(town=None, dataset_id="lost"),
    make_sale(dataset_id="draft", block="4"),
    make_sale(row_id=-70, block="6"),
    make_sale(row_id=2**40, block="7"),
]

SALE_FILES = [
    "",
    ERROR_PAGE,
    'resale_price,note,month,town\r\n"412,000","say ""hi"", then",2010-01,"A, B"\r\n\r\n'
    "1e3,,2010-1\r\n5,x,2008-12,C\r\n",
    'month,floor_area_sqm,Town\n2024-01,NaN,a,b,c\n2024-01,NaN,a,b,c\nzzz,""\n,4\n2009-01,.5',
]

AMENITY_FILES = [
    features(
        "park_geojson",
        make_park(
            "<table><tr><th>N</th><td> <b>Elm</b> &amp; Ash</td><td>1</td></tr></table>",
            [103.8, 1.3, 0],
        ),
        make_park("<td>Lone cell</td>", [103.9, -1]),
        make_park(None, [104.0, 1.5]),
        make_park("<td>Shape</td><td></td>", [[[1, 2], [3, 4]]], "Polygon"),
        make_park("<td>Short</td><td></td>", [103.8]),
        make_park("<td>Text</td><td></td>", ["103.8", "1.3"]),
        make_park("<td>Nowhere</td><td></td>", None),
    ),
    features(
        "park_geojson",
        make_park("<td> Elm &amp; Ash</td><td></td>", [1, 2]),
        make_park("<td>Green</td><td></td>", [3, 4]),
    ),
    features("park_geojson"),
    {
        "kind": "park_geojson",
        "body": features("", make_park("<td>Cut</td><td></td>", [1, 2]))["body"][:-2],
    },
    features(
        "reservoir_json",
        make_reservoir("Half", 1.0, None),
        make_reservoir(None, 1, 2),
        make_reservoir("Origin", *GRID_ORIGIN),
    ),
    features(
        "reservoir_json",
        make_reservoir("Origin", 0, 0),
        make_reservoir("Half", -9000, -200_000),
        {"centroid": None},
    ),
    {"kind": "reservoir_json", "body": ERROR_PAGE},
    {
        "kind": "mrt_csv",
        "body": "Longitude,STN_NAME,Latitude\r\n103.8, Elm ,NIL\r\n\r\n",
    },
    {"kind": "park_csv", "body": "index,Y,X\n7,1.3,103.8\n7,1.3,103.8\n8"},
    {"kind": "mall_csv", "body": 'a,b,c\n"The ""Big"", One",-1.5,inf\n,,'},
    {"kind": "hawker_csv", "body": ""},
]

SCHOOLS = [
    make_school("Changed", nature_code="BOYS"),
    make_school(
        "Changed",
        postal_code="000002",
        type_code="AIDED",
        nature_code=None,
        sap_ind="Yes",
    ),
    make_school("Kept"),
    make_school("New", postal_code="A B"),
    make_school("new"),
    make_school("Unlocated", postal_code=None),
    make_school("Unlocated"),
    make_school("Secondary", mainlevel_code="Primary"),
    make_school(None),
]

SUPERMARKETS = [
    {"premise_address": "1 ELM ST S(000001)", "business_name": "First"},
    {"premise_address": "1 ELM ST S(000001)", "business_name": None},
    {"premise_address": "2 ELM ST S(000001)", "business_name": "Same code"},
    {"premise_address": "3 ELM ST S(000001) ", "business_name": "Trailing space"},
    {"premise_address": "A B)", "business_name": "Short"},
    {"premise_address": "", "business_name": "Empty"},
    {"premise_address": None, "business_name": "Missing"},
]

REQUEST = DEFAULT_SALE | {
    "address": "1 ELM ST",
    "lease_commence_date": 1990,
    "floor_area_sqm": 90,
}
REQUESTS = [
    REQUEST,
    REQUEST,
    REQUEST
    | {
        "address": "REMOTE",
        "town": "ZED",
        "flat_model": "MODEL A",
        "storey_range": "49 TO 51",
    },
    REQUEST
    | {
        "address": "POLE",
        "town": None,
        "flat_model": "Adjoined flat",
        "flat_type": "1 ROOM",
    },
    REQUEST
    | {"address": "5 ELM ST", "storey_range": "01 TO 05", "floor_area_sqm": None},
    REQUEST | {"address": "1 ELM ST "},
    REQUEST | {"address": "3 ELM ST"},
    {},
]

TABLES = {
    "catalog_responses": CATALOG_RESPONSES,
    "cpi_responses": [
        make_cpi_response(("2023 Dec", "100"), ("2024 Jan", "0"), ("2023 Nov", "99")),
        make_cpi_response(
            ("2024 JAN", "1"),
            ("2024 jan", 110.5),
            ("2024 Feb", "0"),
            ("2024 Mar", "na"),
            ("2024 Q1", "7"),
            ("2023 Dec", "101"),
        ),
        {"body": '{"Data": {"row": []}}'},
        {"body": ERROR_PAGE},
    ],
    "geocoder_responses": GEOCODER_RESPONSES,
    "flats": FLATS,
    "amenities": AMENITIES,
    "resale_rows": SALES,
    "resale_files": [{"body": body} for body in SALE_FILES],
    "amenity_files": AMENITY_FILES,
    "school_rows": SCHOOLS,
    "supermarket_rows": SUPERMARKETS,
    "valuation_requests": REQUESTS,
    "town_regions": [
        {"town": "ALDERTON", "region": "North East"},
        {"town": "ZED", "region": "Central"},
    ],
}
