"""Derived columns for resale transactions: unit price, address, lease and flat model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatscope.functions.text import ordinal_encode, title_case

LEASE_YEARS = 99

# Flat types in ascending order of size.
FLAT_TYPES = ["2 ROOM", "3 ROOM", "4 ROOM", "5 ROOM", "EXECUTIVE"]

# Canonical flat model names mapped to their upper-case aliases in the source data.
FLAT_MODEL_ALIASES = {
    "Apartment": ["PREMIUM APARTMENT", "PREMIUM APARTMENT LOFT"],
    "Maisonette": [
        "EXECUTIVE MAISONETTE",
        "IMPROVED-MAISONETTE",
        "MODEL A-MAISONETTE",
        "PREMIUM MAISONETTE",
    ],
    "Model A": ["MODEL A2", "SIMPLIFIED"],
    "Multi Generation": ["3GEN", "MULTI-GENERATION"],
    "New Generation": [],
    "Special": ["ADJOINED FLAT", "DBSS", "TERRACE", "TYPE S1", "TYPE S2"],
    "Standard": ["2-ROOM", "IMPROVED"],
}


def unit_price() -> Column:
    """Return the price per square metre, or null if the price or area is missing or the area is 0."""
    return F.try_divide("resale_price", "floor_area_sqm")


def real_price(price: Column, cpi: Column) -> Column:
    """Return the inflation-adjusted price for the CPI base period, or null if the CPI is missing or 0."""
    return F.try_divide(price, cpi) * 100


def street_address() -> Column:
    """Concatenate block and street name, returning null if either is null."""
    return F.concat("block", F.lit(" "), "street_name")


def trailing_postal_code(address: Column) -> Column:
    """Extract the postal code: up to six characters before the last one, as in ``12 MARKET ROAD S(012345)``."""
    return F.right(F.left(address, F.length(address) - 1), F.lit(6))


def flat_type_code() -> Column:
    """Encode the flat type as 0 to 4 by size, or null if it is not in ``FLAT_TYPES``."""
    return ordinal_encode(F.col("flat_type"), FLAT_TYPES)


def standard_model(model: Column) -> Column:
    """Map a flat model to its canonical name, falling back to title case for unknown models."""
    upper_model = F.upper(model)
    canonical_names = {
        alias: name
        for name, aliases in FLAT_MODEL_ALIASES.items()
        for alias in (name.upper(), *aliases)
    }
    alias_map = F.map_from_arrays(
        F.lit(list(canonical_names)), F.lit(list(canonical_names.values()))
    )
    return F.coalesce(F.try_element_at(alias_map, upper_model), title_case(upper_model))


def lease_year() -> Column:
    """Parse the lease commencement year, returning null unless it is exactly four digits."""
    text = F.col("lease_commence_date")
    return F.when(text.rlike(r"\A[1-9][0-9]{3}\z"), text.try_cast("int"))


def remaining_lease_years() -> Column:
    """Years of lease left: as stated (``61 years 04 months``, ``61``), else counted from the lease's start."""
    numbers = F.regexp_extract_all(
        "remaining_lease", F.lit(r"(?U)(?<!\S)[0-9]++(?!\S)"), 0
    )
    years, months = (F.get(numbers, i).cast("double") for i in (0, 1))
    elapsed_months = (
        (F.year("transaction_month") - lease_year()) * 12
        + F.month("transaction_month")
        - 1
    )
    return F.coalesce(
        years + F.coalesce(months, F.lit(0)) / 12, LEASE_YEARS - elapsed_months / 12
    )
