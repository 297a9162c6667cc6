"""Fuel type mappings and categories."""

from pyspark.sql import Column

from meterflow.functions.text import normalize_code, map_codes

UNKNOWN = "Unknown"

# Maps normalized source fuel codes to standard fuel types.
FUEL_CODES = {
    "HYDRO": "Hydro",
    "HYD": "Hydro",
    "GEO": "Geothermal",
    "GEOTHERMAL": "Geothermal",
    "GAS": "Gas",
    "WIND": "Wind",
    "COAL": "Coal",
    "SOLAR": "Solar",
    "SOL": "Solar",
    "DIESEL": "Diesel",
    "WOOD": "Wood",
    "ELE": "Battery",
}
KNOWN_FUELS = tuple(dict.fromkeys(FUEL_CODES.values()))
FUEL_TYPES = (*KNOWN_FUELS, UNKNOWN)

# Wood, Battery and Unknown belong to neither category.
RENEWABLE = ("Hydro", "Geothermal", "Wind", "Solar")
FOSSIL = ("Gas", "Coal", "Diesel")


def fuel_type(fuel_code: Column | str) -> Column:
    """Map a raw source fuel code to its standard fuel type."""
    return map_codes(normalize_code(fuel_code), FUEL_CODES, UNKNOWN)
