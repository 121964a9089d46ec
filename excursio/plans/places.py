"""Destination catalog: parsed place names and the destination dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import CONTINENT_COUNTRIES, classify_continent, split_place_name


def classify_destination_names(destinations: DataFrame) -> DataFrame:
    """City, country and world region of every catalog location."""
    city, country = split_place_name("destination_name")
    return destinations.select(
        "destination_id", "destination_name",
        city.alias("destination_city"), country.alias("destination_country"),
        classify_continent("destination_name").alias("destination_continent"),
    )


def dim_destinations(destinations: DataFrame) -> DataFrame:
    """Destination dimension: parsed names and an active flag (status exactly ``active``)."""
    city, country = split_place_name("destination_name")
    return destinations.select(
        "destination_id", "destination_name",
        city.alias("destination_city"), country.alias("destination_country"),
        classify_continent("destination_name").alias("destination_continent"),
        F.coalesce(F.col("location_status") == "active", F.lit(False)).alias("is_active"),
        "created_at", "updated_at",
    )


def _continent_case(name: str) -> str:
    arms = []
    for region, countries in CONTINENT_COUNTRIES.items():
        listed = ", ".join("'" + c.replace("'", "''") + "'" for c in countries)
        arms.append(f"WHEN suffix IN ({listed}) THEN '{region}'")
    return "CASE " + " ".join(arms) + " ELSE 'Other' END"


# DuckDB: the parsed catalog, as a CTE body over the raw ``destinations`` table.
PARSED_DESTINATIONS_SQL = f"""
SELECT destination_id, destination_name, location_type, location_status, created_at, updated_at,
       CASE WHEN instr(destination_name, ', ') > 0
            THEN substr(destination_name, 1, instr(destination_name, ', ') - 1)
            ELSE destination_name END AS destination_city,
       CASE WHEN instr(destination_name, ', ') > 0
            THEN substr(destination_name, instr(destination_name, ', ') + 2)
            ELSE 'Unknown' END AS destination_country,
       {_continent_case('destination_name')} AS destination_continent
FROM (SELECT *, CASE WHEN instr(destination_name, ', ') > 0
                     THEN string_split(destination_name, ', ')[-1] END AS suffix
      FROM destinations)
"""

CLASSIFIED_DESTINATIONS_SQL = f"""
SELECT destination_id, destination_name, destination_city, destination_country, destination_continent
FROM ({PARSED_DESTINATIONS_SQL})
"""

DIM_DESTINATIONS_SQL = f"""
SELECT destination_id, destination_name, destination_city, destination_country, destination_continent,
       coalesce(location_status = 'active', false) AS is_active, created_at, updated_at
FROM ({PARSED_DESTINATIONS_SQL})
"""
