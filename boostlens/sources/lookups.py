"""The three lookup tables, as typed constants, and a reader for lookups kept as CSV.

Each lookup is a handful of rows, so joins against it are broadcast: its size is fixed
here, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ARTIST_BANDS_SCHEMA = "tracker_count_min int, tracker_count_max int, artist_size_bucket string"
# Follower-count bands of artists: inclusive lower bound, inclusive upper bound, label.
ARTIST_BANDS = [
    (0, 999, "<1K"),
    (1000, 9999, "1K-10K"),
    (10000, 99999, "10K-100K"),
    (100000, 999999, "100K-1M"),
    (1000000, 999999999, "1M+"),
]

VENUE_TIERS_SCHEMA = (
    "venue_capacity_min int, venue_capacity_max int, venue_size_bucket string, tier_price double"
)
# Venue capacity tiers: inclusive lower bound, inclusive upper bound, label, tier price.
VENUE_TIERS = [
    (0, 499, "under500", 50.0),
    (500, 1499, "under1500", 100.0),
    (1500, 2499, "under2500", 150.0),
    (2500, 4999, "under5000", 250.0),
    (5000, 999999999, "above5000", 500.0),
]

TRAFFIC_CODES_SCHEMA = "came_from int, traffic_source_category string"
# Traffic-source codes of ticket clicks and their category; other codes are platform-owned.
TRAFFIC_CODES = [
    (242, "artist_property"),
    (267, "artist_property"),
    (269, "artist_property"),
    (700, "artist_property"),
    (702, "artist_property"),
    (280, "distribution_partner"),
    (281, "distribution_partner"),
    (282, "distribution_partner"),
    (283, "distribution_partner"),
    (284, "distribution_partner"),
    (285, "distribution_partner"),
    (286, "distribution_partner"),
    (287, "distribution_partner"),
    (288, "distribution_partner"),
    (289, "distribution_partner"),
    (990, "distribution_partner"),
]

# Label for a traffic code missing from the lookup.
OWNED_TRAFFIC_LABEL = "platform_owned"


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return repr(value)


def constant_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small constant table as an inline ``VALUES`` relation.

    It lives in the query plan itself: no Python workers start to scan it, and its exact
    size is known to the planner.
    """
    fields = StructType.fromDDL(schema).fields
    names = ", ".join(f.name for f in fields)
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    table = spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
    return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in fields])


def artist_bands(spark: SparkSession) -> DataFrame:
    return constant_table(spark, ARTIST_BANDS, ARTIST_BANDS_SCHEMA)


def venue_tiers(spark: SparkSession) -> DataFrame:
    return constant_table(spark, VENUE_TIERS, VENUE_TIERS_SCHEMA)


def traffic_codes(spark: SparkSession) -> DataFrame:
    return constant_table(spark, TRAFFIC_CODES, TRAFFIC_CODES_SCHEMA)


def read_seed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A lookup kept as CSV with a header row, read with declared types; bad rows fail."""
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST")
