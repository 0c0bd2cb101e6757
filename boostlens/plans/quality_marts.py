"""The declared data tests of the marts and the foreign-key audit of the sources.

49 tests: 33 not-null, 7 unique, 8 accepted-values and 1 expression.  Some fail on
ordinary data by design: click placement ``other`` is outside its accepted list, the
artist band is NULL unless the artist bought a package, and a promoter with two package
names repeats its key.  Every test is reported even when others fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import int_via_text
from ..operators.quality import Rule, check_relationships, orphan_rows, quality_report

_BRIDGE = "dim_boost_package_events"

NOT_NULL_RULES = [
    *[Rule("not_null", _BRIDGE, c) for c in (
        "package_id", "event_id", "venue_id", "venue_capacity", "revenue_allocation_pct",
        "revenue_allocated", "flight_start_date", "flight_end_date", "artist_id",
        "artist_size_bucket", "venue_size_bucket", "country")],
    Rule("not_null", "dim_event_impression", "artist_event_int_id"),
    Rule("not_null", "dim_event_impression", "nonce"),
    *[Rule("not_null", "dim_promoter", c) for c in (
        "promoter_id", "purchaser_type", "source_id", "promoter_name")],
    Rule("not_null", "dim_featured_event", "event_id"),
    Rule("not_null", "dim_featured_event", "artist_id"),
    Rule("not_null", "dim_featured_events_rsvps", "artist_event_int_id"),
    Rule("not_null", "dim_featured_events_rsvps", "nonce"),
    Rule("not_null", "dim_featured_events_ticket_clicks", "artist_event_int_id"),
    Rule("not_null", "fct_event_impression", "nonce"),
    Rule("not_null", "fct_event_impression", "event_id"),
    *[Rule("not_null", "fct_event_click", c) for c in (
        "click_id", "event_id", "traffic_source_category", "clicked_at")],
    Rule("not_null", "fct_event_daily", "event_id"),
    Rule("not_null", "fct_event_daily", "date"),
    Rule("not_null", "fct_boost_event_inventory", "event_id"),
    Rule("not_null", "mart_featured_event_performance", "event_id"),
]

UNIQUE_RULES = [
    Rule("unique", _BRIDGE, "event_id"),
    Rule("unique", "dim_event_impression", "nonce"),
    Rule("unique", "dim_promoter", "promoter_id"),
    Rule("unique", "dim_featured_event", "event_id"),
    Rule("unique", "dim_featured_events_rsvps", "nonce"),
    Rule("unique", "fct_event_impression", "nonce"),
    Rule("unique", "fct_event_click", "click_id"),
]

# Allowed values of the declared accepted-values tests.
ACCEPTED_VALUES_RULES = [
    Rule("accepted_values", _BRIDGE, "artist_size_bucket",
         ("<1K", "1K-10K", "10K-100K", "100K-1M", "1M+")),
    Rule("accepted_values", _BRIDGE, "venue_size_bucket",
         ("under500", "under1500", "under2500", "under5000", "above5000")),
    Rule("accepted_values", "dim_event_impression", "impression_channel",
         ("pixel", "pixel_v2", "email")),
    Rule("accepted_values", "dim_promoter", "purchaser_type", ("promoter", "artist")),
    Rule("accepted_values", "fct_event_impression", "placement_type", ("boosted", "organic")),
    Rule("accepted_values", "fct_event_click", "placement_type",
         ("boosted", "organic", "unknown")),
    Rule("accepted_values", "fct_event_click", "traffic_source_category",
         ("artist_property", "distribution_partner", "platform_owned", "unknown")),
    Rule("accepted_values", "fct_boost_event_inventory", "size_bucket",
         ("no_activity", "xs", "small", "medium", "large", "xl")),
]

EXPRESSION_RULES = [
    Rule("expression", _BRIDGE, "revenue_allocation_pct",
         predicate="revenue_allocation_pct > 0 AND revenue_allocation_pct <= 1"),
]

ALL_RULES = NOT_NULL_RULES + UNIQUE_RULES + ACCEPTED_VALUES_RULES + EXPRESSION_RULES


def run_tests(spark: SparkSession, marts: dict[str, DataFrame], rules=ALL_RULES,
              failures_path: str | None = None, known: dict[Rule, int] | None = None) -> DataFrame:
    """Report of the given tests over built marts: test, model, column_name, failures,
    status.  Tests whose failures the build has counted (``known``) scan nothing."""
    return quality_report(spark, rules, marts, failures_path, known)


def relationship_orphans(promoter_links: DataFrame, promoter_packages: DataFrame,
                         featured: DataFrame, events: DataFrame,
                         venues: DataFrame) -> dict[str, DataFrame]:
    """Orphan child values of the three foreign keys, with their child row counts.

    Values compare as integers after the staging casts; deleted flags are not applied.
    """
    catalogue_venues = events.select(int_via_text("venue_id").alias("venue_id"))
    venue_ids = venues.select(int_via_text("venue_id").alias("id"))
    return {
        "link_package": check_relationships(promoter_links, "package_id",
                                            promoter_packages, "id"),
        "featured_event_catalogue": check_relationships(featured, "event_id", events,
                                                        "artist_event_int_id"),
        "catalogue_venue": check_relationships(catalogue_venues, "venue_id", venue_ids, "id"),
    }


def relationship_report(orphans: dict[str, DataFrame]) -> DataFrame:
    frames = [df.select(F.lit(name).alias("relationship"),
                        F.col(df.columns[0]).cast("bigint").alias("child_value"),
                        F.col("child_rows").cast("bigint"))
              for name, df in orphans.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def relationship_orphan_rows(promoter_links: DataFrame, promoter_packages: DataFrame,
                             featured: DataFrame, events: DataFrame,
                             venues: DataFrame) -> dict[str, DataFrame]:
    """The child rows behind ``relationship_orphans``, per relationship."""
    catalogue = events.withColumn("_venue", int_via_text("venue_id"))
    venue_ids = venues.select(int_via_text("venue_id").alias("id"))
    return {
        "link_package": orphan_rows(promoter_links, "package_id", promoter_packages, "id"),
        "featured_event_catalogue": orphan_rows(featured, "event_id", events,
                                                "artist_event_int_id"),
        "catalogue_venue": orphan_rows(catalogue, "_venue", venue_ids, "id").drop("_venue"),
    }
