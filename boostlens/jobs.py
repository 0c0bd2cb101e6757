"""Named jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each builds the models it
needs from the raw tables under ``root``.  Jobs that write (the nightly build, the
quality tests, partitioned and incremental loads, streams) put their output in a new
folder under the session's shared checkpoint location, named by ``session.work_dir``.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import session
from .functions.columns import date_prefix, text_timestamp
from .operators import macros, quality
from .operators.history import scd2_history
from .plans import audience, build, engagement, incremental, listing, packages, quality_marts, reports, staging
from .plans.models import Models
from .sources import sinks
from .sources.catalog import catalog_table, register_sources
from .sources.raw import RawTables, read_source
from .streaming import jobs as streams
from .streaming.sinks import read_table

# Default run time against which source freshness is measured.
FRESHNESS_AS_OF = dt.datetime(2026, 6, 2, 12, 0, 0)
# Default first partition date of the incremental click load.
INCREMENTAL_START = dt.date(2026, 5, 20)
# Default cut-off date of the earlier build in the build comparison.
PREVIOUS_BUILD_BEFORE = dt.date(2026, 5, 31)
# Default first partition date that the daily KPIs take in as an update.
DAILY_UPDATES_START = dt.date(2026, 5, 29)


def _model(name: str, with_artists: bool = False):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return getattr(Models(spark, root, with_artists=with_artists), name)
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` model over the raw tables in ``root``."
    return job


stg_events_batch_v2 = _model("stg_events_batch_v2")
stg_venues_batch = _model("stg_venues_batch")
stg_alacarte_artists_events = _model("stg_alacarte_artists_events")
stg_alacarte_promoter_events = _model("stg_alacarte_promoter_events")
stg_alacarte_promoter_packages = _model("stg_alacarte_promoter_packages")
stg_featured_events = _model("stg_featured_events")
stg_featured_events_changelog = _model("stg_featured_events_changelog")
stg_featured_events_pixel_impressions = _model("stg_featured_events_pixel_impressions")
stg_featured_events_pixel_impressions_v2 = _model("stg_featured_events_pixel_impressions_v2")
stg_featured_events_email_impressions = _model("stg_featured_events_email_impressions")
stg_featured_events_rsvps = _model("stg_featured_events_rsvps")
stg_featured_events_ticket_clicks = _model("stg_featured_events_ticket_clicks")
int_featured_event_impressions = _model("int_featured_event_impressions")
dim_event_impression = _model("dim_event_impression")
dim_featured_events_rsvps = _model("dim_featured_events_rsvps")
dim_featured_events_ticket_clicks = _model("dim_featured_events_ticket_clicks")
dim_featured_event = _model("dim_featured_event")
fct_event_impression = _model("fct_event_impression")
fct_event_click = _model("fct_event_click")
fct_event_daily = _model("fct_event_daily")
fct_boost_event_inventory = _model("fct_boost_event_inventory")
mart_featured_event_performance = _model("mart_featured_event_performance")
int_boost_artist = _model("int_boost_artist", with_artists=True)
dim_artist = _model("dim_artist", with_artists=True)
stg_artist_batch = _model("stg_artist_batch", with_artists=True)
stg_alacarte_artists_packages = _model("stg_alacarte_artists_packages", with_artists=True)
int_boost_event_package = _model("int_boost_event_package")
int_boost_package_daily_activity = _model("int_boost_package_daily_activity")
dim_promoter = _model("dim_promoter")
dim_boost_package_events = _model("dim_boost_package_events")


def stg_events(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue updates from the JSON event feed, typed, with date parts and a status check."""
    return staging.stg_events(staging.parse_event_feed(read_source(spark, root, "event_feed")))


# Reports over the models -------------------------------------------------------------

def approx_event_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact impressions and approximate distinct fans (HLL sketch) per promoted event."""
    return reports.approx_event_reach(Models(spark, root).fct_event_impression)


def approx_daily_unique_fans(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct fans per day who saw or clicked a promoted event."""
    m = Models(spark, root)
    return reports.approx_daily_unique_fans(m.fct_event_impression, m.attributed_clicks)


def event_reach_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime approximate reach per event, merged from daily reach sketches."""
    daily = reports.daily_reach_sketches(Models(spark, root).fct_event_impression)
    return reports.event_reach_rollup(daily)


def surface_daily_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Daily impressions, clicks and click-through rate per surface and placement."""
    m = Models(spark, root)
    return reports.surface_daily_ctr(m.fct_event_impression, m.attributed_clicks)


def package_event_cost(spark: SparkSession, root: str) -> DataFrame:
    """Allocated revenue per package and event against in-flight impressions and clicks,
    with cost per thousand impressions and per click."""
    m = Models(spark, root)
    return reports.package_event_cost(m.dim_boost_package_events, m.fct_event_impression,
                                      m.attributed_clicks)


def artist_daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, events and distinct fans per artist and day across promoted events."""
    return reports.artist_daily_reach(Models(spark, root).fct_event_impression)


def boost_window_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Per promoted event, eligible impressions dated after the boost end or before its start."""
    m = Models(spark, root)
    pairs = engagement.boost_eligible(m.fact_impressions, m.dim_featured_event)
    return reports.boost_window_leakage(pairs)


def campaign_goal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Promoted events per latest campaign state, with goals met and total flat fees."""
    return reports.campaign_goal_summary(Models(spark, root).dim_featured_event)


def campaign_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity ranges of each event's campaign state from the changelog."""
    changelog = Models(spark, root).stg_featured_events_changelog
    return scd2_history(changelog, "event_id", "tracked_at", "campaign_state")


def click_to_rsvp_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per event: distinct fans who clicked a ticket link, who RSVPed, and who did both."""
    m = Models(spark, root)
    return reports.click_to_rsvp_conversion(m.attributed_clicks, m.dim_featured_events_rsvps)


def email_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily e-mail impressions and e-mail ticket clicks, with their ratio."""
    m = Models(spark, root)
    return reports.email_engagement_daily(m.fct_event_impression, m.attributed_clicks)


def event_funnel_by_surface(spark: SparkSession, root: str) -> DataFrame:
    """Impressions and clicks per promoted event, surface and placement."""
    m = Models(spark, root)
    return reports.event_funnel_by_surface(m.fct_event_impression, m.attributed_clicks)


def fan_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per fan: impressions, distinct events seen, ticket clicks and RSVPs."""
    m = Models(spark, root)
    return reports.fan_engagement_summary(m.fct_event_impression, m.attributed_clicks,
                                          m.dim_featured_events_rsvps)


def hourly_event_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions per promoted event and hour of day, with boosted count and distinct fans."""
    return reports.hourly_event_impressions(Models(spark, root).fct_event_impression)


def nonce_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Impression nonces logged more than once, with how and when they repeat."""
    return reports.nonce_duplicate_audit(Models(spark, root).int_featured_event_impressions)


def package_lifetime_activity(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime clicks and impressions per package, with first, last and active days."""
    return reports.package_lifetime_activity(
        Models(spark, root).int_boost_package_daily_activity)


def package_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Allocated revenue per package across its events."""
    return reports.package_revenue_summary(Models(spark, root).dim_boost_package_events)


def promoter_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spend and live event coverage per promoter across undeleted packages."""
    m = Models(spark, root)
    return reports.promoter_spend_summary(m.stg_alacarte_promoter_packages,
                                          m.int_boost_event_package)


def revenue_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Allocated package revenue per venue country and venue size tier."""
    return reports.revenue_by_market(Models(spark, root).dim_boost_package_events)


def rsvp_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated RSVPs per event, day and status, with distinct users."""
    return reports.rsvp_status_daily(Models(spark, root).dim_featured_events_rsvps)


def top_events_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-seen promoted events of each day by total impressions."""
    return reports.top_events_daily(Models(spark, root).fct_event_daily)


def traffic_source_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily ticket clicks per traffic-source category, with distinct fans and e-mail clicks."""
    return reports.traffic_source_daily(Models(spark, root).attributed_clicks)


def venue_tier_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows, events, venues and allocated revenue per venue size tier."""
    return reports.venue_tier_inventory(Models(spark, root).dim_boost_package_events)


# Audits of the raw logs ----------------------------------------------------------------

def _log_times(raw: RawTables) -> dict:
    """Each activity log with its partition date and logged time, as read from the raw
    table (not exploded)."""
    return {
        "pixelactivities": (raw.pixelactivities, date_prefix("ds"),
                            text_timestamp("datetime")),
        "pixel_impressions_v2": (raw.pixel_impressions_v2, date_prefix("ds"),
                                 text_timestamp("timestamp")),
        "email_real_opens": (raw.email_real_opens, F.col("ds").cast("date"),
                             text_timestamp("timestamp_str")),
        "ticketclicks": (raw.ticketclicks, date_prefix("ds"),
                         text_timestamp("click_datetime")),
        "rsvps": (raw.rsvps, date_prefix("ds"), text_timestamp("timestamp")),
    }


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per activity log and partition date: rows, rows logged on an earlier day, longest lag."""
    return reports.late_arrival_report(_log_times(RawTables(spark, root)))


def source_freshness(spark: SparkSession, root: str,
                     as_of: dt.datetime = FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest row of each activity log against ``as_of``, with warn and error levels."""
    logs = {name: (df, logged) for name, (df, _, logged)
            in _log_times(RawTables(spark, root)).items()}
    return quality.source_freshness(logs, as_of)


def compare_builds(spark: SparkSession, root: str,
                   before: dt.date = PREVIOUS_BUILD_BEFORE) -> DataFrame:
    """The impression dimension built from rows with ``ds`` before ``before`` against
    the one built from all rows.  (``quality.compare_tables`` compares two stored
    builds of any table.)"""
    log = Models(spark, root).int_featured_event_impressions
    return engagement.impression_build_changes(log, before)


def compare_build_columns(spark: SparkSession, root: str, before: dt.date = PREVIOUS_BUILD_BEFORE) -> DataFrame:
    """Which daily KPIs changed between a build over the activity logged before ``before`` and one over all of it.

    (``quality.compare_columns`` compares two stored builds of any table.)"""
    now = Models(spark, root)
    earlier = Models(spark, root, overrides=incremental.rows_between(now.raw, None, before))
    return quality.compare_columns(earlier.fct_event_daily, now.fct_event_daily, incremental.KEYS, ["updated_at"])


# Helpers applied to source tables ---------------------------------------------------------

def cents_to_dollars(spark: SparkSession, root: str) -> DataFrame:
    """Promoter packages with the price column read as cents and shown in dollars."""
    return macros.cents_to_dollars(Models(spark, root).stg_alacarte_promoter_packages,
                                   ["price"])


def union_tables(spark: SparkSession, root: str) -> DataFrame:
    """The three impression channels stacked by position, network columns left out."""
    m = Models(spark, root)
    cols = ["artist_event_int_id", "ds", "fe_source", "nonce", "user_id", "user_agent"]
    web = m.stg_featured_events_pixel_impressions.select(*cols, "ip_address")
    app = m.stg_featured_events_pixel_impressions_v2.select(*cols, "ip_address")
    mail = m.stg_featured_events_email_impressions.select(*cols, "ip")
    return macros.union_tables([web, app, mail], exclude=["ip_address", "ip"])


# Writers -------------------------------------------------------------------------------

def write_partitioned_impressions(spark: SparkSession, root: str,
                                  path: str | None = None) -> DataFrame:
    """Writes the impression fact partitioned by impression date and returns the row
    count of each partition, read back from the folder."""
    path = path or session.work_dir(spark, "impressions_by_date")
    fact = Models(spark, root).fct_event_impression.withColumn(
        "impression_date", F.col("impression_logged_at").cast("date"))
    sinks.write_partitioned(fact, path, ["impression_date"])
    back = spark.read.schema(fact.schema).parquet(path)
    return back.groupBy("impression_date").agg(F.count(F.lit(1)).alias("rows"))


CLICK_DIM_COLUMNS = [
    "artist_event_int_id", "ds", "fe_source", "click_datetime", "user_id", "user_agent",
    "artist", "event_region", "event_country", "event_city", "ticket_seller_url",
    "ticket_seller_host", "mobile", "referer_host", "referer", "app_id", "affil_code", "ip",
    "came_from", "utm_medium", "utm_campaign",
]


def incremental_click_load(spark: SparkSession, root: str,
                           start: dt.date = INCREMENTAL_START,
                           path: str | None = None) -> DataFrame:
    """Builds the click dimension over dates before ``start`` as a date-partitioned
    table, then loads the dates from ``start`` on, replacing only those partitions.

    Returns the whole table read back.  Each step filters the raw partition-date text
    as well as the typed date: the raw date starts ``yyyy-MM-dd``, so the text test keeps
    every row the date test keeps, and it reaches the Parquet scan, so a load reads only
    the row groups of its own dates.
    """
    path = path or session.work_dir(spark, "click_dimension")
    raw = RawTables(spark, root).ticketclicks
    since = F.lit(start.isoformat())

    def clicks(raw_filter):
        return Models(spark, overrides={"ticketclicks": raw.where(raw_filter)}) \
            .dim_featured_events_ticket_clicks

    older = clicks(F.col("ds") < since)
    sinks.write_partitioned(older.where(F.col("ds") < F.lit(start)), path, ["ds"])
    sinks.write_incremental(clicks(F.col("ds") >= since), path, "ds", start)
    return spark.read.schema(older.schema).parquet(path).select(*CLICK_DIM_COLUMNS)


def incremental_event_daily(spark: SparkSession, root: str, start: dt.date = DAILY_UPDATES_START,
                            folder: str | None = None) -> DataFrame:
    """Stores the daily event KPIs over partition dates before ``start``, brings them up to
    date with each later date and returns the stored table.

    With a ``folder`` that holds the table already, only the later dates are loaded."""
    return incremental.event_daily_after(spark, RawTables(spark, root), folder or session.work_dir(spark, "event_daily"), start)


# Packages and clicks in context -----------------------------------------------------------

def click_last_impression(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket click with the last impression its fan saw of that event before it."""
    m = Models(spark, root)
    return engagement.click_last_impression(m.fct_event_click, m.fct_event_impression)


def _package_inputs(m: Models) -> tuple[DataFrame, DataFrame]:
    live = packages.live_packages(m.stg_alacarte_promoter_packages, m.stg_alacarte_artists_packages)
    return live, packages.package_flights(live, m.stg_alacarte_promoter_events, m.stg_alacarte_artists_events, m.stg_events_batch_v2)


def fct_boost_package(spark: SparkSession, root: str) -> DataFrame:
    """Every live package with its purchaser, spend, events and the activity during its flights."""
    m = Models(spark, root, with_artists=True)
    return packages.fct_boost_package(*_package_inputs(m), m.fct_event_impression, m.attributed_clicks)


REPORT_SOURCES = ["alacarte_promoter_packages", "alacarte_promoter_events", "alacarte_artists_packages", "alacarte_artists_events",
                  "events_batch_v2", "pixelactivities", "pixel_impressions_v2", "email_real_opens", "featured_events",
                  "featured_events_changelog", "ticketclicks"]


def promoter_campaign_report(spark: SparkSession, root: str, schema: str = "campaign_marts") -> DataFrame:
    """What each package purchaser spent and got, from marts stored as tables of ``schema``.

    The sources are read as catalog tables; those of a folder are registered first.  Once the marts
    are stored, ``campaign_report`` gives the report again without any source."""
    if not catalog_table(root):
        root = register_sources(spark, root, f"{schema}_sources", REPORT_SOURCES)
    m = Models(spark, root, with_artists=True)
    live, flights = _package_inputs(m)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{session.work_dir(spark, schema)}'")
    marts = {"boost_packages": live, "package_flights": flights, "event_impressions": m.fct_event_impression,
             "event_clicks": m.attributed_clicks}
    for name, mart in marts.items():
        sinks.write_table(mart, f"catalog:{schema}.{name}")
    return campaign_report(spark, schema)


def campaign_report(spark: SparkSession, schema: str = "campaign_marts") -> DataFrame:
    """The purchaser report from the marts stored in ``schema`` alone."""
    return packages.promoter_campaign_report(*(spark.table(f"{schema}.{name}") for name in (
        "boost_packages", "package_flights", "event_impressions", "event_clicks")))


def revenue_recognition(spark: SparkSession, root: str) -> DataFrame:
    """Each package's price booked by month over the days its events are promoted."""
    m = Models(spark, root, with_artists=True)
    live = packages.live_packages(m.stg_alacarte_promoter_packages, m.stg_alacarte_artists_packages)
    links = packages.live_links(live, m.stg_alacarte_promoter_events, m.stg_alacarte_artists_events)
    return packages.revenue_recognition(links, m.stg_events_batch_v2, m.stg_venues_batch, m.venue_tiers)


# Fans and events over time -------------------------------------------------------------------

def rolling_event_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact fans and impressions of every promoted event in the last 7 and 28 days, for every day."""
    return audience.rolling_event_reach(Models(spark, root).fct_event_impression)


def exposure_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Click rate by how many times the fan had seen the promoted event."""
    m = Models(spark, root)
    return audience.exposure_frequency(m.fct_event_impression, m.attributed_clicks)


def fan_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every fan's visits, with what the fan saw, clicked and answered in each."""
    m = Models(spark, root)
    return audience.fan_sessions(m.fact_impressions, m.dim_featured_events_ticket_clicks, m.stg_featured_events_rsvps)


def boost_lift(spark: SparkSession, root: str) -> DataFrame:
    """Ticket clicks and RSVPs a day during each boost, against the days before it."""
    m = Models(spark, root)
    return audience.boost_lift(m.stg_featured_events, m.dim_featured_events_ticket_clicks, m.dim_featured_events_rsvps)


def event_listing_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """When each event was listed as upcoming, moved and taken off, from the daily event feed.

    With a ``folder`` that holds the history already, only later folder dates are loaded."""
    return listing.load_feed(read_source(spark, root, "event_feed"), folder or session.work_dir(spark, "event_listing"))


# Build and data tests --------------------------------------------------------------------

def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.boostlens.warehouse.dir", None) or \
        f"{session.checkpoint_root(spark).rstrip('/')}/boostlens/warehouse"


def nightly_mart_build(spark: SparkSession, root: str, out_dir: str | None = None,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Full rebuild of every model, published in the warehouse folder; returns the flagship mart."""
    return build.nightly_mart_build(spark, root, out_dir or _warehouse(spark), as_of)


def _tested(spark: SparkSession, root: str, rules, with_test: bool,
            out_dir: str | None = None, marts_dir: str | None = None) -> DataFrame:
    """Reports the rules over the finished marts in ``marts_dir``, or else over marts it
    builds under ``out_dir/marts``; violation rows of failing rules go to
    ``out_dir/failures``."""
    out = out_dir or session.work_dir(spark, "mart_tests")
    names, counted = {r.model for r in rules}, {}
    if marts_dir:
        marts = {n: spark.read.parquet(f"{marts_dir.rstrip('/')}/{n}") for n in names}
    else:
        marts = build.build_marts(spark, Models(spark, root), f"{out}/marts", names=names,
                                  rules=rules, failures=counted)
    report = quality_marts.run_tests(spark, marts, rules, failures_path=f"{out}/failures", known=counted)
    cols = ["model", "column_name", "failures", "status"]
    return report.select("test", *cols) if with_test else report.select(*cols)


def check_not_null_marts(spark: SparkSession, root: str, out_dir: str | None = None,
                         marts_dir: str | None = None) -> DataFrame:
    """The 33 declared not-null tests over finished or new marts; failing rows are stored."""
    return _tested(spark, root, quality_marts.NOT_NULL_RULES, False, out_dir, marts_dir)


def check_unique_marts(spark: SparkSession, root: str, out_dir: str | None = None,
                       marts_dir: str | None = None) -> DataFrame:
    """The seven declared uniqueness tests over finished or new marts; repeated values are stored."""
    return _tested(spark, root, quality_marts.UNIQUE_RULES, False, out_dir, marts_dir)


def check_accepted_values_marts(spark: SparkSession, root: str,
                                out_dir: str | None = None,
                                marts_dir: str | None = None) -> DataFrame:
    """The eight declared accepted-values tests; rejected values are stored with counts."""
    return _tested(spark, root, quality_marts.ACCEPTED_VALUES_RULES, False, out_dir, marts_dir)


def check_share_range(spark: SparkSession, root: str) -> DataFrame:
    """Every revenue share of the package-event bridge must lie in (0, 1]; violators are stored."""
    out = session.work_dir(spark, "share_range")
    bridge = Models(spark, root).dim_boost_package_events
    return quality.quality_report(
        spark, quality_marts.EXPRESSION_RULES, {"dim_boost_package_events": bridge},
        f"{out}/failures").select("model", "column_name", "failures", "status")


def mart_quality_tests(spark: SparkSession, root: str, strict: bool = False,
                       out_dir: str | None = None, marts_dir: str | None = None) -> DataFrame:
    """All 49 declared tests, each reported even when others fail; violation tables are
    stored under ``out_dir/failures``.  Any failure is signalled: with ``strict`` by
    raising ``DataQualityError`` after the report is stored, otherwise by a warning."""
    report = _tested(spark, root, quality_marts.ALL_RULES, True, out_dir, marts_dir)
    if strict:
        quality.assert_quality(report)
    else:
        failed = report.where(F.col("status") == "fail").count()
        if failed:
            warnings.warn(f"{failed} of {len(quality_marts.ALL_RULES)} data tests failed",
                          quality.DataQualityWarning, stacklevel=2)
    return report


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Orphan foreign-key values among links, packages, featured events, the catalogue
    and venues; the orphan rows of each relationship are stored."""
    m = Models(spark, root)
    out = session.work_dir(spark, "relationships")
    orphans = quality_marts.relationship_orphans(
        m.stg_alacarte_promoter_events, m.stg_alacarte_promoter_packages,
        m.stg_featured_events, m.stg_events_batch_v2, m.stg_venues_batch)
    report = quality_marts.relationship_report(orphans)
    rows = quality_marts.relationship_orphan_rows(
        m.stg_alacarte_promoter_events, m.stg_alacarte_promoter_packages,
        m.stg_featured_events, m.stg_events_batch_v2, m.stg_venues_batch)
    for name, df in rows.items():
        sinks.write_table(df, f"{out}/{name}")
    return report


# Streams ----------------------------------------------------------------------------------

def _run_upsert_stream(spark: SparkSession, stream: DataFrame, purpose: str,
                       keys: list[str]) -> DataFrame:
    out = session.work_dir(spark, purpose)
    query = streams.start_upsert(stream, f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return read_table(spark, f"{out}/table", stream.schema, keys)


def streaming_impression_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Runs the impression dedup stream over everything present and returns the table."""
    return _run_upsert_stream(spark, streams.deduplicated_impressions(spark, root),
                              "impression_dedup_stream", ["nonce"])


def streaming_rsvp_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Runs the RSVP dedup stream over everything present and returns the table."""
    return _run_upsert_stream(spark, streams.deduplicated_rsvps(spark, root),
                              "rsvp_dedup_stream", ["nonce"])


def streaming_daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Runs the running raw impression counts stream and returns the table."""
    return _run_upsert_stream(spark, streams.daily_event_counts(spark, root),
                              "daily_counts_stream", ["artist_event_int_id", "ds"])


def streaming_click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Runs the click attribution stream over everything present and returns its output."""
    out = session.work_dir(spark, "click_attribution_stream")
    stream = streams.attributed_click_stream(spark, root)
    streams.start_append(stream, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{out}/table")
