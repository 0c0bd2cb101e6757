"""Reports over the marts: reach, funnels, audits and revenue summaries.

Each report aggregates a model with built-in aggregates, so the heavy side is combined
map-side before its shuffle.  Where two facts meet (impressions and clicks, clicks and
RSVPs) they are stacked as counters and grouped once instead of joined, which keeps a
hot key pre-aggregated and never pairs rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ratio_or_zero
from ..operators.core import count_where, stack

# Size of the distinct-count sketches (log2 of the register count).  At 14 the
# relative standard error for large sets is about 0.8%, so a 5% bound is over six
# standard errors; small sets are kept as exact coupon lists.  A sketch is at most a
# few kilobytes per group and merges, so daily sketches can be rolled up.
SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Approximate count of distinct non-NULL values (HLL sketch) as double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def _one(name: str, on: bool = True) -> Column:
    return F.lit(1 if on else 0).cast("long").alias(name)


def approx_event_reach(impressions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact impressions and approximate distinct fans (HLL sketch) per event."""
    return impressions.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        approx_distinct("fan_id", lg_k).alias("approx_unique_fans"))


def approx_daily_unique_fans(impressions: DataFrame, clicks: DataFrame,
                             lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct fans per day over impressions and clicks together."""
    seen = stack([
        impressions.select(F.col("impression_logged_at").cast("date").alias("date"), "fan_id"),
        clicks.select(F.col("clicked_at").cast("date").alias("date"), "fan_id")])
    return seen.groupBy("date").agg(approx_distinct("fan_id", lg_k).alias("approx_unique_fans"))


def artist_daily_reach(impressions: DataFrame) -> DataFrame:
    """Impressions, events and distinct fans per artist and day."""
    return impressions.groupBy(
        "artist_id", F.col("impression_logged_at").cast("date").alias("date")
    ).agg(F.count(F.lit(1)).alias("impressions"),
          F.count_distinct("event_id").alias("events"),
          F.count_distinct("fan_id").alias("unique_fans"))


def boost_window_leakage(pairs: DataFrame) -> DataFrame:
    """Eligible impressions per event falling after the boost end or before its start.

    ``pairs`` are the boost-eligible (impression, featured row) pairs; days compare as
    ``yyyy-MM-dd`` text against the boost dates as written.
    """
    logged = F.coalesce(F.col("impression_logged_at"), F.col("ds").cast("timestamp_ntz"))
    day = logged.cast("date").cast("string")
    return pairs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        count_where(F.col("boost_end_date").isNotNull() & (day > F.col("boost_end_date")))
        .alias("after_end"),
        count_where(day < F.substring("boost_start_date", 1, 10)).alias("before_start"))


def campaign_goal_summary(featured: DataFrame) -> DataFrame:
    """Featured rows per latest campaign state, goals met and total flat fees."""
    return featured.groupBy("campaign_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("events"),
        count_where(F.col("goal_achieved")).alias("goals_achieved"),
        count_where(F.col("cpc_goal_met")).alias("cpc_goals_met"),
        count_where(F.col("cpm_goal_met")).alias("cpm_goals_met"),
        F.sum("campaign_flat_fee").alias("total_flat_fee"))


def click_to_rsvp_conversion(clicks: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Distinct fans per event who clicked, who RSVPed, and who did both."""
    acts = stack([
        clicks.where(F.col("fan_id").isNotNull()).select(
            "event_id", "fan_id", _one("clicked"), _one("answered", False)),
        rsvps.where(F.col("user_id").isNotNull()).select(
            F.col("artist_event_int_id").alias("event_id"), F.col("user_id").alias("fan_id"),
            _one("clicked", False), _one("answered"))])
    per_fan = acts.groupBy("event_id", "fan_id").agg(
        F.max("clicked").alias("clicked"), F.max("answered").alias("answered"))
    return per_fan.groupBy("event_id").agg(
        F.sum("clicked").alias("clicking_fans"),
        F.sum("answered").alias("rsvp_fans"),
        count_where((F.col("clicked") == 1) & (F.col("answered") == 1)).alias("both_fans"))


def email_engagement_daily(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """E-mail impressions and e-mail clicks per day, and their ratio."""
    both = stack([
        impressions.where(F.col("surface") == "email").select(
            F.col("impression_logged_at").cast("date").alias("date"),
            _one("email_impressions"), _one("email_clicks", False)),
        clicks.where(F.col("surface") == "email").select(
            F.col("clicked_at").cast("date").alias("date"),
            _one("email_impressions", False), _one("email_clicks"))])
    daily = both.groupBy("date").agg(F.sum("email_impressions").alias("email_impressions"),
                                     F.sum("email_clicks").alias("email_clicks"))
    return daily.withColumn("click_rate",
                            ratio_or_zero(F.col("email_clicks"), F.col("email_impressions")))


def event_funnel_by_surface(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions and clicks per event, surface and placement."""
    keys = ["event_id", "surface", "placement_type"]
    both = stack([impressions.select(*keys, _one("impressions"), _one("clicks", False)),
                  clicks.select(*keys, _one("impressions", False), _one("clicks"))])
    return both.groupBy(*keys).agg(F.sum("impressions").alias("impressions"),
                                   F.sum("clicks").alias("clicks"))


def fan_engagement_summary(impressions: DataFrame, clicks: DataFrame,
                           rsvps: DataFrame) -> DataFrame:
    """Per fan: impressions, distinct events seen, ticket clicks and RSVPs."""
    none = F.lit(None).cast("int")
    acts = stack([
        impressions.select("fan_id", F.col("event_id").alias("seen"), _one("impressions"),
                           _one("clicks", False), _one("rsvps", False)),
        clicks.select("fan_id", none.alias("seen"), _one("impressions", False),
                      _one("clicks"), _one("rsvps", False)),
        rsvps.select(F.col("user_id").alias("fan_id"), none.alias("seen"),
                     _one("impressions", False), _one("clicks", False), _one("rsvps"))])
    return acts.where(F.col("fan_id").isNotNull()).groupBy("fan_id").agg(
        F.sum("impressions").alias("impressions"),
        F.count_distinct("seen").alias("events_seen"),
        F.sum("clicks").alias("clicks"), F.sum("rsvps").alias("rsvps"))


def hourly_event_impressions(impressions: DataFrame) -> DataFrame:
    """Impressions per event, date and hour of the logged time (no zone shift)."""
    ts = F.col("impression_logged_at")
    return impressions.groupBy(
        "event_id", ts.cast("date").alias("date"), F.hour(ts).cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("impressions"),
          count_where(F.col("placement_type") == "boosted").alias("boosted"),
          F.count_distinct("fan_id").alias("unique_fans"))


def late_arrival_report(logs: dict[str, tuple[DataFrame, Column, Column]]) -> DataFrame:
    """Per log and partition date: rows, rows logged on an earlier day, longest lag.

    ``logs`` maps a source name to ``(raw frame, partition date, logged time)``.
    """
    frames = []
    for name, (df, ds, logged) in logs.items():
        frames.append(df.select(F.lit(name).alias("source"), ds.alias("ds"),
                                logged.cast("date").alias("_logged_day")))
    rows = stack(frames)
    lag = F.datediff("ds", "_logged_day")
    late = F.col("_logged_day") < F.col("ds")
    return rows.groupBy("source", "ds").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(late).alias("late_rows"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"))


def nonce_duplicate_audit(impressions: DataFrame) -> DataFrame:
    """Nonces logged more than once in the raw impression log, and how they repeat.

    Plain counters find the repeated nonces first, so nothing is gathered for the many
    that are logged once.  What distinguishes the rows of a nonce is reduced to different
    combinations before it meets them.  Partition dates and channels are few by nature and
    counted as small sets; only events need a distinct count.
    """
    logged = impressions.where(F.col("nonce").isNotNull())
    repeated = logged.groupBy(F.col("nonce").alias("_nonce")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")).where("raw_rows >= 2")
    kinds = logged.select("nonce", "ds", "impression_channel", "artist_event_int_id").distinct()
    counted = kinds.join(repeated, F.col("nonce") == F.col("_nonce")).groupBy(
        "nonce", "raw_rows", "first_ds", "last_ds").agg(
        F.size(F.collect_set("ds")).cast("long").alias("distinct_ds"),
        F.size(F.collect_set("impression_channel")).cast("long").alias("channels"),
        F.count_distinct("artist_event_int_id").alias("events"))
    return counted.select("nonce", "raw_rows", "distinct_ds", "channels", "events",
                          "first_ds", "last_ds")


def package_lifetime_activity(daily: DataFrame) -> DataFrame:
    """Lifetime clicks and impressions per package, with first, last and active days."""
    return daily.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("activity_date").alias("first_activity_date"),
        F.max("activity_date").alias("last_activity_date"),
        F.sum("daily_clicks").alias("total_clicks"),
        F.sum("daily_impressions").alias("total_impressions"),
        F.sum("daily_email_clicks").alias("total_email_clicks"),
        F.sum("daily_email_impressions").alias("total_email_impressions"),
        F.max("active_event_count").alias("peak_active_events"))


def package_revenue_summary(bridge: DataFrame) -> DataFrame:
    """Allocated revenue per package across its events."""
    return bridge.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("bridge_rows"),
        F.count_distinct("event_id").alias("events"),
        F.sum("revenue_allocation_pct").alias("total_share"),
        F.sum("revenue_allocated").alias("allocated_revenue"))


def promoter_spend_summary(packages: DataFrame, live_links: DataFrame) -> DataFrame:
    """Undeleted packages and their price per promoter, with live events covered."""
    spend = packages.where(~F.col("deleted")).groupBy("promoter_id").agg(
        F.count(F.lit(1)).alias("packages"),
        F.sum(F.col("price").cast("decimal(20,2)")).cast("decimal(20,2)").alias("total_price"))
    covered = live_links.groupBy(F.col("promoter_id").alias("_p")).agg(
        F.count_distinct("event_id").alias("_events"))
    joined = spend.join(covered, spend["promoter_id"].eqNullSafe(covered["_p"]), "left")
    return joined.select("promoter_id", "packages", "total_price",
                         F.coalesce(F.col("_events"), F.lit(0).cast("long")).alias("live_events"))


def revenue_by_market(bridge: DataFrame) -> DataFrame:
    """Allocated revenue per venue country and venue size tier."""
    return bridge.groupBy("country", "venue_size_bucket").agg(
        F.count(F.lit(1)).alias("bridge_rows"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("venue_id").alias("venues"),
        F.sum("revenue_allocated").alias("allocated_revenue"))


def rsvp_status_daily(rsvps: DataFrame) -> DataFrame:
    """Deduplicated RSVPs per event, day and status, with distinct users."""
    return rsvps.groupBy("artist_event_int_id", "ds", "status").agg(
        F.count(F.lit(1)).alias("rsvps"), F.count_distinct("user_id").alias("unique_users"))


def top_events_daily(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-seen events of each day by total impressions (ties: lower id)."""
    per_event = daily.groupBy("date", "event_id").agg(
        F.sum("total_impressions").alias("total_impressions"))
    w = Window.partitionBy("date").orderBy(F.col("total_impressions").desc(),
                                           F.col("event_id").asc_nulls_last())
    ranked = per_event.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("date", F.col("rank").cast("int"), "event_id", "total_impressions")


def traffic_source_daily(clicks: DataFrame) -> DataFrame:
    """Clicks, distinct fans and e-mail clicks per day and traffic-source category."""
    return clicks.groupBy(
        F.col("clicked_at").cast("date").alias("date"), "traffic_source_category"
    ).agg(F.count(F.lit(1)).alias("clicks"),
          F.count_distinct("fan_id").alias("unique_fans"),
          count_where(F.col("surface") == "email").alias("email_clicks"))


def venue_tier_inventory(bridge: DataFrame) -> DataFrame:
    """Bridge rows, events, venues and allocated revenue per venue size tier."""
    return bridge.groupBy("venue_size_bucket").agg(
        F.count(F.lit(1)).alias("bridge_rows"),
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("venue_id").alias("venues"),
        count_where(F.col("venue_capacity").isNull()).alias("missing_venues"),
        F.sum("revenue_allocated").alias("allocated_revenue"))



def daily_reach_sketches(impressions: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per event and day: impressions and a mergeable sketch of the fans reached.

    Kept as a table, these let any longer window be answered by merging sketches
    instead of rescanning impressions.
    """
    return impressions.groupBy(
        "event_id", F.col("impression_logged_at").cast("date").alias("date")
    ).agg(F.count(F.lit(1)).alias("impressions"),
          F.hll_sketch_agg("fan_id", lg_k).alias("fan_sketch"))


def event_reach_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Lifetime impressions, active days and approximate reach per event, merged from
    daily sketches (a fan seen on several days counts once)."""
    return daily_sketches.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("impressions").alias("impressions"),
        F.hll_sketch_estimate(F.hll_union_agg("fan_sketch")).cast("double")
        .alias("approx_unique_fans"))


def surface_daily_ctr(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions, clicks and click-through rate per day, surface and placement.

    The rate is clicks over impressions as double, 0.0 without impressions.
    """
    keys = ["surface", "placement_type"]
    both = stack([
        impressions.select(F.col("impression_logged_at").cast("date").alias("date"), *keys,
                           _one("impressions"), _one("clicks", False)),
        clicks.select(F.col("clicked_at").cast("date").alias("date"), *keys,
                      _one("impressions", False), _one("clicks"))])
    daily = both.groupBy("date", *keys).agg(F.sum("impressions").alias("impressions"),
                                            F.sum("clicks").alias("clicks"))
    return daily.withColumn("ctr", ratio_or_zero(F.col("clicks"), F.col("impressions")))


def package_event_cost(bridge: DataFrame, impressions: DataFrame,
                       clicks: DataFrame) -> DataFrame:
    """What each package's spend bought per event: allocated revenue against the
    impressions and clicks the event received inside the package's flight dates.

    One row per (package, event); revenue sums the bridge rows, and the flight spans
    their earliest start to their latest end.  ``cost_per_mille`` is revenue per
    thousand impressions and ``cost_per_click`` revenue per click, NULL without
    impressions or clicks.  Facts are reduced to (event, day) before they meet the
    bridge, so the date-range join sees event-days only.
    """
    flights = bridge.groupBy("package_id", "event_id").agg(
        F.sum("revenue_allocated").alias("revenue_allocated"),
        F.min("flight_start_date").alias("flight_start_date"),
        F.max("flight_end_date").alias("flight_end_date"))
    days = stack([
        impressions.select("event_id", F.col("impression_logged_at").cast("date").alias("day"),
                           _one("impressions"), _one("clicks", False)),
        clicks.select("event_id", F.col("clicked_at").cast("date").alias("day"),
                      _one("impressions", False), _one("clicks"))
    ]).groupBy(F.col("event_id").alias("_event"), "day").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    in_flight = (F.col("event_id") == F.col("_event")) & F.col("day").between(
        F.col("flight_start_date"), F.col("flight_end_date"))
    joined = flights.join(days, in_flight, "left")
    out = joined.groupBy("package_id", "event_id", "revenue_allocated", "flight_start_date",
                         "flight_end_date").agg(
        F.coalesce(F.sum("impressions"), F.lit(0).cast("long")).alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0).cast("long")).alias("clicks"))
    return out.withColumns({
        "cost_per_mille": F.try_divide(F.col("revenue_allocated") * 1000.0,
                                       F.nullif(F.col("impressions"), F.lit(0))),
        "cost_per_click": F.try_divide(F.col("revenue_allocated"),
                                       F.nullif(F.col("clicks"), F.lit(0)))})
