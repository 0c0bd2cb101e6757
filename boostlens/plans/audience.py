"""How promoted events reach fans: reach over rolling windows, repeated exposure, visits and lift.

A fan, event or pair of both may hold a large share of all activity.  Every step that looks at rows in
order therefore works on rows already reduced to days or half-hours, or on one global order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import date_prefix
from ..operators.core import distinct_rows, require_keys, sequence_ids, stack
from ..sources.sinks import stored
from .engagement import click_last_impression


def rolling_event_reach(impressions: DataFrame, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """Impressions and different fans per event in the last days, for every day from its first to its last impression.

    A fan counts from each day seen until the window has passed or the fan is seen again, when the next
    stretch takes over.  So each day seen adds one at its start and takes one away at its end, and running
    sums over an event's days give exact counts without listing fans per window.  Impressions without a
    time belong to no day and are left out.
    """
    seen = (impressions.select("event_id", "fan_id", F.col("impression_logged_at").cast("date").alias("date"))
            .where(F.col("date").isNotNull()).groupBy("event_id", "fan_id", "date").agg(F.count(F.lit(1)).alias("rows")))
    again = F.lead("date").over(Window.partitionBy("event_id", "fan_id").orderBy("date"))
    fan = F.col("fan_id").isNotNull().cast("long")
    none = F.lit(0).cast("long")
    counts = [f"{what}_{n}d" for n in windows for what in ("impressions", "fans")]

    def change(day, values: dict, active: bool = False):
        return F.struct(day.alias("date"), F.lit(active).alias("active"), *[values.get(c, none).alias(c) for c in counts])

    changes = [change(F.col("date"), {c: F.col("rows") if c.startswith("impressions") else fan for c in counts}, True)]
    for n in windows:
        over = F.date_add("date", n)
        changes += [change(over, {f"impressions_{n}d": -F.col("rows")}),
                    change(F.least(over, F.col("again")), {f"fans_{n}d": -fan})]
    daily = (seen.withColumn("again", again).select("event_id", F.inline(F.array(*changes)))
             .groupBy("event_id", "date").agg(F.max("active").alias("active"), *[F.sum(c).alias(c) for c in counts]))
    in_order = Window.partitionBy("event_id").orderBy("date")
    running = daily.select(
        "event_id", "date", F.date_sub(F.lead("date").over(in_order), 1).alias("_until"),
        F.max(F.when(F.col("active"), F.col("date"))).over(Window.partitionBy("event_id")).alias("_last"),
        *[F.sum(c).over(in_order).alias(c) for c in counts])
    days = F.explode(F.sequence("date", F.least("_until", "_last")))
    return running.where(F.col("date") <= F.col("_last")).select("event_id", days.alias("date"), *counts)


def exposure_frequency(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Impressions and click rate by how many times the fan had seen the event, this time included.

    Impressions are numbered in one global order and counted from the first of their fan and event, so no
    pair has to fit into one task.  Impressions without a time come after the others of their pair.
    """
    pair = ["event_id", "fan_id"]
    shown = distinct_rows(impressions.where(F.col("fan_id").isNotNull()), [*pair, "impression_logged_at", "nonce"])
    numbered = sequence_ids(shown, [*pair, "impression_logged_at", "nonce"], "_n")
    firsts = numbered.groupBy(*pair).agg(F.min("_n").alias("_first"))
    # Only the credited impressions matter here, so clicks need no numbers of their own.
    credited = click_last_impression(clicks.withColumn("click_id", F.lit(0)), impressions)
    clicked = credited.where(F.col("impression_nonce").isNotNull()).select(F.col("impression_nonce").alias("nonce"), F.lit(1).alias("_clicked")).distinct()
    by_exposure = (numbered.join(firsts, pair).join(clicked, "nonce", "left")
                   .groupBy((F.col("_n") - F.col("_first") + 1).alias("exposure"))
                   .agg(F.count(F.lit(1)).alias("impressions"), F.count("_clicked").alias("clicked")))
    return by_exposure.withColumn("click_rate", F.col("clicked") / F.col("impressions"))


def fan_sessions(impressions: DataFrame, clicks: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Visits: a fan's impressions, ticket clicks and RSVPs with at most 30 minutes from one to the next.

    Activity within the same half-hour of the clock always belongs together, so it is reduced to one row
    per fan and half-hour before gaps are looked for.  A crawler then has at most 48 rows a day there.
    """
    one, none, no_nonce = F.lit(1).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("string")

    def activity(df: DataFrame, at: str, impression, click, nonce) -> DataFrame:
        return df.select(F.col("user_id").alias("fan_id"), F.col(at).alias("at"), F.col("artist_event_int_id").alias("event_id"),
                         impression.alias("impressions"), click.alias("clicks"), nonce.alias("nonce"))

    log = stack([activity(impressions, "impression_logged_at", one, none, no_nonce),
                 activity(clicks, "click_datetime", none, one, no_nonce),
                 activity(require_keys(rsvps, ["nonce", "artist_event_int_id"]), "rsvp_timestamp", none, none, F.col("nonce"))])
    half_hour = F.unix_date(F.col("at").cast("date")) * 48 + F.hour("at") * 2 + F.floor(F.minute("at") / 30)
    cells = stored(require_keys(log, ["fan_id", "at"]).groupBy("fan_id", half_hour.alias("half_hour"), "event_id", "nonce").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")),
        "fan_activity")
    in_order = Window.partitionBy("fan_id").orderBy("half_hour")
    slots = cells.groupBy("fan_id", "half_hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    goes_on = F.col("first") <= F.lag("last").over(in_order) + F.expr("INTERVAL '30' MINUTE")
    opened = slots.withColumn("_start", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("first")))
    starts = opened.select("fan_id", "half_hour", F.last("_start", ignorenulls=True).over(in_order).alias("session_start"))
    return cells.join(starts, ["fan_id", "half_hour"]).groupBy("fan_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.count_distinct("nonce").alias("rsvps"), F.count_distinct("event_id").alias("events"))


def boost_lift(featured: DataFrame, clicks: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Ticket clicks and RSVPs a day while an event was boosted, against the days before.

    Only days that the click log covers count.  A boost without an end lasts as long as the log.  The lift
    is NULL where there is nothing to compare.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    click_days = clicks.select(F.col("artist_event_int_id").alias("_event"), F.col("click_datetime").cast("date").alias("_day"),
                               one.alias("clicks"), none.alias("rsvps"))
    rsvp_days = rsvps.select(F.col("artist_event_int_id").alias("_event"), F.col("ds").alias("_day"), none.alias("clicks"), one.alias("rsvps"))
    days = stack([click_days, rsvp_days]).groupBy("_event", "_day").agg(F.sum("clicks").alias("clicks"), F.sum("rsvps").alias("rsvps"))
    span = click_days.agg(F.struct(F.min("_day").alias("first"), F.max("_day").alias("last"))).scalar()
    boosts = featured.select("event_id", date_prefix("boost_start_date").alias("boost_start"), date_prefix("boost_end_date").alias("boost_end")) \
        .where(F.col("boost_start").isNotNull()).distinct().withColumn("_log", span)
    first, last, day = F.col("_log.first"), F.col("_log.last"), F.col("_day")
    end = F.least("boost_end", last)

    def length(start, until):
        return F.coalesce(F.greatest(F.datediff(until, start) + 1, F.lit(0)), F.lit(0)).cast("long")

    key = ["event_id", "boost_start", "boost_end"]
    before, during = day < F.col("boost_start"), day.between(F.col("boost_start"), end)
    counted = boosts.join(days, (F.col("event_id") == F.col("_event")) & day.between(first, last), "left").groupBy(
        *key, length(first, F.least(F.date_sub("boost_start", 1), last)).alias("days_before"),
        length(F.greatest("boost_start", first), end).alias("days_during")).agg(*[
            F.coalesce(F.sum(F.when(when, F.col(what))), none).alias(f"{what}_{name}")
            for what in ("clicks", "rsvps") for name, when in (("before", before), ("during", during))])

    def lift(what: str):
        return F.try_divide(F.try_divide(f"{what}_during", "days_during"), F.try_divide(f"{what}_before", "days_before"))

    return counted.withColumns({"click_lift": lift("clicks"), "rsvp_lift": lift("rsvps")})
