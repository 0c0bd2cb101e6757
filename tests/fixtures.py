"""Small raw tables built in the tests, with the declared raw schemas.

All names, ids, addresses and times here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boostlens.sources.raw import raw_schema


def raw_frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A raw table from partial rows; unlisted columns are NULL."""
    schema = raw_schema(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def noon(day: str) -> str:
    return f"{day}T12:00:00"


def pixel(nonce, event, ds, user=None, prop=None, time="noon"):
    return {"nonce": nonce, "artist_event_int_id": event, "ds": ds, "user_id": user,
            "property": prop, "source": "pixel", "fe_source": "feed",
            "datetime": noon(ds) if time == "noon" else time}


def app_pixel(nonce, events, ds, prop=None):
    return {"nonce": nonce, "featured_event_ids": events, "ds": ds, "property": prop,
            "source": "boost_carousel", "timestamp": noon(ds), "path": "/p",
            "request_uid": f"req-{nonce}"}


def email_open(nonce, events, ds, user, event, activity):
    import datetime as dt
    return {"nonce": nonce, "featured_events_ids": events, "ds": dt.date.fromisoformat(ds),
            "user_id": user, "event": event, "activity_id": activity,
            "sg_event_id": f"sg-{activity}", "timestamp": 0, "timestamp_str": noon(ds)}
