"""boostlens: Spark-native analytics for the paid promotion ("boosts") of live-music events.

Raw impression, e-mail-open, ticket-click and RSVP logs, together with event, venue and
package tables, are typed (``plans.staging``), merged and deduplicated
(``plans.engagement``), attributed to events and packages (``plans.revenue``), rolled up
into daily and lifetime KPIs, and checked by declared data tests (``plans.quality_marts``).
Every model is a function from DataFrames to a DataFrame built from built-in Spark
operators, so Catalyst sees each query as one plan.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
