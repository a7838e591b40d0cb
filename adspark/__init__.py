"""Advertising analytics on Spark.

Raw impression, user-profile and campaign deliveries are normalised into a
validated relational model (dimensions, bridges, an impression fact and a
quarantine of rejected rows).  Reports, nested user engagement documents,
day-keyed rollups, entity summaries, approximate statistics and streaming
versions of the core rollups are built on top of that model, all as lazy
DataFrame plans.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
