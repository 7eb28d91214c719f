"""Ride pricing by map zone on Spark.

The map is cut into square cells. Taxi pings, ride requests and finished rides are counted
per cell and minute, the counts are joined into fares, and the newest fare of each cell is
served as a small heatmap table. Every job is a DataFrame plan, so the same code runs in
batch over landed topic tables and in Structured Streaming over arriving messages.
"""

__version__ = "0.1.0"
