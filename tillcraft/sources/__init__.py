"""Readers and writers at the edges: raw feeds, CSV files and JDBC tables."""

from tillcraft.sources.feeds import FEED_COLUMNS, read_feed, read_table, route_feeds

__all__ = ["FEED_COLUMNS", "read_feed", "read_table", "route_feeds"]
