"""Readers for the raw feeds and the project's stored tables."""

from ledgerlark.sources.raw import (
    FEED_COLUMNS,
    RawTables,
    conform_raw,
    feed_schema,
    read_drops_by_name,
    read_raw_feed,
)

__all__ = ["FEED_COLUMNS", "RawTables", "conform_raw", "feed_schema", "read_drops_by_name", "read_raw_feed"]
