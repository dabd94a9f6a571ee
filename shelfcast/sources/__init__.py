"""Readers with explicit schemas for the raw feed and the stored tables."""
from shelfcast.sources.tables import (
    FEED_COLUMNS,
    FEED_SCHEMA,
    SCHEMAS,
    Tables,
    overlay_tables,
    read_feed,
    read_table,
)

__all__ = ["FEED_COLUMNS", "FEED_SCHEMA", "SCHEMAS", "Tables", "overlay_tables", "read_feed",
           "read_table"]
