"""Readers for the transaction log, the order feed and their side tables."""

from tillroll.sources.tables import (
    FEED_BATCHES_SCHEMA,
    FEED_SCHEMA,
    ORDER_COLUMNS,
    RAW_SCHEMA,
    TIER_RULES_SCHEMA,
    read_feed,
    read_feed_batches,
    read_feed_stream,
    read_tier_rules,
    read_transactions,
    table_path,
)

__all__ = [
    "FEED_BATCHES_SCHEMA",
    "FEED_SCHEMA",
    "ORDER_COLUMNS",
    "RAW_SCHEMA",
    "TIER_RULES_SCHEMA",
    "read_feed",
    "read_feed_batches",
    "read_feed_stream",
    "read_tier_rules",
    "read_transactions",
    "table_path",
]
