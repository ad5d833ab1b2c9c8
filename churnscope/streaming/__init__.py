"""Structured Streaming versions of the life table and the stop and active counts.

Extract rows may arrive in any order and any batches, and a later row for a
subscription replaces its earlier one.  Each batch turns such a replacement
into a retraction of the old row and an insertion of the new one, and each
streaming result folds these signed changes into a small aggregate table.
"""

from churnscope.streaming.results import (
    STREAMING_ACTIVE_BASE_SQL,
    STREAMING_DAILY_STOPS_SQL,
    STREAMING_LIFE_TABLE_SQL,
    streaming_active_base,
    streaming_daily_stops,
    streaming_life_table,
)

__all__ = [
    "STREAMING_ACTIVE_BASE_SQL",
    "STREAMING_DAILY_STOPS_SQL",
    "STREAMING_LIFE_TABLE_SQL",
    "streaming_active_base",
    "streaming_daily_stops",
    "streaming_life_table",
]
