"""Readers for the subscription extract, the charges and the code tables."""

from churnscope.sources.extract import (
    CHANNELS_SCHEMA,
    CHARGES_SCHEMA,
    EXTRACT_RUNS_SCHEMA,
    FEE_CHANGES_SCHEMA,
    MARKETS_SCHEMA,
    STOP_CODES_SCHEMA,
    SUBSCRIPTION_COLUMNS,
    SUBSCRIPTION_SCHEMA,
    check_schema,
    read_channels,
    read_charges,
    read_extract_runs,
    read_fee_changes,
    read_markets,
    read_stop_codes,
    read_subscriptions,
    read_table,
)

__all__ = [
    "CHANNELS_SCHEMA",
    "CHARGES_SCHEMA",
    "EXTRACT_RUNS_SCHEMA",
    "FEE_CHANGES_SCHEMA",
    "MARKETS_SCHEMA",
    "STOP_CODES_SCHEMA",
    "SUBSCRIPTION_COLUMNS",
    "SUBSCRIPTION_SCHEMA",
    "check_schema",
    "read_channels",
    "read_charges",
    "read_extract_runs",
    "read_fee_changes",
    "read_markets",
    "read_stop_codes",
    "read_subscriptions",
    "read_table",
]
