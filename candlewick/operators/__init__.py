"""DataFrame operators: windows, recurrences, rolling blocks, merges and aggregates."""
