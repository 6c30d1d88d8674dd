"""Scans of delivered JSON Lines, partitioned table storage and sinks."""
