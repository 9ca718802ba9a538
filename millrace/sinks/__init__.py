"""Sinks that write in the formats of external systems: point stores, SQL databases and search indexes."""
