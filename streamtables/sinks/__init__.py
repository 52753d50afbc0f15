"""Sinks: versioned snapshots, keyed upserts, high-water marks and log writers."""
