"""Sources: log scans, text feeds, database tables and the named input tables."""
