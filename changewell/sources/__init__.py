"""Data sources and sinks: files, the topic, keyed tables, the catalog and CSV."""
