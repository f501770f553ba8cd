"""Streaming jobs over the rating log, and incremental refresh of the fact table."""
