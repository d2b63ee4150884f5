"""Incremental ingestion: feed files as a Structured Streaming source into the star."""
