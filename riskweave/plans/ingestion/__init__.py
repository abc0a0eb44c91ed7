"""Transaction ingestion: merge the raw files, load incremental deliveries and validate both."""
