"""Registry export ingestion: loading, validation, change and drift detection, and publishing."""
