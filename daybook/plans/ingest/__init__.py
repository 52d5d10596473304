"""The daily ingestion job and its fetch, validate, land and load tasks."""
