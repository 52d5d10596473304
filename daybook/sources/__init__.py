"""Data sources: stored tables, recorded HTTP exchanges and the live REST service."""
