"""Data quality checks, audits and profiles for the history table."""
