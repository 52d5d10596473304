"""Data marts: dimension tables and reports for issue analytics."""
