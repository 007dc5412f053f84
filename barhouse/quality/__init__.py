"""Data quality checks, gates and reports for the raw prices and the feed."""
