"""End-to-end orchestration of the daily run: stages, journal, restarts and backfills."""
