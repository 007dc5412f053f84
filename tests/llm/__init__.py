"""Tests for the corpus processing jobs."""
