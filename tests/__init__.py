"""Tests for the barhouse library."""
