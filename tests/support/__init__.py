"""Test data, pure Python reference implementations of the jobs, and result comparison helpers."""
