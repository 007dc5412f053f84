"""Shared column functions: exact price arithmetic, windows and strict JSON parsing."""
